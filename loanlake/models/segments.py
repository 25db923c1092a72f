"""Segment borrowers by behaviour."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.lending import is_missed
from loanlake.functions.measures import or_else, ratio
from loanlake.models.clustering import fit_best_kmeans
from loanlake.scratch import materialize

FEATURES = ("log_principal", "log_dpd", "failure_share", "reach_share")
RESTARTS = 4


def build_behaviour_features(
    loans: DataFrame, payments: DataFrame, calls: DataFrame
) -> DataFrame:
    """Compute each borrower's log principal, log max DPD, missed payment rate and contact rate."""
    payment_counts = payments.groupBy("loan_id").agg(
        F.count("*").alias("payments"),
        F.count_if(is_missed(F.col("payment_status"))).alias("missed"),
    )
    call_counts = calls.groupBy("loan_id").agg(
        F.count("*").alias("calls"), F.count_if("call_success_flag").alias("reached")
    )
    return (
        loans.filter("borrower_id IS NOT NULL")
        .join(payment_counts, "loan_id", "left")
        .join(call_counts, "loan_id", "left")
        .groupBy("borrower_id")
        .agg(
            F.log1p(F.greatest(F.sum("principal_amount"), F.lit(0))).alias(
                "log_principal"
            ),
            F.log1p(F.max("dpd_days")).alias("log_dpd"),
            or_else(ratio(F.sum("missed"), F.sum("payments")), 0.0).alias(
                "failure_share"
            ),
            or_else(ratio(F.sum("reached"), F.sum("calls")), 0.0).alias("reach_share"),
        )
    )


def with_segments(borrowers: DataFrame, num_segments: int) -> DataFrame:
    """Cluster borrowers on standardized features, numbering segments by ascending days past due."""
    borrowers = materialize(borrowers, "behaviour")
    feature_stats = borrowers.agg(
        *(
            F.struct(F.avg(name), F.stddev_pop(name), F.max(name) > F.min(name))
            for name in FEATURES
        )
    ).first()
    standardized = (
        (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(FEATURES, feature_stats)
    )
    points = borrowers.withColumn("features", array_to_vector(F.array(*standardized)))
    model = fit_best_kmeans(points, num_segments, RESTARTS)
    if model is None:
        return borrowers.withColumn("segment", F.lit(0))

    centroid_dpd = [
        centroid[FEATURES.index("log_dpd")] for centroid in model.clusterCenters()
    ]
    cluster_order = sorted(range(len(centroid_dpd)), key=centroid_dpd.__getitem__)
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(points).select(
        *borrowers.columns, segment.cast("int").alias("segment")
    )
