"""Train a binary classifier on earlier months and score the latest month."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.measures import or_else
from loanlake.operators.joins import join_lookup
from loanlake.scratch import materialize

HASH_BUCKETS = 2**14
# Number of samples at which an entity's history gets half weight in target encoding.
SMOOTHING_WEIGHT = 6


def with_target_encoding(
    samples: DataFrame, history: DataFrame, entity_col: str, scored_month: date
) -> DataFrame:
    """Add the target-encoding features ``<entity_col>_hits`` and ``<entity_col>_experience``.

    Both DataFrames need a ``month`` column, and ``history`` also needs ``outcome``. To prevent
    target leakage, only months before ``scored_month`` are used, excluding the sample's own. With
    little history, both features shrink towards 0, which a linear model treats as average.
    """
    is_past = F.col("month") < scored_month
    entity_window = Window.partitionBy(entity_col)
    positives, total = (
        F.sum(name).over(entity_window) - F.col(name) for name in ("hits", "tries")
    )
    encodings = (
        history.groupBy(entity_col, "month")
        .agg(
            F.count_if(is_past & F.col("outcome")).alias("hits"),
            F.count_if(is_past).alias("tries"),
        )
        .select(
            entity_col,
            "month",
            (positives / (total + SMOOTHING_WEIGHT)).alias(f"{entity_col}_hits"),
            (total / (total + SMOOTHING_WEIGHT)).alias(f"{entity_col}_experience"),
        )
    )
    return join_lookup(samples, encodings, [entity_col, "month"])


def target_encoding_features(*entity_cols: str) -> dict[str, Column]:
    names = (
        f"{col}_{suffix}" for col in entity_cols for suffix in ("hits", "experience")
    )
    return {name: F.col(name) for name in names}


def score_month(
    samples: DataFrame,
    scored_month: date,
    *,
    numbers: Mapping[str, Column],
    categories: Mapping[str, Column],
) -> DataFrame:
    """Return the samples in ``scored_month`` with ``score``, the probability of ``outcome``.

    Fits a logistic regression on all earlier samples. Categorical features are hashed, so unseen
    values need no special handling. If the training data has only one class, no model is fitted
    and every sample gets the smoothed base rate.
    """
    inputs = {
        f"_{name}": or_else(value.cast("double"), 0.0)
        for name, value in numbers.items()
    }
    inputs |= {
        f"_{name}": or_else(value.cast("string"), "")
        for name, value in categories.items()
    }
    prepared = materialize(samples.withColumns(inputs), "cases")
    hasher = FeatureHasher(
        inputCols=list(inputs), outputCol="features", numFeatures=HASH_BUCKETS
    )
    encoded = hasher.transform(prepared).withColumn(
        "label", F.col("outcome").cast("double")
    )
    train_df = encoded.filter(F.col("month") < scored_month)
    scoring_df = encoded.filter(F.col("month") == scored_month)

    positives, total = train_df.agg(F.count_if("outcome"), F.count("*")).first()
    if positives in (0, total):
        return scoring_df.select(
            *samples.columns, F.lit((positives + 1) / (total + 2)).alias("score")
        )
    model = LogisticRegression(regParam=2 / total, maxIter=30, tol=1e-4).fit(train_df)
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(scoring_df).select(
        *samples.columns, probability.alias("score")
    )
