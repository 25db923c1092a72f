"""Daily collection targets for branches."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.measures import MONEY_TOTAL, sum_money, or_else, percent
from loanlake.operators.marts import join_calling_branches
from loanlake.scratch import materialize

TRAILING_DAYS = 28
LATE_DAYS = 7
# Days of the month around pay day, when repayments peak.
PAY_DAYS = (28, 29, 30, 31, 1, 2, 3, 4, 5)


def aggregate_instalments_due(loans_due: DataFrame, call_days: DataFrame) -> DataFrame:
    """Sum the instalments due per branch and day, for loans the branch called before that day.

    ``loans_due`` contains the loans with an instalment to pay at the start of each
    ``report_month``.
    """
    age_months = F.months_between(
        "report_month", F.trunc("disbursement_date", "month")
    ).cast("int")
    due_date = F.add_months("disbursement_date", age_months).alias("report_date")
    return (
        join_calling_branches(
            loans_due.select("loan_id", due_date, "emi_amount"), call_days
        )
        .filter("first_call < report_date")
        .groupBy("branch_id", "report_date")
        .agg(sum_money("emi_amount").alias("instalments_due"))
    )


def predict_daily_targets(
    history: DataFrame, instalments_due: DataFrame, month: date
) -> DataFrame:
    """Predict each branch's collection target (expected collections) for each day of ``month``.

    Fits one linear regression across all branches on the days before ``month``. The features are
    the branch's trailing average, pay-day seasonality and recently due instalments, all of which
    are known at the start of the day. Falls back to the trailing average if there is no training
    data.
    """
    branch_window = Window.partitionBy("branch_id").orderBy("report_date")
    trailing_avg = or_else(
        F.avg("collection_amount").over(branch_window.rowsBetween(-TRAILING_DAYS, -1)),
        0,
    )
    features = [
        trailing_avg,
        trailing_avg * F.dayofmonth("report_date").isin(*PAY_DAYS).cast("int"),
        F.col("instalments_due"),
        or_else(
            F.avg("instalments_due").over(branch_window.rowsBetween(-LATE_DAYS, -1)), 0
        ),
    ]
    samples = materialize(
        history.join(instalments_due, ["branch_id", "report_date"], "left")
        .fillna(0, ["instalments_due"])
        .select(
            "branch_id",
            "report_date",
            "instalments_due",
            "collection_amount",
            (F.row_number().over(branch_window) > TRAILING_DAYS).alias("is_seasoned"),
            F.array(*(feature.cast("double") for feature in features)).alias("inputs"),
        ),
        "branch-days",
    )

    weights = [1.0] + [0.0] * (len(features) - 1)
    train_df = samples.filter(
        (F.col("report_date") < month) & F.col("is_seasoned")
    ).select(
        array_to_vector(F.col("inputs")).alias("features"),
        F.col("collection_amount").cast("double").alias("label"),
    )
    if train_df.agg(F.max("label") > F.min("label")).first()[0]:
        regression = LinearRegression(fitIntercept=False, regParam=1.0, solver="normal")
        weights = regression.fit(train_df).coefficients.toArray().tolist()

    prediction = sum(
        F.col("inputs")[index] * weight for index, weight in enumerate(weights)
    )
    return (
        samples.filter(F.col("report_date") >= month)
        .withColumn(
            "collection_target", F.greatest(prediction, F.lit(0.0)).cast(MONEY_TOTAL)
        )
        .withColumn(
            "target_achievement_pct", percent("collection_amount", "collection_target")
        )
        .drop("is_seasoned", "inputs")
    )
