"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.clock import Clock
from loanlake.functions.measures import sum_or_zero
from loanlake.operators.silver import with_branch
from loanlake.operators.versions import LOADED_AT
from loanlake.session import create_local_df

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
ON_SCHEDULE_SECONDS = 15 * 60
CHANNELS = ("call", "message", "tts")


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, SKETCH_BITS).alias(column)


def _estimate_distinct_count(column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(column))


def _approx_quantiles(column: str, quantiles: dict[str, float]) -> list[Column]:
    estimates = F.percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_branch_reach(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Estimate distinct agents, loans and customers per branch, monthly and overall ('ALL')."""
    return (
        with_branch(calls.filter("call_date IS NOT NULL"), agents)
        .groupBy("branch_id", F.trunc("call_date", "month").alias("month"))
        .agg(
            F.count("*").alias("calls"),
            *map(_hll_sketch, ["listed_agent", "loan_id", "customer_id"]),
        )
        .withColumn(
            "report_period",
            F.expr("explode(array(date_format(month, 'yyyy-MM'), 'ALL'))"),
        )
        .groupBy("branch_id", "report_period")
        .agg(
            sum_or_zero("calls").alias("calls"),
            _estimate_distinct_count("listed_agent").alias("approx_agents"),
            _estimate_distinct_count("loan_id").alias("approx_loans"),
            _estimate_distinct_count("customer_id").alias("approx_customers"),
        )
    )


def estimate_rolling_reach(
    contacts: DataFrame, clock: Clock, window_days: int
) -> DataFrame:
    """Estimate distinct customers contacted in the trailing ``window_days``, by channel and 'all'.

    Contacts are pre-aggregated into daily sketches, so only sketches are replicated across windows.
    """
    rolling_reach = (
        contacts.withColumn("day", F.to_date("contacted_at"))
        .filter("customer_id IS NOT NULL")
        .filter(
            F.col("day").between(
                clock.period_start - timedelta(window_days - 1), clock.today
            )
        )
        .groupBy("channel", "day")
        .agg(F.count("*").alias("contacts"), _hll_sketch("customer_id"))
        .withColumn("channel", F.explode(F.array("channel", F.lit("all"))))
        .withColumn(
            "report_date",
            F.explode(F.sequence("day", F.date_add("day", window_days - 1))),
        )
        .groupBy("channel", "report_date")
        .agg(
            sum_or_zero("contacts").alias("contacts"),
            _estimate_distinct_count("customer_id").alias("approx_customers"),
        )
    )
    date_spine = create_local_df(
        contacts.sparkSession,
        [(channel, day) for channel in (*CHANNELS, "all") for day in clock.period_days],
        "channel string, report_date date",
    )
    return date_spine.join(rolling_reach, ["channel", "report_date"], "left").fillna(0)


def estimate_call_duration_quantiles(calls: DataFrame, agents: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 durations of completed calls per branch."""
    return (
        with_branch(calls.filter("call_status = 'COMPLETED'"), agents)
        .groupBy("branch_id")
        .agg(
            F.count("*").alias("calls"),
            *_approx_quantiles(
                "call_duration_sec", {"p50_sec": 0.5, "p90_sec": 0.9, "p99_sec": 0.99}
            ),
            F.max("call_duration_sec").alias("max_sec"),
        )
    )


def estimate_ingestion_lag(bronze: DataFrame) -> DataFrame:
    """Estimate lag from source update to first bronze load. Requires ``table_name`` and ``id``."""
    lag_micros = F.unix_micros(F.min(LOADED_AT)) - F.unix_micros("updated_at")
    return (
        bronze.groupBy("table_name", "id", "updated_at")
        .agg(lag_micros.alias("micros"))
        .withColumn("lag", F.expr("(micros - pmod(micros, 1000000)) DIV 1000000"))
        .groupBy("table_name", F.to_date("updated_at").alias("change_date"))
        .agg(
            F.count("*").alias("changes"),
            F.count_if(F.col("lag") > ON_SCHEDULE_SECONDS).alias("late_changes"),
            *_approx_quantiles("lag", {"p50_lag_sec": 0.5, "p95_lag_sec": 0.95}),
            F.max("lag").alias("max_lag_sec"),
        )
    )
