"""Full rebuilds of the silver tables from bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.clock import PERIOD_END, Clock
from loanlake.plans.publishing import rebuild_silver
from loanlake.sources.live_book import open_lake


def silver_loans(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Store each loan's latest version, typed, with days past due, ageing bucket and balance."""
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    return rebuild_silver(lake, book, "silver_loans")


def silver_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Store each payment's latest version, with its outcome and its share of the instalment."""
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    return rebuild_silver(lake, book, "silver_payments").drop(
        "payment_method", "transaction_id"
    )


def silver_calls(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Store each call's latest version, with its outcome, calling-hours flag and attempt number."""
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    return rebuild_silver(lake, book, "silver_calls").drop("call_date")


def silver_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    clock: Clock = PERIOD_END,
) -> DataFrame:
    """Store each message's latest version, with its delivery status and business-hours flag."""
    book, lake = open_lake(spark, data_dir, lake_dir, clock)
    return rebuild_silver(lake, book, "silver_messages").drop("delivered_time")
