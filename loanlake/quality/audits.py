"""Audits of stored tables and the load log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.functions.measures import or_else, ratio, sum_or_zero
from loanlake.functions.parsing import code, is_blank, is_non_blank
from loanlake.operators.ordered import SegmentedWindow
from loanlake.operators.versions import LOADED_AT
from loanlake.session import union_all


def check_primary_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row reporting whether a table is non-empty and has no blank or duplicate keys."""
    return (
        df.groupBy(key)
        .count()
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero("count", is_blank(key)).alias("blank_keys"),
            sum_or_zero(F.col("count") - 1).alias("repeated_keys"),
        )
        .withColumn(
            "passed", F.expr("row_count > 0 AND blank_keys = 0 AND repeated_keys = 0")
        )
    )


def evaluate_quality_gate(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Run :func:`check_primary_key` on each table, given as ``{name: (df, key)}``."""
    return union_all(
        check_primary_key(df, key).select(F.lit(name).alias("table_name"), "*")
        for name, (df, key) in tables.items()
    )


def find_orphan_keys(
    df: DataFrame, id_column: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Find foreign keys with no parent row. ``parents`` maps each column to its existing ids."""
    references = df.unpivot(id_column, list(parents), "column_name", "missing_id")
    existing_ids = union_all(
        ids.toDF("missing_id").withColumn("column_name", F.lit(column))
        for column, ids in parents.items()
    )
    return (
        references.filter(is_non_blank("missing_id"))
        .groupBy("column_name", "missing_id")
        .agg(F.count("*").alias("orphan_rows"), F.min(id_column).alias("first_row_id"))
        .join(existing_ids.distinct(), ["column_name", "missing_id"], "left_anti")
    )


def filter_completed_loads(log_df: DataFrame) -> DataFrame:
    return log_df.filter(~code("status").eqNullSafe("FAILED"))


def detect_volume_anomalies(
    log_df: DataFrame, lookback: int, tolerance_pct: int
) -> DataFrame:
    """Compare each load's row count with the mean of its source's previous ``lookback`` loads.

    The moving sum is the difference of two running sums, to avoid sorting a source in one task.
    """
    row_count = F.col("row_count").cast("decimal(20,0)")
    loads = SegmentedWindow(["source"], ["logged_at", "log_id"]).scan(
        filter_completed_loads(log_df).select(
            "log_id", "source", "file_name", "row_count", "logged_at"
        ),
        sums={"earlier_loads": F.lit(1), "earlier_rows": row_count},
    )
    lagged_totals = loads.select(
        "source",
        (F.col("earlier_loads") + lookback).alias("earlier_loads"),
        F.col("earlier_rows").alias("expired_rows"),
    )
    recent_loads = F.least("earlier_loads", F.lit(lookback))
    recent_rows = F.col("earlier_rows") - or_else("expired_rows", 0)
    deviation = F.abs(row_count * recent_loads - recent_rows)
    return loads.join(lagged_totals, ["source", "earlier_loads"], "left").select(
        "log_id",
        "source",
        "file_name",
        "row_count",
        ratio(recent_rows, recent_loads).alias("baseline_rows"),
        (deviation * 100 > recent_rows * tolerance_pct).alias("warned"),
    )


def reconcile_loads(
    log_df: DataFrame, stored_by_source: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare logged and stored counts per file. ``stored_by_source`` has (id, file name) rows."""
    logged_counts = (
        filter_completed_loads(log_df)
        .filter(F.col("source").isin(*stored_by_source))
        .groupBy("source", "file_name")
        .agg(
            F.max_by("row_count", F.struct("logged_at", "log_id")).alias("logged_rows"),
            F.count("*").alias("times_logged"),
        )
    )
    stored_counts = (
        union_all(
            df.toDF("id", "file_name").withColumn("source", F.lit(source))
            for source, df in stored_by_source.items()
        )
        .groupBy("source", "file_name")
        .agg(F.count_distinct("id").alias("stored_ids"))
    )
    verdict_sql = """
        CASE WHEN logged_rows IS NULL THEN 'unlogged'
             WHEN stored_ids < logged_rows THEN 'short'
             WHEN stored_ids > logged_rows THEN 'excess'
             ELSE 'match' END"""
    return (
        logged_counts.join(stored_counts, ["source", "file_name"], "full")
        .fillna(0, ["times_logged", "stored_ids"])
        .withColumn("verdict", F.expr(verdict_sql))
    )


def summarize_compaction(
    before_df: DataFrame, after_df: DataFrame, key: str
) -> DataFrame:
    """Count the duplicate, superseded and retained rows for each load date."""
    load_date = F.to_date(LOADED_AT).alias("load_date")
    version_counts = (
        before_df.groupBy(key, LOADED_AT).count().select(load_date, "count")
    )
    retained_df = after_df.select(load_date, F.lit(1).alias("kept"))
    return (
        union_all([version_counts, retained_df])
        .groupBy("load_date")
        .agg(
            sum_or_zero("count").alias("rows_before"),
            sum_or_zero(F.col("count") - 1).alias("identical_removed"),
            (F.count("count") - F.count("kept")).alias("superseded_removed"),
            F.count("kept").alias("rows_kept"),
        )
    )
