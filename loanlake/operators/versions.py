"""Deduplicate an append-only history to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOADED_AT = "etl_loaded_at"


def deduplicate_by_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Spark plans this as a window group limit that also runs before the shuffle, so a key with
    millions of duplicates shuffles at most one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def get_latest_versions(df: DataFrame, *key: str) -> DataFrame:
    """Return the most recently loaded row for each key.

    A batch contains one version per key, so ties are duplicates.
    """
    return deduplicate_by_key(df, key, [F.desc(LOADED_AT)])


def get_first_versions(df: DataFrame, *key: str) -> DataFrame:
    """Return the earliest loaded row for each key."""
    return deduplicate_by_key(df, key, [LOADED_AT])


def get_newer_versions(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return the latest incoming row per key, if it is new or newer than the existing row."""
    return (
        get_latest_versions(incoming, key)
        .join(existing.selectExpr(key, f"{LOADED_AT} AS _held_since"), key, "left")
        .filter(f"_held_since IS NULL OR {LOADED_AT} > _held_since")
        .drop("_held_since")
    )
