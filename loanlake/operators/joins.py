"""Skew-tolerant joins for data with hot keys, such as the house account."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` table whose keys are not.

    Adaptive query execution broadcasts ``lookup`` if it is small at runtime, and otherwise splits
    the skewed partitions of ``rows`` across tasks. Skew handling requires both sides to come
    directly from a shuffle, which a table just deduplicated or aggregated by the join key does not.
    Adding the key's hash to the join condition forces a new shuffle on both sides.
    """
    left_keys = [on] if isinstance(on, str) else list(on)
    right_keys = [f"_looked_up_{name}" for name in left_keys]
    equality_op = "<=>" if match_nulls else "="
    conditions = [
        F.xxhash64(*left_keys) == F.xxhash64(*right_keys),
        *(
            F.expr(f"`{left}` {equality_op} `{right}`")
            for left, right in zip(left_keys, right_keys)
        ),
    ]
    renamed = lookup.withColumnsRenamed(dict(zip(left_keys, right_keys)))
    return rows.join(renamed, conditions, how).drop(*right_keys)


def having_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` with a null-safe semi join on all columns of ``keys``."""
    return join_lookup(
        rows, keys.distinct(), keys.columns, "left_semi", match_nulls=True
    )


def filter_by_any_keys(rows: DataFrame, *key_sets: DataFrame) -> DataFrame:
    """Return the rows matching any key set, as in :func:`having_keys`, without duplicating them."""
    flag_cols = [f"_in_set_{i}" for i in range(len(key_sets))]
    for flag_col, keys in zip(flag_cols, key_sets):
        flagged_keys = keys.distinct().withColumn(flag_col, F.lit(True))
        rows = join_lookup(rows, flagged_keys, keys.columns, match_nulls=True)
    return rows.filter(" OR ".join(flag_cols)).drop(*flag_cols)


def compute_bounding_intervals(spans: DataFrame, key: str) -> DataFrame:
    """Return one interval per key covering all its spans. A null endpoint is unbounded."""
    return spans.groupBy(key).agg(
        F.expr("if(bool_or(first_day IS NULL), NULL, min(first_day)) AS first_day"),
        F.expr("if(bool_or(last_day IS NULL), NULL, max(last_day)) AS last_day"),
    )


def within_spans(rows: DataFrame, spans: DataFrame, key: str, day: str) -> DataFrame:
    """Keep rows between their key's earliest ``first_day`` and latest ``last_day`` in ``spans``.

    A null endpoint is unbounded, and a row with a null date matches any interval. This joins one
    row per key, whereas exploding the intervals would join one per key and day.
    """
    bounds = compute_bounding_intervals(spans, key).toDF(key, "_first_day", "_last_day")
    return (
        join_lookup(rows, bounds, key, "inner", match_nulls=True)
        .filter(f"(`{day}` < _first_day OR `{day}` > _last_day) IS NOT TRUE")
        .drop("_first_day", "_last_day")
    )


def with_nearby_days(
    rows: DataFrame, daily: DataFrame, key: str, day: str, start: int, end: int
) -> DataFrame:
    """Add ``nearby``: the key's ``daily`` rows from ``start`` to ``end`` days after a row's date.

    ``daily`` has one row per ``key`` and ``day``. A range join would compare every row of a key
    with each of its days. Instead, dates are grouped into bins as wide as the range, and each bin
    collects the days that its rows could match, so each row joins to one short array.
    """
    bin_size = end - start + 1

    def get_bin(date_col: str, offset: int = 0) -> Column:
        return F.floor((F.unix_date(date_col) - offset) / bin_size)

    value_cols = [name for name in daily.columns if name != key]
    candidate_bins = F.array_distinct(
        F.array(get_bin("day", end), get_bin("day", start))
    )
    binned_days = (
        daily.withColumn("_block", F.explode(candidate_bins))
        .groupBy(key, "_block")
        .agg(F.collect_list(F.struct(*value_cols)).alias("nearby"))
    )
    in_range = F.filter(
        "nearby", lambda entry: F.datediff(entry["day"], day).between(start, end)
    )
    return (
        join_lookup(
            rows.withColumn("_block", get_bin(day)), binned_days, [key, "_block"]
        )
        .withColumn("nearby", F.coalesce(in_range, F.array()))
        .drop("_block")
    )
