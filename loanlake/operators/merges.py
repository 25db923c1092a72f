"""Operators for merging a batch of rows into an existing table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.measures import sum_or_zero
from loanlake.session import union_all


def apply_upserts(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    order_by: Column,
    update_when: Mapping[tuple[str, ...], Column],
) -> DataFrame:
    """Upsert ``changes`` into ``target`` as if they were applied sequentially by ``order_by``.

    ``update_when`` maps each column group to the condition under which a change updates it. An
    update overwrites the existing value even with null, and columns that no change updates are
    preserved. For a new key, ``created_at`` is the ``updated_at`` of its first change.

    Changes are combined by aggregation, so a frequently updated key is reduced map-side before
    the shuffle.
    """
    column_groups = {f"_supplied_{i}": columns for i, columns in enumerate(update_when)}
    latest_values = (
        F.max_by(F.struct(*columns), F.when(update_when[columns], order_by)).alias(
            group
        )
        for group, columns in column_groups.items()
    )
    updates = changes.groupBy(key).agg(
        F.min("updated_at").alias("_first_change"), *latest_values
    )
    merged_cols = {
        name: F.expr(f"if({group} IS NULL, `{name}`, {group}.`{name}`)")
        for group, columns in column_groups.items()
        for name in columns
    }
    merged_cols["created_at"] = F.coalesce("created_at", "_first_change")
    return (
        updates.join(target, key, "full")
        .withColumns(merged_cols)
        .drop("_first_change", *column_groups)
    )


def find_new_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return ``source`` rows whose key is not in ``target``. Expects one source row per key."""
    return source.join(target.select(key).distinct(), key, "left_anti")


def with_defaults(
    df: DataFrame, defaults: Mapping[str, object], is_supplied: Mapping[str, Column]
) -> DataFrame:
    """Apply column defaults to rows that don't supply a value. Explicit nulls are preserved."""
    return df.withColumns(
        {
            name: (
                F.when(is_supplied[name], F.col(name)).otherwise(default)
                if name in is_supplied
                else F.lit(default)
            )
            for name, default in defaults.items()
        }
    )


def summed(partial_sums: Iterable[DataFrame], key: Sequence[str]) -> DataFrame:
    """Combine partial sums by key. Every non-key column is summed and keeps its data type."""
    unioned = union_all(partial_sums)
    measures = [field for field in unioned.schema if field.name not in key]
    return unioned.groupBy(*key).agg(
        *(
            sum_or_zero(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        )
    )


def negate_measures(sums: DataFrame, key: Sequence[str]) -> DataFrame:
    """Negate every measure, producing rows that retract ``sums`` from a total."""
    return sums.withColumns(
        {name: -F.col(name) for name in sums.columns if name not in key}
    )


def drop_zero_totals(sums: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop rows whose measures are all zero."""
    return sums.filter(
        " OR ".join(f"`{name}` != 0" for name in sums.columns if name not in key)
    )
