"""Running totals and other window operations over keys that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loanlake.functions.measures import or_else
from loanlake.operators.joins import join_lookup
from loanlake.scratch import materialize

SEGMENT = "_segment"
_SAMPLES_PER_RANGE = 100


@dataclass(frozen=True)
class SegmentedWindow:
    """A skew-tolerant window partitioned by ``key`` and sorted by an ``order`` with no ties.

    A regular window would send all of a hot key's rows to one task. Instead, :meth:`split`
    range-partitions the rows by key and order into evenly sized segments, regardless of skew.
    :meth:`look_back` then evaluates the window within each segment and combines the result with
    the aggregates of the key's preceding segments.
    """

    key: Sequence[str]
    order: Sequence[Column | str]

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add their segment ID.

        Range boundaries are sampled and differ between evaluations, so the result is materialized.
        Pass only the columns that :meth:`look_back` and its consumers need.
        """
        partitioned = df.repartitionByRange(*self.key, *self.order)
        return materialize(
            partitioned.withColumn(SEGMENT, F.spark_partition_id()), "timeline"
        )

    def look_back(
        self,
        segments: DataFrame,
        *,
        sums: Mapping[str, Column | str] | None = None,
        maxima: Mapping[str, Column | str] | None = None,
    ) -> DataFrame:
        """Add running aggregates over the key's preceding rows, excluding the current row.

        On a key's first row, sums are 0 and maxima are null. The maximum of a struct that starts
        with the sort columns gives the previous row, or with ``F.when`` the latest matching row.
        """
        sums, maxima = sums or {}, maxima or {}
        aggregates = {name: F.sum(value) for name, value in sums.items()}
        aggregates |= {name: F.max(value) for name, value in maxima.items()}
        partition_cols = [SEGMENT, *self.key]

        preceding_segments = _preceding_rows_window(self.key, [SEGMENT])
        carryover = (
            self._of_edge_keys(segments)
            .groupBy(*partition_cols)
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .select(
                *partition_cols,
                F.count("*").over(preceding_segments).alias("_predecessors"),
                *(F.sum(name).over(preceding_segments).alias(name) for name in sums),
                *(F.max(name).over(preceding_segments).alias(name) for name in maxima),
            )
            .filter("_predecessors > 0")
            .drop("_predecessors")
        )
        # Safe to broadcast: each boundary splits at most one key, giving fewer rows than segments.
        joined = join_lookup(
            repartition_by_segment(segments),
            F.broadcast(carryover),
            partition_cols,
            match_nulls=True,
        )

        preceding_rows = _preceding_rows_window(partition_cols, self.order)
        local_aggs = {
            name: aggregate.over(preceding_rows)
            for name, aggregate in aggregates.items()
        }
        return joined.withColumns(
            {name: or_else(local_aggs[name], 0) + or_else(name, 0) for name in sums}
            | {name: F.greatest(local_aggs[name], name) for name in maxima}
        )

    def _of_edge_keys(self, segments: DataFrame) -> DataFrame:
        """Filter to the keys that end a segment, since only those can span multiple segments."""
        key = F.struct(*self.key)
        boundary_keys = (
            segments.groupBy(SEGMENT).agg(F.max(key).alias("_edge")).select("_edge")
        )
        return segments.join(
            F.broadcast(boundary_keys), key == F.col("_edge"), "left_semi"
        )

    def scan(
        self, df: DataFrame, **aggregates: Mapping[str, Column | str]
    ) -> DataFrame:
        """Apply :meth:`split` and :meth:`look_back`, then drop the segment ID."""
        return self.look_back(self.split(df), **aggregates).drop(SEGMENT)


def repartition_by_segment(segments: DataFrame) -> DataFrame:
    """Give each materialized segment its own partition, avoiding hash partitioning collisions."""
    return segments.repartitionById(max(len(segments.inputFiles()), 1), SEGMENT)


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_row_numbers(
    df: DataFrame, key: Column, order_by: Column, output_col: str
) -> DataFrame:
    """Add 1-based row numbers per key and leave the result range-partitioned.

    Intended for wide rows that will be written in this order: they are shuffled once and never
    materialized. Range boundaries and per-key offsets are precomputed from ``key`` and ``order_by``
    alone, which must consist of strings, integers and booleans. ``order_by`` must have no ties.
    """
    sort_key = F.struct(key.alias("key"), order_by.alias("order"))
    sort_keys = materialize(df.select(sort_key.alias("_place")), "places")
    bounds, num_bounds = _compute_range_bounds(sort_keys)

    def assign_segments(rows: DataFrame) -> DataFrame:
        """Binary-search the bounds with a projection per step, as array lambdas lack codegen."""
        rows = rows.withColumn(SEGMENT, F.lit(0))
        segment = F.col(SEGMENT)
        for step in (1 << bit for bit in reversed(range(num_bounds.bit_length()))):
            above_bound = F.get(bounds, segment + step - 1) < F.col("_place")
            rows = rows.withColumn(
                SEGMENT, F.when(above_bound, segment + step).otherwise(segment)
            )
        return rows

    # Only keys on a range boundary can span segments and need an offset.
    boundary_keys = df.sparkSession.range(1).select(
        F.explode(bounds["key"]).alias("_key")
    )
    keyed = sort_keys.withColumn("_key", F.col("_place.key"))
    running_count = F.sum("count").over(Window.partitionBy("_key").orderBy(SEGMENT))
    offsets = (
        assign_segments(keyed.join(F.broadcast(boundary_keys), "_key", "left_semi"))
        .groupBy(SEGMENT, "_key")
        .agg(F.count_if(F.col("_key") == F.get(bounds, SEGMENT)["key"]).alias("count"))
        .filter("count > 0")
        .select(
            (F.col(SEGMENT) + 1).alias(SEGMENT), "_key", running_count.alias("_carried")
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(SEGMENT, "_key").orderBy("_order")
    )
    partitioned = (
        assign_segments(df.withColumn("_place", sort_key))
        .drop("_place")
        .repartitionById(num_bounds + 1, SEGMENT)
        .withColumns({"_key": key, "_order": order_by})
    )
    return (
        join_lookup(partitioned, F.broadcast(offsets), [SEGMENT, "_key"])
        .withColumn(output_col, local_row_number + or_else("_carried", 0))
        .drop(SEGMENT, "_key", "_order", "_carried")
    )


def _compute_range_bounds(sort_keys: DataFrame) -> tuple[Column, int]:
    """Return a constant array of upper bounds for evenly sized ``_place`` ranges, and its size."""
    num_partitions = int(
        sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample = sort_keys.orderBy(F.xxhash64("_place")).limit(
        num_partitions * _SAMPLES_PER_RANGE - 1
    )
    sorted_keys = F.sort_array(F.collect_list("_place"))
    bounds = F.filter(sorted_keys, lambda _, i: (i + 1) % _SAMPLES_PER_RANGE == 0)
    bounds_json, count = sample.agg(F.to_json(bounds), F.size(bounds)).first()
    return (
        F.from_json(F.lit(bounds_json), ArrayType(sort_keys.schema["_place"].dataType)),
        count,
    )


def rank_top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows with their rank. The limit is applied before the window."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias(rank_col), "*")


def join_as_of(
    events: DataFrame, states: DataFrame, key: str, time_col: str, id_col: str
) -> DataFrame:
    """Add ``state`` to each event: the key's latest row of ``states`` at or before it, as a struct.

    Both DataFrames must have the ``key`` and ``time_col`` columns. They are unioned and sorted by
    time rather than joined, which avoids pairing each event with every state of its key.
    """
    state = F.struct(time_col, *states.drop(key, time_col).columns)
    state_rows = states.distinct().select(key, time_col, state.alias("_state"))
    merged = SegmentedWindow([key], [time_col, F.asc_nulls_first(id_col)]).scan(
        events.unionByName(state_rows, allowMissingColumns=True),
        maxima={"state": "_state"},
    )
    return merged.filter("_state IS NULL").drop("_state")


def compute_exact_medians(
    df: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the ``median`` of each key's non-null values without shuffling them to one task."""
    window = SegmentedWindow(key, [value_col])
    counts = window.split(
        df.filter(F.col(value_col).isNotNull()).groupBy(*key, value_col).count()
    )
    sizes = counts.groupBy(*key).agg(F.sum("count").alias("size"))
    return (
        join_lookup(
            window.look_back(counts, sums={"below": "count"}),
            sizes,
            key,
            match_nulls=True,
        )
        .filter("2 * below <= size AND size <= 2 * (below + count)")
        .groupBy(*key)
        .agg(F.avg(value_col).alias("median"))
    )
