"""A view of the loan book that combines the input tables with data ingested into the lake."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.clock import PERIOD_END, Clock
from loanlake.operators.joins import join_lookup
from loanlake.operators.versions import LOADED_AT, deduplicate_by_key
from loanlake.session import union_all
from loanlake.sources import schemas
from loanlake.sources.book import Book
from loanlake.sources.feeds import FEEDS
from loanlake.sources.lake import POLLED, STREAMED, Lake
from loanlake.sources.landing import read_landed_versions, landing_table, read_load_log
from loanlake.sources.tables import Commit, Table, collect_partition_values

_FEED_BY_TABLE = {feed.table: feed for feed in FEEDS}


@dataclass(frozen=True, eq=False)
class LiveBook(Book):
    """Reads loaded files, replicated changes and the load log as part of the input tables.

    Changes replicated from an input table, or ingested through two routes, are deduplicated.
    """

    lake: Lake = field(kw_only=True)
    _compared: dict[Commit, list[DataFrame]] = field(
        default_factory=dict, init=False, repr=False
    )

    def _rows(self, name: str, count_once: bool) -> DataFrame:
        input_df = super()._rows(name, count_once)
        feed = _FEED_BY_TABLE.get(name)
        if name == "ingestion_log":
            return input_df.unionByName(read_load_log(self.lake))
        if name in schemas.BRONZE_TABLES:
            dfs = [input_df, *self._differing_copies(name, input_df)]
            combined_df = (
                _union_deduplicated(dfs, feed.key) if count_once else union_all(dfs)
            )
            return union_all(
                [combined_df, *read_landed_versions(self, self.lake, feed)]
            )
        if feed and landing_table(self.lake, feed).exists:
            return landing_table(self.lake, feed).read().select(input_df.columns)
        if replica_dfs := [table.read() for table in self._copies(name)]:
            newest_first = [F.desc("updated_at")]
            return deduplicate_by_key(
                union_all([input_df, *replica_dfs]),
                [schemas.ID_COLUMNS[name]],
                newest_first,
            )
        return input_df

    def _copies(self, name: str) -> list[Table]:
        tables = (self.lake.bronze(name, route) for route in (POLLED, STREAMED))
        return [table for table in tables if table.exists]

    def _differing_copies(self, name: str, given: DataFrame) -> list[DataFrame]:
        """Return replicated rows that may be missing from the input table, memoized per commit."""
        dfs = []
        for table in self._copies(name):
            latest_commit = table.commits()[-1]
            if latest_commit not in self._compared:
                self._compared[latest_commit] = _differing_days(
                    table.read(), given, schemas.ID_COLUMNS[name]
                )
            dfs += self._compared[latest_commit]
        return dfs


def _differing_days(copied: DataFrame, given: DataFrame, key: str) -> list[DataFrame]:
    """Filter ``copied`` to update dates that differ from ``given``, or return ``[]`` if none do.

    Each day's versions are compared by row count and by the sums of two 64-bit hashes. This
    shuffles one row per day, whereas a row-level join would shuffle both tables.
    """
    day = F.expr("coalesce(string(to_date(updated_at)), 'undated')")

    def compute_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        hashes = (F.xxhash64(F.lit(seed), key, LOADED_AT) for seed in range(2))
        signed_hashes = (hash_col.cast("decimal(20,0)") * sign for hash_col in hashes)
        has_null_key = F.isnull(key) | F.isnull(LOADED_AT)
        hashed_df = df.select(day, has_null_key, F.lit(sign), *signed_hashes)
        return hashed_df.toDF("day", "is_unkeyed", "sign", "hash_1", "hash_2")

    min_updated_micros = copied.agg(F.min(F.unix_micros("updated_at"))).first()[0]
    recent_input_df = given.filter(
        F.col("updated_at")
        >= F.timestamp_micros(F.lit(min_updated_micros).cast("bigint"))
    )
    mismatch_expr = (
        "bool_or(is_unkeyed) OR sum(sign) != 0 OR sum(hash_1) != 0 OR sum(hash_2) != 0"
    )
    hashes_by_day = (
        compute_signed_hashes(copied, 1)
        .union(compute_signed_hashes(recent_input_df, -1))
        .groupBy("day")
    )
    mismatched_days = collect_partition_values(
        hashes_by_day.agg(F.expr(mismatch_expr).alias("differs")).filter("differs"),
        "day",
    )
    return (
        [copied.filter(day.isin(*sorted(mismatched_days)))] if mismatched_days else []
    )


def _union_deduplicated(dfs: list[DataFrame], key: str) -> DataFrame:
    """Union the DataFrames, dropping row versions already present in an earlier one."""
    version_key = [key, LOADED_AT]

    def append_new_versions(acc: DataFrame, df: DataFrame) -> DataFrame:
        seen_versions_df = acc.select(version_key).distinct()
        return acc.unionByName(
            join_lookup(df, seen_versions_df, version_key, "left_anti")
        )

    return reduce(append_new_versions, dfs)


def open_book(
    spark: SparkSession, data_dir: str, lake_dir: str | None, clock: Clock = PERIOD_END
) -> Book:
    """Return a :class:`LiveBook` if ``lake_dir`` is set, otherwise an input-only :class:`Book`."""
    if lake_dir:
        return LiveBook(spark, data_dir, clock, lake=Lake(spark, lake_dir))
    return Book(spark, data_dir, clock)


def open_lake(
    spark: SparkSession, data_dir: str, lake_dir: str | None, clock: Clock = PERIOD_END
) -> tuple[Book, Lake]:
    """Return the loan book and the lake for a job."""
    return open_book(spark, data_dir, lake_dir, clock), Lake(spark, lake_dir)
