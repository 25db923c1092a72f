"""Parquet tables with atomic, append-only commits.

Every write goes to a new numbered directory, which becomes visible to readers only once Spark has
written its ``_SUCCESS`` marker. Nothing is overwritten, so a DataFrame read from a table stays
valid after later commits. A write may carry a *tag* that identifies its input. A second write with
the same tag is skipped, which makes writes idempotent and lets jobs resume without double counting.

A table supports one writer at a time. This module never deletes directories:
:meth:`Table.obsolete_paths` lists those that a retention policy may expire.
"""

from __future__ import annotations

import copy
import re
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import takewhile
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from loanlake.operators.merges import summed, drop_zero_totals
from loanlake.operators.versions import deduplicate_by_key
from loanlake.session import create_empty_df, get_parallelism, union_all
from loanlake.sources.filesystem import Folder, literal_path

WHOLE, PART, FOLD = "whole", "part", "fold"
PARTS_PER_FOLD = 16
NUM_BUCKETS = 16
_REPLACED_DATES = "_replaced_dates"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMMIT_FOLDER_PATTERN = re.compile(rf"(\d+)\.({WHOLE}|{PART}|{FOLD})(\d*)(?:\.(.+))?")

# Filters to the keys a reader needs, so that only their rows are shuffled when merging commits.
RowFilter = Callable[[DataFrame], DataFrame]


def everything(rows: DataFrame) -> DataFrame:
    return rows


def bucket_of(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(NUM_BUCKETS))


def collect_partition_values(
    rows: DataFrame, partition_col: Column | str
) -> set[str | None]:
    """Collect the distinct dates or buckets. The calendar or :data:`NUM_BUCKETS` bounds the set."""
    values_df = (
        rows.select(partition_col).toDF("value").selectExpr("string(value)").distinct()
    )
    return {value for (value,) in values_df.collect()}


@dataclass(frozen=True)
class Commit:
    """A completed write: a snapshot (``WHOLE``), a delta (``PART``) or a compaction (``FOLD``).

    A compaction supersedes the immediately preceding commits of a lower ``level``.
    """

    number: int
    kind: str
    level: int
    tag: str | None
    path: str


class Table:
    """A table with a declared schema, sorted by ``order`` within each file.

    If ``bucket_by`` is set, rows are partitioned by that column's hash bucket (:func:`bucket_of`).
    """

    partition_column = "bucket"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        order: Sequence[str] = (),
        bucket_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.order = tuple(order)
        self.bucket_by = bucket_by
        self._folder = Folder(spark, path)
        self._finished: set[str] = set()
        self._partition_names: dict[str, set[str]] = {}
        self._chosen: set[str] | None = None
        self._unseen_from: str | None = None

    def only(self, partitions: Iterable[object]) -> Self:
        """Return a view of this table whose reads are pruned to the given buckets or dates."""
        pruned = copy.copy(self)
        pruned._chosen = set(map(self._partition_name, partitions))
        return pruned

    def before(self, tag: str | None) -> Self:
        """Return a view that reads this table as it was before the commit with this tag."""
        snapshot = copy.copy(self)
        snapshot._unseen_from = tag
        return snapshot

    def commits(self) -> list[Commit]:
        attempts = self._attempts()
        for attempt in attempts:
            name = attempt.path.rpartition("/")[2]
            if attempt.path not in self._finished and self._folder.holds(
                f"{name}/_SUCCESS"
            ):
                self._finished.add(attempt.path)
        committed = (attempt for attempt in attempts if attempt.path in self._finished)
        return list(
            takewhile(lambda c: c.tag is None or c.tag != self._unseen_from, committed)
        )

    @property
    def exists(self) -> bool:
        return bool(self.commits())

    @property
    def last_tag(self) -> str | None:
        commits = self.commits()
        return commits[-1].tag if commits else None

    def has(self, tag: str | None) -> bool:
        return tag is not None and any(commit.tag == tag for commit in self.commits())

    def not_yet_taken(
        self, upstream: Table, label: str
    ) -> tuple[list[Commit], str | None]:
        """Return the unprocessed upstream commits and the tag that marks them as processed.

        A write that consumes several upstream tables joins their tags with '+'.
        """
        tags = {
            tag for commit in self.commits() for tag in (commit.tag or "").split("+")
        }
        commits = [commit for commit in upstream.commits() if commit.kind != FOLD]
        new = list(
            takewhile(lambda c: f"{label}-{c.number}" not in tags, reversed(commits))
        )[::-1]
        return new, f"{label}-{new[-1].number}" if new else None

    def obsolete_paths(self) -> list[str]:
        """Return the directories superseded, compacted or abandoned before the latest commit."""
        active = self._live()
        inactive = (
            attempt for attempt in self._attempts() if active and attempt not in active
        )
        return [
            attempt.path for attempt in inactive if attempt.number < active[-1].number
        ]

    def read(self) -> DataFrame:
        """The current rows; none if the table was never written."""
        return self.rows_of(self._live())

    def read_existing(self) -> DataFrame:
        """Return the current rows, raising ``FileNotFoundError`` if the table was never written."""
        if not self.exists:
            raise FileNotFoundError(f"{self.path} has not been built yet")
        return self.read()

    def rows_of(self, commits: Sequence[Commit]) -> DataFrame:
        """Return the rows exactly as the given commits wrote them."""
        return self._scan(
            [path for commit in commits for path in self._paths(commit)], self.schema
        )

    def rows_tagged(self, tag: str) -> DataFrame:
        """Return the rows of the first commit with this tag."""
        return self.rows_of(
            [commit for commit in self.commits() if commit.tag == tag][:1]
        )

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        if not self.has(tag):
            self._write(rows, self._next_path(WHOLE, tag), self.schema)

    def create_if_absent(self, rows: DataFrame) -> None:
        if not self.exists:
            self.replace(rows)

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        if not self.has(tag):
            self._write(rows, self._next_path(PART, tag), self.schema)

    def _attempts(self) -> list[Commit]:
        matches = filter(
            None, map(_COMMIT_FOLDER_PATTERN.fullmatch, self._folder.names())
        )
        return [
            Commit(int(m[1]), m[2], int(m[3] or 0), m[4], f"{self.path}/{m[0]}")
            for m in matches
        ]

    def _live(self) -> list[Commit]:
        active: list[Commit] = []
        for commit in self.commits():
            while len(active) > 1 and active[-1].level < commit.level:
                active.pop()
            active = [commit] if commit.kind == WHOLE else [*active, commit]
        return active

    def _next_path(self, kind: str, tag: str | None) -> str:
        commit_number = (
            max((attempt.number for attempt in self._attempts()), default=0) + 1
        )
        return f"{self.path}/{commit_number:08d}.{kind}" + (f".{tag}" if tag else "")

    def _partition_name(self, value: object) -> str:
        return f"{self.partition_column}={_NULL_PARTITION if value is None else value}"

    def _partitions(self, commit: Commit) -> set[str]:
        """Return the names of a commit's partition directories, after partition pruning."""
        if commit.path not in self._partition_names:
            names = Folder(self.spark, commit.path).names()
            self._partition_names[commit.path] = {name for name in names if "=" in name}
        names = self._partition_names[commit.path]
        return names if self._chosen is None else names & self._chosen

    def _paths(self, commit: Commit) -> list[str]:
        if self._chosen is None:
            return [commit.path]
        return [f"{commit.path}/{name}" for name in self._partitions(commit)]

    def _scan(
        self, paths: Collection[str], schema: StructType, **options: str
    ) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "recursiveFileLookup", bool(self.bucket_by)
        )
        return reader.options(**options).parquet(*map(literal_path, sorted(paths)))

    def _write(self, rows: DataFrame, path: str, schema: StructType) -> None:
        casts = (
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
        writer = self._writer(rows.selectExpr(*casts)).mode("append")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self.bucket_by:
            return self._partitioned(
                rows.withColumn("bucket", bucket_of(self.bucket_by))
            )
        sort_cols = [F.asc_nulls_last(name) for name in self.order]
        return (
            rows.sortWithinPartitions(*sort_cols) if sort_cols else rows
        ).write.format("parquet")

    def _partitioned(self, rows: DataFrame) -> DataFrameWriter:
        sorted_df = self._spread(rows).sortWithinPartitions(
            self.partition_column, *self.order
        )
        return sorted_df.write.format("parquet").partitionBy(self.partition_column)

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Rebalance without sampling: one file per small partition, many tasks per large one."""
        return rows.hint("rebalance", F.col(self.partition_column))

    def _fold_parts(
        self, tag: str | None, write: Callable[[Sequence[Commit], str], None]
    ) -> None:
        """Compact the latest commits whenever :data:`PARTS_PER_FOLD` of them share a level.

        Only the data in those commits is rewritten, so write amplification is logarithmic.
        """
        while True:
            candidates = self._live()[1:][-PARTS_PER_FOLD:]
            if (
                len(candidates) < PARTS_PER_FOLD
                or candidates[0].level != candidates[-1].level
            ):
                return
            write(candidates, self._next_path(f"{FOLD}{candidates[0].level + 1}", tag))


class KeyedTable(Table):
    """A table with one row per key (compared null-safely). Merges write only the changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        order: Sequence[str] = (),
        bucket_by: str | None = None,
    ):
        super().__init__(spark, path, schema, order or key, bucket_by)
        self.key = list(key)
        self._change_schema = StructType(
            [*self.schema, StructField("_removed", BooleanType())]
        )

    def merge(
        self,
        rows: DataFrame,
        tag: str | None = None,
        *,
        removed: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows``, and delete the keys in ``removed`` that are not also in ``rows``."""
        if self.has(tag):
            return
        if not self.exists:
            self.replace(rows, tag)
            return
        change_dfs = [rows.withColumn("_removed", F.lit(False))]
        if removed is not None:
            change_dfs.append(removed.select(*self.key, F.lit(True).alias("_removed")))
        self._write(
            union_all(change_dfs), self._next_path(PART, tag), self._change_schema
        )
        self._fold_parts(tag, self._fold)

    def read(self, row_filter: RowFilter = everything) -> DataFrame:
        active = self._live()
        base_df = self.rows_of(active[:1])
        if len(active) <= 1:
            return row_filter(base_df)

        def get_current_rows(df: DataFrame) -> DataFrame:
            return (
                self._newest(df).filter("_removed IS NOT TRUE").select(*base_df.columns)
            )

        changes_df = self._changes(active[1:])
        if row_filter is not everything:
            return get_current_rows(row_filter(union_all([base_df, changes_df])))
        keys_df = changes_df.select(
            *(F.col(name).alias(f"_changed_{name}") for name in self.key)
        )
        is_changed = [
            F.col(name).eqNullSafe(F.col(f"_changed_{name}")) for name in self.key
        ]
        return base_df.join(keys_df, is_changed, "left_anti").union(
            get_current_rows(changes_df)
        )

    def then_and_now(self, row_filter: RowFilter) -> tuple[DataFrame, DataFrame]:
        """Return the selected keys' rows as of the :meth:`before` snapshot and the latest commit.

        Both filter the same history, so a plan that uses both scans and shuffles it only once.
        """
        latest, prior = self.before(None), self._live()
        newer = [c for c in latest.commits()[len(self.commits()) :] if c.kind != FOLD]
        if not prior or {commit.kind for commit in newer} != {PART}:
            return self.read(row_filter), latest.read(row_filter)

        base_df = self.rows_of(prior[:1]).withColumn("_commit", F.lit(prior[0].number))
        newest_first = Window.partitionBy(*self.key).orderBy(
            F.desc("_commit"), "_removed"
        )
        history_df = (
            row_filter(union_all([base_df, self._changes([*prior[1:], *newer])]))
            .withColumn("_replaced_in", F.lag("_commit").over(newest_first))
            .filter("_removed IS NOT TRUE")
        )
        as_of = prior[-1].number
        is_current = F.isnull("_replaced_in")
        was_current = (F.col("_commit") <= as_of) & (
            is_current | (F.col("_replaced_in") > as_of)
        )
        columns = self.schema.names
        return (
            history_df.filter(was_current)[columns],
            history_df.filter(is_current)[columns],
        )

    def _changes(self, commits: Sequence[Commit]) -> DataFrame:
        commit_number = F.regexp_extract(
            "_metadata.file_path", rf".*/(\d+)\.(?:{PART}|{FOLD})", 1
        )
        paths = [path for commit in commits for path in self._paths(commit)]
        changes_df = self._scan(paths, self._change_schema)
        return changes_df.withColumn(
            "_commit", commit_number.cast("int") if paths else F.lit(0)
        )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return deduplicate_by_key(changes_df, self.key, [F.desc("_commit"), "_removed"])

    def _fold(self, commits: Sequence[Commit], path: str) -> None:
        self._write(self._newest(self._changes(commits)), path, self._change_schema)


class SummedTable(Table):
    """A table of totals per key, where every non-key column is an additive measure.

    :meth:`add` writes only the increments. Keys whose measures are all 0 are omitted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, order)
        self.key = list(key)

    def add(self, increments_df: DataFrame, tag: str) -> None:
        """Append increments aggregated to one row per key. The tag makes retries idempotent."""
        self.append(increments_df, tag)
        self._fold_parts(tag, self._fold)

    def read(self, row_filter: RowFilter = everything) -> DataFrame:
        return self._totals(self._live(), row_filter)

    def _totals(
        self, commits: Sequence[Commit], row_filter: RowFilter = everything
    ) -> DataFrame:
        df = row_filter(self.rows_of(commits))
        return drop_zero_totals(
            summed([df], self.key) if len(commits) > 1 else df, self.key
        )

    def _fold(self, commits: Sequence[Commit], path: str) -> None:
        self._write(self._totals(commits), path, self.schema)


class DatedTable(Table):
    """A table partitioned by ``report_date``, so each day can be read or replaced independently."""

    DATE = partition_column = "report_date"

    def replace_dates(
        self,
        rows: DataFrame,
        emptied: Iterable[date | str | None] = (),
        tag: str | None = None,
    ) -> None:
        """Atomically replace the date partitions that occur in ``rows`` or ``emptied``."""
        if not self.exists:
            self.replace(rows, tag)
        elif not self.has(tag):
            self._write_dates(
                rows, map(self._partition_name, emptied), self._next_path(PART, tag)
            )
            self._fold_parts(tag, self._fold)

    def dates(self) -> set[str | None]:
        """Return the dates of the non-empty partitions as ISO strings."""
        days = {
            name.partition("=")[2]
            for _, names in self._latest(self._live())
            for name in names
        }
        return {None if day == _NULL_PARTITION else day for day in days}

    def rows_of(self, commits: Sequence[Commit]) -> DataFrame:
        """Read each date partition from the latest of the given commits that replaced it."""
        if self._chosen is None and len(commits) == 1:
            return self._scan([commits[0].path], self.schema).select(self.schema.names)
        scans = [
            self._scan([f"{path}/{name}" for name in names], self.schema, basePath=path)
            for path, names in self._latest(commits)
        ]
        return union_all([create_empty_df(self.spark, self.schema), *scans])

    def _latest(self, commits: Sequence[Commit]) -> Iterator[tuple[str, set[str]]]:
        """Yield each commit's path with its date partitions that no later commit replaced."""
        replaced: set[str] = set()
        for commit in reversed(commits):
            if names := self._partitions(commit) - replaced:
                yield commit.path, names
            replaced |= self._replaced_by(commit)

    def _replaced_by(self, commit: Commit) -> set[str]:
        if commit.kind == WHOLE:
            return self._partitions(commit)
        manifest = Folder(self.spark, commit.path).read_text(_REPLACED_DATES)
        return self._partitions(commit).union(manifest.split())

    def _write_dates(
        self, rows: DataFrame, partition_names: Iterable[str], path: str
    ) -> None:
        """Write the rows and a manifest of replaced dates, since empty dates have no directory."""
        Folder(self.spark, path).write_text(
            _REPLACED_DATES, "\n".join(sorted(partition_names))
        )
        self._write(rows, path, self.schema)

    def _fold(self, commits: Sequence[Commit], path: str) -> None:
        self._write_dates(
            self.rows_of(commits), set().union(*map(self._replaced_by, commits)), path
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return self._partitioned(rows)


class DatedMart(DatedTable):
    """A date-partitioned table with one row per branch or agent, so one task per date is enough."""

    def _spread(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(get_parallelism(self.spark), self.DATE)


class JsonExport(Table):
    """A table published as JSON Lines, with ISO dates and explicit nulls."""

    def _scan(
        self, paths: Collection[str], schema: StructType, **options: str
    ) -> DataFrame:
        if not paths:
            return super()._scan(paths, schema)
        return self.spark.read.json(
            [literal_path(path) for path in paths], schema, mode="FAILFAST"
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("json").option("ignoreNullFields", "false")
