"""Incrementally maintain current-state tables and derived results from a stream of row versions.

Spark's state store tracks the latest version of each ID and the dates of all its versions.
Current rows are stored as plain Parquet: calls and payments are partitioned by date, and loans
are bucketed by a hash of their ID. A batch therefore scans only the affected partitions to find
the rows it replaces and the data its results need.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.operators.joins import having_keys
from loanlake.operators.marts import CALL_COUNTS_KEY, aggregate_call_tallies
from loanlake.operators.merges import summed, drop_zero_totals
from loanlake.operators.versions import LOADED_AT
from loanlake.scratch import materialize
from loanlake.session import run_concurrently, create_empty_df, union_all
from loanlake.sources import schemas
from loanlake.sources.tables import (
    DatedTable,
    KeyedTable,
    Table,
    bucket_of,
    collect_partition_values,
)
from loanlake.streaming.runner import Frames, VersionView
from loanlake.streaming.streamed import CALLS, DATE_COLUMN_BY_TABLE

Tables = Mapping[str, Table]

WEIGHT = "weight"
TALLIES = "call_tallies"
_DAYS = "_days"


class LatestVersionView(VersionView):
    """A view whose batches are deduplicated to the latest known version of each incoming ID."""

    def combined(self, streams: Frames) -> DataFrame:
        versions = union_all(
            df.select(
                F.lit(table).alias("table"),
                F.col(schemas.ID_COLUMNS[table]).alias("id"),
                F.expr(f"date({DATE_COLUMN_BY_TABLE.get(table, 'NULL')})").alias("day"),
                LOADED_AT,
                F.struct("*").alias(table),
            )
            for table, df in streams.items()
        )
        latest_df = versions.groupBy("table", "id").agg(
            F.collect_set(F.struct("day")).alias(_DAYS),
            *(F.max_by(table, LOADED_AT).alias(table) for table in streams),
        )
        dates = F.col(_DAYS)["day"]
        return latest_df.select(
            [F.col(name).withField(_DAYS, dates).alias(name) for name in streams]
        )


class MaterializedResult(ABC):
    """Output ``tables`` that a :class:`DerivedView` keeps in sync with its current rows.

    They are fully built on the first batch, and rebuilt each day if ``daily`` is set. All other
    batches update them incrementally, regardless of size.
    """

    tables: Sequence[Table]
    daily = False

    def __init__(self, view: DerivedView):
        self.view, self.lake = view, view.lake

    @abstractmethod
    def rebuild(self, tag: str) -> None:
        """Recompute and overwrite the tables from all current rows."""

    @abstractmethod
    def update(self, changes: Frames, before: Tables, tag: str) -> None:
        """Apply changes incrementally. New rows have weight 1 and replaced rows have weight -1."""

    def age(self, tag: str) -> None:
        """Refresh time-dependent values after the clock advances within the same day."""

    def read(self) -> DataFrame:
        return self.tables[0].read()

    def follow(self, changes: Frames | None, batch_tag: str) -> None:
        """Rebuild if needed; otherwise apply ``changes``, or refresh for the clock if ``None``."""
        tag_prefix = (
            f"{self.view.name}.{self.view.book.clock.today if self.daily else 'all'}."
        )
        if not all(
            (table.last_tag or "").startswith(tag_prefix) for table in self.tables
        ):
            self.rebuild(tag_prefix + batch_tag)
        elif changes is None:
            self.age(tag_prefix + batch_tag)
        else:
            before = {
                name: table.before(batch_tag)
                for name, table in self.view.current.items()
            }
            self.update(changes, before, tag_prefix + batch_tag)


class DerivedView(LatestVersionView):
    """Maintains the ``current`` rows of its inputs and one result per class in ``result_kinds``.

    If ``keeps_tallies`` is set, calls are also pre-aggregated by loan, agent and date and bucketed
    by loan, so that processing a loan change does not scan the calls table.
    """

    result_kinds: Sequence[type[MaterializedResult]]
    keeps_tallies = False
    # Tally columns to drop because no result reads them.
    untallied: tuple[str, ...] = ()

    @cached_property
    def current(self) -> Tables:
        tables: dict[str, Table] = {}
        for name, transform in self.inputs.items():
            empty_df = transform(
                create_empty_df(self.spark, schemas.INPUT_SCHEMAS[name])
            ).drop(LOADED_AT)
            if name in DATE_COLUMN_BY_TABLE:
                schema = empty_df.withColumn(
                    DatedTable.DATE, F.col(DATE_COLUMN_BY_TABLE[name])
                ).schema
                path = self.lake.path(self.own(name))
                tables[name] = DatedTable(
                    self.spark, path, schema, ["loan_id", schemas.ID_COLUMNS[name]]
                )
            else:
                tables[name] = self._by_loan(name, empty_df, ["loan_id"])
            if name == CALLS and self.keeps_tallies:
                tallies = aggregate_call_tallies(empty_df).drop(*self.untallied)
                tables[TALLIES] = self._by_loan(TALLIES, tallies, CALL_COUNTS_KEY)
        return tables

    @cached_property
    def results(self) -> Sequence[MaterializedResult]:
        return [result_cls(self) for result_cls in self.result_kinds]

    def read(self) -> DataFrame:
        return self.results[0].read()

    def absorb(self, batch: Frames, tag: str) -> None:
        tasks = [
            partial(
                (
                    self._store_by_day
                    if name in DATE_COLUMN_BY_TABLE
                    else self._store_loans
                ),
                name,
                df,
                tag,
            )
            for name, df in batch.items()
        ]
        self._follow(dict(zip(batch, run_concurrently(self.spark, tasks))), tag)

    def catch_up(self) -> None:
        self._follow(None, uuid.uuid4().hex)

    def _follow(self, changes: Frames | None, tag: str) -> None:
        run_concurrently(
            self.spark,
            [partial(result.follow, changes, tag) for result in self.results],
        )

    def _by_loan(self, name: str, df: DataFrame, key: Sequence[str]) -> KeyedTable:
        return self.lake.keyed(self.own(name), df.schema, key, bucket_by="loan_id")

    def _store_loans(self, name: str, latest_df: DataFrame, tag: str) -> DataFrame:
        table = self.current[name]
        snapshot = table.before(tag).only(
            collect_partition_values(latest_df, bucket_of("loan_id"))
        )
        existing_df = snapshot.read(
            partial(having_keys, keys=latest_df.select("loan_id"))
        )
        changes = _compute_signed_deltas(existing_df, latest_df)
        table.merge(changes.filter(F.col(WEIGHT) > 0), tag)
        return changes

    def _store_by_day(self, name: str, latest_df: DataFrame, tag: str) -> DataFrame:
        table = self.current[name]
        key = schemas.ID_COLUMNS[name]
        snapshot = table.before(tag).only(
            collect_partition_values(latest_df, F.explode(_DAYS))
        )
        existing_df = snapshot.read().join(latest_df, key, "left_semi")
        changes = _compute_signed_deltas(
            existing_df,
            latest_df.withColumn(table.DATE, F.col(DATE_COLUMN_BY_TABLE[name])),
        )

        if dates := collect_partition_values(changes, table.DATE):
            unchanged_df = snapshot.only(dates).read().join(changes, key, "left_anti")
            added_df = changes.filter(F.col(WEIGHT) > 0)
            removed_df = changes.filter(F.col(WEIGHT) < 0)
            table.replace_dates(union_all([unchanged_df, added_df]), dates, tag)
            if name == CALLS and self.keeps_tallies:
                affected_keys = changes.select(*CALL_COUNTS_KEY)
                tallies = aggregate_call_tallies(
                    having_keys(table.only(dates).read(), affected_keys)
                )
                self.current[TALLIES].merge(tallies, tag, removed=removed_df)
        return changes


def _compute_signed_deltas(existing_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    """Return replaced rows with weight -1 and new rows with weight 1.

    Versions that change none of the stored columns net to zero and are dropped.
    """
    old_df = existing_df.withColumn(WEIGHT, F.lit(-1))
    new_df = latest_df.select(*existing_df.columns, F.lit(1).alias(WEIGHT))
    return materialize(
        drop_zero_totals(
            summed([old_df, new_df], existing_df.columns), existing_df.columns
        ),
        "changes",
    )
