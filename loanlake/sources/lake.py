"""Catalog of the tables that jobs store under the data lake root."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from loanlake.scratch import new_scratch_path
from loanlake.session import configure
from loanlake.sources import schemas
from loanlake.sources.tables import (
    DatedMart,
    JsonExport,
    KeyedTable,
    SummedTable,
    Table,
)

# Rows are ingested into bronze by file loads, cursor-based polling or streaming. Each route
# has its own table, so every table has a single writer.
LANDED, POLLED, STREAMED = BRONZE_ROUTES = ("landed", "polled", "streamed")

Schema = StructType | str


class Lake:
    """Table names, keys and sort orders. Uses a scratch directory if ``root`` is omitted."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure(spark)
        self.root = root or new_scratch_path(spark, "lake")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def bronze(self, name: str, route: str, schema: Schema | None = None) -> Table:
        """Return the bronze table for an input table and one of the :data:`BRONZE_ROUTES`."""
        return self.table(
            f"bronze/{name}/{route}", schema or schemas.INPUT_SCHEMAS[name]
        )

    def compacted(self, name: str) -> Table:
        """Return the compacted copy of a bronze table, with only the latest version of each id."""
        return self.table(
            f"compacted/{name}", schemas.INPUT_SCHEMAS[name], [schemas.ID_COLUMNS[name]]
        )

    def table(
        self,
        name: str,
        schema: Schema,
        sort_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> Table:
        return Table(self.spark, self.path(name), schema, sort_by, bucket_by)

    def keyed(
        self,
        name: str,
        schema: Schema,
        key: Sequence[str],
        sort_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), schema, key, sort_by, bucket_by)

    def summed(
        self, name: str, schema: Schema, key: Sequence[str], sort_by: Sequence[str] = ()
    ) -> SummedTable:
        return SummedTable(self.spark, self.path(name), schema, key, sort_by)

    def dated(self, name: str, schema: Schema, sort_by: Sequence[str]) -> DatedMart:
        return DatedMart(self.spark, self.path(name), schema, sort_by)

    @cached_property
    def load_log(self) -> Table:
        return self.table("control/load_log", schemas.LOAD_LOG)

    @cached_property
    def quarantine(self) -> Table:
        return self.table("quarantine/lines", schemas.QUARANTINE)

    @cached_property
    def silver_loans(self) -> KeyedTable:
        return self.keyed("silver/loans", schemas.SILVER_LOANS, ["loan_id"])

    @cached_property
    def silver_payments(self) -> KeyedTable:
        sort_by = ["loan_id", "payment_date", "payment_id"]
        return self.keyed(
            "silver/payments", schemas.SILVER_PAYMENTS, ["payment_id"], sort_by
        )

    @cached_property
    def silver_calls(self) -> KeyedTable:
        sort_by = ["loan_id", "call_start_time", "call_id"]
        return self.keyed("silver/calls", schemas.SILVER_CALLS, ["call_id"], sort_by)

    @cached_property
    def silver_messages(self) -> KeyedTable:
        sort_by = ["customer_id", "sent_time", "message_id"]
        return self.keyed(
            "silver/messages", schemas.SILVER_MESSAGES, ["message_id"], sort_by
        )

    @property
    def silver(self) -> dict[str, KeyedTable]:
        """The four silver tables, by name."""
        return {
            "silver_loans": self.silver_loans,
            "silver_payments": self.silver_payments,
            "silver_calls": self.silver_calls,
            "silver_messages": self.silver_messages,
        }

    @cached_property
    def portfolio(self) -> Table:
        return self.table(
            "gold/lender_portfolio_summary", schemas.PORTFOLIO, ["lender_id"]
        )

    @cached_property
    def worklist(self) -> KeyedTable:
        return self.keyed(
            "gold/agent_assigned_loans", schemas.WORKLIST, ["agent_id", "loan_id"]
        )

    @cached_property
    def branch_summary(self) -> DatedMart:
        return self.dated(
            "gold/manager_branch_summary", schemas.BRANCH_SUMMARY, ["branch_id"]
        )

    @cached_property
    def branch_targets(self) -> DatedMart:
        return self.dated("gold/branch_targets", schemas.BRANCH_TARGETS, ["branch_id"])

    @cached_property
    def scorecard(self) -> DatedMart:
        return self.dated(
            "gold/hr_agent_performance_daily", schemas.SCORECARD, ["agent_id"]
        )

    @property
    def marts(self) -> dict[str, Table]:
        """The four dashboard marts, by name."""
        tables = (self.portfolio, self.worklist, self.branch_summary, self.scorecard)
        return {table.path.rpartition("/")[2]: table for table in tables}

    @cached_property
    def branch_export(self) -> JsonExport:
        return JsonExport(
            self.spark, self.path("export/branch_summary"), schemas.BRANCH_EXPORT
        )
