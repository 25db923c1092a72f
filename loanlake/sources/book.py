"""The loan book: raw and cleaned views of the input tables."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanlake.clock import PERIOD_END, Clock, start_of
from loanlake.operators import silver
from loanlake.operators.versions import LOADED_AT, get_latest_versions
from loanlake.session import configure
from loanlake.sources import schemas


def with_declared_types(df: DataFrame, table: str) -> DataFrame:
    """Cast columns to the input table's declared types, leaving undeclared columns unchanged."""
    actual_types = dict(df.dtypes)
    return df.withColumns(
        {
            field.name: df[field.name].cast(field.dataType)
            for field in StructType.fromDDL(schemas.INPUT_SCHEMAS[table])
            if actual_types.get(field.name) not in (None, field.dataType.simpleString())
        }
    )


@dataclass(frozen=True, eq=False)
class Book:
    """Lazy, read-only views of the ``<table>.parquet`` files or directories in ``data_dir``.

    The cleaned views hold one typed row per id. They omit two silver columns that require a
    shuffle and that few reports need: a payment's instalment and a call's attempt number.
    """

    spark: SparkSession
    data_dir: str
    clock: Clock = PERIOD_END
    loaded_before: datetime | None = None

    def __post_init__(self) -> None:
        configure(self.spark)

    def as_known_on(self, day: date) -> Book:
        """Return the book as of the end of ``day``, excluding bronze rows loaded later."""
        cutoff = start_of(day + timedelta(days=1))
        return replace(self, clock=Clock.end_of(day), loaded_before=cutoff)

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read all stored rows using the table's declared schema."""
        return self._known(name, self._rows(name, count_once=True))

    def _rows(self, name: str, count_once: bool) -> DataFrame:
        """Read a table. Without ``count_once``, rows in multiple locations may be duplicated."""
        return self.spark.read.schema(schemas.INPUT_SCHEMAS[name]).parquet(
            self.path(name)
        )

    def _known(self, name: str, df: DataFrame) -> DataFrame:
        if self.loaded_before and name in schemas.BRONZE_TABLES:
            return df.filter(df[LOADED_AT] < self.loaded_before)
        return df

    def as_found(self, name: str) -> DataFrame:
        """Read a table from ``data_dir`` with the columns actually present in its files."""
        return with_declared_types(self.spark.read.parquet(self.path(name)), name)

    def current(self, name: str) -> DataFrame:
        """Return the latest raw row for each id."""
        df = self._known(name, self._rows(name, count_once=False))
        return (
            get_latest_versions(df, schemas.ID_COLUMNS[name])
            if name in schemas.BRONZE_TABLES
            else df
        )

    @cached_property
    def loans(self) -> DataFrame:
        return silver.with_aging_columns(
            silver.typed_loans(self.current("loans_raw")), self.clock.today
        )

    @cached_property
    def loan_versions(self) -> DataFrame:
        return silver.typed_loans(self.table("loans_raw"))

    @cached_property
    def payments(self) -> DataFrame:
        return silver.typed_payments(self.current("payments_raw"))

    @cached_property
    def calls(self) -> DataFrame:
        return silver.typed_calls(self.current("calls_raw"))

    @cached_property
    def messages(self) -> DataFrame:
        return silver.clean_messages(self.current("messages_raw"))

    @cached_property
    def customers(self) -> DataFrame:
        return silver.clean_customers(self.current("crm_raw"))

    @cached_property
    def customer_versions(self) -> DataFrame:
        return silver.clean_customers(self.table("crm_raw"))

    @cached_property
    def reminders(self) -> DataFrame:
        return silver.clean_reminders(self.table("tts_reminders"))

    @cached_property
    def agents(self) -> DataFrame:
        return silver.clean_agents(self.table("agents"))
