"""Data quality rules for the lines of incoming files."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.measures import or_else
from loanlake.functions.parsing import (
    code,
    is_blank,
    is_non_blank,
    iso_date,
    money,
    number,
)
from loanlake.operators.joins import join_lookup

ERROR, WARNING = "error", "warning"
MISSING_COLUMN = "missing_column"

# Maps each source to a single-column DataFrame of its existing ids.
KnownIds = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Rule:
    """A validation rule for one column. It is skipped for files that lack the column."""

    name: str
    column: str

    severity = ERROR
    requires_column = False

    @property
    def label(self) -> str:
        return f"{self.name}:{self.column}"


@dataclass(frozen=True)
class LineRule(Rule):
    """A row-level rule. ``is_broken`` takes the column name and the current date."""

    is_broken: Callable[[str, date], Column]
    severity: str = ERROR
    requires_column: bool = False


@dataclass(frozen=True)
class UniqueRule(Rule):
    """Flags every line whose non-blank value is duplicated within its file."""

    def flag(self, df: DataFrame, flag_column: str, known_ids: KnownIds) -> DataFrame:
        key_columns = ["file_id", self.column]
        counts_df = df.groupBy(*key_columns).count()
        duplicates_df = counts_df.filter(
            (F.col("count") > 1) & is_non_blank(self.column)
        )
        return join_lookup(
            df,
            duplicates_df.select(*key_columns, F.lit(True).alias(flag_column)),
            key_columns,
        )


@dataclass(frozen=True)
class ForeignKeyRule(Rule):
    """Flags non-blank values that have no matching id in the ``parent`` source."""

    parent: str

    def flag(self, df: DataFrame, flag_column: str, known_ids: KnownIds) -> DataFrame:
        parent_ids_df = (
            known_ids[self.parent]
            .toDF(self.column)
            .distinct()
            .withColumn(flag_column, F.lit(False))
        )
        joined_df = join_lookup(df, parent_ids_df, self.column)
        return joined_df.withColumn(
            flag_column, F.coalesce(flag_column, is_non_blank(self.column))
        )


def required(*columns: str) -> list[Rule]:
    """Require the columns to be present in the file and non-blank on every line."""
    return [
        LineRule("blank", column, _is_blank, requires_column=True) for column in columns
    ]


def recommended(column: str) -> Rule:
    """Warn on blank values without rejecting the file."""
    return LineRule("blank", column, _is_blank, WARNING)


def required_when(name: str, column: str, status_column: str, status: str) -> Rule:
    """Require a non-blank value on lines with the given status."""
    return LineRule(
        name,
        column,
        lambda col_name, _: is_blank(col_name) & (code(status_column) == status),
    )


def unique(column: str) -> Rule:
    return UniqueRule("repeated", column)


def positive(column: str) -> Rule:
    """Require an amount of at least one cent."""
    return LineRule(
        "not_positive", column, lambda col_name, _: or_else(money(col_name) <= 0, True)
    )


def in_range(column: str, low: int, high: int, *, optional: bool = False) -> Rule:
    """Require a number within the inclusive bounds. If ``optional``, only numbers are checked."""

    def is_out_of_range(name: str, _: date) -> Column:
        return or_else(~number(name).between(low, high), not optional)

    return LineRule("out_of_range", column, is_out_of_range)


def past_date(column: str, earliest: date) -> list[Rule]:
    """Require a date from ``earliest`` through today, with a separate rule per failure mode."""
    return [
        LineRule("bad_date", column, lambda col_name, _: iso_date(col_name).isNull()),
        LineRule("future", column, lambda col_name, today: iso_date(col_name) > today),
        LineRule("too_old", column, lambda col_name, _: iso_date(col_name) < earliest),
    ]


def one_of(column: str, codes: Sequence[str]) -> Rule:
    """Require one of the given codes, ignoring case and surrounding whitespace."""
    return LineRule(
        "not_allowed",
        column,
        lambda col_name, _: or_else(~code(col_name).isin(*codes), True),
    )


def foreign_key(name: str, column: str, parent: str) -> Rule:
    return ForeignKeyRule(name, column, parent)


def _is_blank(name: str, _: date) -> Column:
    return is_blank(name)
