"""Feed validation: per-file results, violation summaries and per-line rejection reasons."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.operators.joins import join_lookup
from loanlake.quality.rules import (
    ERROR,
    MISSING_COLUMN,
    WARNING,
    KnownIds,
    LineRule,
    Rule,
)
from loanlake.scratch import materialize
from loanlake.session import create_local_df, union_all
from loanlake.sources.feeds import Feed
from loanlake.sources.inbox import (
    FeedFile,
    Inbox,
    file_has_column,
    read_lines,
    with_lineage,
)

SAMPLE_ROWS = 25


@dataclass(frozen=True)
class ValidationResult:
    """The result for one file. ``errors`` and ``warnings`` map ``rule:column`` to line counts."""

    file: FeedFile
    total_rows: int
    rows_warned: int
    errors: Mapping[str, int]
    warnings: Mapping[str, int]

    @property
    def is_valid(self) -> bool:
        return not self.errors

    @property
    def status(self) -> str:
        return "failed" if self.errors else "partial" if self.warnings else "success"


@dataclass(frozen=True)
class ValidatedFiles:
    """A batch of files from one feed, with their validation results and all their lines."""

    feed: Feed
    verdicts: Sequence[ValidationResult]
    lines: DataFrame

    @property
    def accepted_files(self) -> list[FeedFile]:
        return [result.file for result in self.verdicts if result.is_valid]

    @property
    def accepted_lines(self) -> DataFrame:
        """The lines of the valid files, with lineage columns."""
        return with_lineage(self.lines, self.accepted_files)


def format_findings(findings: Mapping[str, int]) -> list[str]:
    return [
        f"{label} in {n} line(s)" if n else label
        for label, n in sorted(findings.items())
    ]


class FeedValidation:
    """Validates a batch of files from one feed by adding a violation flag per rule to each line.

    Lines are parsed once and materialized, unless ``single_pass`` says they will be read only once.
    """

    def __init__(
        self,
        inbox: Inbox,
        feed: Feed,
        today: date,
        *,
        files: Sequence[FeedFile] | None = None,
        known: KnownIds | None = None,
        single_pass: bool = False,
    ):
        self.feed = feed
        self.files = inbox.files(feed.source) if files is None else list(files)
        self.lines = read_lines(inbox, feed, self.files)
        if self.files and not single_pass:
            self.lines = materialize(
                self.lines.drop("csv_line"), f"{feed.source}-lines"
            )
        self._flags = {
            rule: f"_breaks_{rule_no}" for rule_no, rule in enumerate(feed.rules)
        }
        self._flagged = self._flag(today, known or {})

    def _flag(self, today: date, known: KnownIds) -> DataFrame:
        flagged_df = self.lines.withColumns(
            {
                flag: self._has(rule.column) & rule.is_broken(rule.column, today)
                for rule, flag in self._flags.items()
                if isinstance(rule, LineRule)
            }
        )
        for rule, flag in self._flags.items():
            if not isinstance(rule, LineRule):
                flagged_df = rule.flag(flagged_df, flag, known)
        return flagged_df

    def _has(self, column: str) -> Column:
        return file_has_column(self.feed, column)

    def _rules(self, severity: str) -> dict[Rule, str]:
        return {
            rule: flag
            for rule, flag in self._flags.items()
            if rule.severity == severity
        }

    def checked(self) -> ValidatedFiles:
        """Validate all files in a single pass, collecting one row of counts per file."""
        has_warning = reduce(
            or_, map(F.col, self._rules(WARNING).values()), F.lit(False)
        )
        counts_df = self._flagged.groupBy("file_id").agg(
            F.count("*").alias("lines"),
            F.count_if(has_warning).alias("warned"),
            *(F.count_if(flag).alias(flag) for flag in self._flags.values()),
        )
        counts_by_file = {row["file_id"]: row.asDict() for row in counts_df.collect()}
        results = [
            self._verdict(file, counts_by_file.get(file.file_id, {}))
            for file in self.files
        ]
        return ValidatedFiles(self.feed, results, self.lines)

    def _verdict(self, file: FeedFile, counts: Mapping[str, int]) -> ValidationResult:
        def count_violations(severity: str) -> dict[str, int]:
            rules = self._rules(severity).items()
            return {
                rule.label: counts[flag] for rule, flag in rules if counts.get(flag)
            }

        missing = {
            f"{MISSING_COLUMN}:{name}": 0
            for name in self.feed.missing_columns(file.header)
        }
        total_rows = counts.get("lines", 0)
        rows_warned = counts.get("warned", 0)
        return ValidationResult(
            file,
            total_rows,
            rows_warned,
            missing | count_violations(ERROR),
            count_violations(WARNING),
        )

    @cached_property
    def violations(self) -> DataFrame:
        """One materialized row per line and violated rule; ``rule_no`` indexes ``feed.rules``."""
        flags = self._flags.values()
        flags_expr = f"if({' OR '.join(flags)}, array({', '.join(flags)}), NULL)"
        exploded_df = self._flagged.selectExpr(
            "*", f"posexplode({flags_expr}) AS (rule_no, is_broken)"
        )
        violations_df = exploded_df.filter("is_broken").select(
            "file_id", "rule_no", "row_no"
        )
        return materialize(violations_df, f"{self.feed.source}-violations")

    def valid_ids(self) -> DataFrame:
        """Return the ids from files that have all required columns and no error violations."""
        error_rule_nos = [
            rule_no
            for rule_no, rule in enumerate(self.feed.rules)
            if rule.severity == ERROR
        ]
        rejected_files_df = self.violations.filter(
            F.col("rule_no").isin(error_rule_nos)
        ).select("file_id")
        required_column_checks = (
            self._has(rule.column) for rule in self.feed.rules if rule.requires_column
        )
        schema_valid_df = self.lines.filter(reduce(and_, required_column_checks))
        return join_lookup(
            schema_valid_df, rejected_files_df.distinct(), "file_id", "left_anti"
        ).select(self.feed.key)

    def with_reasons(self) -> DataFrame:
        """Return the lines with ``reasons``: sorted error labels joined by ';', or '' if valid."""
        errors = {rule.label: F.col(flag) for rule, flag in self._rules(ERROR).items()}
        for rule in self.feed.rules:
            if rule.requires_column:
                errors[f"{MISSING_COLUMN}:{rule.column}"] = ~self._has(rule.column)
        reasons = F.concat_ws(
            ";", *(F.when(errors[label], label) for label in sorted(errors))
        )
        return self._flagged.select(*self.lines.columns, reasons.alias("reasons"))


def summarize_violations(
    validations: Sequence[FeedValidation], sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the violation count and first failing row numbers per file and violated rule."""
    violations_df = union_all(validation.violations for validation in validations)
    key_columns = ["file_id", "rule_no"]
    counts_df = violations_df.groupBy(*key_columns).agg(
        F.count("*").alias("violations")
    )
    # The limit is also applied before the shuffle, so an entirely invalid file causes no skew.
    row_number = F.row_number().over(Window.partitionBy(*key_columns).orderBy("row_no"))
    samples_df = (
        violations_df.withColumn("place", row_number)
        .filter(F.col("place") <= sample_rows)
        .groupBy(*key_columns)
        .agg(F.sort_array(F.collect_list("row_no")).alias("first_rows"))
    )
    candidates_df = create_local_df(
        violations_df.sparkSession,
        [
            row
            for validation in validations
            for row in _iter_candidate_findings(validation.feed, validation.files)
        ],
        """file_id bigint, rule_no int, source string, rule_name string, column_name string,
           severity string""",
    )
    is_valid = F.bool_and(F.col("severity") != ERROR).over(
        Window.partitionBy("file_id")
    )
    return (
        candidates_df.join(counts_df.join(samples_df, key_columns), key_columns, "left")
        .filter("violations > 0 OR rule_no IS NULL")
        .withColumns(
            {
                "first_rows": F.coalesce("first_rows", F.array()),
                "file_is_valid": is_valid,
            }
        )
        .fillna(0, ["violations"])
        .drop("rule_no")
    )


def _iter_candidate_findings(feed: Feed, files: Sequence[FeedFile]) -> Iterator[tuple]:
    """Yield a row per file and rule, plus a row with a null ``rule_no`` per missing column."""
    for file in files:
        for rule_no, rule in enumerate(feed.rules):
            yield file.file_id, rule_no, feed.source, rule.name, rule.column, rule.severity
        for column in feed.missing_columns(file.header):
            yield file.file_id, None, feed.source, MISSING_COLUMN, column, ERROR
