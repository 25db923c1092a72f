"""A single stream that maintains three marts across days and records their end-of-day totals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.clock import Clock
from loanlake.functions.measures import sum_money, sum_or_zero
from loanlake.session import union_all
from loanlake.sources.tables import Table
from loanlake.streaming import streamed
from loanlake.streaming.marts import (
    LOAN_TERM_COLUMNS,
    PAYMENT_INPUTS,
    CALL_TALLY_INPUTS,
    BranchSummary,
    Portfolio,
    Worklist,
)
from loanlake.streaming.replay import replay_tables, wave_by_day
from loanlake.streaming.runner import Frames
from loanlake.streaming.state import DerivedView

# Maps each mart to its (owner ID, flag or flagged count, amount) columns.
CLOSING_TOTALS = {
    "lender_portfolio_summary": ("lender_id", "npa_count", "total_collected_today"),
    "agent_assigned_loans": ("agent_id", "followup_due", "overdue_amount"),
    "manager_branch_summary": ("branch_id", "followups_pending", "collection_today"),
}
_ONE_DAY = timedelta(days=1)


class DayClose(DerivedView):
    """Maintain the lender mart, worklist and branch summary, and record their end-of-day totals.

    Each day is closed exactly once: when the stream catches up during the day's last second, or
    otherwise before any data from a later day is processed. Days with no input are also closed.
    """

    name = "day_close"
    inputs = (
        PAYMENT_INPUTS
        | CALL_TALLY_INPUTS
        | streamed.loans("lender_id", "borrower_id", *LOAN_TERM_COLUMNS)
    )
    result_kinds, keeps_tallies = [Portfolio, Worklist, BranchSummary], True

    @cached_property
    def closes(self) -> Table:
        """The end-of-day totals table, with one commit per day, tagged with its date."""
        schema = """
            close_date date, mart string, owner_id string, flagged_count bigint,
            total_amount decimal(25,2)"""
        return self.lake.table(self.own("closes"), schema)

    def read(self) -> DataFrame:
        return self.closes.read()

    def absorb(self, batch: Frames, tag: str) -> None:
        # On retry, a partially committed batch still belongs to the day on which it started.
        if not any(table.has(tag) for table in self.current.values()):
            self._close_until(self.book.clock.today - _ONE_DAY)
        with self._at(
            min(self.book.clock, Clock.end_of(self._open_day()), key=lambda c: c.now)
        ):
            super().absorb(batch, tag)

    def catch_up(self) -> None:
        self._close_until(
            (self.book.clock.now + timedelta(seconds=1)).date() - _ONE_DAY
        )
        super().catch_up()

    def replay_days(self, days: Sequence[date]) -> DataFrame:
        """Replay consecutive days in one stream, delivering the rows loaded by each day's end."""
        arrivals, staging = (
            self.lake.path(self.own(name)) for name in ("arrivals", "staging")
        )
        pending = [day for day in days if not self.closes.has(day.isoformat())]
        if pending:
            indices = [days.index(day) for day in pending]
            batches = replay_tables(
                self.history(), staging, arrivals, wave_by_day(days), indices
            )
            self.clock = partial(Clock.end_of, pending[0])
            with self.running(arrivals) as process_available:
                for day in pending:
                    self.clock = partial(Clock.end_of, day)
                    next(batches)
                    process_available()
        return self.read()

    def _open_day(self) -> date:
        """Return the first unclosed day. An empty commit marks the day before the stream began."""
        if not self.closes.exists:
            self.closes.append(
                self.closes.read(), (self.book.clock.today - _ONE_DAY).isoformat()
            )
        return date.fromisoformat(self.closes.last_tag) + _ONE_DAY

    def _close_until(self, end_date: date) -> None:
        while (day := self._open_day()) <= end_date:
            with self._at(Clock.end_of(day)):
                super().catch_up()
            self.closes.append(self._totals(day), day.isoformat())

    def _totals(self, day: date) -> DataFrame:
        tables = self.lake.marts | {
            "manager_branch_summary": self.lake.branch_summary.only([day])
        }
        return union_all(
            tables[mart]
            .read()
            .groupBy(F.col(owner_col).alias("owner_id"))
            .agg(
                sum_or_zero(f"bigint({flagged_col})").alias("flagged_count"),
                sum_money(amount_col).alias("total_amount"),
            )
            .withColumns({"close_date": F.lit(day), "mart": F.lit(mart)})
            for mart, (owner_col, flagged_col, amount_col) in CLOSING_TOTALS.items()
        )

    @contextmanager
    def _at(self, clock: Clock) -> Iterator[None]:
        original_book, self.book = self.book, replace(self.book, clock=clock)
        try:
            yield
        finally:
            self.book = original_book
