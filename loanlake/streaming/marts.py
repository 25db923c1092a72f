"""Silver loans and the four dashboard marts, updated incrementally from streams of row versions.

Agents and customer names are assumed not to change within a day. The batch mart logic is reused,
applied only to the call tallies, payments and loans affected by each micro-batch.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.clock import from_micros, to_micros
from loanlake.functions.measures import or_else
from loanlake.operators import marts, silver
from loanlake.operators.joins import (
    filter_by_any_keys,
    having_keys,
    compute_bounding_intervals,
    within_spans,
)
from loanlake.operators.marts import FOLLOW_UP_AFTER, UNASSIGNED
from loanlake.operators.merges import negate_measures, summed, drop_zero_totals
from loanlake.operators.versions import get_latest_versions
from loanlake.plans.publishing import merge_silver_loans, publish_branch_summary
from loanlake.scratch import materialize
from loanlake.session import union_all
from loanlake.sources.tables import (
    KeyedTable,
    RowFilter,
    Table,
    bucket_of,
    collect_partition_values,
)
from loanlake.streaming import streamed
from loanlake.streaming.runner import Frames
from loanlake.streaming.state import (
    TALLIES,
    DerivedView,
    LatestVersionView,
    MaterializedResult,
    Tables,
)
from loanlake.streaming.streamed import CALLS, LOANS, PAYMENTS

LOAN_TERM_COLUMNS = ("loan_status", "due_date", "principal_amount", "total_paid")
PAYMENT_INPUTS = streamed.payments("loan_id", "payment_date", "amount")
CALL_TALLY_INPUTS = streamed.calls(
    *marts.CALL_COUNTS_KEY,
    "call_start_time",
    "call_status",
    "call_duration_sec",
    "call_success_flag",
)

# A subset of a table's rows, as a pair of snapshots from before and after a batch.
OldAndNew = Sequence[DataFrame]


class SilverLoans(LatestVersionView):
    """Upserts into the silver loans table, ignoring versions no newer than the stored one.

    The state store tracks the latest versions, so the table is read only for the daily aging
    refresh, or if other jobs have also written to it.
    """

    name = "silver_loans"
    inputs = {LOANS: silver.typed_loans}

    def absorb(self, batch: Frames, tag: str) -> None:
        table = self.lake.silver_loans
        updates_df = batch[LOANS]
        if all(self.name in (commit.tag or "") for commit in table.commits()):
            existing_df = updates_df.limit(0)
        else:
            existing_df = table.read(
                partial(having_keys, keys=updates_df.select("loan_id"))
            )
        merge_silver_loans(
            self.lake, existing_df, updates_df, self.book.clock, tag, writer=self.name
        )

    def catch_up(self) -> None:
        empty_df = self.read().limit(0)
        merge_silver_loans(
            self.lake, empty_df, empty_df, self.book.clock, None, writer=self.name
        )

    def read(self) -> DataFrame:
        return self.lake.silver_loans.read()


class _AffectedLoans:
    """The distinct loan IDs in the given DataFrames, used to prune tables bucketed by loan."""

    def __init__(self, *dfs: DataFrame):
        self.ids = union_all(df.select("loan_id") for df in dfs).distinct()
        self._buckets = collect_partition_values(self.ids, bucket_of("loan_id"))
        self._all_their_rows = partial(having_keys, keys=self.ids)

    def read(self, table: Table, row_filter: RowFilter | None = None) -> DataFrame:
        return table.only(self._buckets).read(row_filter or self._all_their_rows)

    def then_and_now(
        self, snapshot: KeyedTable, row_filter: RowFilter | None = None
    ) -> OldAndNew:
        return snapshot.only(self._buckets).then_and_now(
            row_filter or self._all_their_rows
        )


def _get_changed_loan_ids_by_status(loan_changes: DataFrame, status: str) -> DataFrame:
    """Return the IDs of changed loans whose old or new status is ``status``."""
    return loan_changes.filter(F.col("loan_status") == status).select("loan_id")


class _AdditiveMart(MaterializedResult):
    """A mart backed by totals that are additive across loans and a loan's dates or branches.

    Each batch aggregates the affected rows before and after its changes, then adds the signed
    delta to the stored totals.
    """

    key: Sequence[str]

    def __init__(self, view: DerivedView, mart: Table):
        super().__init__(view)
        empty_dfs = {
            name: table.only([]).read() for name, table in view.current.items()
        }
        name = view.own(f"{mart.path.rpartition('/')[2]}_sums")
        self.totals = self.lake.summed(
            name, self.sums(empty_dfs).schema, self.key, self.key[-1:]
        )
        self.tables = [mart, self.totals]

    @abstractmethod
    def sums(self, dfs: Frames) -> DataFrame:
        """Aggregate some or all of the current rows into totals per key."""

    @abstractmethod
    def affected(self, changes: Frames, before: Tables) -> Mapping[str, OldAndNew]:
        """Return each table's old and new rows whose totals the batch may change."""

    @abstractmethod
    def publish(self, deltas: DataFrame | None, tag: str) -> None:
        """Write the mart after adding ``deltas`` to its totals, or after a rebuild if ``None``."""

    def rebuild(self, tag: str) -> None:
        dfs = {name: table.read() for name, table in self.view.current.items()}
        self.totals.replace(self.sums(dfs), tag)
        self.publish(None, tag)

    def update(self, changes: Frames, before: Tables, tag: str) -> None:
        affected = self.affected(changes, before)
        old_totals = self.sums({name: df for name, (df, _) in affected.items()})
        new_totals = self.sums({name: df for name, (_, df) in affected.items()})
        deltas = summed([new_totals, negate_measures(old_totals, self.key)], self.key)
        self.totals.add(drop_zero_totals(deltas, self.key), tag)
        self.publish(self.totals.rows_tagged(tag), tag)

    def _paid_today(self, changes: Frames) -> DataFrame:
        return changes[PAYMENTS].filter(
            F.col("payment_date") == self.view.book.clock.today
        )

    def _payments_on(self, dates: Collection[object], before: Tables) -> OldAndNew:
        return [
            tables[PAYMENTS].only(dates).read()
            for tables in (before, self.view.current)
        ]


class Portfolio(_AdditiveMart):
    """The portfolio mart. Payments are reattributed when their loan changes lender or bucket."""

    key, daily = marts.PORTFOLIO_KEY, True

    def __init__(self, view: DerivedView):
        super().__init__(view, view.lake.portfolio)

    def sums(self, dfs: Frames) -> DataFrame:
        today = self.view.book.clock.today
        return marts.aggregate_portfolio(
            silver.with_aging_columns(dfs[LOANS], today), dfs[PAYMENTS], today
        )

    def affected(self, changes: Frames, before: Tables) -> Mapping[str, OldAndNew]:
        affected_loans = _AffectedLoans(changes[LOANS], self._paid_today(changes))
        return {
            LOANS: affected_loans.then_and_now(before[LOANS]),
            PAYMENTS: self._payments_on([self.view.book.clock.today], before),
        }

    def publish(self, deltas: DataFrame | None, tag: str) -> None:
        self.lake.portfolio.replace(marts.portfolio(self.totals.read()), tag)


class Scorecard(_AdditiveMart):
    """The agent scorecard mart.

    A call or payment affects one date for its loan. Closing or reopening a loan affects all of
    its dates.
    """

    key = marts.SCORECARD_KEY

    def __init__(self, view: DerivedView):
        super().__init__(view, view.lake.scorecard)

    def sums(self, dfs: Frames) -> DataFrame:
        return marts.aggregate_scorecard_totals(dfs[TALLIES], dfs[PAYMENTS], dfs[LOANS])

    def affected(self, changes: Frames, before: Tables) -> Mapping[str, OldAndNew]:
        loan_dates = union_all([changes[CALLS], changes[PAYMENTS]]).select(
            "loan_id", "report_date"
        )
        single_day_spans = loan_dates.selectExpr(
            "loan_id", "report_date first_day", "report_date last_day"
        )
        spans = union_all(
            [
                single_day_spans,
                _get_changed_loan_ids_by_status(changes[LOANS], "CLOSED"),
            ]
        )
        spans = materialize(compute_bounding_intervals(spans, "loan_id"), "spans")
        affected_loans = _AffectedLoans(spans)
        dates = collect_partition_values(loan_dates, "report_date")
        # Unchanged dates within a span have the same totals before and after, so their delta is zero.
        span_filter = partial(within_spans, spans=spans, key="loan_id")
        payments = self._payments_on(dates, before)
        return {
            TALLIES: affected_loans.then_and_now(
                before[TALLIES], partial(span_filter, day="call_date")
            ),
            PAYMENTS: [span_filter(df, day="payment_date") for df in payments],
            LOANS: affected_loans.then_and_now(before[LOANS]),
        }

    def publish(self, deltas: DataFrame | None, tag: str) -> None:
        """Overwrite only the dates whose totals changed, clearing any that no longer have calls."""
        if deltas is None:
            self.lake.scorecard.replace(marts.scorecard(self.totals.read()), tag)
            return
        dates = collect_partition_values(deltas, "report_date")
        date_col = F.col("report_date")
        date_literals = (
            ", ".join(f"DATE '{day}'" if day else "NULL" for day in dates) or "NULL"
        )
        is_changed = F.expr(f"report_date IN ({date_literals})") | (
            date_col.isNull() & (None in dates)
        )
        current_totals = self.totals.read(lambda df: df.filter(is_changed))
        self.lake.scorecard.replace_dates(marts.scorecard(current_totals), dates, tag)


class BranchSummary(_AdditiveMart):
    """The branch summary mart.

    A call affects only its own branch. A loan or payment change affects every branch with calls
    for that loan.
    """

    key, daily = marts.BRANCH_SUMS_KEY, True

    def __init__(self, view: DerivedView):
        super().__init__(view, view.lake.branch_summary)

    def sums(self, dfs: Frames) -> DataFrame:
        agents = self.view.book.agents
        today = self.view.book.clock.today
        return marts.aggregate_branch_totals(
            dfs[TALLIES], dfs[LOANS], dfs[PAYMENTS], agents, today
        )

    def affected(self, changes: Frames, before: Tables) -> Mapping[str, OldAndNew]:
        book = self.view.book
        calls = silver.with_branch(changes[CALLS], book.agents).select(
            "loan_id", "branch_id"
        )
        loans = (
            changes[LOANS]
            .select("loan_id")
            .union(self._paid_today(changes).select("loan_id"))
        )
        # A call always has a branch, so a null branch_id means all of the loan's branches.
        affected_keys = materialize(union_all([calls, loans]).distinct(), "reached")
        loan_branch_keys = affected_keys.filter("branch_id IS NOT NULL")
        loan_keys = affected_keys.filter("branch_id IS NULL").select("loan_id")
        affected_loans = _AffectedLoans(affected_keys)

        def filter_affected(df: DataFrame) -> DataFrame:
            with_branch_df = silver.with_branch(df, book.agents)
            return filter_by_any_keys(
                with_branch_df, loan_branch_keys, loan_keys
            ).select(df.columns)

        return {
            TALLIES: affected_loans.then_and_now(before[TALLIES], filter_affected),
            PAYMENTS: self._payments_on([book.clock.today], before),
            LOANS: affected_loans.then_and_now(before[LOANS]),
        }

    def publish(self, deltas: DataFrame | None, tag: str) -> None:
        today = self.view.book.clock.today
        summary = marts.branch_summary(self.totals.read(), today)
        publish_branch_summary(self.lake, summary, [today], tag)


class Worklist(MaterializedResult):
    """The worklist mart. A call affects its agent's row; a loan change affects all the loan's rows.

    Each commit tag ends with its as-of timestamp. When the clock advances, only the rows for
    calls that have passed the one-day follow-up threshold since then are rewritten.
    """

    daily = True

    def __init__(self, view: DerivedView):
        super().__init__(view)
        self.tables = [self.lake.worklist]

    def rebuild(self, tag: str) -> None:
        loans, tallies = (self.view.current[name].read() for name in (LOANS, TALLIES))
        worklist_df = self._rows(loans, tallies, self.view.book.customers)
        self.lake.worklist.replace(worklist_df, self._timed(tag))

    def age(self, tag: str) -> None:
        if not self.lake.worklist.last_tag.endswith(self._timed("")):
            current = self.view.current
            self.update(
                {name: current[name].only([]).read() for name in current}, current, tag
            )

    def update(self, changes: Frames, before: Tables, tag: str) -> None:
        current = self.view.current
        loan_keys = changes[LOANS].select("loan_id")
        calls = union_all([changes[CALLS], self._calls_turned_stale()])
        affected_loans = _AffectedLoans(calls, loan_keys)
        # Any call change can add or remove the placeholder row for a loan with no calls.
        placeholders = affected_loans.ids.withColumn("owner", F.lit(UNASSIGNED))
        loan_owner_keys = (
            self._with_owner(calls).select("loan_id", "owner").union(placeholders)
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            return filter_by_any_keys(
                self._with_owner(df), loan_owner_keys, loan_keys
            ).select(df.columns)

        tallies = materialize(
            affected_loans.read(current[TALLIES], filter_affected), "tallies"
        )
        unmatched_ids = affected_loans.ids.join(
            tallies.select("loan_id").distinct(), "loan_id", "left_anti"
        )
        other_agent_tallies = affected_loans.read(
            current[TALLIES], partial(having_keys, keys=unmatched_ids)
        )
        other_agent_loan_ids = other_agent_tallies.select("loan_id").distinct()
        loans = affected_loans.read(current[LOANS]).join(
            other_agent_loan_ids, "loan_id", "left_anti"
        )
        loans = materialize(loans, "loans")

        borrower_ids = loans.selectExpr("borrower_id AS customer_id")
        crm_records = having_keys(self.view.book.table("crm_raw"), borrower_ids)
        customers = silver.clean_customers(
            get_latest_versions(crm_records, "customer_id")
        )
        updates_df = self._rows(loans, tallies, customers)
        stale_keys = loan_owner_keys.toDF("loan_id", "agent_id")
        self.lake.worklist.merge(updates_df, self._timed(tag), removed=stale_keys)

    def _timed(self, tag: str) -> str:
        return f"{tag}@{to_micros(self.view.book.clock.now)}"

    def _calls_turned_stale(self) -> DataFrame:
        written_at = from_micros(int(self.lake.worklist.last_tag.rpartition("@")[2]))
        start, end = sorted(
            ts - FOLLOW_UP_AFTER for ts in (written_at, self.view.book.clock.now)
        )
        calls = (
            self.view.current[CALLS].only([start.date()] if start < end else []).read()
        )
        return calls.filter(F.col("call_start_time").between(start, end))

    def _with_owner(self, calls: DataFrame) -> DataFrame:
        with_branch_df = silver.with_branch(calls, self.view.book.agents)
        return with_branch_df.withColumn("owner", or_else("listed_agent", UNASSIGNED))

    def _rows(
        self, loans: DataFrame, tallies: DataFrame, customers: DataFrame
    ) -> DataFrame:
        book = self.view.book
        aged_loans = silver.with_aging_columns(loans, book.clock.today)
        return marts.worklist(aged_loans, tallies, book.agents, book.clock, customers)


class LenderPortfolio(DerivedView):
    """Maintains the lender portfolio mart."""

    name = "lender_portfolio"
    inputs = PAYMENT_INPUTS | streamed.loans("lender_id", *LOAN_TERM_COLUMNS)
    result_kinds = [Portfolio]


class DatedMarts(DerivedView):
    """Maintains the agent scorecard and branch summary marts."""

    name = "dated_marts"
    inputs = PAYMENT_INPUTS | CALL_TALLY_INPUTS | streamed.loans("loan_status")
    result_kinds, keeps_tallies = [Scorecard, BranchSummary], True
    untallied = ("last_call",)


class AgentWorklist(DerivedView):
    """Maintains the agent worklist mart."""

    name = "agent_worklist"
    inputs = CALL_TALLY_INPUTS | streamed.loans("borrower_id", *LOAN_TERM_COLUMNS)
    result_kinds, keeps_tallies = [Worklist], True
