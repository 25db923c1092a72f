"""Streaming monitors for call and payment activity."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.analytics.contacts import REDIAL_GAP, sessionize_redials
from loanlake.analytics.payments import RESPONSE_DAYS, compute_call_conversion
from loanlake.functions.lending import is_missed
from loanlake.functions.measures import sum_or_zero
from loanlake.operators.joins import having_keys, join_lookup, within_spans
from loanlake.operators.ordered import SegmentedWindow
from loanlake.operators.silver import filter_successful_payments, with_branch
from loanlake.operators.versions import LOADED_AT, get_latest_versions
from loanlake.scratch import materialize
from loanlake.sources.tables import (
    KeyedTable,
    RowFilter,
    Table,
    bucket_of,
    collect_partition_values,
)
from loanlake.streaming import streamed
from loanlake.streaming.runner import Frames, VersionView
from loanlake.streaming.state import WEIGHT, DerivedView, MaterializedResult, Tables
from loanlake.streaming.streamed import CALLS, DATE_COLUMN_BY_TABLE, PAYMENTS

_DIALLED_CALL_COLUMNS = (
    "loan_id",
    "agent_id",
    "call_date",
    "call_start_time",
    "call_success_flag",
)


class _CallWindowResult(MaterializedResult):
    """Windowed call totals, rebuilt daily because agents' branches are assumed fixed for a day."""

    daily = True

    def __init__(self, view: DerivedView):
        super().__init__(view)
        schema = """
            branch_id string, window_start timestamp, calls bigint, calls_successful bigint,
            calls_outside_hours bigint, talk_seconds bigint"""
        self.table = self.lake.summed(
            view.own("windows"), schema, ["branch_id", "window_start"]
        )
        self.tables = [self.table]

    def rebuild(self, tag: str) -> None:
        calls = self.view.current[CALLS].read()
        self.table.replace(self._sums(calls.withColumn(WEIGHT, F.lit(1))), tag)

    def update(self, changes: Frames, before: Tables, tag: str) -> None:
        self.table.add(self._sums(changes[CALLS]), tag)

    def _sums(self, calls: DataFrame) -> DataFrame:
        window = F.window("call_start_time", "15 minutes")
        return (
            with_branch(calls, self.view.book.agents)
            .withColumn("window_start", window["start"])
            .groupBy(*self.table.key)
            .agg(
                sum_or_zero(WEIGHT).alias("calls"),
                sum_or_zero(WEIGHT, F.col("call_success_flag")).alias(
                    "calls_successful"
                ),
                sum_or_zero(WEIGHT, ~F.col("is_within_hours")).alias(
                    "calls_outside_hours"
                ),
                sum_or_zero(F.col(WEIGHT) * F.col("call_duration_sec")).alias(
                    "talk_seconds"
                ),
            )
        )


class CallWindows(DerivedView):
    """Call volume per branch in 15-minute tumbling windows.

    A corrected call is retracted from its previous window.
    """

    name = "call_windows"
    inputs = streamed.calls(
        *_DIALLED_CALL_COLUMNS, "call_duration_sec", "is_within_hours"
    )
    result_kinds = [_CallWindowResult]


class _RedialSessionResult(MaterializedResult):
    def __init__(self, view: DerivedView):
        super().__init__(view)
        schema = """
            loan_id string, session_start timestamp, last_call_at timestamp, calls bigint,
            agents bigint, reached boolean"""
        self.table = self.lake.keyed(
            view.own("sessions"), schema, ["last_call_at", "loan_id"]
        )
        self.tables = [self.table]

    def rebuild(self, tag: str) -> None:
        sessions = sessionize_redials(self.view.current[CALLS].read())
        self.table.replace(sessions.repartitionByRange(*self.table.key), tag)

    def update(self, changes: Frames, before: Tables, tag: str) -> None:
        """Re-sessionize each loan's calls from the first session its earliest change can affect."""
        change_times = (
            changes[CALLS].selectExpr("loan_id", "call_start_time AS since").dropna()
        )
        session_cutoffs = change_times.withColumn("since", F.col("since") - REDIAL_GAP)
        stale_sessions = materialize(
            self.table.read(_build_since_filter(session_cutoffs, "last_call_at")),
            "reopened",
        )
        call_cutoffs = change_times.union(
            stale_sessions.select("loan_id", "session_start")
        )

        calls = self.view.current[CALLS].read()
        recent_calls = calls.filter(
            F.col("report_date") >= F.to_date(_min_since_literal(call_cutoffs))
        )
        new_sessions = sessionize_redials(
            _build_since_filter(call_cutoffs, "call_start_time")(recent_calls)
        )
        self.table.merge(new_sessions, tag, removed=stale_sessions)


def _min_since_literal(cutoffs: DataFrame) -> Column:
    """Return the minimum ``since`` as a literal, so that scans can use it to skip files."""
    micros = cutoffs.agg(F.min(F.unix_micros("since"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def _build_since_filter(cutoffs: DataFrame, time_col: str) -> RowFilter:
    """Build a filter for rows whose ``time_col`` is at or after their loan's earliest ``since``."""
    is_recent = F.col(time_col) >= _min_since_literal(cutoffs)
    loan_cutoffs = cutoffs.groupBy("loan_id").agg(F.min("since").alias("since"))
    return lambda df: (
        join_lookup(df.filter(is_recent), loan_cutoffs, "loan_id", "inner")
        .filter(F.col(time_col) >= F.col("since"))
        .drop("since")
    )


class RedialSessions(DerivedView):
    """Call sessions per loan. A late or corrected call can merge two sessions or split one."""

    name = "redial_sessions"
    inputs = streamed.calls(*_DIALLED_CALL_COLUMNS)
    result_kinds = [_RedialSessionResult]


class _CallConversionResult(MaterializedResult):
    def __init__(self, view: DerivedView):
        super().__init__(view)
        schema = """
            call_id string, loan_id string, call_date date, payments bigint,
            amount_paid decimal(25,2), first_payment_date date"""
        self.table = self.lake.keyed(view.own("conversions"), schema, ["call_id"])
        self.tables = [self.table]

    def rebuild(self, tag: str) -> None:
        calls, payments = (self.view.current[name].read() for name in (CALLS, PAYMENTS))
        self.table.replace(compute_call_conversion(calls, payments), tag)

    def update(self, changes: Frames, before: Tables, tag: str) -> None:
        """Recompute conversions only for each loan's affected date ranges."""
        lookback_spans = filter_successful_payments(changes[PAYMENTS]).selectExpr(
            "loan_id",
            f"payment_date - {RESPONSE_DAYS} AS first_day",
            "payment_date AS last_day",
        )
        successful_calls = changes[CALLS].filter("call_success_flag")
        call_spans = lookback_spans.union(
            successful_calls.select("loan_id", "call_date", "call_date")
        ).dropna()
        payment_spans = call_spans.withColumn(
            "last_day", F.date_add("last_day", RESPONSE_DAYS)
        )
        conversions = compute_call_conversion(
            self._on(CALLS, call_spans), self._on(PAYMENTS, payment_spans)
        )
        self.table.merge(
            conversions, tag, removed=successful_calls.filter(f"{WEIGHT} < 0")
        )

    def _on(self, table_name: str, spans: DataFrame) -> DataFrame:
        bound_cols = ["first_day", "last_day"]
        dates = collect_partition_values(
            spans.select(bound_cols).distinct(), F.explode(F.sequence(*bound_cols))
        )
        df = self.view.current[table_name].only(dates).read()
        return within_spans(df, spans, "loan_id", DATE_COLUMN_BY_TABLE[table_name])


class CallConversion(DerivedView):
    """Payments made after each successful call. Calls and payments may arrive in either order."""

    name = "call_conversion"
    inputs = streamed.calls(
        "loan_id", "call_date", "call_success_flag"
    ) | streamed.payments("loan_id", "payment_date", "amount", "payment_status")
    result_kinds = [_CallConversionResult]


class PaymentReversals(VersionView):
    """Emits an alert for every successful payment whose next version is failed or bounced.

    Batches must arrive in load order: a version older than one already seen is ignored.
    """

    name = "payment_reversals"
    inputs = streamed.payments("loan_id", "amount", "payment_status")

    @cached_property
    def alerts(self) -> Table:
        schema = """
            payment_id string, reversed_at timestamp, new_status string, succeeded_at timestamp,
            loan_id string, amount decimal(15,2)"""
        return self.lake.table(self.own("alerts"), schema)

    @cached_property
    def last_seen(self) -> KeyedTable:
        schema = """
            payment_id string, loan_id string, amount decimal(15,2), payment_status string,
            etl_loaded_at timestamp"""
        key = "payment_id"
        return self.lake.keyed(self.own("last_seen"), schema, [key], bucket_by=key)

    def absorb(self, batch: Frames, tag: str) -> None:
        version = F.struct(LOADED_AT, "payment_status", "loan_id", "amount")
        payment_ids = batch[PAYMENTS].select("payment_id")
        pruned_table = self.last_seen.only(
            collect_partition_values(payment_ids, bucket_of("payment_id"))
        )
        existing_df = pruned_table.read(partial(having_keys, keys=payment_ids)).select(
            "payment_id", version.alias("held")
        )
        window = SegmentedWindow(["payment_id"], [LOADED_AT])
        new_versions = window.split(
            join_lookup(batch[PAYMENTS].distinct(), existing_df, "payment_id").filter(
                f"held IS NULL OR {LOADED_AT} > held.{LOADED_AT}"
            )
        )
        reversals = (
            window.look_back(new_versions, maxima={"previous": version})
            .withColumn("previous", F.coalesce("previous", "held"))
            .filter(is_missed(F.col("payment_status")))
            .filter("previous.payment_status = 'SUCCESS'")
            .selectExpr(
                "payment_id",
                f"{LOADED_AT} AS reversed_at",
                "payment_status AS new_status",
                f"previous.{LOADED_AT} AS succeeded_at",
                "previous.loan_id",
                "previous.amount",
            )
        )
        # Write alerts first: once last_seen is updated, a retried batch would find no reversals.
        self.alerts.append(reversals, tag)
        self.last_seen.merge(get_latest_versions(new_versions, "payment_id"), tag)

    def read(self) -> DataFrame:
        return self.alerts.read()
