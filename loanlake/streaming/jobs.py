"""Streaming job entry points.

Each job processes the data that has arrived in ``<arrivals_dir>/<table>/`` since its last run in
the same lake, and returns its stored result. Without ``arrivals_dir`` it replays the tables in
``data_dir`` as a stream. ``clock`` is a fixed time or a callable evaluated before each micro-batch.
To run a stream continuously, use its view's ``running`` context manager.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanlake.clock import PERIOD_END, Clock, MovingClock
from loanlake.session import run_concurrently, union_all
from loanlake.sources.book import Book
from loanlake.sources.changes import CHANGE_SOURCES, ChangeSource, daily_volumes
from loanlake.sources.lake import Lake
from loanlake.sources.live_book import open_lake
from loanlake.streaming.day_close import DayClose
from loanlake.streaming.intake import BronzeIngestion, PaymentFileIngestion
from loanlake.streaming.marts import (
    AgentWorklist,
    DatedMarts,
    LenderPortfolio,
    SilverLoans,
)
from loanlake.streaming.monitors import (
    CallConversion,
    CallWindows,
    PaymentReversals,
    RedialSessions,
)


def _open_job_context(
    spark: SparkSession, data_dir: str, lake_dir: str | None, clock: Clock | MovingClock
) -> tuple[Book, Lake, MovingClock]:
    get_clock = clock if callable(clock) else lambda: clock
    return *open_lake(spark, data_dir, lake_dir, get_clock()), get_clock


def stream_payment_files(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    inbox_dir: str | None = None,
    clock: Clock | MovingClock = PERIOD_END,
) -> DataFrame:
    """Validate and upsert the files in ``<inbox_dir>/payments/``, and return the daily totals."""
    return PaymentFileIngestion(
        *_open_job_context(spark, data_dir, lake_dir, clock)
    ).run(inbox_dir)


def stream_to_bronze(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    arrivals_dir: str | None = None,
    clock: Clock | MovingClock = PERIOD_END,
) -> DataFrame:
    """Ingest deduplicated changes from all five sources and return daily row counts per source."""
    job_context = _open_job_context(spark, data_dir, lake_dir, clock)

    def load(source: ChangeSource) -> DataFrame:
        return daily_volumes(
            source, BronzeIngestion(*job_context, source).run(arrivals_dir)
        )

    return union_all(
        run_concurrently(spark, [partial(load, source) for source in CHANGE_SOURCES])
    )


def stream_silver_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    arrivals_dir: str | None = None,
    clock: Clock | MovingClock = PERIOD_END,
) -> DataFrame:
    """Upsert the latest version of each loan into the silver loans table."""
    loans_df = SilverLoans(*_open_job_context(spark, data_dir, lake_dir, clock)).run(
        arrivals_dir
    )
    return loans_df.select(
        "loan_id",
        "borrower_id",
        "lender_id",
        "principal_amount",
        "total_paid",
        "loan_status",
        "due_date",
        "dpd_days",
        "loan_aging_bucket",
        "npa_flag",
        "overdue_amount",
        "etl_loaded_at",
    )


def stream_lender_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    arrivals_dir: str | None = None,
    clock: Clock | MovingClock = PERIOD_END,
) -> DataFrame:
    """Update the lender mart as loan and payment versions arrive."""
    return LenderPortfolio(*_open_job_context(spark, data_dir, lake_dir, clock)).run(
        arrivals_dir
    )


def stream_agent_worklist(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    arrivals_dir: str | None = None,
    clock: Clock | MovingClock = PERIOD_END,
) -> DataFrame:
    """Update agent worklists and follow-up flags as calls and loans arrive."""
    return AgentWorklist(*_open_job_context(spark, data_dir, lake_dir, clock)).run(
        arrivals_dir
    )


def stream_gold_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    arrivals_dir: str | None = None,
    clock: Clock | MovingClock = PERIOD_END,
) -> DataFrame:
    """Update the agent scorecard and branch summary, and return the scorecard."""
    return DatedMarts(*_open_job_context(spark, data_dir, lake_dir, clock)).run(
        arrivals_dir
    )


def stream_day_close(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    arrivals_dir: str | None = None,
    clock: Clock | MovingClock = PERIOD_END,
    replay_days_before: int = 2,
    replay_days_after: int = 1,
) -> DataFrame:
    """Update three marts across day boundaries and return their end-of-day totals.

    A replay covers the days around the clock's date and delivers each row on its load date.
    """
    view = DayClose(*_open_job_context(spark, data_dir, lake_dir, clock))
    if arrivals_dir:
        return view.run(arrivals_dir)
    offsets = range(-replay_days_before, replay_days_after + 1)
    return view.replay_days(
        [view.book.clock.today + timedelta(offset) for offset in offsets]
    )


def stream_call_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    arrivals_dir: str | None = None,
    clock: Clock | MovingClock = PERIOD_END,
) -> DataFrame:
    """Monitor total, successful and out-of-hours calls per branch in 15-minute windows."""
    return CallWindows(*_open_job_context(spark, data_dir, lake_dir, clock)).run(
        arrivals_dir
    )


def stream_redial_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    arrivals_dir: str | None = None,
    clock: Clock | MovingClock = PERIOD_END,
) -> DataFrame:
    """Group each loan's calls into redial sessions and flag whether each session connected."""
    return RedialSessions(*_open_job_context(spark, data_dir, lake_dir, clock)).run(
        arrivals_dir
    )


def stream_call_conversion(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    arrivals_dir: str | None = None,
    clock: Clock | MovingClock = PERIOD_END,
) -> DataFrame:
    """Match successful calls to payments made on the same loan within three days."""
    return CallConversion(*_open_job_context(spark, data_dir, lake_dir, clock)).run(
        arrivals_dir
    )


def stream_payment_reversals(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_dir: str | None = None,
    arrivals_dir: str | None = None,
    clock: Clock | MovingClock = PERIOD_END,
) -> DataFrame:
    """Emit one alert each time a payment's status changes from successful to failed or bounced."""
    return PaymentReversals(*_open_job_context(spark, data_dir, lake_dir, clock)).run(
        arrivals_dir
    )
