from __future__ import annotations

import os
import random
import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pytest

from loanlake import Clock
from loanlake.plain_sql import build_statement
from loanlake.plans import gold, silver
from loanlake.sources.book import Book
from loanlake.sources.lake import Lake
from loanlake.sources.tables import PART, WHOLE, KeyedTable, bucket_of
from loanlake.streaming import jobs
from loanlake.streaming.day_close import CLOSING_TOTALS, DayClose
from loanlake.streaming.monitors import CallWindows
from tests.books import parse_utc, write_table
from tests.compare import (
    assert_matches_sql,
    assert_frames_equal,
    collect_by_key,
    rows_of,
    run_sql,
)

STREAMING_TABLES = (
    "loans_raw",
    "payments_raw",
    "calls_raw",
    "messages_raw",
    "crm_interactions",
)


@pytest.fixture
def arrivals(tmp_path):
    """Delivers rows to the arrivals folder, and returns the options that read from it."""
    folder = tmp_path / "arrivals"

    def deliver(**tables) -> dict[str, str]:
        for table, rows in tables.items():
            number = len(list(folder.glob(f"{table}/*")))
            unfinished = folder / table / "_unfinished"
            write_table(unfinished, table, rows)
            unfinished.rename(folder / table / f"{number}.parquet")
        return {"arrivals_dir": str(folder), "lake_dir": str(tmp_path / "lake")}

    return deliver


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_to_bronze,
        jobs.stream_silver_latest,
        jobs.stream_lender_portfolio,
        jobs.stream_agent_worklist,
        jobs.stream_gold_refresh,
        jobs.stream_call_windows,
        jobs.stream_redial_sessions,
        jobs.stream_call_conversion,
    ],
    ids=lambda job: job.__name__,
)
def test_any_order_replays_and_stops_give_the_batch_result(
    spark, awkward_dir, awkward_tables, arrivals, with_stops, job
):
    shuffled = {table: list(awkward_tables[table]) for table in STREAMING_TABLES}
    for rows in shuffled.values():
        random.Random(5).shuffle(rows)

    def deliver(start: float, end: float) -> dict[str, str]:
        def share(rows: list) -> list:
            return rows[int(start * len(rows)) : int(end * len(rows))]

        return arrivals(**{table: share(rows) for table, rows in shuffled.items()})

    job(spark, awkward_dir, **deliver(0, 0.5))
    job(spark, awkward_dir, **deliver(0.4, 0.97))
    options = deliver(0.95, 1)
    result = with_stops(lambda: job(spark, awkward_dir, **options))
    assert_matches_sql(result, awkward_dir, job.__name__)
    if job is jobs.stream_gold_refresh:
        branches = Lake(spark, options["lake_dir"]).branch_summary.read()
        assert_matches_sql(branches, awkward_dir, "manager_branch_summary")


@pytest.mark.parametrize(
    "job", [jobs.stream_payment_reversals, jobs.stream_payment_files]
)
def test_a_stopped_replay_resumes(spark, awkward_dir, lake_dir, with_stops, job):
    result = with_stops(lambda: job(spark, awkward_dir, lake_dir=lake_dir))
    assert_matches_sql(result, awkward_dir, job.__name__)


@pytest.mark.parametrize(
    ("stream", "batch"),
    [
        (jobs.stream_silver_latest, silver.silver_loans),
        (jobs.stream_lender_portfolio, gold.lender_portfolio_summary),
        (jobs.stream_agent_worklist, gold.agent_assigned_loans),
    ],
)
def test_results_age_with_the_clock(
    spark, awkward_dir, awkward_tables, arrivals, stream, batch
):
    options = arrivals(**{table: awkward_tables[table] for table in STREAMING_TABLES})
    stream(spark, awkward_dir, **options)
    tomorrow = Clock.end_of(date(2025, 7, 1))
    aged = stream(spark, awkward_dir, clock=tomorrow, **options)
    assert_frames_equal(
        aged, batch(spark, awkward_dir, clock=tomorrow).select(aged.columns)
    )


def make_call(call_id: str, start: str, loaded: str = "2025-06-10") -> dict:
    return dict(
        call_id=call_id,
        loan_id="L",
        call_start_time=start,
        etl_loaded_at=parse_utc(loaded),
    )


def test_a_view_can_run_continuously(spark, empty_dir, arrivals):
    options = arrivals(calls_raw=[make_call("a", "2025-06-01 09:14:59")])
    view = CallWindows(Book(spark, empty_dir), Lake(spark, options["lake_dir"]))
    with view.running(options["arrivals_dir"]) as settle:
        settle()
        assert collect_by_key(view.read(), "window_start", "calls") == {
            datetime(2025, 6, 1, 9): 1
        }
        arrivals(calls_raw=[make_call("a", "2025-06-01 09:15:00", loaded="2025-06-11")])
        settle()
        assert collect_by_key(view.read(), "window_start", "calls") == {
            datetime(2025, 6, 1, 9, 15): 1
        }


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_agent_worklist,
        jobs.stream_gold_refresh,
        jobs.stream_call_windows,
        jobs.stream_redial_sessions,
        jobs.stream_call_conversion,
    ],
    ids=lambda job: job.__name__,
)
def test_a_new_call_on_the_house_account_opens_only_its_own_partitions(
    spark, book, arrivals, job
):
    reached = {"call_status": "completed", "call_duration_sec": "60", "agent_id": "A"}
    days = {f"2025-06-{day:02}": "L" if day % 2 else f"M{day}" for day in range(1, 12)}
    history = {
        "loans_raw": [
            {"loan_id": loan, "loan_status": "active"} for loan in set(days.values())
        ],
        "calls_raw": [
            make_call(d, f"{d} 09:00:00") | reached | {"loan_id": days[d]} for d in days
        ],
        "payments_raw": [
            {
                "payment_id": d,
                "loan_id": days[d],
                "payment_date": d,
                "amount": "5",
                "status": "ok",
            }
            for d in days
        ],
    }
    new_call = make_call("new", "2025-06-30 09:00:00") | reached
    everything = history | {"calls_raw": [*history["calls_raw"], new_call]}
    data = book(agents=[{"agent_id": "A"}], **everything)
    options = arrivals(**history)
    job(spark, data, **options)

    # All other stored partitions are corrupted on purpose, so that reading one would fail.
    [(bucket,)] = rows_of(
        spark.sql("SELECT 'L' AS loan_id").select(bucket_of("loan_id"))
    )
    stored = Path(options["lake_dir"], "streams").glob("*/*/*/*=*/*.parquet")
    others = [file for file in stored if file.parent.name != f"bucket={bucket}"]
    assert len(others) >= len(days)
    for file in others:
        file.write_bytes(b"not to be read")
    assert_matches_sql(
        job(spark, data, **arrivals(calls_raw=[new_call])), data, job.__name__
    )


def test_a_running_stream_ages_rows_by_the_hour_and_crosses_midnight(
    spark, empty_dir, arrivals
):
    loan = {"loan_status": "active", "due_date": "2025-04-01", "principal_amount": "9"}
    options = arrivals(
        loans_raw=[loan | {"loan_id": "L"}, loan | {"loan_id": "never called"}],
        calls_raw=[make_call("a", "2025-06-29 12:00:00")],
    )
    lake = Lake(spark, options["lake_dir"])
    times = [parse_utc("2025-06-30 12:00:00")]
    view = DayClose(Book(spark, empty_dir), lake, lambda: Clock(times[-1]))

    def state_of_loan() -> tuple:
        return collect_by_key(
            lake.worklist.read(), "loan_id", "dpd_days", "followup_due"
        )["L"]

    with view.running(options["arrivals_dir"]) as settle:
        settle()
        assert state_of_loan() == (90, False)
        times.append(parse_utc("2025-06-30 12:00:01"))
        settle()
        assert state_of_loan() == (90, True)
        built, flipped = lake.worklist.commits()
        assert (built.kind, flipped.kind) == (WHOLE, PART)
        assert {row.loan_id for row in lake.worklist.rows_of([flipped]).collect()} == {
            "L"
        }

        times.append(parse_utc("2025-07-01 00:00:05"))
        arrivals(
            calls_raw=[make_call("late", "2025-06-30 23:00:00", loaded="2025-07-01")]
        )
        settle()
        assert state_of_loan() == (91, False)
    assert collect_by_key(view.read(), "mart", "close_date", "flagged_count") == {
        "lender_portfolio_summary": (date(2025, 6, 30), 0),
        "agent_assigned_loans": (date(2025, 6, 30), 2),
        "manager_branch_summary": (date(2025, 6, 30), 0),
    }
    pending = collect_by_key(
        lake.branch_summary.read(), "report_date", "followups_pending"
    )
    assert pending == {date(2025, 6, 30): 0, date(2025, 7, 1): 1}


def test_each_close_equals_the_batch_marts_of_what_had_arrived(
    spark, awkward_dir, awkward_tables, book, lake_dir, monkeypatch
):
    def expected(day: date) -> pa.Table:
        def arrived(row: dict) -> bool:
            return row["etl_loaded_at"].date() <= day or day == date(2025, 7, 1)

        streamed = {
            name: list(filter(arrived, awkward_tables[name]))
            for name in STREAMING_TABLES[:3]
        }
        totals = " UNION ALL ".join(
            f"""SELECT DATE '2025-06-30' AS close_date, '{mart}' AS mart, {owner} AS owner_id,
                    sum({flagged}::BIGINT)::BIGINT AS flagged_count,
                    sum({amount})::DECIMAL(25,2) AS total_amount
                FROM ({build_statement(mart)}) GROUP BY {owner}"""
            for mart, (owner, flagged, amount) in CLOSING_TOTALS.items()
        )
        moved = re.sub(
            "2025-06-(29|30)", lambda d: str(day - timedelta(30 - int(d[1]))), totals
        )
        return run_sql(book(**awkward_tables | streamed), moved)

    follow = DayClose._follow

    def stop_in_second_batch(view: DayClose, changes, tag: str) -> None:
        if tag == "batch-1":
            raise RuntimeError("stopped on purpose")
        follow(view, changes, tag)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(DayClose, "_follow", stop_in_second_batch)
        jobs.stream_day_close(spark, awkward_dir, lake_dir=lake_dir)
    closes = pa.concat_tables(
        expected(date(2025, 6, 28) + timedelta(n)) for n in range(4)
    )
    for _ in range(2):
        assert_frames_equal(
            jobs.stream_day_close(spark, awkward_dir, lake_dir=lake_dir), closes
        )


def test_a_stale_version_leaves_silver_that_a_batch_job_built(spark, book, arrivals):
    days = ("2025-06-01", "2025-06-02")
    stale, newer = (
        {"loan_id": "L", "lender_id": n, "etl_loaded_at": parse_utc(n)} for n in days
    )
    data = book(loans_raw=[newer])
    options = arrivals(loans_raw=[stale])
    silver.silver_loans(spark, data, lake_dir=options["lake_dir"])
    stored = jobs.stream_silver_latest(spark, data, **options)
    assert collect_by_key(stored, "loan_id", "lender_id") == {"L": newer["lender_id"]}


def test_a_date_left_without_calls_is_cleared(spark, empty_dir, arrivals):
    for version in (
        make_call("K", "never"),
        make_call("K", "2025-06-02 09:00:00", "2025-06-11"),
    ):
        scorecard = jobs.stream_gold_refresh(
            spark, empty_dir, **arrivals(calls_raw=[version])
        )
    assert collect_by_key(scorecard, "report_date", "total_calls") == {
        date(2025, 6, 2): 1
    }


def test_a_late_call_joins_two_bursts_and_its_correction_parts_them(
    spark, empty_dir, arrivals
):
    def bursts(*calls: dict) -> list[int]:
        sessions = jobs.stream_redial_sessions(
            spark, empty_dir, **arrivals(calls_raw=calls)
        )
        return [row.calls for row in sessions.orderBy("session_start").collect()]

    assert bursts(
        make_call("a", "2025-06-01 09:00:00"), make_call("c", "2025-06-01 09:50:00")
    ) == [1, 1]
    assert bursts(make_call("b", "2025-06-01 09:25:00")) == [3]
    assert bursts(make_call("b", "2025-06-01 09:30:00", "2025-06-11")) == [1, 2]


def test_bronze_stamps_each_batch_and_refuses_a_missing_column(
    spark, empty_dir, arrivals
):
    jobs.stream_to_bronze(
        spark, empty_dir, **arrivals(calls_raw=[make_call("a", ""), make_call("b", "")])
    )
    options = arrivals(calls_raw=[make_call("b", ""), make_call("c", "")], loans_raw=[])
    jobs.stream_to_bronze(spark, empty_dir, **options)

    bronze = Path(options["lake_dir"], "bronze")
    stamps = collect_by_key(
        spark.read.parquet(f"{bronze}/*/streamed/*"), "call_id", "batch_loaded_at"
    )
    assert stamps["a"] == stamps["b"] < stamps["c"]
    assert [folder.name for folder in bronze.iterdir()] == ["calls_raw"]

    narrow = Path(options["arrivals_dir"], "calls_raw", "too narrow.parquet")
    write_table(narrow, "calls_raw", [make_call("d", "")], drop=["agent_id"])
    with pytest.raises(Exception, match="lack required columns: agent_id"):
        jobs.stream_to_bronze(spark, empty_dir, **options)


def test_payment_files_apply_by_arrival_not_by_pickup(
    spark, empty_dir, tmp_path, lake_dir
):
    (tmp_path / "payments").mkdir()

    def deliver(name: str, text: str, arrived: datetime) -> list[tuple]:
        file = tmp_path / "payments" / name
        file.write_text(f"payment_id,loan_id,payment_date,status,amount{text}")
        os.utime(file, (arrived.timestamp(), arrived.timestamp()))
        options = {"lake_dir": lake_dir, "inbox_dir": str(tmp_path)}
        return rows_of(jobs.stream_payment_files(spark, empty_dir, **options))

    day = date(2025, 6, 2)
    assert deliver("later.csv", f"\nP,L,{day},ok,20", parse_utc("2025-06-30")) == [
        (day, "SUCCESS", 1, 20)
    ]
    earlier = ",gateway_status\nP,L,2025-06-01,ok,10,nsf"
    assert deliver("earlier.csv", earlier, parse_utc("2025-06-01")) == [
        (day, "BOUNCED", 1, 20)
    ]


def test_conversions_are_matched_again_by_one_span_per_loan(
    spark, book, arrivals, monkeypatch
):
    reached = {"call_status": "completed", "call_duration_sec": "60"}
    calls = [
        make_call(f"c{day}", f"2025-06-{day} 09:00:00") | reached
        for day in range(10, 25)
    ]
    receipt = {"loan_id": "L", "amount": "5", "status": "ok"}
    paid = [
        receipt | {"payment_id": d, "payment_date": f"2025-06-{d}"}
        for d in ("16", "13", "23")
    ]
    data = book(calls_raw=calls, payments_raw=paid)
    jobs.stream_call_conversion(
        spark, data, **arrivals(calls_raw=calls, payments_raw=paid[:1])
    )

    plans, merge = [], KeyedTable.merge

    def noting_the_plan(table, rows, *args, **options) -> None:
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        merge(table, rows, *args, **options)

    monkeypatch.setattr(KeyedTable, "merge", noting_the_plan)
    result = jobs.stream_call_conversion(spark, data, **arrivals(payments_raw=paid[1:]))
    assert_matches_sql(result, data, "stream_call_conversion")
    assert plans and not [plan for plan in plans if "explode(sequence(" in plan]
