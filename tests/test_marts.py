from __future__ import annotations

import json
from datetime import date
from pathlib import Path

import pytest

from loanlake import Clock
from loanlake.plans import dashboards, gold, quality, silver
from loanlake.quality.audits import check_primary_key
from loanlake.session import create_local_df
from loanlake.sources.lake import Lake
from tests.books import TODAY, days_ago
from tests.compare import assert_matches_sql, collect_by_key, rows_of


def make_call(call_id: str, loan_id: str, start_time: str, agent_id: str = "A") -> dict:
    return {
        "call_id": call_id,
        "loan_id": loan_id,
        "agent_id": agent_id,
        "call_start_time": start_time,
    }


def make_payment(payment_id: str, amount: str, status: str = "ok") -> dict:
    return {
        "payment_id": payment_id,
        "loan_id": "L",
        "amount": amount,
        "payment_date": days_ago(0),
        "status": status,
    }


@pytest.fixture
def one_loan(book) -> str:
    return book(
        loans_raw=[
            {"loan_id": "L", "principal_amount": "1000", "loan_status": "active"}
        ],
        payments_raw=[make_payment("p", "10"), make_payment("q", "20", "failed")],
        calls_raw=[
            make_call("a", "L", f"{TODAY} 09:00:00"),
            make_call("b", "L", f"{TODAY} 10:00:00"),
        ],
        agents=[{"agent_id": "A", "branch_id": "B"}],
    )


def test_portfolio_summary_fans_out_loans_only_in_legacy_join(spark, one_loan):
    columns = (
        "total_loans_count",
        "total_principal_disbursed",
        "total_collected_today",
    )
    summary_df = gold.lender_portfolio_summary(spark, one_loan)
    legacy_df = gold.lender_portfolio_summary_joined(spark, one_loan)
    assert rows_of(summary_df.select(*columns)) == [(1, 1000, 30)]
    assert rows_of(legacy_df.select(*columns)) == [(2, 2000, 30)]


def test_agent_performance_fans_out_calls_only_in_legacy_join(spark, one_loan):
    performance_df = gold.hr_agent_performance_daily(spark, one_loan)
    legacy_df = gold.hr_agent_performance_daily_joined(spark, one_loan)
    assert rows_of(performance_df.select("total_calls", "amount_collected")) == [
        (2, 30)
    ]
    assert rows_of(legacy_df.select("total_calls", "amount_collected")) == [(4, 60)]


def test_legacy_branch_summary_counts_call_payment_pairs(spark, one_loan):
    legacy_df = gold.manager_branch_summary_joined(spark, one_loan)
    assert collect_by_key(
        legacy_df, "branch_id", "total_calls_made", "collection_today"
    ) == {"B": (4, 60)}


def test_lifetime_collections_and_nested_buckets_for_single_loan(spark, one_loan):
    lifetime_df = gold.lender_portfolio_all_time(spark, one_loan)
    assert rows_of(
        lifetime_df.select("total_collected", "total_collected_success")
    ) == [(30, 10)]
    [(lender, loan_count, [bucket])] = rows_of(
        dashboards.lender_bucket_array(spark, one_loan)
    )
    assert (lender, loan_count, *bucket.values()) == ("unknown", 1, "CURRENT", 1, 1000)


def test_borrower_call_defers_followup_on_all_their_loans_for_24_hours(spark, book):
    borrower_by_loan = {"L": "C", "M": "C", "lapsed": "D", "uncalled": "E"}
    call_times = {"C": f"{days_ago(1)} 23:59:59", "D": f"{days_ago(1)} 23:59:58"}
    data_dir = book(
        loans_raw=[
            {"loan_id": loan, "borrower_id": borrower, "loan_status": "active"}
            for loan, borrower in borrower_by_loan.items()
        ],
        calls_raw=[
            make_call(c, "elsewhere", time) | {"customer_id": c}
            for c, time in call_times.items()
        ],
    )
    worklist_df = gold.agent_loans_by_borrower(spark, data_dir)
    assert collect_by_key(worklist_df, "loan_id", "agent_id", "followup_due") == {
        "L": ("A", False),
        "M": ("A", False),
        "lapsed": ("A", True),
        "uncalled": ("unassigned", True),
    }


def test_unanswered_worklist_uses_only_latest_call_per_loan(spark, book):
    statuses = {
        ("L", 8): "busy",
        ("L", 9): "No_Answer",
        ("M", 8): "no_answer",
        ("M", 9): "busy",
    }
    data_dir = book(
        loans_raw=[{"loan_id": "L", "loan_status": "active"}, {"loan_id": "M"}],
        calls_raw=[
            make_call(f"{loan}{hour}", loan, f"2025-06-01 0{hour}:00:00")
            | {"call_status": status}
            for (loan, hour), status in statuses.items()
        ],
    )
    assert collect_by_key(
        dashboards.unanswered_worklist(spark, data_dir), "loan_id", "total_loans"
    ) == {"L": 1}
    assert rows_of(dashboards.agent_worklist_totals(spark, data_dir)) == [
        ("unassigned", 2, 1)
    ]


def test_collections_can_be_filtered_to_successful_payments(spark, one_loan):
    summary_df = gold.manager_branch_summary(
        spark, one_loan, payment_statuses=["SUCCESS"]
    )
    assert collect_by_key(summary_df, "branch_id", "collection_today") == {"B": 10}


def test_followup_is_due_after_24_hours(spark, book):
    loan_ids = ("a day", "longer", "never")
    data_dir = book(
        loans_raw=[
            {"loan_id": loan_id, "loan_status": "active"} for loan_id in loan_ids
        ],
        calls_raw=[
            make_call("a", "a day", "2025-06-29 23:59:59"),
            make_call("b", "longer", "2025-06-29 23:59:58"),
        ],
        agents=[{"agent_id": "A"}],
    )
    worklist_df = gold.agent_assigned_loans(spark, data_dir)
    assert collect_by_key(worklist_df, "loan_id", "agent_id", "followup_due") == {
        "a day": ("A", False),
        "longer": ("A", True),
        "never": ("unassigned", True),
    }


def test_branch_summary_overwrites_only_its_report_date(spark, one_loan, lake_dir):
    for day in (date(2025, 7, 1), date(2025, 7, 2), date(2025, 7, 2)):
        gold.manager_branch_summary(
            spark, one_loan, lake_dir=lake_dir, clock=Clock.end_of(day)
        )
    stored_df = Lake(spark, lake_dir).branch_summary.read()
    pending = collect_by_key(stored_df, "report_date", "followups_pending")
    assert pending == {date(2025, 7, 1): 0, date(2025, 7, 2): 2}


def test_backfill_rerun_removes_stale_dates(spark, book, lake_dir):
    for first_call_time, expected_days in (
        ("2025-06-27 09:00:00", 4),
        ("2025-06-29 09:00:00", 2),
    ):
        data_dir = book(calls_raw=[make_call("a", "L", first_call_time)])
        assert (
            gold.branch_summary_backfill(spark, data_dir, lake_dir=lake_dir).count()
            == expected_days
        )


def test_failed_quality_gate_preserves_last_valid_marts(
    spark, book, one_loan, lake_dir
):
    row_counts = collect_by_key(
        gold.gold_rebuild(spark, one_loan, lake_dir=lake_dir), "mart", "row_count"
    )
    invalid_dir = book(
        loans_raw=[{"loan_id": "L"}, {"loan_id": " "}],
        payments_raw=[make_payment("p", "1")],
        calls_raw=[make_call("a", "L", "")],
    )
    blocked_df = gold.gold_rebuild(spark, invalid_dir, lake_dir=lake_dir)
    assert set(row_counts.values()) == {1}
    assert collect_by_key(
        blocked_df, "mart", "gate_passed", "row_count"
    ) == dict.fromkeys(row_counts, (False, 1))


def test_primary_key_check_counts_blank_and_duplicate_keys(spark):
    df = create_local_df(
        spark, [("a",), ("a",), ("a",), ("b",), (" ",), (None,)], "id string"
    )
    assert rows_of(check_primary_key(df, "id")) == [(6, 2, 2, False)]


def test_export_writes_plain_json_and_overwrites_previous_export(
    spark, one_loan, lake_dir
):
    gold.gold_json_export(spark, one_loan, lake_dir=lake_dir)
    later_clock = Clock.end_of(date(2025, 7, 1))
    assert (
        gold.gold_json_export(
            spark, one_loan, lake_dir=lake_dir, clock=later_clock
        ).count()
        == 1
    )

    export_dir = Path(Lake(spark, lake_dir).branch_export.commits()[-1].path)
    record = json.loads("".join(file.read_text() for file in export_dir.glob("*.json")))
    assert record["report_date"] == "2025-07-01"
    assert record["collection_today"] == 0
    assert record["avg_call_duration"] is None


@pytest.fixture(scope="module")
def built_lake(spark, awkward_dir, tmp_path_factory) -> str:
    lake_dir = str(tmp_path_factory.mktemp("built"))
    for job in (silver.silver_loans, silver.silver_payments, silver.silver_calls):
        job(spark, awkward_dir, lake_dir=lake_dir)
    silver.silver_messages(spark, awkward_dir, lake_dir=lake_dir)
    gold.gold_rebuild(spark, awkward_dir, lake_dir=lake_dir, stored_silver=True)
    return lake_dir


@pytest.mark.parametrize(
    "job",
    [
        dashboards.lender_dashboard,
        dashboards.npa_alerts,
        dashboards.agent_worklist,
        dashboards.branch_kpis,
        dashboards.branch_top_agents,
        dashboards.hr_leaderboard,
        gold.gold_row_counts,
        quality.silver_gold_gate,
    ],
    ids=lambda job: job.__name__,
)
def test_results_from_stored_tables_match_reference_sql(
    spark, awkward_dir, built_lake, job
):
    assert_matches_sql(
        job(spark, awkward_dir, lake_dir=built_lake), awkward_dir, job.__name__
    )


def test_dashboard_raises_when_mart_is_missing(spark, awkward_dir, lake_dir):
    with pytest.raises(FileNotFoundError, match="has not been built"):
        dashboards.hr_totals(spark, awkward_dir, lake_dir=lake_dir)


def test_dashboard_filters_select_rows_without_changing_values(
    spark, awkward_dir, built_lake
):
    def query_dashboard(job, **filters):
        return rows_of(job(spark, awkward_dir, lake_dir=built_lake, **filters))

    [filtered_row] = query_dashboard(
        dashboards.lender_dashboard, lender_id="N1", bucket="CURRENT"
    )
    assert filtered_row[:4] in [
        row[:4] for row in query_dashboard(dashboards.lender_dashboard)
    ]
    assert query_dashboard(dashboards.lender_kpis, lender_id="N1' OR '1'='1") == []
    [(_, chart_json)] = query_dashboard(
        dashboards.lender_bucket_breakdown, lender_id="N1", bucket="CURRENT"
    )
    assert json.loads(chart_json) == {"CURRENT": float(filtered_row[2])}

    busy_rows = query_dashboard(dashboards.agent_worklist, agent_id="A1", status="Busy")
    assert {(row[0], row[7], row[-2]) for row in busy_rows} == {
        ("A1", "BUSY", len(busy_rows))
    }
    top_agents = query_dashboard(
        dashboards.branch_top_agents, branch_id="B1", report_date=days_ago(0), limit=2
    )
    assert [row[:3] for row in top_agents] == [("B1", TODAY, 1), ("B1", TODAY, 2)]
    assert query_dashboard(dashboards.branch_kpis, branch_ids=["nowhere"]) == [
        ("nowhere", TODAY, *[0] * 7)
    ]
