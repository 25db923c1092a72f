"""Tests for table reuse and data skipping in the feeds-to-marts pipeline."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from loanlake.clock import PERIOD_END, TIMESTAMP_STEP, to_micros
from loanlake.plans.end_to_end import feeds_to_marts
from loanlake.plans.publishing import SILVER_BUILDERS
from loanlake.session import create_local_df, union_all
from loanlake.sources import feeds
from loanlake.sources.landing import landing_table, get_pending_bronze_loads
from loanlake.sources.live_book import open_lake
from loanlake.sources.tables import Table
from tests.books import parse_utc, build_spool_tables
from tests.compare import collect_by_key, rows_of


@pytest.mark.parametrize(
    ("stored_lead", "stamp_lead"),
    [
        (-timedelta(days=1), timedelta(0)),
        (-TIMESTAMP_STEP, timedelta(0)),
        (-TIMESTAMP_STEP / 2, TIMESTAMP_STEP / 2),
        (timedelta(days=1), timedelta(days=1) + TIMESTAMP_STEP),
    ],
)
def test_load_gets_latest_timestamp_without_scanning_older_versions(
    spark, book, lake_dir, monkeypatch, stored_lead, stamp_lead
):
    stored_loan = {"loan_id": "L", "etl_loaded_at": PERIOD_END.now + stored_lead}
    data_dir = book(loans_raw=[stored_loan, stored_loan, {"etl_loaded_at": None}])
    live_book, lake = open_lake(spark, data_dir, lake_dir)
    landing = landing_table(lake, feeds.LOANS)
    loaded_df = create_local_df(spark, [("L", 1)], "loan_id string, file_id bigint")
    landing.replace(union_all([landing.read(), loaded_df]))
    original_collect = DataFrame.collect
    rows_scanned = []

    def spy_collect(df: DataFrame) -> list:
        result = original_collect(df)
        node = df._jdf.queryExecution().executedPlan().executedPlan()
        while "QueryStage" in node.nodeName():
            node = node.plan().collectLeaves().head()
        rows_scanned.append(node.metrics().apply("numOutputRows").value())
        return result

    with monkeypatch.context() as patch:
        patch.setattr(DataFrame, "collect", spy_collect)
        [versions_df], _ = get_pending_bronze_loads(live_book, lake, feeds.LOANS)
    timestamps = rows_of(versions_df.selectExpr("unix_micros(etl_loaded_at)"))
    assert timestamps == [(to_micros(PERIOD_END.now + stamp_lead),)]
    assert rows_scanned == [3 if stamp_lead else 0]


def test_payments_look_up_emi_amount_from_stored_loans(
    spark, book, lake_dir, monkeypatch
):
    updated_loan = {
        "loan_id": "L",
        "emi_amount": "20",
        "etl_loaded_at": parse_utc("2025-06-01"),
    }
    loans = [
        {"loan_id": "L", "emi_amount": "10"},
        updated_loan,
        updated_loan,
        {"emi_amount": "30"},
    ]
    loan_by_payment = {"a": "L", "b": "F", "c": "gone", "d": None, "": " ", None: "L"}
    payments = [
        {"payment_id": k, "loan_id": loan, "amount": "15"}
        for k, loan in loan_by_payment.items()
    ]
    header = "loan_id,borrower_id,Principal,disbursement_date,emi_amount"
    spool_tables = build_spool_tables(("loans", header, ["F,C,5,2020-01-01,7"]))
    data_dir = book(loans_raw=loans, payments_raw=payments * 2, **spool_tables)
    original_write, input_files = Table._write, {}

    def spy_write(table, df, path, schema) -> None:
        input_files[table.path] = df.inputFiles()
        original_write(table, df, path, schema)

    monkeypatch.setattr(Table, "_write", spy_write)
    feeds_to_marts(spark, data_dir, lake_dir=lake_dir)

    live_book, lake = open_lake(spark, data_dir, lake_dir)
    stored_df = lake.silver_payments.read().drop("refreshed_at")
    expected_emi = {"a": 20, "b": 7, "c": 0, "d": 0, "": 0, None: 20}
    assert collect_by_key(stored_df, "payment_id", "emi_amount") == expected_emi
    assert rows_of(stored_df) == rows_of(
        SILVER_BUILDERS["silver_payments"](live_book).select(stored_df.columns)
    )
    assert not [
        file for file in input_files[lake.silver_payments.path] if "loans_raw" in file
    ]
