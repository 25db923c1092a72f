from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from loanlake.plans import maintenance, quality, silver
from tests.books import parse_utc, write_table
from tests.compare import assert_matches_sql, assert_frames_equal, rows_of


def make_interactions(*days: int) -> list[dict]:
    return [
        {"crm_id": str(n), "updated_at": parse_utc(f"2025-06-0{day}")}
        for n, day in enumerate(days)
    ]


@pytest.mark.parametrize(
    "job",
    [
        maintenance.bronze_compaction,
        maintenance.column_defaults,
        maintenance.insert_if_absent,
        maintenance.merge_additive,
        quality.feed_quarantine,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, awkward_dir, lake_dir, job):
    job(spark, awkward_dir, lake_dir=lake_dir)
    assert_matches_sql(
        job(spark, awkward_dir, lake_dir=lake_dir), awkward_dir, job.__name__
    )


def test_additive_merge_adds_only_new_calls(spark, book, lake_dir):
    def make_call(call_id: str, loaded_at: str) -> dict:
        timestamps = {
            "call_start_time": "2025-06-01 09:00:00",
            "etl_loaded_at": parse_utc(loaded_at),
        }
        return {"call_id": call_id, "agent_id": "A", **timestamps}

    first_batch = [
        make_call("a", "2025-06-14 23:59:59"),
        make_call("b", "2025-06-15"),
        make_call("c", "2025-06-20"),
    ]
    second_batch = [
        *first_batch,
        make_call("a", "2025-06-21"),
        make_call("d", "2025-06-21"),
    ]
    for calls, expected in ((first_batch, (3, 2)), (second_batch, (4, 1))):
        summary_df = maintenance.merge_additive(
            spark, book(calls_raw=calls), lake_dir=lake_dir
        )
        assert rows_of(summary_df.select("total_calls", "calls_added")) == [expected]


def test_worklist_upsert_is_idempotent(spark, awkward_dir, lake_dir):
    result_dfs = [
        maintenance.merge_replacing(spark, awkward_dir, lake_dir=lake_dir)
        for _ in range(2)
    ]
    assert_frames_equal(*(df.drop("merge_action") for df in result_dfs))


def create_embedded_database_url(spark) -> str:
    """Return the JDBC URL for a new in-memory Derby database embedded in the Spark JVM."""
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    return f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
