"""Check corpus jobs that can be fully expressed in SQL against their reference queries."""

from __future__ import annotations

import duckdb
import pytest

from loanlake.llm import jobs
from loanlake.plain_sql import build_statement
from tests.compare import assert_frames_equal
from tests.llm.samples import edge_case_documents, read_rows, write_tables


@pytest.mark.parametrize(
    "job",
    [jobs.archived_pages, jobs.near_duplicate_classes],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql(spark, sample_dir, tmp_path, job):
    edge_case_pages = [(page_id, None, html) for page_id, html in edge_case_documents()]
    tables = {
        "documents": read_rows(sample_dir, "documents") + edge_case_documents(),
        "pages": read_rows(sample_dir, "pages") + edge_case_pages,
    }
    data_dir = write_tables(tmp_path, **tables)
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(build_statement(job.__name__)).to_arrow_table()
    assert_frames_equal(job(spark, data_dir), expected)
