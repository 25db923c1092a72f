from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loanlake.llm import jobs
from loanlake.llm.tokenization import PieceTokenizer
from tests.llm.samples import (
    edge_case_documents,
    generate_prose,
    table,
    collect_sorted,
    with_conflicting_columns,
    write_tables,
)

JOBS = [
    jobs.archived_pages,
    jobs.balanced_shards,
    jobs.line_quality,
    jobs.near_duplicate_classes,
    jobs.piece_tokens,
    jobs.benchmark_overlap,
    jobs.url_verdicts,
    jobs.quality_scores,
    jobs.secret_spans,
    jobs.page_articles,
    corpus_pipeline.run,
]


def make_corrupted_text(seed):
    """Generate text deliberately corrupted with symbols between words."""
    return generate_prose(seed, 80).replace(" ", "*** ")


def test_pipeline_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = {n: generate_prose(n, 120) for n in range(40)}
    docs = clean_docs | {n: make_corrupted_text(n) for n in range(40, 60)}
    docs |= {
        60: clean_docs[0],
        61: clean_docs[1] + " One more line.",
        62: generate_prose(62, 90) + generate_prose("item", 12),
    }
    # Fake secret to exercise redaction.
    docs[63] = generate_prose(63, 90) + ' token = "0123456789abcdef".'
    data_dir = write_tables(
        tmp_path,
        documents=docs.items(),
        labels=[(n, int(n < 40)) for n in range(10, 55)],
        benchmark=[(1, generate_prose("item", 40))],
    )
    tokens = corpus_pipeline.run(spark, data_dir)
    rows = PieceTokenizer.from_file().decode(tokens).collect()
    expected = clean_docs | {63: generate_prose(63, 90) + ' token = "[SECRET]".'}
    assert collect_sorted((row.doc_id, row.text) for row in rows) == collect_sorted(
        expected.items()
    )
    assert all(row.parity and row.round_trip for row in rows)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_edge_case_rows_and_extra_columns(spark, tmp_path, name):
    input_df = table(spark, "documents", edge_case_documents()).withColumn(
        "n_chars", F.length("text")
    )
    docs = with_conflicting_columns(
        input_df, "score", "kept", "key", "matches", "secrets", "label", "satisfies"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, write_tables(tmp_path))
    assert result.dtypes == docs.dtypes
    assert collect_sorted(result) == collect_sorted(
        docs.distinct() if name == "minhash_near_dedup" else docs
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_all_null_input_row_returns_one_row(spark, tmp_path, job):
    null_tables = dict.fromkeys(
        ["documents", "pages", "benchmark", "labels"], [(None, None, None)]
    )
    assert len(job(spark, write_tables(tmp_path, **null_tables)).collect()) == 1
