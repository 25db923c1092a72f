"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize documents.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanlake.llm.decontamination import Decontaminator
from loanlake.llm.jobs import build_quality_model, read_table
from loanlake.llm.near_duplicates import drop_near_duplicates
from loanlake.llm.secret_scan import redact_secrets
from loanlake.llm.tokenization import PieceTokenizer
from loanlake.scratch import materialize_result
from loanlake.session import configure


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Null and empty texts are scored like any other. If there are no labels, all documents are kept.
    """
    return build_quality_model(spark, sf_dir).accepted(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id in each cluster.

    Identical rows collapse to one. Texts with no words are not treated as duplicates of each other.
    """
    configure(spark)
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).clean(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. Documents with no secrets or no text are unchanged."""
    configure(spark)
    return redact_secrets(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with token ids, verified by round-trip decoding. Null text yields no tokens."""
    configure(spark)
    return PieceTokenizer.from_file().encode(docs, verify=True).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", hide_secrets),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
