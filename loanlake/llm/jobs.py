"""Jobs that run each corpus operator on its full input table with production settings.

``data_dir`` holds ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality) as ``<table>.parquet``. Every job returns one row
per input row. See each operator's docstring for how it handles null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.bottom_k import SimilarityConfig
from loanlake.llm.classifier import QualityModel, train_quality_model
from loanlake.llm.decontamination import Decontaminator
from loanlake.llm.html_extraction import extract_main_text
from loanlake.llm.line_rules import clean_lines
from loanlake.llm.near_duplicates import cluster_near_duplicates
from loanlake.llm.secret_scan import BASE_RULES, find_secrets
from loanlake.llm.sharding import HashRing, assign_shards
from loanlake.llm.text_counts import COUNT_COLUMNS, with_text_counts
from loanlake.llm.tokenization import PieceTokenizer
from loanlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    URL_BLOCKLIST,
    apply_url_rules,
    build_site_rules,
)
from loanlake.llm.warc_reader import read_index, read_records, resolve_revisits
from loanlake.llm.warc_writer import write_packages
from loanlake.scratch import materialize, materialize_result, new_scratch_path
from loanlake.session import configure
from loanlake.sources.filesystem import literal_path

# Site-specific URL rules as (verdict, host, path prefix).
SITES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)
_ID_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def archived_pages(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``folder`` or a scratch path, and read back the record metadata.

    For a revisit record, ``payload_bytes`` and ``payload_digest`` come from the original response,
    and ``refers_to`` is that response's ``page_id``.
    """
    report_cols = ["page_id", "payload_bytes", "payload_digest"]

    def write_and_read_archive() -> DataFrame:
        archive_dir = folder or new_scratch_path(spark, "web-archive")
        write_packages(read_table(spark, data_dir, "pages"), archive_dir)
        return (
            read_records(read_index(spark, archive_dir))
            .withColumn("payload_bytes", F.length("payload").cast("long"))
            .select(*report_cols, "record_type", "record_id", "refers_to")
        )

    return resolve_revisits(
        materialize_result(spark, write_and_read_archive, "records"), *report_cols
    ).select(
        "page_id",
        *(F.coalesce(f"original.{name}", name).alias(name) for name in report_cols[1:]),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 24
) -> DataFrame:
    """Assign all documents to shards whose row counts differ by at most one.

    The hash ring is keyed on the text, so identical texts share a shard unless it fills up.
    """
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("text_hash"),
    )
    assignments = assign_shards(
        materialize(doc_stats, "sizes"), HashRing(shards), key="text_hash"
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as ``kept`` if they pass line cleaning and the word count checks.

    A document needs at least ten words, of which at most 20% may be repeats.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    base_failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return clean_lines(with_text_counts(docs)).select(
        "doc_id",
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & F.col("accepted")).alias("kept"),
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_share",
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(threshold)
    )


def piece_tokens(
    spark: SparkSession, data_dir: str, *, model_file: str | None = None
) -> DataFrame:
    """Tokenize each document, verifying the ids by decoding and against the reference encoder."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return PieceTokenizer.from_file(model_file).encode(docs, verify=True).drop("text")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: matched word count, items and positions."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        Decontaminator(read_table(spark, data_dir, "benchmark"))
        .with_matches(docs)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("item_ids").cast("long").alias("n_items"),
            F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
            "longest_match",
            F.to_json("matches").alias("matches"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each URL by the longest matching site ``rule``, falling back to the blocklist."""
    site_rules = build_site_rules(SITES)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_site_rule = F.col("rule").isin([rule.name for rule in site_rules])
    return apply_url_rules(pages, [*site_rules, *URL_BLOCKLIST]).select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("unwanted_kind"),
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier, holding out a third of the documents."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        build_quality_model(spark, data_dir)
        .with_scores(docs)
        .select(
            "doc_id",
            _is_held_out().alias("held_out"),
            "score",
            (F.col("score") >= 0.5).cast("int").alias("predicted"),
        )
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with base-rule counts and a digest."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
