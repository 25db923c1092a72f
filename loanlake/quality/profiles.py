"""Data quality profiles of pending files, valid or not. Each scans all feeds' files in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.measures import sum_or_zero
from loanlake.functions.parsing import is_non_blank
from loanlake.operators.joins import join_lookup
from loanlake.session import create_local_df
from loanlake.sources.feeds import Feed
from loanlake.sources.inbox import (
    FeedFile,
    Inbox,
    build_file_metadata,
    file_has_field,
    project_fields,
)


def _get_column_positions(
    inbox: Inbox, feeds: Sequence[Feed]
) -> dict[FeedFile, dict[str, list[int]]]:
    feeds_by_source = {feed.source: feed for feed in feeds}
    return {
        file: feeds_by_source[file.source].positions(file.header)
        for file in inbox.files(*feeds_by_source)
    }


def profile_missing_values(inbox: Inbox, feeds: Sequence[Feed]) -> DataFrame:
    """Count null and blank values per file and column, including columns unknown to the feed.

    Header names can be arbitrary text, so counts are aggregated by slot (the column's index within
    its file) and joined to the column names afterwards.
    """
    layouts = _get_column_positions(inbox, feeds)
    positions = {file: list(layout.values()) for file, layout in layouts.items()}
    slots = [f"slot_{slot}" for slot in range(max([1, *map(len, positions.values())]))]
    count_exprs = (
        F.struct(
            F.count(slot).alias("present"),
            F.count_if(is_non_blank(slot)).alias("filled"),
        )
        for slot in slots
    )
    counts_df = (
        project_fields(inbox, positions, slots)
        .groupBy("file_id")
        .agg(F.count("*").alias("total_rows"), F.array(*count_exprs).alias("tallies"))
        .select("file_id", "total_rows", F.posexplode("tallies").alias("slot", "tally"))
    )
    column_names_df = create_local_df(
        inbox.spark,
        [
            (file.file_id, file.source, slot, name)
            for file, layout in layouts.items()
            for slot, name in enumerate(layout)
        ],
        "file_id bigint, source string, slot int, column_name string",
    )
    return (
        column_names_df.join(counts_df, ["file_id", "slot"], "left")
        .selectExpr(
            "file_id",
            "source",
            "column_name",
            "total_rows",
            "total_rows - tally.present AS null_count",
            "total_rows - tally.filled AS blank_count",
        )
        .fillna(0)
    )


def profile_duplicate_ids(inbox: Inbox, feeds: Sequence[Feed]) -> DataFrame:
    """Count each file's duplicates (lines after the first per id) and ids seen in earlier files."""
    key_columns = {feed.source: feed.key for feed in feeds}
    layouts = _get_column_positions(inbox, feeds)
    positions = {
        file: [layout.get(key_columns[file.source], [])]
        for file, layout in layouts.items()
    }
    metadata_df = build_file_metadata(inbox.spark, list(positions))
    grouped_ids = project_fields(inbox, positions, ["id"]).groupBy(
        "file_id", "id", file_has_field(0).alias("has_ids")
    )
    # After the first aggregation, each id has at most one row per file regardless of duplicates.
    delivery_rank = F.row_number().over(
        Window.partitionBy("source", "id").orderBy("arrived_at", "file_id")
    )
    counts_df = (
        join_lookup(grouped_ids.count(), metadata_df, "file_id", "inner")
        .withColumn("is_resent", F.col("id").isNotNull() & (delivery_rank > 1))
        .groupBy("file_id")
        .agg(
            sum_or_zero("count").alias("total_rows"),
            sum_or_zero(F.col("count") - 1, "has_ids").alias("duplicate_count"),
            F.count_if("is_resent").alias("resent_ids"),
        )
    )
    return (
        metadata_df.select("file_id", "source")
        .join(counts_df, "file_id", "left")
        .fillna(0)
    )
