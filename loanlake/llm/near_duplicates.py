"""Near-duplicate clustering with bottom-k MinHash sketches.

1. Exact duplicates are collapsed into one *node* with one sketch.
2. An inverted index maps sketch values to nodes. Sketches with enough overlap must share one of
   their rarest values (prefix filtering), so common phrases generate no candidates. Posting lists
   with the same minimum node, their *anchor*, are merged into a candidate bucket.
3. Each bucket is compared within one task: union-sketch estimates filter the candidate pairs, and
   exact Jaccard similarity on the full shingle sets verifies them. Only a spanning forest is
   emitted.
4. A bucket too large for one task is hash-partitioned into blocks twice, which connects a large
   group of near duplicates in linear time. Every pair that could still merge two clusters is then
   compared in tiles of two blocks, so no posting list is truncated and no connection is missed.

Only the last step can be quadratic, for oversized buckets whose texts share nearly all their
shingles with others but still form several clusters. Even then, individual tasks stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.llm.batches import make_text_udf
from loanlake.llm.bottom_k import SimilarityConfig, TileLinker, compute_sketches
from loanlake.llm.columns import fingerprint, sanitized_text, unique_column_name
from loanlake.operators.components import connected_components
from loanlake.operators.joins import join_lookup
from loanlake.scratch import materialize, materialize_result

BLOCK_BYTES = 2 << 20
_TEXTS_PER_BLOCK = (4, 1024)

# Bit flags for members of an oversized bucket. Two members that share a flag need no comparison.
_IN_LARGEST_CLASS, _REMOTE = 1, 2
_KINDS = 4


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component of near duplicates,
    and ``kept`` is true if that is the row's own id. Only ``doc_id`` and the full ``text`` are
    read. Each task compares about twice ``block_bytes`` of text at once, or a few longer texts.

    Text that is null or has no words never matches. Duplicate rows get the same result, and
    different texts with the same id are clustered independently. ``component_id`` is null only if
    the cluster has no non-null id. Empty input returns no rows.
    """
    clusters = _cluster_distinct_texts(docs, config, block_bytes)
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return join_lookup(
        docs.select("doc_id", _text_key().alias("key")), clusters, "key"
    ).select("doc_id", "n_shingles", "component_id", is_representative.alias("kept"))


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep exactly one row per cluster from :func:`cluster_near_duplicates`, columns unchanged.

    The row with the minimum ``doc_id`` (nulls last) is returned once, even if it has duplicates.
    """
    key_col = unique_column_name(docs, "_text_key")
    row_number_col = unique_column_name(docs, "_place")
    representatives = (
        _cluster_distinct_texts(docs, config, block_bytes)
        .filter("leads")
        .select("key")
        .toDF(key_col)
    )
    dedup_window = Window.partitionBy(key_col).orderBy(F.asc_nulls_last("doc_id"))
    return (
        docs.withColumn(key_col, _text_key())
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
        .join(representatives, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )


def _text_key() -> Column:
    """Return the exact-deduplication key. Blank texts are not duplicates, so they are keyed by id."""
    id_hash = F.unhex(F.sha2(F.concat_ws("", F.col("doc_id").cast("string")), 256))
    return F.when(
        sanitized_text().rlike(r"\S"), fingerprint(sanitized_text())
    ).otherwise(id_hash)


def _sketch_column(shingle_words: int, sketch_size: int | None) -> Column:
    sketch_udf = make_text_udf(
        lambda batches: (
            compute_sketches(texts, shingle_words, sketch_size) for texts in batches
        ),
        "n_shingles long, sketch array<long>",
    )
    return sketch_udf(sanitized_text())


def _cluster_distinct_texts(
    docs: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``leads`` for each distinct text.

    ``leads`` is true for the cluster representative.
    """

    def build_clusters() -> DataFrame:
        nodes = materialize(_build_nodes(docs, config, block_bytes), "sketches")
        members = _build_bucket_members(
            docs, nodes, _build_candidate_buckets(nodes, config)
        )
        labels = materialize(
            connected_components(_find_intra_block_edges(members, config)), "labels"
        )
        oversized_buckets = members.filter("blocks > 1")
        if not oversized_buckets.isEmpty():
            merges = connected_components(
                _find_cross_block_edges(oversized_buckets, labels, config)
            )
            labels = _merge_components(labels, merges)
        return _assign_component_ids(nodes, labels)

    return materialize_result(docs.sparkSession, build_clusters, "duplicate-classes")


def _build_nodes(
    docs: DataFrame, config: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Build one node per distinct text. ``weight`` is the fraction of a block that it occupies."""
    min_texts, max_texts = _TEXTS_PER_BLOCK
    block_fraction = F.octet_length(sanitized_text()) / block_bytes
    sketches = docs.select(
        "doc_id",
        _text_key().alias("key"),
        F.least(
            F.greatest(block_fraction, F.lit(1 / max_texts)), F.lit(1 / min_texts)
        ).alias("weight"),
        _sketch_column(config.shingle_words, config.sketch_size).alias("sketched"),
    )
    return (
        sketches.groupBy("key", F.col("weight").cast("decimal(7, 6)").alias("weight"))
        .agg(
            F.min("doc_id").alias("first_id"), F.any_value("sketched").alias("sketched")
        )
        .select("key", "weight", "first_id", "sketched.*")
        .withColumn("node", F.monotonically_increasing_id())
    )


def _min_sketch_overlap(config: SimilarityConfig) -> Column:
    """Return the minimum number of sketch values that a node shares with any near duplicate.

    If the union fits in a sketch, the threshold applies directly. Otherwise the union sketch is
    full, and its unshared values are bounded by both sampling error and the maximum set difference.
    """
    numerator, denominator = config.ratio()
    n_shingles = F.col("n_shingles")
    max_difference = F.floor(n_shingles * (denominator - numerator) / numerator)
    full_sketch_overlap = F.greatest(
        F.lit(config.least_shared()), config.sketch_size - max_difference
    )
    return F.least(
        F.ceil(n_shingles * numerator / denominator), full_sketch_overlap
    ).cast("int")


def _build_candidate_buckets(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return (``anchor``, ``node``) rows such that any two near duplicates share an anchor."""
    postings = nodes.select(
        "node",
        _min_sketch_overlap(config).alias("overlap"),
        F.explode("sketch").alias("value"),
    )
    shared_values = postings.groupBy("value").count().filter("count > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "value")))["value"]
    # Prefix filter: dropping fewer values than the required overlap keeps the rarest shared one.
    prefix = F.slice(
        "shared", 1, F.greatest(F.size("shared") - F.col("overlap") + 1, F.lit(0))
    )
    inverted_index = materialize(
        join_lookup(postings, shared_values, "value", "inner")
        .groupBy("node", "overlap")
        .agg(rarest_first.alias("shared"))
        .select("node", F.explode(prefix).alias("value")),
        "inverted-lists",
    )
    anchors = inverted_index.groupBy("value").agg(
        F.min("node").alias("anchor"), F.count("*").alias("n")
    )
    candidates = join_lookup(inverted_index, anchors.filter("n > 1"), "value", "inner")
    return candidates.select("anchor", "node").distinct()


def _build_bucket_members(
    docs: DataFrame, nodes: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Enrich bucket rows with each node's text and each bucket's block count (``blocks``)."""
    node_cols = ["node", "weight", "n_shingles"]
    members = materialize(
        buckets.join(nodes.select("key", *node_cols), "node"), "members"
    )
    bucket_sizes = members.groupBy("anchor").agg(
        F.ceil(F.sum("weight")).cast("long").alias("blocks")
    )
    texts = docs.select(_text_key().alias("key"), "text").dropDuplicates(["key"])
    candidates = (
        join_lookup(members, bucket_sizes, "anchor")
        .groupBy("key", *node_cols)
        .agg(F.collect_list(F.struct("anchor", "blocks")).alias("neighbourhoods"))
        .join(texts, "key")
    )
    return materialize(candidates, "suspects").select(
        *node_cols, "text", F.inline("neighbourhoods")
    )


def _find_tile_edges(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    linker = TileLinker(config)
    grouped = tiles.select("anchor", "tile", "block", "label", "text").groupBy(
        "anchor", "tile"
    )
    return grouped.applyInArrow(lambda tile: linker.links(tile), "a long, b long")


def _find_intra_block_edges(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find near-duplicate edges within each block.

    Oversized buckets are partitioned twice, so the second round connects the blocks of the first.
    """
    partition_rounds = F.sequence(F.lit(0), (F.col("blocks") > 1).cast("int"))
    tiles = (
        members.withColumn("deal", F.explode(partition_rounds))
        .withColumn("block", F.pmod(F.xxhash64("node", "anchor", "deal"), "blocks"))
        .withColumns(
            {"tile": F.col("block") * 2 + F.col("deal"), "label": F.col("node")}
        )
    )
    return _find_tile_edges(tiles, config)


def _find_cross_block_edges(
    oversized_buckets: DataFrame, labels: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between components in oversized buckets, comparing all viable block pairs."""
    candidates = materialize(
        _filter_candidate_members(oversized_buckets, labels, config), "contenders"
    )
    largest_clusters = (
        candidates.groupBy("anchor", "label")
        .count()
        .groupBy("anchor")
        .agg(F.max(F.struct("count", "label"))["label"].alias("largest"))
    )
    in_largest_flag = F.when(
        F.col("label") == F.col("largest"), _IN_LARGEST_CLASS
    ).otherwise(0)
    flagged_members = join_lookup(candidates, largest_clusters, "anchor").withColumn(
        "kind", in_largest_flag + F.when(F.col("remote"), _REMOTE).otherwise(0)
    )

    flags = F.col("kind")
    weights = [
        F.sum(F.when(flags == mask, F.col("weight")).otherwise(0))
        for mask in range(_KINDS)
    ]
    block_counts = F.array(*(F.ceil(weight).cast("long") for weight in weights))
    bucket_sizes = flagged_members.groupBy("anchor").agg(block_counts.alias("counts"))

    def get_partner_blocks(other_flags: int) -> Column:
        n_blocks = F.col("counts")[other_flags]
        block_ids = F.sequence(
            F.lit(other_flags), other_flags + (n_blocks - 1) * _KINDS, F.lit(_KINDS)
        )
        return F.when(
            (flags.bitwiseAND(other_flags) == 0) & (n_blocks > 0), block_ids
        ).otherwise(F.array())

    low = F.least("block", "partner")
    high = F.greatest("block", "partner")
    tiles = (
        join_lookup(flagged_members, bucket_sizes, "anchor")
        .join(oversized_buckets.select("anchor", "node", "text"), ["anchor", "node"])
        .withColumn(
            "block", flags + F.pmod(F.xxhash64("node"), F.get("counts", flags)) * _KINDS
        )
        .withColumn(
            "partner", F.explode(F.concat(*map(get_partner_blocks, range(_KINDS))))
        )
        .withColumn("tile", F.shiftleft(low, 32) + high)
    )
    return _find_tile_edges(tiles, config)


def _filter_candidate_members(
    oversized_buckets: DataFrame, labels: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members that could have a match in their bucket, with their current ``label``.

    Shingles unique to one member lower its similarity to every other member, so a text with too
    many of them is pruned. A text is ``remote`` if its unique shingles exceed its half of the
    difference allowed for a matching pair, which means two remote texts can never match.
    """
    numerator, denominator = config.ratio()
    unique_shingle_counts = (
        oversized_buckets.select(
            "anchor", "node", _sketch_column(config.shingle_words, None).alias("all")
        )
        .select("anchor", "node", F.explode("all.sketch").alias("value"))
        .groupBy("anchor", "value")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("anchor", "node")
        .agg(F.count("*").alias("own"))
    )
    n_unique = F.coalesce("own", F.lit(0))
    scaled_tolerance = F.col("n_shingles") * (denominator - numerator)
    return (
        oversized_buckets.join(unique_shingle_counts, ["anchor", "node"], "left")
        .filter(n_unique * denominator <= scaled_tolerance)
        .join(labels, "node", "left")
        .select(
            "anchor",
            "node",
            "weight",
            F.coalesce("component", "node").alias("label"),
            (n_unique * (denominator + numerator) > scaled_tolerance).alias("remote"),
        )
    )


def _merge_components(labels: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel nodes using ``merges``, which maps existing labels to their merged components."""
    nodes = labels.join(merges.select("node"), "node", "full")
    current_labels = nodes.select(
        "node", F.coalesce("component", "node").alias("label")
    )
    merged_labels = join_lookup(
        current_labels, merges.withColumnRenamed("node", "label"), "label"
    )
    return merged_labels.select(
        "node", F.coalesce("component", "label").alias("component")
    )


def _assign_component_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    connected_nodes = materialize(
        nodes.select("node", "key", "first_id").join(labels, "node"), "linked"
    )
    sort_key = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "key")
    representatives = connected_nodes.groupBy("component").agg(
        F.min(sort_key).alias("leader")
    )
    assignments = join_lookup(connected_nodes, representatives, "component").select(
        "node", "leader"
    )
    representative = F.coalesce("leader", sort_key)
    return nodes.join(assignments, "node", "left").select(
        "key",
        "n_shingles",
        representative["first_id"].alias("component_id"),
        (representative["key"] == F.col("key")).alias("leads"),
    )
