from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanlake.llm import jobs
from loanlake.llm.sharding import HashRing, assign_shards, write_shards
from tests.llm.samples import (
    edge_case_documents,
    get_physical_plan,
    table,
    collect_sorted,
    with_conflicting_columns,
    write_tables,
)


def assert_contiguous_positions(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_differ_by_at_most_one_with_skewed_input(spark, tmp_path):
    docs = [
        (n, "hot" if n % 3 == 0 else f"text {n // 6}") for n in range(1500)
    ] + edge_case_documents()
    result = jobs.balanced_shards(spark, write_tables(tmp_path, documents=docs))
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "RDD")
        if keyword in get_physical_plan(result)
    ]
    rows = result.collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows") for doc_id, data in contents
    ]
    assert collect_sorted(row[:4] for row in rows) == collect_sorted(expected)

    loads = Counter(row.shard for row in rows)
    assert (
        sorted(loads) == list(range(24))
        and max(loads.values()) - min(loads.values()) == 1
    )
    assert_contiguous_positions(rows)
    key_splits = len({(r.text_crc32, r.shard) for r in rows}) - len(
        {r.text_crc32 for r in rows}
    )
    assert key_splits < 24


@pytest.fixture(scope="module")
def placements(spark):
    docs = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.xxhash64("id").alias("position")
    )
    rings = [HashRing(8), HashRing(9), HashRing(8, virtual_nodes=2, slack=0.1)]
    return {ring: assign_shards(docs, ring).collect() for ring in rings}


def test_clockwise_probing_skips_only_full_shards(placements):
    for ring, rows in placements.items():
        loads, capacities = Counter(row.shard for row in rows), ring.capacities(
            len(rows)
        )
        assert all(
            loads[shard] <= capacity for shard, capacity in enumerate(capacities)
        )
        assert_contiguous_positions(rows)
        hops = 0
        for row in rows:
            node = bisect_left(ring.points, (row.position, 0))
            while (shard := ring.points[node % len(ring.points)][1]) != row.shard:
                assert loads[shard] == capacities[shard]
                node, hops = node + 1, hops + 1
        assert hops


def test_adding_shard_reassigns_bounded_fraction_of_rows(placements):
    before, after = (
        {r.doc_id: r.shard for r in placements[HashRing(n)]} for n in (8, 9)
    )
    moved = sum(before[doc_id] != after[doc_id] for doc_id in before)
    assert 1 / 9.01 <= moved / len(before) < 1.6 / 9


def test_written_shards_preserve_extra_columns(spark, tmp_path):
    columns = (
        "arc",
        "rank",
        "position",
        "origin",
        "_row",
        "_place",
        "_segment",
        "shard",
        "slot",
    )
    docs = with_conflicting_columns(
        table(spark, "documents", edge_case_documents()), *columns
    )
    write_shards(assign_shards(docs, HashRing(20)), str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert collect_sorted((row.doc_id, row.text) for row in rows) == collect_sorted(
        edge_case_documents()
    )
    assert {row[name] for row in rows for name in columns[:-2]} == {"mine"}
    assert {row.slot for row in rows} == {0}


def test_hash_ring_rejects_zero_shards():
    with pytest.raises(ValueError):
        HashRing(0)
