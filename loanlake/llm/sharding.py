"""Consistent hashing with virtual nodes and bounded loads, using built-in Spark functions.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018).
Assigning keys one at a time would be serial, but all keys in an *arc* (the hash range preceding a
virtual node) probe the same shards in the same order. Capacity is therefore allocated from per-arc
row counts alone, and each row looks up its shard by its rank within the arc.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections import defaultdict, deque
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.columns import unique_column_name, with_struct_fields
from loanlake.operators.ordered import SegmentedWindow


@dataclass(frozen=True)
class HashRing:
    """A 64-bit hash ring with ``shards`` shards and ``virtual_nodes`` virtual nodes per shard.

    Total capacity is ``1 + slack`` times the row count, and shard capacities differ by at most one
    row. With zero slack every shard is full, so row counts also differ by at most one. Slack trades
    that balance for fewer reassignments when rows or shards are added.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0

    def __post_init__(self) -> None:
        if self.shards < 1 or self.virtual_nodes < 1 or self.slack < 0:
            raise ValueError(
                f"a ring needs shards, virtual nodes and a slack of 0 or more: {self}"
            )

    @cached_property
    def points(self) -> list[tuple[int, int]]:
        """Sorted (position, shard) pairs of the virtual nodes. Adding a shard changes no position."""

        def hash_node(shard: int, node: int) -> int:
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            return int.from_bytes(digest, signed=True)

        nodes = range(self.virtual_nodes)
        return sorted(
            (hash_node(shard, n), shard) for shard in range(self.shards) for n in nodes
        )

    def capacities(self, row_count: int) -> list[int]:
        base, remainder = divmod(
            row_count + math.ceil(row_count * self.slack), self.shards
        )
        return [base + (shard < remainder) for shard in range(self.shards)]

    def arc_of(self, position: Column) -> Column:
        """Binary-search for the index of the first virtual node at or after ``position``."""
        positions = _nested_array_literal(
            [position for position, _ in self.points], "array<long>"
        )
        steps = [1 << bit for bit in reversed(range(len(self.points).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            is_before = F.get(positions, index + step - 1) < position
            return F.when(is_before, index + step).otherwise(index)

        return F.aggregate(F.lit(steps), F.lit(0), advance) % len(self.points)

    def deal(self, arc_counts: Mapping[int, int]) -> list[list[dict[str, int]]]:
        """Allocate each arc's rows to shards, returning each run's first rank, shard and first slot.

        An arc's rows go to the shard of its own virtual node first. Rows that exceed the shard's
        capacity are requeued at the next virtual node clockwise.
        """
        capacities = self.capacities(sum(arc_counts.values()))
        loads = [0] * self.shards
        runs = defaultdict(list)
        queue = deque((arc, arc, 0) for arc in sorted(arc_counts))
        while queue:
            arc, node, rank = queue.popleft()
            shard = self.points[node][1]
            n_assigned = min(arc_counts[arc] - rank, capacities[shard] - loads[shard])
            if n_assigned:
                runs[arc].append({"rank": rank, "shard": shard, "slot": loads[shard]})
                loads[shard] += n_assigned
            if rank + n_assigned < arc_counts[arc]:
                queue.append((arc, (node + 1) % len(self.points), rank + n_assigned))
        return [runs[arc] for arc in range(len(self.points))]


def assign_shards(docs: DataFrame, ring: HashRing, *, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's contiguous zero-based index within its shard.

    Rows with the same ``key`` are adjacent, ordered by ``doc_id``, and are split across shards only
    when a shard reaches capacity. Null keys and ids are treated as ordinary values, duplicate rows
    each get their own slot, and empty input gives empty output. Existing ``shard`` and ``slot``
    columns are replaced.

    Rows are ranked in evenly sized range partitions, so no single task has to process a whole shard
    or hot key. Only one count per virtual node is collected to the driver.
    """
    row_col = unique_column_name(docs, "_row")
    hashed_df = docs.select(
        F.struct("*").alias(row_col),
        F.xxhash64(key).alias("position"),
        "doc_id",
        F.spark_partition_id().alias("origin"),
    ).withColumn("arc", ring.arc_of(F.col("position")))
    arc_window = SegmentedWindow(["arc"], ["position", "doc_id", "origin"])
    segmented_df = arc_window.split(hashed_df)

    runs_by_arc = ring.deal(dict(segmented_df.groupBy("arc").count().collect()))
    runs = _nested_array_literal(
        runs_by_arc, "array<array<struct<rank: long, shard: int, slot: long>>>"
    )
    rank = F.col("rank")
    run = F.element_at(
        F.filter(F.get(runs, "arc"), lambda run: run["rank"] <= rank), -1
    )
    assignment = F.struct(
        run["shard"].alias("shard"), (run["slot"] + rank - run["rank"]).alias("slot")
    )

    assignment_col = unique_column_name(docs, "_place")
    ranked_df = arc_window.look_back(segmented_df, sums={"rank": F.lit(1)})
    assigned_df = ranked_df.select(row_col, assignment.alias(assignment_col)).select(
        f"{row_col}.*", assignment_col
    )
    return with_struct_fields(assigned_df, F.col(assignment_col)).drop(assignment_col)


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _nested_array_literal(value: list, data_type: str) -> Column:
    """Build a single literal for a nested list; ``F.lit`` would build one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
