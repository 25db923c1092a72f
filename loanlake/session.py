"""SparkSession configuration, plus concurrency and DataFrame helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

PREFERRED_SETTINGS = {
    # The default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state holds a version per id, which would not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Let AQE coalesce the shuffle partitions of small cached DataFrames too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Arrow batches of long strings are copied off-heap several times when sent to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC and apply any preferred settings not already set."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # By default, Spark would run one listing task per directory of a date-partitioned table.
    discovery_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_parallelism(spark)
        )
    }
    for key, value in (PREFERRED_SETTINGS | discovery_settings).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session for non-interactive jobs. The launcher sets the master and cluster size."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map={**defaults, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count to use when a small input makes Spark underestimate the workload."""
    return spark.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that stragglers don't leave the cluster idle.

    All tasks finish before the first failure, if any, is raised.
    """
    wrapped_tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(max_workers=max(len(wrapped_tasks), 1)) as pool:
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
    return [future.result() for future in futures]


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache DataFrames until the context exits. Lineage is kept, so lost blocks are recomputed."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(frames):
            df.unpersist()


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from metadata rows so Spark knows its size when planning joins."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in struct_type
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
