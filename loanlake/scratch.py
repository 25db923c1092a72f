"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from loanlake.session import is_single_machine
from loanlake.sources.filesystem import TemporaryFolder

_application_folders: dict[tuple[str, str], TemporaryFolder] = {}
_lock = threading.Lock()
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temp directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loanlake-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    with _lock:
        scratch_root = get_scratch_root(spark)
        cache_key = (spark.sparkContext.applicationId, scratch_root)
        if cache_key not in _application_folders:
            _application_folders[cache_key] = TemporaryFolder(spark, scratch_root)
            _application_folders[cache_key].remove_at_exit()
        return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the enclosing scope or the application ends."""
    folder = _scope_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's intermediate tables on exit, as long-running streams require."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _write_and_read_back(rows: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return reader.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, reader: SparkSession | None = None
) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage. The result survives executor loss."""
    spark = reader or rows.sparkSession
    return _write_and_read_back(rows, new_scratch_path(spark, label), spark)


def materialize_by(
    rows: DataFrame, partition_column: str, label: str, reader: SparkSession
) -> DataFrame:
    """Materialize a DataFrame partitioned by ``partition_column`` to enable partition pruning."""
    path = new_scratch_path(reader, label)
    rows.write.partitionBy(partition_column).parquet(path)
    return reader.read.schema(rows.schema).parquet(path)


def materialize_result(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it created."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _write_and_read_back(build_df(), path, spark)
