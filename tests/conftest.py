from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from loanlake.session import build_session
from loanlake.sources.tables import Table
from tests.books import EdgeCaseBook, write_book

MAX_STOPS = 40


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # The optimizing JIT compiler and checksum files aren't worth the cost on tiny inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            # Keep even tiny inputs in multiple partitions to exercise partition boundaries.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return EdgeCaseBook(seed=3).tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables) -> str:
    return write_book(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_book(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def book(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new data directory."""
    return lambda **tables: write_book(tmp_path_factory.mktemp("book"), **tables)


@pytest.fixture
def lake_dir(tmp_path) -> str:
    return str(tmp_path / "lake")


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides the Spark session config for one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def with_stops(monkeypatch) -> Callable[[Callable[[], DataFrame]], DataFrame]:
    """Return a runner that fails each of a job's writes once and retries until the job succeeds.

    A failed write leaves its data files behind without a _SUCCESS marker.
    """
    original_write, failed_steps = Table._write, set()

    def write_and_fail_once(table: Table, df: DataFrame, path: str, schema) -> None:
        original_write(table, df, path, schema)
        step = (table.path, path.rpartition("/")[2].partition(".")[2])
        if step not in failed_steps:
            failed_steps.add(step)
            Path(path, "_SUCCESS").unlink()
            raise RuntimeError("stopped on purpose")

    def run_with_retries(job: Callable[[], DataFrame]) -> DataFrame:
        with monkeypatch.context() as patch:
            patch.setattr(Table, "_write", write_and_fail_once)
            while len(failed_steps) < MAX_STOPS:
                try:
                    result = job()
                except Exception as error:
                    if "stopped on purpose" not in str(error):
                        raise
                else:
                    assert failed_steps
                    return result
        pytest.fail("every restart made a new write, so the job would never end")

    return run_with_retries
