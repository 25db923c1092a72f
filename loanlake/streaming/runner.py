"""Base classes for materialized views that are updated from files arriving in a folder."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanlake.clock import MovingClock
from loanlake.scratch import materialize, materialize_by, scratch_scope
from loanlake.session import union_all
from loanlake.sources import schemas
from loanlake.sources.book import Book
from loanlake.sources.filesystem import Folder
from loanlake.sources.lake import Lake
from loanlake.streaming.replay import replay_tables

Frames = Mapping[str, DataFrame]

FILES_PER_BATCH = 1000
# By default Spark silently skips a file that is a week older than the newest it has seen.
WATCH_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}
# PySpark's first foreachBatch call starts the callback server, which is not thread-safe to set up.
_callback_setup_lock = threading.Lock()


class View(ABC):
    """A materialized view updated by a stream, with its results and checkpoint in the same lake.

    ``clock`` is called once per batch. If omitted, the time is fixed at the book's clock.
    """

    name: str

    def __init__(self, book: Book, lake: Lake, clock: MovingClock | None = None):
        self.book = book
        self.lake = lake
        self.spark = book.spark
        self.clock = clock or (lambda: book.clock)
        self._turn = threading.Lock()

    @abstractmethod
    def writer(
        self, arrivals_dir: str, files: int | None = FILES_PER_BATCH
    ) -> DataStreamWriter:
        """Build the stream from a folder into this view, with ``files`` capping files per trigger."""

    @abstractmethod
    def replay(self, arrivals_dir: str) -> Iterator[int]:
        """Replay the book's history into the folder in waves, yielding after each wave."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current results."""

    def catch_up(self) -> None:
        """Refresh time-dependent results as of the book's clock, without new data."""

    def run(self, arrivals_dir: str | None = None) -> DataFrame:
        """Process files added since the last run, or replay the book if no folder is given."""
        if arrivals_dir:
            writer = self.writer(arrivals_dir)
            waves = range(1)
        else:
            # Files within a wave are unordered, so they must be processed in a single batch.
            replay_dir = self.lake.path(self.own("arrivals"))
            writer = self.writer(replay_dir, files=None)
            waves = self.replay(replay_dir)
        for _ in waves:
            writer.trigger(availableNow=True).start().awaitTermination()
        self._take_turn(self.catch_up)
        return self.read()

    @contextmanager
    def running(
        self, arrivals_dir: str, trigger_interval: str = "1 second"
    ) -> Iterator[Callable[[], None]]:
        """Run the streaming query for the duration of a ``with`` block.

        Yields a function that waits for all available data to be processed and then refreshes
        time-dependent results. Call it periodically, as Spark triggers no batch without new data.
        """
        query = (
            self.writer(arrivals_dir).trigger(processingTime=trigger_interval).start()
        )

        def wait_and_refresh() -> None:
            query.processAllAvailable()
            self._take_turn(self.catch_up)

        try:
            yield wait_and_refresh
        finally:
            query.stop()

    def own(self, name: str) -> str:
        """Return the lake-relative path of ``name`` within this view's namespace."""
        return f"streams/{self.name}/{name}"

    def _take_turn(self, task: Callable[[], None]) -> None:
        with self._turn, scratch_scope(self.spark):
            self.book = replace(self.book, clock=self.clock())
            task()

    def _checkpointed(
        self, stream: DataFrame, on_batch: Callable[[DataFrame, str], None]
    ) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._take_turn(lambda: on_batch(batch_df, f"batch-{batch_id}"))

        checkpoint = self.lake.path(self.own("checkpoint"))
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", checkpoint
        )
        with _callback_setup_lock:
            return writer.foreachBatch(process_batch)


class VersionView(View):
    """A view of row versions that arrive as Parquet files in ``<arrivals_dir>/<table>/``.

    ``inputs`` maps each streamed table to the row-level transform to apply to it.
    No watermark is set, because corrections can arrive arbitrarily late and must still be applied.
    """

    inputs: Mapping[str, Callable[[DataFrame], DataFrame]]
    # Large columns that the view never reads, so a replay does not need to copy them.
    unread: tuple[str, ...] = (
        "transcript",
        "call_end_time",
        "phone_number",
        "source_file",
    )

    @abstractmethod
    def absorb(self, batch: Frames, tag: str) -> None:
        """Process a micro-batch. After a restart it may be redelivered with the same tag."""

    def combined(self, streams: Frames) -> DataFrame:
        """Union the streams, with one struct column per input. Each row populates exactly one."""
        return union_all(
            df.select(F.struct("*").alias(table)) for table, df in streams.items()
        )

    def writer(
        self, arrivals_dir: str, files: int | None = FILES_PER_BATCH
    ) -> DataStreamWriter:
        streams = {}
        rate_limit = {"maxFilesPerTrigger": files} if files else {}
        for table, transform in self.inputs.items():
            folder = Folder(self.spark, f"{arrivals_dir}/{table}")
            folder.create()
            reader = self.spark.readStream.schema(schemas.INPUT_SCHEMAS[table])
            streams[table] = transform(
                reader.options(**WATCH_OPTIONS, **rate_limit).parquet(folder.path)
            )

        def on_batch(batch_df: DataFrame, tag: str) -> None:
            input_dfs = self._stored_inputs(batch_df).items()
            self.absorb(
                {t: df.dropna(subset=t).select(f"{t}.*") for t, df in input_dfs}, tag
            )

        return self._checkpointed(self.combined(streams), on_batch)

    def replay(self, arrivals_dir: str) -> Iterator[int]:
        return replay_tables(
            self.history(), self.lake.path(self.own("staging")), arrivals_dir
        )

    def history(self) -> Frames:
        return {
            table: self.book.as_found(table).drop(*self.unread) for table in self.inputs
        }

    def _stored_inputs(self, batch_df: DataFrame) -> Frames:
        """Materialize a batch partitioned by input, so each is read without scanning the others.

        Adaptive query execution is disabled in the streaming query's session, so the batch is
        read back in the view's session.
        """
        *other_tables, last_table = self.inputs
        if not other_tables:
            return {last_table: materialize(batch_df, "batch", self.spark)}
        # Allow one concurrent file writer per input to avoid a sort before the partitioned write.
        max_writers = len(self.inputs) + 1
        batch_df.sparkSession.conf.set(
            "spark.sql.maxConcurrentOutputFileWriters", max_writers
        )
        source_table = F.coalesce(
            *(F.when(F.isnotnull(table), table) for table in other_tables),
            F.lit(last_table),
        )
        df = materialize_by(
            batch_df.withColumn("input", source_table), "input", "batch", self.spark
        )
        return {table: df.filter(F.col("input") == table) for table in self.inputs}
