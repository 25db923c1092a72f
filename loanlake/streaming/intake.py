"""Streaming ingestion of change records into bronze and payment files into a landing table."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from loanlake.clock import EPOCH, TIMESTAMP_STEP, MovingClock, from_micros
from loanlake.functions.measures import sum_money
from loanlake.operators.joins import having_keys
from loanlake.operators.merges import negate_measures, summed, apply_upserts
from loanlake.operators.silver import typed_payments
from loanlake.operators.versions import LOADED_AT, get_first_versions
from loanlake.quality.validation import ValidatedFiles, FeedValidation
from loanlake.session import create_empty_df
from loanlake.sources import schemas
from loanlake.sources.book import Book
from loanlake.sources.changes import ChangeSource, with_load_time
from loanlake.sources.csv_folder import CsvFolder
from loanlake.sources.feeds import PAYMENTS
from loanlake.sources.filesystem import literal_path
from loanlake.sources.inbox import Spool, file_has_column
from loanlake.sources.lake import STREAMED, Lake
from loanlake.sources.landing import LINEAGE_COLUMNS, landing_schema, log_verdicts
from loanlake.sources.tables import Table, bucket_of, collect_partition_values
from loanlake.streaming.replay import replay_files
from loanlake.streaming.runner import (
    FILES_PER_BATCH,
    WATCH_OPTIONS,
    Frames,
    VersionView,
    View,
)


class BronzeIngestion(VersionView):
    """Ingest one source into its bronze table, deduplicated by ID and ``updated_at``.

    Duplicates are detected against the target table, within the batch's ``updated_at`` range.
    Streaming deduplication would need a watermark, which drops late rows, or unbounded state.
    """

    unread = ()

    def __init__(
        self, book: Book, lake: Lake, clock: MovingClock | None, source: ChangeSource
    ):
        super().__init__(book, lake, clock)
        self.source = source
        self.name = f"bronze_{source.name}"
        self.inputs = {
            source.table: lambda df: df.selectExpr("*", "_metadata.file_path")
        }

    @cached_property
    def table(self) -> Table:
        empty_df = create_empty_df(self.spark, schemas.INPUT_SCHEMAS[self.source.table])
        schema = with_load_time(empty_df, F.lit(EPOCH)).schema
        return self.lake.bronze(self.source.table, STREAMED, schema)

    def absorb(self, batch: Frames, tag: str) -> None:
        df = batch[self.source.table]
        keys = [self.source.key, "updated_at"]
        min_micros, max_micros = self._inspect(df)
        if min_micros is None:
            return
        loaded_at = F.lit(
            self.book.clock.now + len(self.table.commits()) * TIMESTAMP_STEP
        )
        batch_df = get_first_versions(
            with_load_time(df.dropna(subset="updated_at"), loaded_at), *keys
        )
        in_range = F.col("updated_at").between(
            from_micros(min_micros), from_micros(max_micros)
        )
        # Avoid an anti join: Spark would push it below the deduplication, where keys can be skewed.
        stored_df = (
            self.read().filter(in_range).select(*keys, F.lit(True).alias("is_stored"))
        )
        self.table.append(
            batch_df.join(stored_df, keys, "left").filter("is_stored IS NULL"), tag
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _inspect(self, df: DataFrame) -> tuple[int | None, int | None]:
        """Validate required columns and return the batch's ``updated_at`` range in microseconds.

        With an explicit schema a missing column reads as null, so a file's own schema is checked
        only if a required column is entirely null. Batches have few files, so this is cheap.
        """
        required_cols = (*self.source.required, "updated_at")
        min_micros, max_micros, files_to_check = (
            df.groupBy("file_path")
            .agg(
                F.min("updated_at").alias("oldest"),
                F.max("updated_at").alias("newest"),
                F.least(*map(F.count, required_cols)).alias("fewest_values"),
            )
            .selectExpr(
                "unix_micros(min(oldest))",
                "unix_micros(max(newest))",
                "collect_list(file_path) FILTER (WHERE fewest_values = 0)",
            )
            .first()
        )
        for uri in files_to_check:
            self.source.require_columns(
                self.spark.read.parquet(literal_path(unquote(uri)))
            )
        return min_micros, max_micros


class PaymentFileIngestion(View):
    """Validate and upsert payment CSV files as they arrive, and maintain daily totals by status.

    Files may be processed out of order, so accepted lines are retained, bucketed by payment ID.
    Each new line causes that payment's row to be rebuilt from all of its lines.
    """

    name = "payment_files"

    def __init__(self, book: Book, lake: Lake, clock: MovingClock | None = None):
        super().__init__(book, lake, clock)
        lineage = """
            supplied array<boolean>, source_file string, updated_at timestamp, file_id bigint,
            row_no bigint"""
        line_schema = f"{schemas.string_columns_ddl(PAYMENTS.columns)}, {lineage}"
        key = PAYMENTS.key
        self.lines = lake.table(
            self.own("accepted_lines"), line_schema, [key, "row_no"], key
        )
        self.landing = lake.keyed(
            self.own("landing"), landing_schema(PAYMENTS), [key], (), key
        )
        self.log = lake.table(self.own("load_log"), schemas.LOAD_LOG)
        self.totals = lake.summed(
            self.own("daily_totals"),
            "payment_date date, payment_status string, payments bigint, total_amount decimal(25,2)",
            ["payment_date", "payment_status"],
        )

    def writer(
        self, arrivals_dir: str, files: int | None = FILES_PER_BATCH
    ) -> DataStreamWriter:
        """Stream only the file paths, because each file must be parsed using its own header."""
        inbox = CsvFolder(self.spark, arrivals_dir, self.log)
        folder = inbox.folder(PAYMENTS.source)
        folder.create()
        reader = self.spark.readStream.format("binaryFile").schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        rate_limit_options = {"maxFilesPerTrigger": files or FILES_PER_BATCH}
        files_df = reader.load(folder.path, **WATCH_OPTIONS, **rate_limit_options)

        def process_batch(batch_df: DataFrame, tag: str) -> None:
            self._load(inbox, [row["path"] for row in batch_df.collect()], tag)

        return self._checkpointed(files_df.select("path"), process_batch)

    def replay(self, arrivals_dir: str) -> Iterator[int]:
        staging_dir = self.lake.path(self.own("staging"))
        return replay_files(
            Spool(self.book), PAYMENTS.source, staging_dir, arrivals_dir
        )

    def read(self) -> DataFrame:
        return self.totals.read()

    def _load(self, inbox: CsvFolder, paths: list[str], tag: str) -> None:
        files = inbox.files(PAYMENTS.source, paths=paths)
        if not files:
            return
        validated = FeedValidation(
            inbox, PAYMENTS, self.book.clock.today, files=files
        ).checked()
        if validated.accepted_files:
            self._upsert(validated, tag)
        log_verdicts(self.log, validated.verdicts, self.book.clock)

    def _upsert(self, validated: ValidatedFiles, tag: str) -> None:
        value_cols = PAYMENTS.columns[1:]
        supplied_flags = F.array(
            *(file_has_column(PAYMENTS, name) for name in value_cols)
        )
        self.lines.append(
            validated.accepted_lines.withColumn("supplied", supplied_flags), tag
        )
        keys_df = self.lines.rows_tagged(tag).select(PAYMENTS.key)
        buckets = collect_partition_values(keys_df, bucket_of(PAYMENTS.key))
        filter_by_keys = partial(having_keys, keys=keys_df)

        is_supplied = {
            (name,): F.get("supplied", index) for index, name in enumerate(value_cols)
        }
        merged_df = apply_upserts(
            create_empty_df(self.spark, self.landing.schema),
            filter_by_keys(self.lines.only(buckets).read()),
            PAYMENTS.key,
            F.struct("updated_at", "file_id", "row_no"),
            is_supplied | {LINEAGE_COLUMNS: F.lit(True)},
        )
        self.landing.merge(merged_df, tag)

        old = self._sums(self.landing.before(tag).only(buckets).read(filter_by_keys))
        new = self._sums(self.landing.rows_tagged(tag))
        self.totals.add(
            summed([new, negate_measures(old, self.totals.key)], self.totals.key), tag
        )

    def _sums(self, landing_df: DataFrame) -> DataFrame:
        payments_df = typed_payments(
            landing_df.withColumnRenamed("updated_at", LOADED_AT)
        )
        return payments_df.groupBy(*self.totals.key).agg(
            F.count("*").alias("payments"), sum_money("amount").alias("total_amount")
        )
