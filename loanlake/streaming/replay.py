"""Replay historical data into an arrivals folder to backfill a stream in a few large waves.

Rows are staged once and then moved in one wave at a time, so a stream never sees a partial wave.
An interrupted replay resumes with the waves that are still staged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators.versions import LOADED_AT
from loanlake.session import run_concurrently
from loanlake.sources.csv_folder import lay_out
from loanlake.sources.filesystem import Folder
from loanlake.sources.inbox import Spool

NUM_WAVES = 3


def wave_by_share(rows: DataFrame) -> Column:
    """Assign rows to waves of roughly equal size, using load-time quantiles."""
    loaded_at = F.unix_seconds(LOADED_AT if LOADED_AT in rows.columns else "updated_at")
    quantiles = [wave / NUM_WAVES for wave in range(1, NUM_WAVES)]
    cutoffs = rows.agg(F.percentile_approx(loaded_at, quantiles, 100)).first()[0] or []
    return sum(
        (F.when(loaded_at > cutoff, 1).otherwise(0) for cutoff in cutoffs), F.lit(0)
    )


def wave_by_day(dates: Sequence[date]) -> Callable[[DataFrame], Column]:
    """Return a function that assigns one wave per load date.

    ``dates`` must be consecutive. Rows outside the range are clamped to the first or last wave.
    """
    offset = F.datediff(F.to_date(LOADED_AT), F.lit(dates[0]))
    return lambda _: F.least(F.greatest(offset, F.lit(0)), F.lit(len(dates) - 1))


def replay_tables(
    tables: Mapping[str, DataFrame],
    staging_dir: str,
    arrivals_dir: str,
    assign_wave: Callable[[DataFrame], Column] = wave_by_share,
    waves: Sequence[int] = range(NUM_WAVES),
) -> Iterator[int]:
    """Stage each table and move the given waves to ``arrivals_dir``, yielding after each wave."""
    spark = next(iter(tables.values())).sparkSession

    def write_waves(rows: DataFrame, path: str) -> None:
        rows.withColumn("wave", assign_wave(rows)).write.partitionBy("wave").parquet(
            path
        )

    staging_tasks = [
        partial(
            _get_or_create_staging_folder,
            spark,
            f"{staging_dir}/{name}",
            partial(write_waves, rows),
        )
        for name, rows in tables.items()
    ]
    staging_folders = dict(zip(tables, run_concurrently(spark, staging_tasks)))
    for wave in waves:
        for name, folder in staging_folders.items():
            if folder.holds(f"wave={wave}"):
                arrivals = Folder(spark, f"{arrivals_dir}/{name}")
                folder.hand_over(f"wave={wave}", arrivals, f"wave-{wave}")
        yield wave


def replay_files(
    spool: Spool, source: str, staging_dir: str, inbox_dir: str
) -> Iterator[int]:
    """Replay a source's spooled files as CSV, in waves with roughly equal file counts."""
    staging_folder = _get_or_create_staging_folder(
        spool.spark, staging_dir, partial(lay_out, spool, source)
    )
    inbox = Folder(spool.spark, f"{inbox_dir}/{source}")
    pending_entries = staging_folder.entries()
    for wave in range(NUM_WAVES):
        for entry in pending_entries[wave::NUM_WAVES]:
            staging_folder.hand_over(entry.name, inbox, entry.name)
        yield wave


def _get_or_create_staging_folder(
    spark: SparkSession, parent: str, write: Callable[[str], None]
) -> Folder:
    """Return the staging folder completed by an earlier attempt, or write a new one."""
    attempts = Folder(spark, parent)
    for name in attempts.names():
        if attempts.holds(f"{name}/_SUCCESS"):
            return Folder(spark, f"{parent}/{name}")
    path = f"{parent}/{uuid.uuid4().hex}"
    write(path)
    return Folder(spark, path)
