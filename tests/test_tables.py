from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from loanlake import scratch
from loanlake.session import create_local_df
from loanlake.sources import tables
from loanlake.sources.lake import Lake
from tests.compare import collect_by_key, rows_of

SCHEMA = "k string, v bigint"


@pytest.fixture
def lake(spark, lake_dir) -> Lake:
    return Lake(spark, lake_dir)


@pytest.fixture
def frame(spark):
    return lambda **values: create_local_df(spark, list(values.items()), SCHEMA)


def test_failed_write_is_not_visible_to_readers(spark, lake, frame):
    table = lake.table("t", SCHEMA)
    table.replace(frame(a=1))
    failing_df = spark.range(8).selectExpr(
        "'b' AS k", "if(id < 7, id, raise_error('broken')) AS v"
    )
    with pytest.raises(Exception, match="broken"):
        table.replace(failing_df)
    assert rows_of(table.read()) == [("a", 1)]

    table.replace(frame(c=3))
    assert rows_of(table.read()) == [("c", 3)]
    assert table.commits()[0].path in table.obsolete_paths()
    assert table.commits()[-1].path not in table.obsolete_paths()


def test_tagged_append_is_idempotent(lake, frame):
    table = lake.table("t", SCHEMA)
    for tag in ("first", "first", "second"):
        table.append(frame(a=1), tag)
    assert rows_of(table.read()) == [("a", 1), ("a", 1)]


@pytest.mark.parametrize("parts_per_fold", [2, 16])
def test_merge_upserts_and_deletes_rows(lake, frame, monkeypatch, parts_per_fold):
    monkeypatch.setattr(tables, "PARTS_PER_FOLD", parts_per_fold)
    table = lake.keyed("t", SCHEMA, ["k"])
    table.merge(frame(a=1, b=1, c=1, d=1))
    snapshot_df = table.read()
    table.merge(frame(a=None, b=2), "one", removed=frame(b=0, c=0, d=0))
    table.merge(frame(d=3, e=3), "two")
    table.merge(frame(a=9), "one")
    assert collect_by_key(table.read(), "k", "v") == {"a": None, "b": 2, "d": 3, "e": 3}
    assert collect_by_key(snapshot_df, "k", "v") == dict.fromkeys("abcd", 1)


@pytest.mark.parametrize("parts_per_fold", [2, 16])
def test_snapshots_before_and_after_merge_share_one_shuffle(
    spark, lake, frame, monkeypatch, parts_per_fold
):
    monkeypatch.setattr(tables, "PARTS_PER_FOLD", parts_per_fold)
    table = lake.keyed("t", SCHEMA, ["k"], bucket_by="k")
    null_key_dfs = [create_local_df(spark, [(None, value)], SCHEMA) for value in (1, 3)]
    table.merge(frame(a=1, b=1, c=1, d=1, unwanted=1).union(null_key_dfs[0]), "opening")
    table.merge(
        frame(a=None, b=2), "one", removed=frame(b=0, c=0, d=0).union(frame(c=0))
    )
    table.merge(frame(d=3, e=3).union(null_key_dfs[1]), "two", removed=frame(b=0))
    table.merge(frame(), "empty")

    def filter_rows(df):
        return df.filter("NOT k <=> 'unwanted'")

    for tag in ("opening", "two", "empty", "never written", "one"):
        previous_df, current_df = table.before(tag).then_and_now(filter_rows)
        assert rows_of(previous_df) == rows_of(table.before(tag).read(filter_rows))
        assert collect_by_key(current_df, "k", "v") == {
            "a": None,
            "d": 3,
            "e": 3,
            None: 3,
        }

    combined_df = previous_df.union(current_df)
    combined_df.collect()
    assert (
        "ReusedExchange" in combined_df._jdf.queryExecution().executedPlan().toString()
    )


def test_bucketed_write_scans_input_once_and_splits_skewed_bucket(
    spark, lake, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"})
    rows_read = spark.sparkContext.accumulator(0)

    def count_and_build_row(value: int) -> tuple[str, int]:
        rows_read.add(1)
        return "hot", value

    skewed_df = (
        spark.sparkContext.parallelize(range(8000), 4)
        .map(count_and_build_row)
        .toDF(SCHEMA)
    )
    table = lake.table("t", SCHEMA, ["v"], bucket_by="k")
    table.replace(skewed_df)
    assert rows_read.value == table.read().count() == 8000
    assert len(table.read().inputFiles()) > 1


@pytest.mark.parametrize("parts_per_fold", [2, 16])
def test_summed_table_aggregates_deltas_and_drops_zero_totals(
    lake, frame, monkeypatch, parts_per_fold
):
    monkeypatch.setattr(tables, "PARTS_PER_FOLD", parts_per_fold)
    table = lake.summed("t", SCHEMA, ["k"])
    table.add(frame(a=1), "opening")
    table.add(frame(b=2), "one")
    for _ in range(2):
        table.add(frame(a=-1, b=3, c=4), "two")
    assert collect_by_key(table.read(), "k", "v") == {"b": 5, "c": 4}
    assert collect_by_key(table.rows_tagged("two"), "k", "v") == {
        "a": -1,
        "b": 3,
        "c": 4,
    }


@pytest.mark.parametrize("parts_per_fold", [2, 16])
def test_date_partitions_are_overwritten_and_cleared_independently(
    spark, lake, monkeypatch, parts_per_fold
):
    monkeypatch.setattr(tables, "PARTS_PER_FOLD", parts_per_fold)
    schema = "report_date date, v int"
    day1, day2, day3 = (date(2025, 6, day) for day in (1, 2, 3))
    table = lake.dated("t", schema, ["v"])
    initial_rows = [(day, 1) for day in (day1, day2, day3, None)]
    table.replace_dates(create_local_df(spark, initial_rows, schema))
    table.replace_dates(
        create_local_df(spark, [(day2, 2)], schema), emptied=[day3, None]
    )
    table.replace_dates(create_local_df(spark, [(day2, 3)], schema), tag="last")
    assert collect_by_key(table.read(), "report_date", "v") == {day1: 1, day2: 3}
    assert rows_of(table.before("last").only([day2, day3]).read()) == [(day2, 2)]
    assert table.commits()[0].path in table.only([day1]).read().inputFiles()[0]


def test_compaction_limits_part_count_without_rewriting_unchanged_rows(
    lake, frame, monkeypatch
):
    monkeypatch.setattr(tables, "PARTS_PER_FOLD", 2)
    table = lake.keyed("t", SCHEMA, ["k"], bucket_by="k")
    table.merge(frame(untouched=0, gone=0))
    for value in range(4):
        table.merge(frame(busy=value), removed=frame(gone=0) if value == 0 else None)
    assert collect_by_key(table.read(), "k", "v") == {"untouched": 0, "busy": 3}
    base, compacted = (
        c for c in table.commits() if c.path not in table.obsolete_paths()
    )
    assert (base.number, set(collect_by_key(table.rows_of([compacted]), "k", "v"))) == (
        1,
        {"busy", "gone"},
    )
    buckets = tables.collect_partition_values(frame(busy=0), tables.bucket_of("k"))
    assert rows_of(table.only(buckets).read()) == [("busy", 3)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark, frame):
    with scratch.scratch_scope(spark):
        [file_uri, *_] = scratch.materialize(frame(a=1), "test").inputFiles()
        path = Path(file_uri.removeprefix("file://"))
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_root_falls_back_to_temp_dir_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    scratch_root = scratch.get_scratch_root(
        SimpleNamespace(sparkContext=context, conf={})
    )
    assert Path(scratch_root).parent == tmp_path
