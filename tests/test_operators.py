"""Tests for the distributed operators against brute-force results and under data skew."""

from __future__ import annotations

import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from loanlake.operators.components import connected_components
from loanlake.operators.joins import having_keys, join_lookup, with_nearby_days
from loanlake.operators.ordered import (
    SEGMENT,
    SegmentedWindow,
    compute_exact_medians,
    with_row_numbers,
)
from loanlake.operators.versions import get_latest_versions
from loanlake.session import create_local_df
from loanlake.sources.book import Book
from tests.books import TODAY, parse_utc
from tests.compare import assert_frames_equal, collect_by_key, rows_of


@pytest.fixture(autouse=True)
def many_partitions(settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_segmented_window_matches_native_window(spark):
    choice = random.Random(1).choice
    keys = ["hot"] * 5 + [None] * 3 + list("abcd")
    rows = [(choice(keys), n, choice([None, -2, 1, n])) for n in range(400)]
    df = create_local_df(spark, rows, "k string, n int, v int")
    window = (
        Window.partitionBy("k").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    )
    windowed_df = df.withColumns(
        {"s": F.sum("v").over(window), "m": F.max("v").over(window)}
    )
    expected_df = windowed_df.fillna(0, ["s"])
    assert_frames_equal(
        SegmentedWindow(["k"], ["n"]).scan(df, sums={"s": "v"}, maxima={"m": "v"}),
        expected_df,
    )


def test_segmented_window_splits_hot_key_with_tied_timestamps(spark):
    df = spark.range(8000).selectExpr("'hot' AS k", "timestamp(NULL) AS at", "id")
    sizes_df = SegmentedWindow(["k"], ["at", "id"]).split(df).groupBy(SEGMENT).count()
    assert max(collect_by_key(sizes_df, SEGMENT, "count").values()) < 2000


def test_exact_medians(spark):
    rng = random.Random(2)
    sizes = {"one": 1, "two": 2, "odd": 151, None: 300}
    values = {
        key: [rng.randrange(size) for _ in range(size)] for key, size in sizes.items()
    }
    rows = [(key, value) for key, group in values.items() for value in [*group, None]]
    medians_df = compute_exact_medians(
        create_local_df(spark, rows, "k string, v int"), ["k"], "v"
    )
    assert collect_by_key(medians_df, "k", "median") == {
        k: statistics.median(v) for k, v in values.items()
    }


def test_lookup_uses_skew_join_when_broadcast_is_disabled(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, id % 500, 0) k", "md5(string(id)) v"
    )
    versions_df = spark.range(2000).selectExpr("id % 500 AS k", "id AS etl_loaded_at")
    joined_df = join_lookup(skewed_df, get_latest_versions(versions_df, "k"), "k")
    assert "skew=true" in get_executed_plan(
        joined_df.agg(F.max("v"), F.max("etl_loaded_at"))
    )


def test_cleaned_views_prune_columns_and_deduplicate_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(Book(spark, sample_dir).calls.groupBy("agent_id").count())
    assert "row_number(), 1, Partial" in plan
    assert "struct<call_id:string,agent_id:string,etl_loaded_at:timestamp>" in plan


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = create_local_df(spark, [("a",), ("b",), (None,)], "k string")
    lookup_df = create_local_df(spark, [("a", 1), (None, 2)], "k string, v int")
    assert collect_by_key(join_lookup(df, lookup_df, "k"), "k", "v") == {
        "a": 1,
        "b": None,
        None: None,
    }
    assert rows_of(having_keys(df, lookup_df.select("k"))) == [("a",), (None,)]


@pytest.mark.parametrize(("first", "last"), [(0, 3), (-7, 0), (-2, 2), (0, 0)])
def test_nearby_days_match_inclusive_offset_range(spark, first, last):
    active_days = sorted(random.Random(3).sample(range(40), 18))
    rows = [("k", TODAY + timedelta(n), n) for n in range(40)]
    df = create_local_df(spark, rows, "k string, day date, n int")
    actual_df = with_nearby_days(
        df, df.filter(F.col("n").isin(active_days)), "k", "day", first, last
    )
    assert collect_by_key(
        actual_df.selectExpr("n", "sort_array(nearby.n) AS days"), "n", "days"
    ) == {
        n: [day for day in active_days if first <= day - n <= last] for n in range(40)
    }


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(4).sample(range(1000), 400)
    chain = nodes[:300]
    star = nodes[300:390]
    cycle = nodes[390:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += zip(cycle, [*cycle[1:], cycle[0]])
    labels_df = connected_components(create_local_df(spark, edges * 2, "a int, b int"))
    components_df = labels_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    actual = sorted(collect_by_key(components_df, "component", "nodes").values())
    assert actual == sorted(map(sorted, [chain, star, cycle]))


@pytest.mark.parametrize("size", [0, 50, 450, 3000])
def test_row_numbers_span_ranges_without_higher_order_functions(spark, size):
    df = spark.range(size).selectExpr("if(id % 3 > 0, 20, id % 41) AS k", "id AS n")
    actual_df = with_row_numbers(df, F.col("k"), F.col("n"), "place")
    assert (
        "lambdafunction"
        not in actual_df._jdf.queryExecution().optimizedPlan().toString()
    )
    row_number = F.row_number().over(Window.partitionBy("k").orderBy("n"))
    assert rows_of(actual_df) == rows_of(df.withColumn("place", row_number))
