"""Tests for skew-aware lookup joins, as-of lookups and connected components."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.expected import assert_rows_equal, get_physical_plan
from tillstar.operators.as_of import FANOUT, as_of_lookup
from tillstar.operators.components import connected_components
from tillstar.operators.skew import detect_skewed_keys, lookup_join
from tillstar.operators.star import DimensionLookup, with_dimension_keys


@pytest.fixture
def skewed(spark):
    """Return 90,000 rows, a third of which share the hot key 0."""
    return spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )


def test_detects_only_skewed_keys(spark, skewed):
    assert [row.key for row in detect_skewed_keys(skewed, ["key"]).table.collect()] == [
        0
    ]
    assert detect_skewed_keys(spark.range(90_000), ["id"]) is None


def test_lookup_join_spreads_hot_key_across_partitions(spark, configure, skewed):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = lookup_join(
        skewed, spark.range(90_000).selectExpr("id AS key", "id"), ["key"]
    )
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == 0)
    )
    hot_key_counts = [row_count for _, row_count in partition_counts_df.collect()]
    assert sum(hot_key_counts) == 30_000 and max(hot_key_counts) <= 10_000


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(frame, how, null_safe):
    keys = ["hot"] * 30 + [None] * 20 + ["lost"] * 20 + ["a", "b"]
    df = frame("key string", *((key,) for key in keys))
    lookup_df = frame(
        "key string, value int", ("hot", 1), (None, 2), ("a", 3), ("unused", 4)
    )
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key
    )
    expected_df = df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], how, null_safe=null_safe), expected_df
    )


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_outer_join_keeps_each_unmatched_lookup_row_once(frame, null_safe):
    df = frame("key string, own int", *[("hot", 0)] * 30, *[(None, 0)] * 20, ("a", 0))
    lookup_df = frame("key string, value int", ("hot", 1), (None, 2), ("unused", 4))
    join_condition = (
        df.key.eqNullSafe(lookup_df.key) if null_safe else df.key == lookup_df.key
    )
    key = F.coalesce(df.key, lookup_df.key)
    expected_df = df.join(lookup_df, join_condition, "full").select(key, "own", "value")
    assert_rows_equal(
        lookup_join(df, lookup_df, ["key"], "full", null_safe=null_safe), expected_df
    )


@pytest.mark.usefixtures("at_scale")
def test_large_dimension_is_filtered_to_small_batch_ids(spark, frame):
    dimension_df = spark.range(50_000).selectExpr("id DIV 2 AS id", "id AS key")
    lookup = DimensionLookup.of_surrogates(dimension_df, "id", "key")
    batch_df = frame("id bigint", (7,), (7,), (-1,), (None,))
    assert lookup.pairs(batch_df).count() < 10
    assert_rows_equal(
        with_dimension_keys(batch_df, [lookup]),
        [(7, 14), (7, 14), (-1, None), (None, None)],
    )


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("fanout", [3, FANOUT])
def test_as_of_lookup_matches_brute_force_search(frame, fanout):
    rng = Random(2)
    version_counts = {"long": 27, "four": 4, "three": 3, "one": 1, None: 2}
    history = [
        (key, start, rng.choice([None, start, start + 1, start + 9]))
        for key, version_count in version_counts.items()
        for start in rng.sample(range(1, 50), version_count)
    ]
    orders = [
        (key, time)
        for key in (*version_counts, "unknown", "long")
        for time in (None, *range(52))
    ]

    def find_effective_version(key, time):
        candidates = [
            v[1:]
            for v in history
            if None not in (key, time) and v[0] == key and v[1] <= time
        ]
        start, end = max(candidates, default=(None, None))
        return (start, end) if end is None or time < end else (None, None)

    history_df = frame(
        "key string, __start_at int, __end_at int", *history, ("one", None, None)
    )
    orders_df = frame("key string, time int", *orders)
    result_df = as_of_lookup(orders_df, history_df, ["key"], "time", fanout=fanout)
    assert_rows_equal(
        result_df, [(*order, *find_effective_version(*order)) for order in orders]
    )


def test_as_of_lookup_reuses_one_sample_across_levels(spark, configure, metered):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    orders_df = spark.range(9_000, numPartitions=2).selectExpr(
        "0L AS key", "id % 27 AS time"
    )
    orders_df, rows_read = metered(orders_df)
    history_df = spark.range(27).selectExpr("0L AS key", "id AS __start_at")
    result_df = as_of_lookup(orders_df, history_df, ["key"], "time", fanout=3)
    assert rows_read.value == 9_000
    assert result_df.where("time = __start_at").count() == 9_000


def test_as_of_lookup_avoids_shuffle_for_small_history(spark, skewed):
    history_df = spark.range(1_000).selectExpr("0L AS key", "id AS __start_at")
    plan = get_physical_plan(
        as_of_lookup(
            skewed.selectExpr("key", "key AS time"), history_df, ["key"], "time"
        )
    )
    assert (
        "hashpartitioning" not in plan
        and "Sort" not in plan
        and "NestedLoop" not in plan
    )


def test_as_of_lookup_scales_to_hot_key_with_long_history(spark, configure):
    """A range join would make ten billion comparisons here."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    history_df = spark.range(100_000).selectExpr(
        "'best' AS key", "id * 2 AS __start_at"
    )
    orders_df = spark.range(100_000).selectExpr(
        "'best' AS key", "if(id % 3 = 0, 7, id * 2) AS time"
    )
    result_df = as_of_lookup(orders_df, history_df, ["key"], "time")
    counts_df = result_df.selectExpr(
        "count(*)", "count_if(__start_at = time - time % 2)"
    )
    assert_rows_equal(counts_df, [(100_000, 100_000)])


def test_connected_components_match_set_union_reference(frame):
    rng = Random(3)
    chain = rng.sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((299, leaf) for leaf in range(200, 299)),
        *((rng.randrange(60), rng.randrange(60)) for _ in range(30)),
        *[(500, 500), (501, None), (502, 503), (503, 502)],
    ]
    components = []
    for edge in (set(edge) for edge in edges if None not in edge):
        merged_component = edge.union(*(nodes for nodes in components if nodes & edge))
        components = [nodes for nodes in components if not nodes & edge] + [
            merged_component
        ]
    expected = [
        (node, min(nodes)) for nodes in components for node in nodes - {min(nodes)}
    ]
    assert_rows_equal(
        connected_components(frame("one int, other int", *edges)), expected
    )
