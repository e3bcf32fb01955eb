"""Tests for sliced vs. native Spark windows, ranking, deduplication and surrogate keys."""

from math import inf, nan
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.expected import assert_rows_equal, get_physical_plan
from tillstar.operators import ordered
from tillstar.operators.dedupe import latest, latest_with
from tillstar.operators.keys import get_max_key, with_dense_keys, with_sparse_keys
from tillstar.operators.ordered import ordered_groups
from tillstar.operators.ranking import add_ranks, top_k


@pytest.fixture(scope="module")
def rows(frame):
    """Return skewed data with two hot keys (one null), a few small groups and many tied amounts."""
    rng = Random(1)
    shops = ["big"] * 12 + [None] * 6 + ["a", "b"]
    amounts = [None, nan, inf, -1.5, 0.0, *[9.99] * 8, *(n / 4 for n in range(1, 9))]
    records = [(n, rng.choice(shops), rng.choice(amounts)) for n in range(300)]
    return frame("id int, shop string, amount double", *records, (300, "alone", None))


@pytest.mark.usefixtures("either_scale")
@pytest.mark.parametrize("keys", [["shop"], []])
def test_ranks_match_native_window(rows, keys):
    window = Window.partitionBy(*keys).orderBy(F.desc("amount"))
    row_number = F.row_number().over(window.orderBy(F.desc("amount"), F.desc("id")))
    expected_df = rows.select(
        "*", F.dense_rank().over(window), F.rank().over(window), row_number
    )
    rank_cols = {"dense_rank": "dense", "rank": "rank", "row_number": "number"}
    assert_rows_equal(
        add_ranks(rows, keys, "amount", tie_break=["id"], **rank_cols), expected_df
    )


@pytest.mark.parametrize("ranking", ["dense_rank", "rank", "row_number"])
def test_adds_only_requested_rank_column(rows, ranking):
    ranked_df = add_ranks(rows, ["shop"], "amount", **{ranking: "place"})
    assert ranked_df.columns == [*rows.columns, "place"]


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("descending", [False, True])
def test_window_functions_span_slice_boundaries(rows, descending):
    window = Window.partitionBy("shop").orderBy(F.desc("id") if descending else "id")
    amount = F.col("amount")
    sparse_id = F.when(F.col("amount") == 2.0, F.col("id"))
    groups = (
        ordered_groups(rows, ["shop"], ["id"], descending=descending)
        .with_previous({"before": amount})
        .with_next({"after": amount})
        .with_last_known("known", sparse_id)
        .with_row_number("number")
    )
    exprs = [
        F.lag(amount),
        F.lead(amount),
        F.last(sparse_id, ignorenulls=True),
        F.row_number(),
    ]
    assert groups.is_sliced
    assert_rows_equal(
        groups.rows, rows.select("*", *(expr.over(window) for expr in exprs))
    )


def test_duplicate_rows_are_split_into_small_slices(spark):
    duplicates_df = spark.range(60_000).selectExpr("'shop' AS shop", "1 AS amount")
    groups = ordered_groups(duplicates_df, ["shop"], ["amount"])
    assert (
        groups.frame.groupBy(groups.slice_keys).count().agg(F.max("count")).first()[0]
        < 9_000
    )


def test_hot_keys_and_slice_boundaries_share_one_sample(spark, metered):
    orders_df, rows_read = metered(
        spark.range(60_000, numPartitions=2).selectExpr("id", "0 AS shop")
    )
    assert ordered_groups(orders_df, ["shop"], ["id"]).is_sliced
    # One scan for sampling and one to materialize the sliced data.
    assert rows_read.value == 2 * 60_000


def test_slice_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_PIECES", 2)
    groups = ordered_groups(
        spark.range(60_000).selectExpr("id", "0 AS shop"), ["shop"], ["id"]
    )
    num_slices = groups.frame.select(groups.slice_keys).distinct().count()
    assert 1 < num_slices <= 4 * ordered.SLICES_PER_SPLIT + 1
    assert (
        groups.with_row_number("number").rows.where("number = id + 1").count() == 60_000
    )


def test_deduplication_keeps_entire_latest_row(frame):
    input_df = frame(
        "id string, seq int, city string",
        *[("a", 1, "old"), ("a", 2, None), ("a", 2, None)],
        *[(None, None, "undated"), (None, 1, "dated")],
    )
    assert_rows_equal(
        latest(input_df, ["id"], ["seq"]), [("a", 2, None), (None, 1, "dated")]
    )
    with_counts_df = latest_with(input_df, ["id"], ["seq"], sent=F.count("*"))
    assert_rows_equal(with_counts_df, [("a", 2, None, 3), (None, 1, "dated", 2)])


def test_group_limit_is_applied_before_shuffle(rows):
    assert "3, Partial" in get_physical_plan(
        top_k(rows, ["shop"], [F.desc("amount")], 3)
    )
    assert "1, Partial" in get_physical_plan(latest(rows, ["shop"], ["id"]))


def test_top_k_supports_large_k(spark):
    input_df = spark.range(9_000, numPartitions=3).selectExpr("id", "id % 2 AS shop")
    top_df = top_k(input_df, ["shop"], [F.asc("id")], 1_001)
    assert_rows_equal(top_df, [(n, n % 2, n // 2 + 1) for n in range(2_002)])


@pytest.mark.usefixtures("either_scale")
def test_dense_keys_are_consecutive_in_code_point_order(frame):
    ids = ["", " ", "a", "B", "😀", "Ａ", '"', "\\", *(f"C{n}" for n in range(60))]
    input_df = frame("id string", *((id_,) for id_ in ids)).repartition(5)
    keyed_df = with_dense_keys(input_df, ["id"], "key", after=2**40)
    assert_rows_equal(
        keyed_df.select("key", "id"), enumerate(sorted(ids), start=2**40 + 1)
    )


def test_sparse_keys_are_unique_and_independent_of_partitioning(spark):
    ids_df = spark.range(20_000)
    keys = dict(with_sparse_keys(ids_df, ["id"], "key", after=500).collect())
    assert len(set(keys.values())) == 20_000 and min(keys.values()) > 500
    assert (
        dict(
            with_sparse_keys(ids_df.repartition(3), ["id"], "key", after=500).collect()
        )
        == keys
    )


def test_max_key_of_empty_dimension_is_zero(frame):
    assert get_max_key(frame("key bigint"), "key") == 0
