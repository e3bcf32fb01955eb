"""Test that upserts match orders in a large fact table without shuffling its value columns."""

import pytest
from pyspark.sql import functions as F

from tests.expected import assert_rows_equal, bytes_shuffled, day, get_physical_plan
from tests.feeds import NOTE_BYTES, order, create_orders_df, with_notes
from tillstar.operators.skew import repartition_for_dedupe
from tillstar.plans.orders import upsert_fact_orders
from tillstar.plans.silver import clean_orders

pytestmark = pytest.mark.usefixtures("at_scale")


def test_upsert_does_not_shuffle_existing_order_values(spark, lake):
    existing_df = create_orders_df(spark, *(order(f"o{n:03}", n) for n in range(200)))
    upsert_fact_orders(lake.fact_orders, [], with_notes(clean_orders(existing_df)))
    batch_df = create_orders_df(
        spark, order("o000", 200, amount=1.0), order("o199", 201, amount=2.0)
    )
    with bytes_shuffled(spark) as shuffle_bytes:
        upsert_fact_orders(lake.fact_orders, [], with_notes(clean_orders(batch_df)))
    assert shuffle_bytes[0] < 20 * NOTE_BYTES
    totals_df = lake.fact_orders.read().agg(F.count("note"), F.sum("total_amount"))
    assert_rows_equal(totals_df, [(200, 1_983.0)])


@pytest.mark.parametrize(
    ("seq_no", "loaded_on", "amount", "first_loaded_on"),
    [
        (6, 3, 1.0, 2),
        (5, 2, 1.0, 2),
        (4, 3, 10.0, 2),
        (4, 1, 10.0, 1),
        (None, 3, 10.0, 2),
    ],
)
def test_upsert_keeps_latest_values_and_earliest_load_time(
    spark, lake, seq_no, loaded_on, amount, first_loaded_on
):
    batches = [
        (2, [order("a", 5)]),
        (loaded_on, [order("a", seq_no, amount=1.0), order("b", 9)]),
    ]
    for load_day, rows in batches:
        batch_df = clean_orders(create_orders_df(spark, *rows)).withColumn(
            "loaded_at", F.lit(day(load_day))
        )
        upsert_fact_orders(lake.fact_orders, [], batch_df)
    result_df = lake.fact_orders.read().where("order_id = 'a'")
    expected = [(2024, amount, day(first_loaded_on))]
    assert_rows_equal(
        result_df.select("year", "total_amount", "first_loaded_at"), expected
    )


def test_repartitions_by_key_only_without_skew(spark):
    assert "Exchange" in get_physical_plan(
        repartition_for_dedupe(spark.range(100), ["id"])
    )
    skewed_df = spark.range(100).selectExpr("least(id, 50) AS id")
    assert "Exchange" not in get_physical_plan(
        repartition_for_dedupe(skewed_df, ["id"])
    )
