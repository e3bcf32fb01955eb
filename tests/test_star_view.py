"""Tests that planning the star view scans the fact table without shuffling it."""

import pytest
from pyspark.sql import functions as F

from tests.expected import assert_rows_equal, bytes_shuffled
from tests.feeds import NOTE_BYTES, order, create_orders_df, with_notes
from tillstar.plans import orders
from tillstar.plans.lakehouse import star_view
from tillstar.plans.silver import clean_orders


@pytest.mark.usefixtures("at_scale")
def test_skew_detection_does_not_shuffle_fact_table_with_corrections(spark, lake):
    orders_df = with_notes(
        clean_orders(create_orders_df(spark, *(order("", n) for n in range(100))))
    )
    orders_df = orders_df.withColumn("order_id", F.col("note")).drop("note")
    lookups = orders.build_dimension_lookups(
        lake.dim_customers.read(), lake.dim_products.read()
    )
    for batch_df in (
        orders_df,
        orders_df.where("seq_no = 0").withColumn("total_amount", F.lit(1.0)),
    ):
        orders.upsert_fact_orders(lake.fact_orders, lookups, batch_df)
    with bytes_shuffled(spark) as shuffle_bytes:
        star_df = star_view(lake)
    assert shuffle_bytes[0] < 10 * NOTE_BYTES
    fact_columns = lake.fact_orders.read().columns
    assert star_df.columns[: len(fact_columns) + 1] == [*fact_columns, "customer_id"]
    assert_rows_equal(star_df.groupBy("total_amount").count(), [(1.0, 1), (10.0, 99)])
