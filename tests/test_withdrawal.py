"""Tests that rolling back a load shuffles only the affected rows."""

from pyspark.sql import functions as F

from tests.expected import assert_rows_equal, bytes_shuffled, day
from tests.feeds import (
    NOTE_BYTES,
    customer,
    create_customers_df,
    order,
    create_orders_df,
    product,
    create_products_df,
    with_notes,
)
from tillstar.plans.lakehouse import run_lakehouse
from tillstar.plans.withdrawal import roll_back_load
from tillstar.sources.archive import deliver_feeds


def test_rollback_does_not_shuffle_orders_from_other_loads(spark, lake, configure):
    valid_df = with_notes(
        create_orders_df(spark, *(order(f"o{n}", n) for n in range(400)))
    )
    bad_load_df = create_orders_df(
        spark, *(order(f"o{n}", 1_000 + n) for n in range(399, 1_000))
    )
    bad_load_df = bad_load_df.withColumns(
        {"loaded_at": F.lit(day(2)), "note": F.lit("")}
    )
    # Hash the order IDs so that those of the bad load exceed the broadcast threshold set below.
    orders_df = valid_df.union(bad_load_df).withColumn(
        "order_id", F.sha2("order_id", 512)
    )
    customers_df = create_customers_df(spark, customer("c", 1))
    products_df = create_products_df(spark, product("p", 1))
    deliver_feeds(
        lake, {"orders": orders_df, "customers": customers_df, "products": products_df}
    )
    run_lakehouse(lake)
    configure({"spark.sql.autoBroadcastJoinThreshold": "40k"})
    with bytes_shuffled(spark) as shuffle_bytes:
        changes_df = roll_back_load(lake, day(2))
    assert shuffle_bytes[0] < 200 * NOTE_BYTES
    assert_rows_equal(
        changes_df.groupBy("outcome").count(), [("removed", 600), ("restored", 1)]
    )
    assert_rows_equal(
        lake.fact_orders.read().select("seq_no", "note"),
        valid_df.select("seq_no", "note"),
    )
