"""Test that the change feed fetches only the existing orders whose IDs are in the batch."""

from pyspark.sql import functions as F

from tests.expected import assert_rows_equal, bytes_shuffled
from tests.feeds import NOTE_BYTES, order, create_orders_df, with_notes
from tillstar.plans import orders
from tillstar.plans.silver import clean_orders


def test_large_batch_of_mostly_inserts_does_not_shuffle_fact_table(
    spark, lake, configure
):
    def build_batch(order_numbers, amount):
        orders_df = create_orders_df(
            spark, *(order(f"o{n}", n, amount=amount) for n in order_numbers)
        )
        # Hash the IDs so that the batch's keys exceed the broadcast threshold set below.
        return clean_orders(orders_df).withColumn("order_id", F.sha2("order_id", 512))

    lookups = orders.build_dimension_lookups(
        lake.dim_customers.read(), lake.dim_products.read()
    )
    orders.upsert_fact_orders(
        lake.fact_orders, lookups, with_notes(build_batch(range(400), 1.0))
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    with bytes_shuffled(spark) as shuffle_bytes:
        changes_df = orders.get_fact_changes(
            lake.fact_orders, lookups, build_batch(range(399, 1_000), 2.0)
        )
    assert shuffle_bytes[0] < 200 * NOTE_BYTES
    assert_rows_equal(
        changes_df.groupBy("change_type").count(), [("insert", 600), ("update", 1)]
    )
