"""Test that upserts into a large customer dimension do not shuffle the values they overwrite."""

import pytest

from tests.expected import assert_rows_equal, bytes_shuffled
from tests.feeds import NOTE_BYTES, customer, create_customers_df, with_notes
from tillstar.plans.customers import upsert_dim_customers
from tillstar.plans.silver import clean_customers

pytestmark = pytest.mark.usefixtures("at_scale")


def test_newer_batch_does_not_shuffle_existing_values(spark, lake):
    existing_df = create_customers_df(
        spark, *(customer(f"c{n}", n) for n in range(200))
    )
    upsert_dim_customers(lake, with_notes(clean_customers(existing_df)))
    batch_df = create_customers_df(
        spark, customer("c7", 200, city="Bree"), customer("new", 201)
    )
    with bytes_shuffled(spark) as shuffle_bytes:
        upsert_dim_customers(lake, with_notes(clean_customers(batch_df)))
    assert shuffle_bytes[0] < 20 * NOTE_BYTES
    with_notes_df = lake.dim_customers.read().where("note IS NOT NULL")
    assert_rows_equal(
        with_notes_df.groupBy("city").count(), [("Alba", 200), ("Bree", 1)]
    )


@pytest.mark.parametrize("stale", [4, None])
def test_stale_row_does_not_overwrite_existing_values(spark, lake, stale):
    for batch in (
        [customer("a", 5)],
        [customer("a", stale, city="Bree"), customer("b", 9)],
    ):
        upsert_dim_customers(lake, clean_customers(create_customers_df(spark, *batch)))
    result_df = lake.dim_customers.read().select("customer_id", "city", "seq_no")
    assert_rows_equal(result_df, [("a", "Alba", 5), ("b", "Alba", 9)])
