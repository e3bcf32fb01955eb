"""Test idempotency and consistency guarantees of the order fact table jobs."""

import pytest

from tests.expected import assert_rows_equal
from tests.feeds import customer, create_customers_df, order, create_orders_df
from tillstar.analytics.sales import largest_orders
from tillstar.plans import customers, orders, products
from tillstar.plans.repairs import consolidate_customer_keys
from tillstar.plans.silver import clean_customers
from tillstar.queries.feeds import read_cleaned, load_dimension_lookups
from tillstar.sources.archive import read_feed


@pytest.fixture
def adopted(spark, lake, awkward_archive):
    """Return a lake seeded with the archive's gold tables, including their data quality issues."""
    customers.adopt_dim_customers(
        lake, read_feed(spark, awkward_archive, "prior_dim_customers")
    )
    products.adopt_dim_products(
        lake, read_feed(spark, awkward_archive, "prior_dim_products")
    )
    orders.adopt_fact_orders(
        lake, read_feed(spark, awkward_archive, "prior_fact_orders")
    )
    return lake


@pytest.mark.parametrize(
    "merge", [orders.merge_on_order_and_keys, orders.merge_on_order]
)
def test_order_merge_is_idempotent(spark, lake, awkward_archive, merge):
    silver_df = read_cleaned(spark, awkward_archive, "orders")
    facts_df = orders.build_order_facts(
        silver_df, load_dimension_lookups(spark, awkward_archive)
    )
    for _ in ("create", "merge"):
        merge(lake.fact_orders, facts_df)
        assert_rows_equal(lake.fact_orders.read().select(facts_df.columns), facts_df)


def test_each_dimension_gets_one_unknown_member(adopted):
    for _ in range(2):
        orders.add_unknown_members(adopted)
    assert adopted.dim_customers.read().where("dim_customer_key = -1").count() == 1
    assert adopted.dim_products.read().where("product_id = '-1'").count() == 1


def test_key_consolidation_preserves_order_to_customer_mapping(adopted):
    def join_orders_to_customers():
        facts_df = adopted.fact_orders.read()
        customers_df = adopted.dim_customers.read()
        return facts_df.join(customers_df, customers.KEY, "left").select(
            "order_id", "quantity", customers.ID
        )

    before_df = join_orders_to_customers()
    assert not consolidate_customer_keys(adopted).isEmpty()
    assert_rows_equal(join_orders_to_customers(), before_df)
    assert consolidate_customer_keys(adopted).isEmpty()


@pytest.mark.parametrize("superseded", [1, 50])
def test_largest_orders_ignores_superseded_rows(spark, superseded):
    superseded_rows = [order("fell", n, amount=900.0) for n in range(superseded)]
    current_rows = [order(f"o{n}", 100 + n, amount=float(n)) for n in range(30)]
    orders_df = create_orders_df(
        spark, *superseded_rows, order("fell", 99, amount=1.0), *current_rows
    )
    customers_df = clean_customers(create_customers_df(spark, customer("c", 1)))
    top_orders_df = largest_orders(orders_df, customers_df, 2).select(
        "place", "order_id", "full_name"
    )
    assert top_orders_df.collect() == [(1, "o29", "Ann Lee"), (2, "o28", "Ann Lee")]
