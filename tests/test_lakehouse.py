"""End-to-end pipeline tests on small synthetic datasets."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tests.expected import assert_rows_equal, day
from tests.feeds import (
    customer,
    create_customers_df,
    order,
    create_orders_df,
    product,
    create_products_df,
)
from tests.stops import SimulatedCrash, crash_once_after
from tillstar.plans import customers, orders, products
from tillstar.plans.lakehouse import (
    collect_lake_metrics,
    run_lakehouse,
    star_view,
    unused_folders,
)
from tillstar.plans.silver import publish_silver
from tillstar.plans.tables import DATASETS
from tillstar.plans.withdrawal import roll_back_load
from tillstar.sources.archive import deliver_feeds, read_feed


def test_incremental_runs_merge_corrections_and_resolve_late_arriving_dimensions(
    spark, lake, frame, monkeypatch
):
    order_rows = [
        order("known", 1),
        order("early", 2, customer_id="late", product_id="late"),
    ]
    initial_load = {
        "orders": create_orders_df(spark, *order_rows, order(None, 3)),
        "customers": create_customers_df(spark, customer("c", 1)),
        "products": create_products_df(spark, product("p", 1, changed_at=day(5))),
        "regions": frame("region_id bigint, _rescued_data string", (1, None)),
    }
    deliver_feeds(lake, initial_load)
    run_lakehouse(lake, run_time=day(1))
    assert collect_lake_metrics(lake) == (3, 1, 1, 2, 20.0, 1)
    assert_rows_equal(spark.table(lake.silver("regions").name), [(1,)])
    original_keys_df = lake.dim_customers.read().select(
        "customer_id", "dim_customer_key", "create_date"
    )

    incremental_load = {
        "orders": create_orders_df(
            spark, order("known", 4, date="2023-01-01", amount=5.0)
        ),
        "customers": create_customers_df(
            spark, customer("late", 2), customer("c", 3, city="Bree")
        ),
        "products": create_products_df(
            spark, product("late", 2), product("p", 3, name="Backdated")
        ),
    }
    deliver_feeds(lake, incremental_load)
    crash_once_after(monkeypatch, customers, "upsert_dim_customers")
    with pytest.raises(SimulatedCrash):
        run_lakehouse(lake, run_time=day(2))
    assert collect_lake_metrics(lake).revenue == 20.0
    run_lakehouse(lake, run_time=day(2))
    assert collect_lake_metrics(lake) == (4, 2, 3, 2, 15.0, 0)
    assert_rows_equal(
        star_view(lake).select("order_id", "year", "city", "product_name"),
        [("known", 2023, "Bree", "Lamp"), ("early", 2024, "Alba", "Lamp")],
    )
    assert_rows_equal(
        original_keys_df.exceptAll(
            lake.dim_customers.read().select(original_keys_df.columns)
        ),
        [],
    )

    tables = [
        *map(lake.silver, DATASETS),
        lake.dim_customers,
        lake.dim_products,
        lake.fact_orders,
    ]
    versions = [table.version() for table in tables]
    run_lakehouse(lake)
    assert [table.version() for table in tables] == versions


@pytest.mark.parametrize(("id_type", "id_"), [("string", "7"), ("bigint", 7)])
def test_custom_source_schemas_evolve_through_to_gold(spark, lake, frame, id_type, id_):
    customer_schema = (
        f"customer_id {id_type}, first_name string, last_name string, email string"
    )
    product_schema = f"product_id {id_type}, product_name string, price double"
    id_fields = ", ".join(
        f"{name} {id_type}" for name in ("order_id", "customer_id", "product_id")
    )
    order_schema = f"{id_fields}, order_date date"
    order_row = (id_, id_, id_, day(5).date())
    loads = [
        {
            "customers": frame(customer_schema, (id_, "Ann", "Lee", "ann@old.example")),
            "products": frame(product_schema, (id_, "Lamp", 10.0)),
            "orders": frame(f"{order_schema}, total_amount bigint", (*order_row, 10)),
        },
        {
            "customers": frame(
                f"{customer_schema}, tier int",
                (id_, "Ann", "Lee", "ann@new.example", 2),
            ),
            "products": frame(
                f"{product_schema}, colour string", (id_, "Lamp", 20.0, "red")
            ),
            "orders": frame(
                f"{order_schema}, total_amount double, channel string",
                (*order_row, 8.0, "web"),
            ),
        },
    ]
    for load in loads:
        deliver_feeds(lake, load)
        run_lakehouse(lake)
    customers_df = spark.table(lake.dim_customers.name).select(
        "customer_id", "domains", "tier"
    )
    assert_rows_equal(customers_df, [(id_, "new.example", 2)])
    product_history_df = spark.table(lake.dim_products.name).selectExpr(
        "price", "colour", "__end_at IS NULL"
    )
    assert_rows_equal(product_history_df, [(10.0, None, False), (20.0, "red", True)])
    star_df = star_view(lake).select(
        "order_id", "year", "total_amount", "channel", "domains", "price"
    )
    assert_rows_equal(star_df, [(id_, 2024, 8.0, "web", "new.example", 20.0)])


def test_folders_are_unused_only_after_downstream_stage_consumes_them(spark, lake):
    for seq_no in range(3):
        publish_silver(
            lake,
            "customers",
            create_customers_df(spark, customer(f"c{seq_no}", seq_no)),
        )
    assert not unused_folders(lake, keep=1)
    run_lakehouse(lake, ["customers"], stages=["dimensions"])
    assert collect_lake_metrics(lake).customers == 3
    assert [len(unused_folders(lake, keep)) for keep in (0, 1, 2)] == [2, 2, 1]


def test_republishing_silver_is_idempotent_for_path_and_catalog_reads(spark, lake):
    deliver_feeds(
        lake,
        {
            "orders": create_orders_df(
                spark, order("a", 1), order("a", 1), order(None, 2)
            )
        },
    )
    run_lakehouse(lake, ["orders"], stages=["bronze"])
    for _ in range(2):
        table = publish_silver(lake, "orders")
    run_lakehouse(lake, ["orders"], stages=["silver"])
    (segment,) = table.version().segments
    for df in (
        spark.read.parquet(str(table.path / segment.name)),
        spark.table(table.name),
    ):
        assert_rows_equal(
            df.select("order_id", "year"), [("a", 2024), ("a", 2024), (None, 2024)]
        )


def test_rollback_leaves_no_orphaned_keys_and_survives_republishing(spark, lake):
    def run_load(day_number, **feeds):
        audit_columns = {"loaded_at": F.lit(day(day_number))}
        deliver_feeds(
            lake, {name: df.withColumns(audit_columns) for name, df in feeds.items()}
        )
        run_lakehouse(lake)

    valid_customers_df = create_customers_df(spark, customer("c", 1))
    run_load(
        1, customers=valid_customers_df, orders=create_orders_df(spark, order("a", 1))
    )
    original_customers_df = lake.dim_customers.read().select(
        customers.ID, customers.KEY, "city"
    )
    bad_customers_df = create_customers_df(
        spark, customer("c", 2, city="Bree"), customer("d", 3)
    )
    run_load(
        2,
        customers=bad_customers_df,
        products=create_products_df(spark, product("p", 1)),
    )
    run_load(3, orders=create_orders_df(spark, order("b", 2, customer_id="d")))
    outcomes_df = roll_back_load(lake, day(2)).select("record_id", "outcome")
    assert_rows_equal(
        outcomes_df, [("c", "restored"), ("d", "removed"), ("p", "removed")]
    )
    publish_silver(lake, "customers")
    assert roll_back_load(lake, day(2)).isEmpty()
    assert_rows_equal(
        lake.dim_customers.read().select(original_customers_df.columns),
        original_customers_df,
    )
    fact_df = lake.fact_orders.read().selectExpr(
        "order_id", "dim_customer_key IS NULL", "waiting_customer_id", "dim_product_key"
    )
    assert_rows_equal(fact_df, [("a", False, None, None), ("b", True, "d", None)])
    assert lake.bronze("customers").read().count() == 3


def test_run_without_input_leaves_lake_empty(lake):
    run_lakehouse(lake)
    assert collect_lake_metrics(lake) == (0, 0, 0, 0, 0.0, 0)


def test_incremental_run_continues_from_migrated_gold_tables(
    spark, lake, awkward_archive
):
    prior_fact_df = read_feed(spark, awkward_archive, "prior_fact_orders")
    orders.adopt_fact_orders(lake, prior_fact_df)
    customers.adopt_dim_customers(
        lake, read_feed(spark, awkward_archive, "prior_dim_customers")
    )
    products.adopt_dim_products(
        lake, read_feed(spark, awkward_archive, "prior_dim_products")
    )
    deliver_feeds(
        lake,
        {
            "orders": create_orders_df(
                spark, order("O1", 0, customer_id="C1", product_id="P1")
            )
        },
    )
    run_lakehouse(lake)
    corrected_df = star_view(lake).where("order_id = 'O1'")
    assert_rows_equal(
        corrected_df.select("total_amount", "customer_id", products.KEY),
        [(10.0, "C1", "P1")],
    )
    unchanged_filter = "order_id IS DISTINCT FROM 'O1'"
    unchanged_df = (
        lake.fact_orders.read_by_name()
        .where(unchanged_filter)
        .select(prior_fact_df.columns)
    )
    assert_rows_equal(unchanged_df, prior_fact_df.where(unchanged_filter))
