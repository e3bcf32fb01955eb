"""Build the orders fact table, merge into it and query it by year."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.analytics.sales import orders_with_version
from tillstar.functions.registry import register_orders_of_year
from tillstar.operators.merge import AmbiguousMergeError, upsert_table
from tillstar.operators.scd2 import START
from tillstar.operators.skew import lookup_join
from tillstar.plans import customers, orders, products
from tillstar.plans.orders import FACT_COLUMNS, ID, MEASURES
from tillstar.plans.silver import publish_silver
from tillstar.plans.tables import RetailLake
from tillstar.queries.feeds import read_cleaned, load_dimension_lookups
from tillstar.sources.archive import get_feed_path, get_last_load_time, loads, read_feed
from tillstar.sources.delivery import SEQUENCE
from tillstar.sources.frames import create_empty_df
from tillstar.sources.table import Table
from tillstar.threads import map_parallel, run_parallel


def gold_fact_orders_create(spark: SparkSession, archive: str) -> DataFrame:
    """Run the initial load of the fact table from silver and the two existing dimensions."""
    lake = RetailLake.scratch(spark)
    run_parallel(
        lambda: publish_silver(lake, "orders", read_feed(spark, archive, "raw_orders")),
        lambda: lake.attach(
            "gold", "dim_customers", get_feed_path(archive, "prior_dim_customers")
        ),
        lambda: lake.attach(
            "gold", "dim_products", get_feed_path(archive, "prior_dim_products")
        ),
    )
    return orders.create_fact_orders(lake).read_by_name().select(*FACT_COLUMNS)


def gold_fact_orders_merge(spark: SparkSession, archive: str) -> DataFrame:
    """Merge new and corrected orders into the fact table on order ID and both dimension keys."""
    fact_table = _load_stored_fact(spark, archive)
    orders.merge_on_order_and_keys(fact_table, _build_order_facts(spark, archive))
    return fact_table.read_by_name().select(*FACT_COLUMNS)


def fact_orders_merge_by_order(spark: SparkSession, archive: str) -> DataFrame:
    """Merge on order ID alone, so corrections replace existing rows and duplicates are removed."""
    fact_table = _load_stored_fact(spark, archive)
    orders.merge_on_order(fact_table, _build_order_facts(spark, archive))
    return fact_table.read().drop(SEQUENCE)


def merge_duplicate_guard(spark: SparkSession, archive: str) -> DataFrame:
    """Attempt a merge without deduplicating the source orders and return any conflicting keys."""
    fact_table = _load_stored_fact(spark, archive)
    source_df = read_cleaned(spark, archive, "orders").select(ID, *MEASURES, SEQUENCE)
    version_count = F.count_distinct(SEQUENCE).alias("source_versions")
    try:
        upsert_table(
            fact_table,
            source_df,
            [ID],
            null_safe=False,
            widen=True,
            conflict_details=[version_count],
        )
    except AmbiguousMergeError as error:
        return error.conflicts
    schema = "order_id string, source_rows bigint, source_versions bigint, target_rows bigint"
    return create_empty_df(spark, schema)


def fact_orders_unknown_member(spark: SparkSession, archive: str) -> DataFrame:
    """Build a fact table that replaces null keys with unknown members and records the reason."""
    lake = RetailLake.scratch(spark)
    read_archived = partial(read_feed, spark, archive)
    run_parallel(
        lambda: customers.adopt_dim_customers(
            lake, read_archived("prior_dim_customers")
        ),
        lambda: products.adopt_dim_products(lake, read_archived("prior_dim_products")),
    )
    fact_table = orders.publish_fact_with_unknown_members(
        lake, read_cleaned(spark, archive, "orders")
    )
    return fact_table.read().select(
        ID,
        "total_amount",
        customers.KEY,
        products.KEY,
        "customer_match",
        "product_match",
    )


def fact_late_customer_rekey(spark: SparkSession, archive: str) -> DataFrame:
    """Replay customer and order loads, returning orders with late-arriving or missing customers."""
    lake = RetailLake.scratch(spark)
    customers_df = read_cleaned(spark, archive, "customers")
    orders_df = read_cleaned(spark, archive, "orders")
    customer_loads, order_loads = map_parallel(loads, [customers_df, orders_df])
    for loaded_at in sorted({*customer_loads, *order_loads}):
        if loaded_at in customer_loads:
            customers.upsert_dim_customers(
                lake, customer_loads[loaded_at], run_time=loaded_at
            )
        lookups = [customers.customer_key_lookup(lake.dim_customers.read())]
        load_df = order_loads.get(loaded_at, orders_df.where("false"))
        orders.upsert_fact_orders(
            lake.fact_orders, lookups, load_df, rekey=loaded_at in customer_loads
        )
    arrivals_df = lake.dim_customers.read().select(
        customers.KEY, customers.ID, "create_date"
    )
    fact_table = lake.fact_orders
    return (
        lookup_join(
            fact_table.read(),
            arrivals_df,
            [customers.KEY],
            skew_of=fact_table.read_uncorrected(),
        )
        .where("waiting_customer_id IS NOT NULL OR create_date > loaded_at")
        .select(
            ID,
            F.coalesce(customers.ID, "waiting_customer_id").alias(customers.ID),
            F.col("loaded_at").alias("order_loaded_at"),
            F.col("create_date").alias("resolved_at"),
            customers.KEY,
        )
    )


def fact_orders_as_of_product(spark: SparkSession, archive: str) -> DataFrame:
    """Join each order to the product version in effect at order time (point-in-time join)."""
    orders_df = read_cleaned(spark, archive, "orders")
    changes_df = read_cleaned(spark, archive, "products")
    product_columns = ("product_name", "brand", "price")
    version_start = F.col(START).alias("version_start_at")
    joined_df = orders_with_version(orders_df, changes_df, *product_columns)
    return joined_df.select(
        ID, products.ID, "order_date", "total_amount", version_start, *product_columns
    )


def fact_orders_by_version(spark: SparkSession, archive: str) -> DataFrame:
    """Write a fact table with product version keys, so historical prices need only an equi-join."""
    orders_df = read_cleaned(spark, archive, "orders")
    changes_df = read_cleaned(spark, archive, "products")
    return orders.publish_fact_by_version(
        RetailLake.scratch(spark), orders_df, changes_df
    ).read()


def fact_orders_change_feed(spark: SparkSession, archive: str) -> DataFrame:
    """Return the orders inserted or updated by the latest load, for downstream replication."""
    fact_table = RetailLake.scratch(spark).fact_orders
    lookups = load_dimension_lookups(spark, archive)
    orders_df = read_cleaned(spark, archive, "orders")
    is_prior_load = F.col("loaded_at") < get_last_load_time(orders_df)
    orders.upsert_fact_orders(fact_table, lookups, orders_df.where(is_prior_load))
    changes_df = orders.get_fact_changes(
        fact_table, lookups, orders_df.where(~is_prior_load)
    )
    orders.upsert_fact_orders(fact_table, lookups, orders_df.where(~is_prior_load))
    return changes_df


def fact_orders_of_year(
    spark: SparkSession, archive: str, year: int | None = 2024
) -> DataFrame:
    """Write a fact table and query one year's orders with the `orders_of_year` table function."""
    fact_table = RetailLake.scratch(spark).fact_orders
    fact_table.create(
        orders.current_orders(read_cleaned(spark, archive, "orders")).select(
            ID, *MEASURES
        )
    )
    orders_of_year = register_orders_of_year(spark, fact_table.name)
    return spark.sql(f"SELECT * FROM {orders_of_year}(:year)", {"year": year})


def fact_aggregate_by_keys_year(spark: SparkSession, archive: str) -> DataFrame:
    """Write a summary of order facts aggregated by customer key, product key and year."""
    lake = RetailLake.scratch(spark)
    return orders.publish_order_summary(lake, _build_order_facts(spark, archive)).read()


def _build_order_facts(spark: SparkSession, archive: str) -> DataFrame:
    return orders.build_order_facts(
        read_cleaned(spark, archive, "orders"), load_dimension_lookups(spark, archive)
    )


def _load_stored_fact(spark: SparkSession, archive: str) -> Table:
    existing_df = read_feed(spark, archive, "prior_fact_orders")
    return orders.adopt_fact_orders(RetailLake.scratch(spark), existing_df)
