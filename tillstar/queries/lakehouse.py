"""End-to-end pipeline queries, run as a full load or incrementally per delivery."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.registry import register_functions
from tillstar.plans.lakehouse import (
    Stage,
    collect_lake_metrics,
    run_lakehouse,
    star_view,
)
from tillstar.plans.tables import DATASETS, RetailLake
from tillstar.plans.withdrawal import roll_back_load
from tillstar.queries.feeds import union_dataset_reports, read_raw
from tillstar.sources.archive import deliver_feeds, get_last_load_time, replay
from tillstar.sources.frames import create_local_df

RUN_LOG_SCHEMA = """
    loaded_at timestamp, bronze_orders bigint, customers bigint, product_versions bigint,
    fact_rows bigint, revenue double, without_customer bigint
"""


def lakehouse_full_load(spark: SparkSession, archive: str) -> DataFrame:
    """Load all feeds from source files into the star schema and return the denormalised orders."""
    lake = RetailLake.scratch(spark)
    deliver_feeds(
        lake, {name: read_raw(spark, archive, name) for name in (*DATASETS, "regions")}
    )
    run_lakehouse(lake, DATASETS)
    return star_view(lake).select(
        *("order_id", "order_date", "year", "total_amount"),
        *("dim_customer_key", "customer_id", "full_name", "domains"),
        *("dim_product_key", "product_name", "discounted_price"),
    )


def lakehouse_incremental_loads(spark: SparkSession, archive: str) -> DataFrame:
    """Run the pipeline after every delivery and return the table metrics for each run.

    The last run stops after the dimension stage. A new run resumes it from the lake's root alone.
    """
    lake = RetailLake.scratch(spark)
    feeds = {name: read_raw(spark, archive, name) for name in DATASETS}
    last_load_time = get_last_load_time(
        union_dataset_reports(lambda name: feeds[name].select("loaded_at"))
    )
    run_metrics = []
    for loaded_at in replay(lake, feeds):
        if loaded_at == last_load_time:
            run_lakehouse(
                lake,
                DATASETS,
                loaded_at,
                [Stage.BRONZE, Stage.SILVER, Stage.DIMENSIONS],
            )
        run_lakehouse(RetailLake(spark, str(lake.root), lake.name), DATASETS, loaded_at)
        run_metrics.append((loaded_at, *collect_lake_metrics(lake)))
    return create_local_df(spark, run_metrics, RUN_LOG_SCHEMA)


def lakehouse_withdraw_load(
    spark: SparkSession, archive: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Roll back a load (by default the second-to-last) and return the gold rows that changed."""
    lake = RetailLake.scratch(spark)
    feeds = {name: read_raw(spark, archive, name) for name in DATASETS}
    deliver_feeds(lake, feeds)
    run_lakehouse(lake, DATASETS)
    if loaded_at is None:
        load_times_df = union_dataset_reports(
            lambda name: feeds[name].select("loaded_at")
        )
        loaded_at = get_last_load_time(
            load_times_df.where(F.col("loaded_at") < get_last_load_time(load_times_df))
        )
    return roll_back_load(lake, loaded_at)


def catalog_functions_shared(
    spark: SparkSession, archive: str, schema: str | None = None, year: int = 2024
) -> DataFrame:
    """Register the SQL functions in a catalog schema and call them from a fresh session."""
    lake = RetailLake.scratch(spark)
    deliver_feeds(
        lake, {name: read_raw(spark, archive, name) for name in ("orders", "products")}
    )
    run_lakehouse(lake, ["orders", "products"])
    schema = schema or lake.catalog_schema("gold")
    register_functions(spark, lake.fact_orders.name, schema)
    query = f"""
        SELECT order_id, sale.year,
            {schema}.upper_brand(brand) AS brand_upper,
            {schema}.discounted(price) AS discounted_price
        FROM {schema}.orders_by_year sale
        JOIN {lake.fact_orders.name} fact USING (order_id)
        LEFT JOIN {lake.dim_products.name} ON product_id = dim_product_key AND __end_at IS NULL
        WHERE sale.year = :year AND fact.year = :year
    """
    return spark.newSession().sql(query, {"year": year})
