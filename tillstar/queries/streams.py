"""Streaming queries that update tables incrementally.

Each feed is replayed one load at a time. After every load, the stream resumes from its
checkpoint, processes the new files and stops.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans import customers, orders, products, silver
from tillstar.plans.revenue import DailyRevenue
from tillstar.plans.tables import RetailLake
from tillstar.queries.feeds import read_cleaned, read_raw, load_dimension_lookups
from tillstar.sources.archive import replay
from tillstar.sources.delivery import SEQUENCE
from tillstar.streaming.runner import (
    BatchJob,
    process_available_batches,
    write_stream_to_folder,
    read_parquet_stream,
)

ORDER_RECORD_SCHEMA = """
    order_id string, customer_id string, product_id string, order_date string, quantity int,
    total_amount double, order_time timestamp, first_loaded_at timestamp
"""


def stream_product_quality_gate(spark: SparkSession, archive: str) -> DataFrame:
    """Drop products that fail quality checks and read the staged rows through a second stream."""
    lake = RetailLake.scratch(spark)
    feed_df = silver.clean_plain(read_raw(spark, archive, "products"))
    stream_df = read_parquet_stream(lake.source("products"), feed_df.schema)
    quality_gate = products.product_quality_gate(lake)
    output_path = lake.folder("gold", "products")
    for _ in replay(lake, {"products": feed_df}):
        process_available_batches(stream_df, lake.state("gate"), quality_gate.check)
        write_stream_to_folder(
            quality_gate.stage.stream_loads(), lake.state("stage_reader"), output_path
        )
    valid_df = spark.read.schema(feed_df.schema).parquet(str(output_path.make_folder()))
    return valid_df.select(products.ID, *products.ATTRIBUTES, "changed_at", SEQUENCE)


def stream_dim_customers_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Stream upserts into the customer dimension, tolerating late-arriving rows and replays."""
    lake = RetailLake.scratch(spark)
    upsert = partial(customers.upsert_dim_customers, lake)
    _stream_replayed_loads(
        lake, "customers", read_cleaned(spark, archive, "customers"), upsert
    )
    return lake.dim_customers.read().drop(SEQUENCE)


def stream_fact_orders_upsert(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert streamed orders and corrections into the fact table, looking up dimension keys."""
    lake = RetailLake.scratch(spark)
    upsert = partial(
        orders.upsert_fact_orders,
        lake.fact_orders,
        load_dimension_lookups(spark, archive),
    )
    _stream_replayed_loads(
        lake, "orders", read_cleaned(spark, archive, "orders"), upsert
    )
    return (
        lake.fact_orders.read()
        .select(*orders.FACT_COLUMNS, "first_loaded_at")
        .drop(SEQUENCE)
    )


def stream_silver_orders_dedupe(spark: SparkSession, archive: str) -> DataFrame:
    """Append orders to silver, deduplicating unchanged records across loads."""
    lake = RetailLake.scratch(spark)
    records_table = lake.table("silver", "order_records", schema=ORDER_RECORD_SCHEMA)
    feed_df = read_raw(spark, archive, "orders").select(
        *silver.ORDER_RECORD_COLUMNS, "loaded_at"
    )
    stream_df = read_parquet_stream(lake.source("orders"), feed_df.schema)
    for _ in replay(lake, {"orders": feed_df}):
        silver.stream_deduplicated_orders(
            stream_df, records_table, lake.state("orders")
        )
    return records_table.read()


def stream_daily_revenue(spark: SparkSession, archive: str) -> DataFrame:
    """Update daily order counts and revenue, retracting values superseded by corrections."""
    lake = RetailLake.scratch(spark)
    revenue = DailyRevenue(lake)
    required_columns = (orders.ID, "order_date", "total_amount", SEQUENCE, "loaded_at")
    _stream_replayed_loads(
        lake,
        "orders",
        read_cleaned(spark, archive, "orders").select(*required_columns),
        revenue.apply,
    )
    return revenue.read()


def _stream_replayed_loads(
    lake: RetailLake, dataset: str, feed_df: DataFrame, job: BatchJob
) -> None:
    stream_df = read_parquet_stream(lake.source(dataset), feed_df.schema)
    for _ in replay(lake, {dataset: feed_df}):
        process_available_batches(stream_df, lake.state(dataset), job)
