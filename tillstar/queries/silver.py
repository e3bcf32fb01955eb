"""Queries that build the silver tables and apply SQL functions to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions import registry
from tillstar.plans import silver
from tillstar.plans.tables import RetailLake
from tillstar.queries.feeds import read_raw
from tillstar.sources.archive import get_feed_path, get_last_load_time

MAIL_PROVIDERS = ("postbox.example", "mailnest.example", "inkpost.example")
PRODUCTS_VIEW = "products"


def silver_customers(spark: SparkSession, archive: str) -> DataFrame:
    """Build the silver customers table, adding email domain and full name."""
    return _publish_and_read(spark, "customers", read_raw(spark, archive, "customers"))


def silver_orders(spark: SparkSession, archive: str) -> DataFrame:
    """Build the silver orders table with a parsed order timestamp, partitioned by year."""
    return _publish_and_read(spark, "orders", read_raw(spark, archive, "orders"))


def silver_products(spark: SparkSession, archive: str) -> DataFrame:
    """Build the silver products table, adding the price given by `discounted(price)` in SQL."""
    bronze_df = read_raw(spark, archive, "products")
    silver.clean_plain(bronze_df).createOrReplaceTempView(PRODUCTS_VIEW)
    registry.register_discount(spark)
    return _publish_and_read(spark, "products", bronze_df)


def silver_regions(spark: SparkSession, archive: str) -> DataFrame:
    """Copy the regions from the bronze catalog table to silver."""
    lake = RetailLake.scratch(spark)
    lake.attach("bronze", "regions", get_feed_path(archive, "raw_regions"))
    return silver.publish_regions(lake).read_by_name()


def silver_orders_reload_year(
    spark: SparkSession, archive: str, year: int = 2024
) -> DataFrame:
    """Publish orders from all but the latest load, then rebuild one year from all loads."""
    lake = RetailLake.scratch(spark)
    bronze_df = read_raw(spark, archive, "orders")
    silver.publish_silver(
        lake,
        "orders",
        bronze_df.where(F.col("loaded_at") < get_last_load_time(bronze_df)),
    )
    silver_df = silver.reload_order_year(lake, bronze_df, year).read_by_name()
    return silver_df.select(
        "order_id", "order_date", "year", "total_amount", "seq_no", "loaded_at"
    )


def customer_domain_segments(
    spark: SparkSession, archive: str, domains: Sequence[str] = MAIL_PROVIDERS
) -> DataFrame:
    """Segment customers of major email providers by domain, so each can be read separately."""
    customers_df = read_raw(spark, archive, "customers")
    segments_table = silver.publish_domain_segments(
        RetailLake.scratch(spark), customers_df, domains
    )
    return segments_table.read().select(
        "domains", "customer_id", "first_name", "last_name", "email", "seq_no"
    )


def product_brand_upper(spark: SparkSession, archive: str) -> DataFrame:
    """Uppercase product brands using the `upper_brand` SQL function."""
    function_name = registry.register_upper_brand(spark)
    silver.clean_plain(read_raw(spark, archive, "products")).createOrReplaceTempView(
        PRODUCTS_VIEW
    )
    return spark.sql(
        f"SELECT product_id, brand, {function_name}(brand) AS brand_upper FROM {PRODUCTS_VIEW}"
    )


def _publish_and_read(
    spark: SparkSession, dataset: str, bronze_df: DataFrame
) -> DataFrame:
    return silver.publish_silver(
        RetailLake.scratch(spark), dataset, bronze_df
    ).read_by_name()
