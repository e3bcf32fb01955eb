"""Factories for synthetic feed rows, with defaults so tests specify only the relevant fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.expected import day
from tillstar.sources.frames import create_local_df

LOAD_METADATA_SCHEMA = "seq_no bigint, loaded_at timestamp, source_file string"
CUSTOMERS_SCHEMA = f"""
    customer_id string, first_name string, last_name string, email string, city string,
    region_id bigint, {LOAD_METADATA_SCHEMA}
"""
PRODUCTS_SCHEMA = f"""
    product_id string, product_name string, category string, brand string, price double,
    changed_at timestamp, {LOAD_METADATA_SCHEMA}
"""
ORDERS_SCHEMA = f"""
    order_id string, customer_id string, product_id string, order_date string, quantity int,
    total_amount double, {LOAD_METADATA_SCHEMA}
"""
FIRST_LOAD_TIME = day(1)
NOTE_BYTES = 12_800


def customer(
    id_, seq_no, *, email="ann@postbox.example", city="Alba", loaded_at=FIRST_LOAD_TIME
):
    return (id_, "Ann", "Lee", email, city, 1, seq_no, loaded_at, "file")


def product(
    id_, seq_no, *, name="Lamp", category="Home", price=10.0, changed_at=FIRST_LOAD_TIME
):
    return (
        id_,
        name,
        category,
        "Lumo",
        price,
        changed_at,
        seq_no,
        FIRST_LOAD_TIME,
        "file",
    )


def order(
    id_, seq_no, *, customer_id="c", product_id="p", date="2024-01-05", amount=10.0
):
    return (
        id_,
        customer_id,
        product_id,
        date,
        1,
        amount,
        seq_no,
        FIRST_LOAD_TIME,
        "file",
    )


def create_customers_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, CUSTOMERS_SCHEMA)


def create_products_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, PRODUCTS_SCHEMA)


def create_orders_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, ORDERS_SCHEMA)


def with_notes(df: DataFrame) -> DataFrame:
    """Add a large, high-entropy `note` column so that data movement shows up in byte counts."""
    digests = f"transform(sequence(1, {NOTE_BYTES // 128}), n -> sha2(seq_no || '-' || n, 512))"
    return df.withColumn("note", F.expr(f"array_join({digests}, '')"))
