"""Queries for the SCD Type 1 customer dimension and its surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators import scd1
from tillstar.operators.keys import get_max_key, with_dense_keys
from tillstar.operators.merge import get_unmatched_rows, upsert_table
from tillstar.operators.skew import lookup_join
from tillstar.plans import customers
from tillstar.plans.customers import ID, KEY
from tillstar.plans.orders import adopt_fact_orders, current_orders
from tillstar.plans.repairs import consolidate_customer_keys
from tillstar.plans.silver import publish_silver
from tillstar.plans.tables import RetailLake
from tillstar.queries.feeds import read_cleaned, read_raw
from tillstar.sources.archive import get_last_load_time, read_feed
from tillstar.sources.delivery import SEQUENCE
from tillstar.threads import run_parallel


def gold_dim_customers_initial(spark: SparkSession, archive: str) -> DataFrame:
    """Create the customer dimension from silver, with surrogate keys and audit dates."""
    lake = RetailLake.scratch(spark)
    bronze_df = read_raw(spark, archive, "customers")
    publish_silver(lake, "customers", bronze_df)
    customers.load_dim_customers(
        lake, initial_load=True, run_time=get_last_load_time(bronze_df)
    )
    return lake.dim_customers.read_by_name().drop(SEQUENCE)


def gold_dim_customers_incremental(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert silver into the existing dimension; `kept_key` is set only for pre-existing rows."""
    lake = RetailLake.scratch(spark)
    bronze_df = read_raw(spark, archive, "customers")
    existing_df = _stored(spark, archive)
    *_, run_time, max_existing_key = run_parallel(
        lambda: publish_silver(lake, "customers", bronze_df),
        lambda: customers.adopt_dim_customers(lake, existing_df),
        lambda: get_last_load_time(bronze_df),
        lambda: get_max_key(existing_df, KEY),
    )
    dimension = customers.load_dim_customers(
        lake, initial_load=False, run_time=run_time
    )
    existing_key = F.when(F.col(KEY) <= max_existing_key, F.col(KEY))
    return dimension.read_by_name().drop(SEQUENCE).withColumn("kept_key", existing_key)


def customers_new_known_split(spark: SparkSession, archive: str) -> DataFrame:
    """Preview an upsert, classifying customers as new, changed, unchanged or not in the batch."""
    batch_df = customers.get_latest_customers(read_cleaned(spark, archive, "customers"))
    compare_columns = ["full_name", "email", "city", "region_id"]
    preview_df = scd1.preview_upsert(
        _stored(spark, archive), batch_df, [ID], compare_columns
    )
    return preview_df.select(ID, KEY, scd1.CREATED, "status")


def surrogate_keys_dense(spark: SparkSession, archive: str) -> DataFrame:
    """Assign consecutive surrogate keys to new customers in ID order, after the current maximum."""
    existing_df = _stored(spark, archive)
    new_ids_df = get_unmatched_rows(
        customers.distinct_customer_ids(read_raw(spark, archive, "customers")),
        existing_df,
        [ID],
    )
    return with_dense_keys(new_ids_df, [ID], KEY, after=get_max_key(existing_df, KEY))


def dim_customers_change_log(spark: SparkSession, archive: str) -> DataFrame:
    """Build a change log of the values each load overwrites, as the dimension keeps no history."""
    customers_df = read_cleaned(spark, archive, "customers").where(
        F.col(ID).isNotNull()
    )
    return scd1.build_change_log(
        customers_df, [ID], "loaded_at", SEQUENCE, ["full_name", "email", "city"]
    )


def dim_customers_past_states(spark: SparkSession, archive: str) -> DataFrame:
    """Reconstruct each customer's dimension state between loads, to explain past reports."""
    customers_df = read_cleaned(spark, archive, "customers").where(
        F.col(ID).isNotNull()
    )
    return scd1.build_state_history(
        customers_df, [ID], "loaded_at", SEQUENCE, customers.ATTRIBUTES
    )


def dim_customers_consolidate_keys(spark: SparkSession, archive: str) -> DataFrame:
    """Retire the redundant surrogate keys of duplicate customers and rekey their orders.

    `fact_rows` is the number of orders that reference the surviving key afterwards.
    """
    lake = RetailLake.scratch(spark)
    run_parallel(
        lambda: customers.adopt_dim_customers(lake, _stored(spark, archive)),
        lambda: adopt_fact_orders(lake, read_feed(spark, archive, "prior_fact_orders")),
    )
    retired_keys_df = consolidate_customer_keys(lake)
    order_counts_df = (
        lake.fact_orders.read().groupBy(KEY).count().toDF("surviving_key", "fact_rows")
    )
    return lookup_join(retired_keys_df, order_counts_df, ["surviving_key"]).fillna(
        {"fact_rows": 0}
    )


def dim_customers_inferred_members(spark: SparkSession, archive: str) -> DataFrame:
    """Add inferred members to the existing dimension for customers that appear only in orders."""
    lake = RetailLake.scratch(spark)
    customers.adopt_dim_customers(lake, _stored(spark, archive))
    return customers.add_inferred_customers(
        lake, current_orders(read_raw(spark, archive, "orders"))
    )


def merge_with_new_columns(spark: SparkSession, archive: str) -> DataFrame:
    """Upsert addresses into a contacts table, adding their columns through schema evolution."""
    contacts_table = RetailLake.scratch(spark).table("gold", "customer_contacts")
    contacts_table.create(_stored(spark, archive).select(ID, "full_name", "email"))
    batch_df = customers.get_latest_customers(read_raw(spark, archive, "customers"))
    addresses_df = batch_df.select("region_id", "city", "email", ID)
    upsert_table(
        contacts_table,
        addresses_df,
        [ID],
        null_safe=False,
        widen=True,
        source_is_unique=True,
    )
    return contacts_table.read_by_name().select(
        ID, "full_name", "email", "city", "region_id"
    )


def _stored(spark: SparkSession, archive: str) -> DataFrame:
    return read_feed(spark, archive, "prior_dim_customers")
