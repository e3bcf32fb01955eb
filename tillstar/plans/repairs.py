"""Idempotent repairs for data quality issues in migrated gold tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators import scd2
from tillstar.operators.merge import (
    filter_by_keys,
    exclude_keys,
    update_rows_by_key,
    update_table,
)
from tillstar.operators.skew import lookup_join
from tillstar.plans import customers, products
from tillstar.plans.tables import RetailLake
from tillstar.sources.delivery import SEQUENCE
from tillstar.sources.scratch import materialize


def repair_product_intervals(lake: RetailLake) -> None:
    """Rebuild the history of each product with invalid intervals from its version start times.

    The last version keeps its end time if it is after its start, so deleted products stay closed.
    """

    def rebuild_intervals(history: DataFrame) -> DataFrame:
        keys = [products.ID]
        start = F.col(scd2.START)
        end = F.col(scd2.END)
        affected_ids = materialize(
            scd2.find_invalid_intervals(history, keys, [SEQUENCE]).select(keys)
        )
        affected_versions = filter_by_keys(history, affected_ids).withColumn(
            "_end", F.when(end > start, end)
        )
        rebuilt = scd2.build_history(
            affected_versions.drop(scd2.END), keys, [SEQUENCE], skew_of=history
        )
        repaired = rebuilt.withColumn(scd2.END, F.coalesce(end, "_end")).drop("_end")
        return exclude_keys(history, affected_ids).unionByName(repaired)

    update_table(lake.dim_products, rebuild_intervals)


def consolidate_customer_keys(lake: RetailLake) -> DataFrame:
    """Deduplicate customers, keeping each one's lowest surrogate key and remapping orders to it.

    The fact table is written first, so a failure between the two writes leaves no orphaned keys.
    Returns each `retired_key` with its `customer_id` and `surviving_key`.
    """
    key = customers.KEY
    stored = lake.dim_customers.read()
    surviving_keys = (
        customers.customer_key_lookup(stored)
        .pairs()
        .withColumnRenamed(key, "surviving_key")
    )
    key_mapping = lookup_join(
        stored.select(customers.ID, key), surviving_keys, [customers.ID], "inner"
    )
    retired_keys = materialize(key_mapping.where(F.col(key) != F.col("surviving_key")))

    def remap_keys(fact: DataFrame) -> DataFrame:
        joined = lookup_join(fact, retired_keys.drop(customers.ID), [key])
        return joined.withColumn(key, F.coalesce("surviving_key", key)).drop(
            "surviving_key"
        )

    if not retired_keys.isEmpty():
        affected_orders = filter_by_keys(
            lake.fact_orders.read(), retired_keys.select(key)
        )
        update_rows_by_key(
            lake.fact_orders,
            materialize(affected_orders.select(lake.fact_orders.keys)),
            remap_keys,
        )
        update_table(
            lake.dim_customers, lambda df: df.join(retired_keys, key, "left_anti")
        )
    return retired_keys.withColumnRenamed(key, "retired_key")
