"""Order fact table: initial load, merge strategies and summary aggregation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import money_sum
from tillstar.functions.times import EPOCH, utc_year
from tillstar.operators import star
from tillstar.operators.as_of import as_of_lookup
from tillstar.operators.dedupe import latest, latest_with
from tillstar.operators.diff import snapshot_diff
from tillstar.operators.merge import filter_by_keys, update_table, upsert_table
from tillstar.operators.scd1 import CREATED, UPDATED
from tillstar.operators.scd2 import END, START
from tillstar.operators.skew import repartition_for_dedupe, fits_broadcast
from tillstar.operators.star import DimensionLookup
from tillstar.plans import customers, products
from tillstar.plans.tables import RetailLake
from tillstar.sources.delivery import LOAD_TIME, SEQUENCE, SOURCE_FILE
from tillstar.sources.frames import (
    nullify_columns,
    get_lower_bounds,
    union_all,
    add_missing_columns,
)
from tillstar.sources.scratch import materialize
from tillstar.sources.table import Table
from tillstar.sources.versions import BATCH, SIDE, Progress, Version
from tillstar.threads import run_parallel

ID = "order_id"
MEASURES = ("order_date", "year", "quantity", "total_amount")
FACT_COLUMNS = (ID, *MEASURES, customers.KEY, products.KEY, SEQUENCE)
FIRST_LOAD = "first_loaded_at"
# A stub is a stored row pruned to these columns.
_STUB_COLUMNS = (ID, SEQUENCE, LOAD_TIME, FIRST_LOAD, BATCH)
_IS_STUB = "_is_stub"

# Keys of each dimension's unknown member.
UNKNOWN_CUSTOMER = -1
UNKNOWN_PRODUCT = "-1"


def current_orders(silver: DataFrame) -> DataFrame:
    """Return the latest record for each order, applying corrections and dropping duplicates."""
    return latest(silver.where(F.col(ID).isNotNull()), [ID], [SEQUENCE])


def build_dimension_lookups(
    dim_customers: DataFrame, dim_products: DataFrame
) -> list[DimensionLookup]:
    """Build the customer and product key lookups for the fact table."""
    return [
        customers.customer_key_lookup(dim_customers),
        products.product_key_lookup(dim_products),
    ]


def build_order_facts(
    silver: DataFrame, lookups: Sequence[DimensionLookup]
) -> DataFrame:
    """Build one fact row per order, with null keys for unmatched customers or products."""
    return star.build_fact(current_orders(silver), lookups, skew_of=silver).select(
        *FACT_COLUMNS
    )


def create_fact_orders(lake: RetailLake) -> Table:
    """Create the fact table from the lake's catalog tables. Fails if it already exists."""
    read_table = lake.spark.table
    lookups = build_dimension_lookups(
        read_table(lake.dim_customers.name), read_table(lake.dim_products.name)
    )
    lake.fact_orders.create(
        build_order_facts(read_table(lake.silver("orders").name), lookups)
    )
    return lake.fact_orders


def adopt_fact_orders(lake: RetailLake, stored: DataFrame) -> Table:
    """Initialize the fact table from an externally built one, without fixing data quality issues."""
    lake.fact_orders.create(
        stored.withColumn("year", utc_year("order_date")).select(*FACT_COLUMNS)
    )
    return lake.fact_orders


def merge_on_order_and_keys(fact: Table, facts: DataFrame) -> None:
    """Upsert `build_order_facts` output on order ID and both dimension keys.

    Creates the table if needed. Matching is null-safe, so reruns are idempotent. An order whose
    dimension key has changed is inserted alongside its old row; `merge_on_order` avoids this.
    """
    upsert_table(fact, facts, [ID, customers.KEY, products.KEY], source_is_unique=True)


def merge_on_order(fact: Table, facts: DataFrame) -> None:
    """Upsert `build_order_facts` output on order ID only, keeping one row per order.

    This also removes duplicates left by earlier merges across all years, so it rewrites the
    entire table. `origin` records whether each row was inserted, updated or kept.
    """
    is_new = F.col("_is_new")
    origin = (
        F.when(F.bool_and(is_new), "inserted")
        .when(F.bool_or(is_new), "updated")
        .otherwise("kept")
    )

    def merge_facts(stored: DataFrame) -> DataFrame:
        combined = _union_stored_and_incoming(
            stored.where(F.col(ID).isNotNull()), facts
        )
        return latest_with(combined, [ID], ["_is_new", SEQUENCE], origin=origin).drop(
            "_is_new"
        )

    update_table(fact, merge_facts)


def upsert_fact_orders(
    fact: Table,
    lookups: Sequence[DimensionLookup],
    silver: DataFrame,
    progress: Progress | None = None,
    *,
    rekey: bool = False,
) -> None:
    """Upsert a batch of silver orders, keeping the latest record regardless of arrival order.

    An order with an unmatched customer or product retains the natural key alongside its null
    dimension key. With `rekey`, stored orders whose dimension rows have since arrived are resolved
    in the same write. Only affected orders are written, and existing files are never rewritten.
    """
    if base_version := fact.begin(progress):
        incoming, ids = _prepare_incoming_facts(silver, lookups)
        if rekey and base_version.number:
            unresolved = add_missing_columns(fact.read_side(base_version), incoming)
            resolved = materialize(star.resolve_late_arriving_keys(unresolved, lookups))
            incoming = union_all([incoming, resolved])
            ids = ids.union(resolved.select(ID))
        fact.amend(
            base_version,
            _deduplicate_orders(
                _get_matching_facts(fact, base_version, silver, ids), incoming, ids
            ),
            progress,
        )


def build_latest_facts(
    silver: DataFrame, lookups: Sequence[DimensionLookup]
) -> DataFrame:
    """Return the rows `upsert_fact_orders` would write to an empty fact table."""
    incoming, ids = _prepare_incoming_facts(silver, lookups)
    return _deduplicate_orders(incoming.where("false"), incoming, ids).drop(SIDE)


def get_fact_changes(
    fact: Table, lookups: Sequence[DimensionLookup], silver: DataFrame
) -> DataFrame:
    """Return the inserts and updates `upsert_fact_orders` would apply, excluding unchanged rows."""
    incoming, ids = _prepare_incoming_facts(silver, lookups)
    # Few orders in a batch already exist in the fact table, so their IDs can usually be broadcast.
    uncorrected = fact.read_uncorrected()
    existing_ids = materialize(filter_by_keys(uncorrected.select(ID), ids))
    matched = materialize(filter_by_keys(fact.read(), existing_ids, uncorrected))
    compare_columns = [name for name in FACT_COLUMNS if name != SEQUENCE]
    latest_facts = _deduplicate_orders(matched, incoming, ids)
    return snapshot_diff(
        matched.select(compare_columns), latest_facts.select(compare_columns), [ID]
    )


def add_unknown_members(lake: RetailLake) -> None:
    """Insert an unknown member into each dimension that does not already have one."""
    run_parallel(
        lambda: _add_member(
            lake.dim_customers, customers.KEY, UNKNOWN_CUSTOMER, CREATED, UPDATED
        ),
        lambda: _add_member(lake.dim_products, products.ID, UNKNOWN_PRODUCT, START),
    )


def publish_fact_with_unknown_members(lake: RetailLake, silver: DataFrame) -> Table:
    """Overwrite the fact table, mapping unresolved keys to unknown members.

    This prevents inner joins from dropping orders. Only products with an open version can match;
    the unknown member has no name and is excluded from the product lookup.
    """
    add_unknown_members(lake)
    is_active = F.col(END).isNull() & F.col("product_name").isNotNull()
    lookups = build_dimension_lookups(
        lake.dim_customers.read(), lake.dim_products.read().where(is_active)
    )
    customer_lookup, product_lookup = lookups
    facts = star.with_dimension_keys(
        current_orders(silver), lookups, skew_of=silver
    ).select(
        *FACT_COLUMNS,
        customer_lookup.match().alias("customer_match"),
        product_lookup.match().alias("product_match"),
    )
    lake.fact_orders.overwrite(
        facts.fillna(
            {customer_lookup.key: UNKNOWN_CUSTOMER, product_lookup.key: UNKNOWN_PRODUCT}
        )
    )
    return lake.fact_orders


def publish_fact_by_version(
    lake: RetailLake, silver: DataFrame, product_changes: DataFrame
) -> Table:
    """Write keyed product versions and a fact table with the version key as of each order date."""
    versions = lake.table("gold", "product_versions")
    versions.overwrite(products.assign_version_keys(product_changes))
    version_keys = versions.read().select(products.ID, START, "version_key")
    orders = current_orders(silver).select(ID, products.ID, *MEASURES)
    joined = as_of_lookup(
        orders, version_keys, [products.ID], "order_date", skew_of=silver
    )
    fact = lake.table("gold", "fact_orders_by_version", "year")
    fact.overwrite(joined.drop(products.ID, START))
    return fact


def publish_order_summary(lake: RetailLake, facts: DataFrame) -> Table:
    """Write order count, units and revenue aggregated by customer key, product key and year."""
    revenue = money_sum(F.col("total_amount"))
    summary = lake.table("gold", "order_summary", "year")
    summary.overwrite(
        facts.groupBy(customers.KEY, products.KEY, "year").agg(
            F.count("*").alias("order_count"),
            F.zeroifnull(F.sum("quantity")).alias("units"),
            revenue.alias("revenue"),
            F.try_divide(revenue, F.count("total_amount")).alias("average_amount"),
        )
    )
    return summary


def _prepare_incoming_facts(
    silver: DataFrame, lookups: Sequence[DimensionLookup]
) -> tuple[DataFrame, DataFrame]:
    """Return a batch's fact rows and order IDs. The IDs do not depend on the dimension joins."""
    batch = silver.where(F.col(ID).isNotNull()).drop(SOURCE_FILE)
    facts = star.build_fact(batch, lookups, keep_waiting=True)
    return facts.withColumn(FIRST_LOAD, F.col(LOAD_TIME)), batch.select(ID)


def _get_matching_facts(
    fact: Table, base_version: Version, silver: DataFrame, ids: DataFrame
) -> DataFrame:
    """Return the stored rows matching `ids`, pruning large tables to stubs to reduce shuffle size."""
    uncorrected = fact.read_uncorrected(base_version)
    if (
        not base_version.number
        or FIRST_LOAD not in uncorrected.columns
        or fits_broadcast(uncorrected)
    ):
        return filter_by_keys(fact.read(base_version), ids, uncorrected)
    min_load_time, min_sequence = get_lower_bounds(silver, [LOAD_TIME, SEQUENCE])
    stubs = fact.read_narrowed(
        partial(_prune_to_stubs, earliest=min_load_time, lowest=min_sequence),
        base_version,
    )
    return filter_by_keys(stubs, ids, uncorrected)


def _prune_to_stubs(stored: DataFrame, earliest: Column, lowest: Column) -> DataFrame:
    """Null out stored values that are not needed to merge a batch.

    `earliest` and `lowest` are the batch's minimum load time and sequence number. If the batch
    cannot change a row's first load time, that row is either fully replaced or left unchanged.
    """
    flagged = stored.withColumn(_IS_STUB, F.col(FIRST_LOAD) <= earliest)
    value_columns = [name for name in stored.columns if name not in _STUB_COLUMNS]
    stubs = nullify_columns(flagged, value_columns, F.col(_IS_STUB))
    return nullify_columns(
        stubs, [SEQUENCE], F.col(_IS_STUB) & (F.col(SEQUENCE) < lowest)
    )


def _deduplicate_orders(
    stored: DataFrame, incoming: DataFrame, ids: DataFrame
) -> DataFrame:
    """Return the latest record for each order, with `SIDE` true if it replaces a stored row.

    `ids` holds the incoming order IDs. Orders whose latest record is a stub are excluded.
    """
    combined = repartition_for_dedupe(
        _union_stored_and_incoming(stored, incoming), [ID], skew_of=ids
    )
    # Migrated rows have no load time, and their sequence numbers are not comparable to the feed's.
    combined = combined.withColumn("_from_feed", F.col(LOAD_TIME).isNotNull())
    aggregates = {FIRST_LOAD: F.min(FIRST_LOAD), SIDE: ~F.bool_and("_is_new")}
    latest_facts = latest_with(
        combined, [ID], ["_from_feed", SEQUENCE, "_is_new"], **aggregates
    )
    if _IS_STUB in latest_facts.columns:
        latest_facts = latest_facts.where(f"{_IS_STUB} IS NOT TRUE")
    return latest_facts.drop("_from_feed", "_is_new", _IS_STUB)


def _union_stored_and_incoming(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union stored and incoming fact rows, flagging incoming rows with `_is_new`."""
    new_rows = incoming.withColumn("_is_new", F.lit(True))
    return stored.withColumn("_is_new", F.lit(False)).unionByName(
        new_rows, allowMissingColumns=True
    )


def _add_member(
    dimension: Table, key_column: str, key_value: object, *date_columns: str
) -> None:
    base_version = dimension.version()
    stored = dimension.read(base_version)
    if stored.where(F.col(key_column) == key_value).isEmpty():
        values = {key_column: key_value, **dict.fromkeys(date_columns, EPOCH)}
        row = [
            F.lit(values.get(f.name)).cast(f.dataType).alias(f.name)
            for f in stored.schema
        ]
        dimension.amend(
            base_version, dimension.spark.range(1, numPartitions=1).select(row)
        )
