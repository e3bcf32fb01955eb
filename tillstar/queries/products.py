"""Queries that build and read the SCD Type 2 product dimension."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics.sales import price_changes
from tillstar.operators import scd2
from tillstar.operators.diff import snapshot_changes
from tillstar.operators.scd2 import END, START
from tillstar.plans import products
from tillstar.plans.products import ATTRIBUTES, ID
from tillstar.plans.repairs import repair_product_intervals
from tillstar.plans.silver import clean_products
from tillstar.plans.tables import RetailLake
from tillstar.queries.feeds import read_cleaned
from tillstar.sources.archive import loads, read_feed
from tillstar.sources.delivery import SEQUENCE

YEAR_START_TIMESTAMPS = tuple(
    datetime(year, 1, 1, tzinfo=UTC) for year in (2023, 2024, 2025)
)


def gold_dim_products(spark: SparkSession, archive: str) -> DataFrame:
    """Stream each load of silver products through the data quality rules into the dimension."""
    lake = RetailLake.scratch(spark)
    for load_df in loads(read_cleaned(spark, archive, "products")).values():
        lake.silver("products").append(load_df)
        products.stream_dim_products(lake)
    return lake.dim_products.read().drop(SEQUENCE)


def dim_products_apply_changes(spark: SparkSession, archive: str) -> DataFrame:
    """Apply all changes, including late-arriving and restated ones, to the existing history."""
    lake = RetailLake.scratch(spark)
    products.adopt_dim_products(lake, read_feed(spark, archive, "prior_dim_products"))
    products.apply_product_changes(
        lake, read_cleaned(spark, archive, "products"), restate=True
    )
    return lake.dim_products.read().select(ID, *ATTRIBUTES, START, END)


def dim_products_repaired(spark: SparkSession, archive: str) -> DataFrame:
    """Repair gaps, overlaps and extra open versions in the existing history."""
    lake = RetailLake.scratch(spark)
    products.adopt_dim_products(lake, read_feed(spark, archive, "prior_dim_products"))
    repair_product_intervals(lake)
    return lake.dim_products.read().select(ID, *ATTRIBUTES, START, END)


def dim_products_current(spark: SparkSession, archive: str) -> DataFrame:
    """Return one current version per product from the existing history, to avoid join fan-out."""
    history_df = clean_products(read_feed(spark, archive, "prior_dim_products"))
    current_df = scd2.get_current_versions(history_df, [ID], [SEQUENCE])
    return current_df.select(ID, *ATTRIBUTES, "discounted_price", START)


def dim_products_collapsed(
    spark: SparkSession,
    archive: str,
    tracked_columns: Sequence[str] = ("brand", "price"),
) -> DataFrame:
    """Collapse consecutive product versions that have the same values in `tracked_columns`."""
    silver_df = read_cleaned(spark, archive, "products")
    history_df = products.build_product_history(silver_df).drop(SEQUENCE)
    return scd2.collapse_versions(
        history_df,
        [ID],
        tracked_columns,
        skew_of=products.prepare_product_changes(silver_df),
    )


def dim_products_with_removals(spark: SparkSession, archive: str) -> DataFrame:
    """Build a history in which a delete closes a version and a later change opens a new one."""
    history_table = RetailLake.scratch(spark).table(
        "gold", "dim_products_with_removals"
    )
    removals_df = read_feed(spark, archive, "product_removals")
    history_table.create(
        products.build_product_history(
            read_cleaned(spark, archive, "products"), removals_df
        )
    )
    return scd2.drop_tombstones(history_table.read()).drop(SEQUENCE)


def dim_products_version_keys(spark: SparkSession, archive: str) -> DataFrame:
    """Assign each product version a surrogate key that is stable across loads."""
    return products.assign_version_keys(read_cleaned(spark, archive, "products"))


def dim_products_at_time(
    spark: SparkSession,
    archive: str,
    timestamps: Sequence[datetime] = YEAR_START_TIMESTAMPS,
) -> DataFrame:
    """Return the product catalogue as of each given timestamp."""
    history_df = products.build_product_history(
        read_cleaned(spark, archive, "products")
    )
    return scd2.get_versions_as_of(history_df, timestamps).select(
        "as_of", ID, *ATTRIBUTES, START
    )


def product_snapshot_diff(spark: SparkSession, archive: str) -> DataFrame:
    """Diff full product snapshots into a change feed of inserts, updates and deletes."""
    snapshots_df = read_feed(spark, archive, "product_snapshots")
    changes_df = snapshot_changes(
        products.deduplicate_snapshots(snapshots_df), [ID], "snapshot_at", snapshots_df
    )
    return changes_df.select("snapshot_at", "change_type", ID, *ATTRIBUTES)


def dim_products_from_snapshots(spark: SparkSession, archive: str) -> DataFrame:
    """Maintain the history from full snapshots, for a source without change timestamps."""
    lake = RetailLake.scratch(spark)
    snapshots = loads(read_feed(spark, archive, "product_snapshots"), "snapshot_at")
    for snapshot_at, snapshot_df in snapshots.items():
        products.apply_product_snapshot(lake, snapshot_df, snapshot_at)
    return lake.dim_products_from_extracts.read().select(ID, *ATTRIBUTES, START, END)


def product_price_changes(spark: SparkSession, archive: str) -> DataFrame:
    """List every price change with its delta and the timestamp of the previous change."""
    return price_changes(read_cleaned(spark, archive, "products"))
