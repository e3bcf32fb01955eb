"""Product dimension (SCD Type 2), loaded from change records or full snapshots."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.times import to_microseconds
from tillstar.operators import scd2
from tillstar.operators.as_of import as_of_lookup
from tillstar.operators.dedupe import latest
from tillstar.operators.keys import with_dense_keys
from tillstar.operators.quality import Rules, drop_failing
from tillstar.operators.scd2 import END, START
from tillstar.operators.star import DimensionLookup
from tillstar.plans.silver import clean_products
from tillstar.plans.tables import RetailLake
from tillstar.sources.delivery import LOAD_TIME, SEQUENCE, SOURCE_FILE
from tillstar.sources.frames import union_all
from tillstar.sources.scratch import materialize
from tillstar.sources.table import Table
from tillstar.sources.versions import Progress
from tillstar.streaming.gate import RULE_LOG_SCHEMA, QualityGate
from tillstar.streaming.runner import process_incrementally, process_table_appends

ID = "product_id"
KEY = "dim_product_key"
ATTRIBUTES = ("product_name", "category", "brand", "price")

# Data quality rules a product row must pass to be loaded into the dimension.
RULES = {"rule1": "product_id IS NOT NULL", "rule2": "product_name IS NOT NULL"}


def prepare_product_changes(silver: DataFrame) -> DataFrame:
    """Return valid change records with their effective time as `START`.

    Falls back to the load time if the feed has no `changed_at` column.
    """
    effective_time_column = (
        "changed_at" if "changed_at" in silver.columns else LOAD_TIME
    )
    return scd2.as_versions(drop_failing(silver, RULES), [ID], effective_time_column)


def product_versions(silver: DataFrame) -> DataFrame:
    """Deduplicate changes by product and effective time, keeping the highest sequence number."""
    return latest(prepare_product_changes(silver), [ID, START], [SEQUENCE])


def current_products(silver: DataFrame) -> DataFrame:
    """Return the latest version of each product by effective time."""
    return latest(prepare_product_changes(silver), [ID], [START, SEQUENCE])


def build_product_history(
    silver: DataFrame, deletes: DataFrame | None = None
) -> DataFrame:
    """Build the full SCD Type 2 history, converting any delete records to tombstones."""
    versions = prepare_product_changes(silver).select(ID, *ATTRIBUTES, START, SEQUENCE)
    if deletes is not None:
        tombstones = scd2.as_versions(
            deletes.select(ID, "removed_at"), [ID], "removed_at"
        )
        versions = scd2.with_tombstones(versions, tombstones)
    return scd2.build_history(versions, [ID], [SEQUENCE])


def product_key_lookup(dimension: DataFrame) -> DimensionLookup:
    """Build a lookup that uses the product ID as the dimension key."""
    return DimensionLookup.of_ids(dimension, ID, KEY)


def assign_version_keys(silver: DataFrame) -> DataFrame:
    """Assign a consecutive `version_key` to each version, ordered by first load time.

    Versions from later loads sort last, so existing keys remain stable.
    """
    versions = (
        prepare_product_changes(silver)
        .groupBy(ID, START)
        .agg(
            F.min(LOAD_TIME).alias("first_loaded_at"),
            F.max_by("price", SEQUENCE).alias("price"),
        )
    )
    keyed_versions = with_dense_keys(
        versions, ["first_loaded_at", ID, START], "version_key"
    )
    return keyed_versions.select("version_key", *versions.columns)


def adopt_dim_products(lake: RetailLake, stored: DataFrame) -> None:
    """Initialize the dimension from an externally built one, without fixing data quality issues."""
    lake.dim_products.create(clean_products(stored))


def product_quality_gate(lake: RetailLake, rules: Rules = RULES) -> QualityGate:
    """Build the quality gate between the silver product table and the staging table."""
    return QualityGate(rules, lake.product_stage, lake.product_rule_log)


def apply_product_changes(
    lake: RetailLake,
    silver: DataFrame,
    progress: Progress | None = None,
    *,
    restate: bool = False,
) -> None:
    """Merge a batch of possibly out-of-order changes into the dimension.

    Only new versions and the versions they close or replace are written.
    """
    dimension = lake.dim_products
    versions = prepare_product_changes(silver).drop(LOAD_TIME, SOURCE_FILE)
    if base_version := dimension.begin(progress):
        stored = dimension.read(base_version)
        changed = scd2.get_changed_versions(
            stored, versions, [ID], [SEQUENCE], restate=restate
        )
        dimension.amend(
            base_version, union_all([stored.where("false"), changed]), progress
        )


def stream_dim_products(lake: RetailLake, rules: Rules = RULES) -> Table:
    """Run two chained streams: silver to staging, then staging to the product dimension."""
    gate = product_quality_gate(lake, rules)
    apply_changes = partial(apply_product_changes, lake)
    process_table_appends(
        lake.silver("products"), lake.state("product_stage"), gate.check
    )
    process_table_appends(gate.stage, lake.state("dim_products"), apply_changes)
    return lake.dim_products


def log_product_run(lake: RetailLake) -> Table:
    """Append a completed run's rule counts and the dimension's row count to the run log."""
    run_log = lake.table(
        "gold", "product_run_log", schema=f"{RULE_LOG_SCHEMA}, history_versions bigint"
    )

    def append_metrics(rule_counts: DataFrame, progress: Progress) -> None:
        version_count = F.lit(lake.dim_products.read().count()).cast("bigint")
        run_log.append(
            rule_counts.withColumn("history_versions", version_count), progress
        )

    process_incrementally(lake.product_rule_log, run_log, append_metrics)
    return run_log


def deduplicate_snapshots(extracts: DataFrame) -> DataFrame:
    """Return the latest record for each product within each snapshot."""
    deduplicated = latest(
        extracts.where(F.col(ID).isNotNull()), ["snapshot_at", ID], [SEQUENCE]
    )
    return deduplicated.select("snapshot_at", ID, *ATTRIBUTES)


def apply_product_snapshot(
    lake: RetailLake, snapshot: DataFrame, snapshot_time: datetime
) -> None:
    """Apply a full snapshot to the product history, skipping it unless it is the newest.

    A snapshot can only change open versions, so closed versions are neither read nor rewritten.
    """
    history = lake.dim_products_from_extracts
    progress = {"extracts": to_microseconds(snapshot_time)}
    if base_version := history.begin(progress):
        valid_products = drop_failing(deduplicate_snapshots(snapshot), RULES).select(
            ID, *ATTRIBUTES
        )
        open_versions = history.read(base_version).where("is_open").drop("is_open")
        versions = scd2.apply_snapshot(
            open_versions, valid_products, [ID], snapshot_time
        )
        flagged = versions.withColumn("is_open", F.col(END).isNull())
        history.amend(history.without_partition(base_version, True), flagged, progress)


def recover_quarantined_products(quarantine: Table, clean_table: Table) -> None:
    """Backfill missing names and move quarantined changes that then pass `RULES` to the clean table.

    Names are looked up as of the change time, so a price change that only lacks a name is not
    lost from the history. The clean table is written first and records the quarantine version,
    so retrying after a failure between the two writes does not create duplicates.
    """
    base_version = quarantine.version()
    stored = clean_table.read()
    name_history = product_versions(stored).select(
        ID, START, F.col("product_name").alias("_name")
    )
    joined = materialize(
        as_of_lookup(quarantine.read(base_version), name_history, [ID], "changed_at")
    )
    is_recoverable = F.col("product_name").isNull() & F.col("_name").isNotNull()
    recovered = joined.where(is_recoverable).withColumn("product_name", F.col("_name"))
    clean_table.append(
        recovered.select(stored.columns), {quarantine.label: base_version.number}
    )
    quarantine.rewrite(
        base_version,
        joined.where(~is_recoverable).select(quarantine.read(base_version).columns),
    )
