"""Data quality rules and audits."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillstar.analytics import audits
from tillstar.operators import scd2
from tillstar.operators.profile import profile_columns, find_frequent_values
from tillstar.operators.quality import Rules, RuleViolationError, rule_metrics
from tillstar.plans import products, silver
from tillstar.queries.feeds import read_cleaned, union_dataset_reports, read_raw
from tillstar.sources.archive import loads, read_feed
from tillstar.sources.delivery import SEQUENCE
from tillstar.sources.frames import create_local_df
from tillstar.sources.lake import Lake
from tillstar.sources.table import Table

HARD_ORDER_RULES = {"valid_id": "order_id IS NOT NULL"}
WARNING_RULES = {
    "orders": {**HARD_ORDER_RULES, "valid_amount": "total_amount >= 0"},
    "customers": {
        "valid_id": "customer_id IS NOT NULL",
        "valid_email": "contains(email, '@')",
    },
    "products": products.RULES,
}
# Per dataset: the key columns of the gold table, and any other required columns.
GOLD_GRAIN = {
    "orders": (["order_id"], []),
    "customers": (["customer_id"], []),
    "products": (["product_id", "changed_at"], ["product_name"]),
}

logger = logging.getLogger(__name__)


def product_rule_quarantine(
    spark: SparkSession, archive: str, rules: Rules = products.RULES
) -> DataFrame:
    """Split products into clean and quarantine tables, and return the quarantined rows."""
    _, quarantine_table = _quarantine_invalid_products(spark, archive, rules)
    return quarantine_table.read()


def product_quarantine_release(spark: SparkSession, archive: str) -> DataFrame:
    """Move quarantined products missing only a name to the clean table, and return its rows."""
    clean_table, quarantine_table = _quarantine_invalid_products(
        spark, archive, products.RULES
    )
    products.recover_quarantined_products(quarantine_table, clean_table)
    return clean_table.read()


def quality_rule_metrics(
    spark: SparkSession, archive: str, rules: Mapping[str, Rules] = WARNING_RULES
) -> DataFrame:
    """Count the rows that pass and fail each rule, per dataset and load, without dropping any."""
    return union_dataset_reports(
        lambda name: rule_metrics(
            read_raw(spark, archive, name), rules[name], ["loaded_at"]
        )
    )


def order_load_gate(
    spark: SparkSession, archive: str, rules: Rules = HARD_ORDER_RULES
) -> DataFrame:
    """Append each order load only if all its rows pass validation, and return a log of attempts."""
    orders_df = read_raw(spark, archive, "orders")
    table = Lake.scratch(spark).table(
        "bronze", "checked_orders", schema=orders_df.schema.toDDL()
    )
    attempts = []
    for loaded_at, load_df in loads(orders_df).items():
        try:
            metrics, published = silver.validate_and_append(table, load_df, rules), True
        except RuleViolationError as error:
            logger.info("the load of %s is refused: %s", loaded_at, error)
            metrics, published = error.figures, False
        attempts.append((loaded_at, *metrics, published, table.read().count()))
    schema = """
        loaded_at timestamp, row_count bigint, violations bigint, first_bad_seq_no bigint,
        published boolean, table_rows bigint
    """
    return create_local_df(spark, attempts, schema)


def rescued_field_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report which fields appear in the rescued data column before silver drops it."""
    return union_dataset_reports(
        lambda name: audits.summarize_rescued_fields(read_raw(spark, archive, name))
    )


def rescued_amount_recovery(spark: SparkSession, archive: str) -> DataFrame:
    """Recover missing order amounts from the rescued data column."""
    return audits.recover_amounts(read_raw(spark, archive, "orders"))


def layer_reconciliation(spark: SparkSession, archive: str) -> DataFrame:
    """Reconcile row counts from bronze to gold."""
    return union_dataset_reports(
        lambda name: audits.reconcile(read_raw(spark, archive, name), *GOLD_GRAIN[name])
    )


def fact_orphan_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Audit the existing fact table for null keys, orphaned keys and duplicate orders."""
    feed_names = ("prior_fact_orders", "prior_dim_customers", "prior_dim_products")
    return audits.audit_fact_keys(
        *(read_feed(spark, archive, name) for name in feed_names)
    )


def dim_products_interval_audit(spark: SparkSession, archive: str) -> DataFrame:
    """Find products with invalid effective date ranges in the existing history."""
    history_df = read_feed(spark, archive, "prior_dim_products")
    return scd2.find_invalid_intervals(history_df, [products.ID], [SEQUENCE])


def late_arrival_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report the number and age of new, corrected and stale orders in each load."""
    return audits.audit_late_arrivals(read_cleaned(spark, archive, "orders"))


def order_correction_report(spark: SparkSession, archive: str) -> DataFrame:
    """Report which fields of earlier orders each load corrects, to find point-of-sale errors."""
    return audits.count_corrections(read_cleaned(spark, archive, "orders"))


def bronze_column_profile(spark: SparkSession, archive: str) -> DataFrame:
    """Profile every column of the bronze tables."""
    return union_dataset_reports(
        lambda name: profile_columns(read_raw(spark, archive, name))
    )


def approx_hot_keys(
    spark: SparkSession, archive: str, share: float = 0.01
) -> DataFrame:
    """Find the customer and product IDs that are hot keys in the order feed."""
    return find_frequent_values(
        read_raw(spark, archive, "orders"), ["customer_id", "product_id"], share
    )


def _quarantine_invalid_products(
    spark: SparkSession, archive: str, rules: Rules
) -> tuple[Table, Table]:
    lake = Lake.scratch(spark)
    clean_table = lake.table("silver", "products")
    quarantine_table = lake.table("silver", "product_quarantine")
    products_df = silver.clean_plain(read_raw(spark, archive, "products"))
    silver.publish_with_quarantine(products_df, rules, clean_table, quarantine_table)
    return clean_table, quarantine_table
