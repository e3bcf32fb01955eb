"""Silver layer: type casts and derived columns. Cleaning never drops or merges bronze rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillstar.functions.money import discounted
from tillstar.functions.rescued import RESCUED_DATA_COLUMN
from tillstar.functions.text import full_name, extract_email_domain
from tillstar.functions.times import as_instant, parse_iso_time, utc_year
from tillstar.operators import quality
from tillstar.operators.skew import equi_join
from tillstar.plans.tables import RetailLake
from tillstar.sources.delivery import LOAD_TIME, SEQUENCE
from tillstar.sources.files import StorePath
from tillstar.sources.table import Table
from tillstar.sources.versions import Progress
from tillstar.streaming.runner import process_incrementally, write_updates_to_table
from tillstar.threads import run_parallel

# Deduplication key: order rows that match on all of these columns are duplicates.
ORDER_RECORD_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "quantity",
    "total_amount",
)


def clean_customers(bronze: DataFrame) -> DataFrame:
    """Add the email domain as `domains` and combine first and last names into `full_name`."""
    derived_columns = {
        "domains": extract_email_domain("email"),
        "full_name": full_name("first_name", "last_name"),
    }
    return bronze.withColumns(derived_columns).drop(
        "first_name", "last_name", RESCUED_DATA_COLUMN
    )


def clean_orders(bronze: DataFrame) -> DataFrame:
    """Convert a string or typed `order_date` to a timestamp (null if invalid) and add its UTC `year`."""
    order_date = as_instant("order_date", bronze.schema["order_date"].dataType)
    parsed = bronze.withColumn("order_date", order_date)
    return parsed.withColumn("year", utc_year("order_date")).drop(RESCUED_DATA_COLUMN)


def clean_products(bronze: DataFrame) -> DataFrame:
    """Add `discounted_price` using the same factor as the `discounted` SQL function."""
    return bronze.withColumn("discounted_price", discounted(F.col("price"))).drop(
        RESCUED_DATA_COLUMN
    )


def clean_plain(bronze: DataFrame) -> DataFrame:
    """Drop the rescued data column."""
    return bronze.drop(RESCUED_DATA_COLUMN)


CLEANERS = {
    "customers": clean_customers,
    "orders": clean_orders,
    "products": clean_products,
}


def clean(dataset: str, bronze: DataFrame) -> DataFrame:
    """Apply a dataset's bronze-to-silver transformation to a batch or streaming DataFrame."""
    return CLEANERS.get(dataset, clean_plain)(bronze)


def publish_silver(
    lake: RetailLake, dataset: str, bronze: DataFrame | None = None
) -> Table:
    """Overwrite a silver table from `bronze`, which defaults to the full bronze table.

    Downstream consumers receive all rows again and merge them idempotently. Products are diffed
    against the existing table so that quality rules count each row in only one run.
    """
    silver, progress = lake.silver(dataset), None
    if bronze is None:
        source = lake.bronze(dataset)
        version = source.version()
        bronze = source.read(version)
        progress = {source.label: version.number}
    rows = clean(dataset, _exclude_rolled_back_loads(lake, bronze))
    unchanged_rows = None
    if (
        dataset == "products"
        and silver.exists()
        and silver.read().dtypes == rows.dtypes
    ):
        rows, unchanged_rows = rows.exceptAll(silver.read()), rows.intersectAll(
            silver.read()
        )
    silver.overwrite(rows, progress, unchanged_rows)
    return silver


def append_to_silver(lake: RetailLake, dataset: str) -> Table:
    """Clean unprocessed bronze rows and append them to the silver table."""
    silver = lake.silver(dataset)

    def append_batch(bronze: DataFrame, progress: Progress) -> None:
        silver.append(
            clean(dataset, _exclude_rolled_back_loads(lake, bronze)), progress
        )

    process_incrementally(lake.bronze(dataset), silver, append_batch)
    return silver


def publish_regions(lake: RetailLake) -> Table:
    """Overwrite the silver regions from the bronze catalog table."""
    return publish_silver(lake, "regions", lake.spark.table(lake.bronze_regions.name))


def reload_order_year(lake: RetailLake, bronze: DataFrame, year: int | None) -> Table:
    """Overwrite one year partition of the silver orders, leaving other partitions untouched."""
    silver = lake.silver("orders")
    silver.overwrite_partition(year, clean_orders(bronze))
    return silver


def publish_domain_segments(
    lake: RetailLake, customers: DataFrame, domains: Sequence[str]
) -> Table:
    """Write customers with the given email domains in a single pass, partitioned by domain."""
    segments = lake.table("silver", "customer_segments", "domains")
    with_domain = customers.drop(RESCUED_DATA_COLUMN).withColumn(
        "domains", extract_email_domain("email")
    )
    segments.overwrite(with_domain.where(F.col("domains").isin(list(domains))))
    return segments


def publish_with_quarantine(
    df: DataFrame, rules: quality.Rules, clean_table: Table, quarantine: Table
) -> None:
    """Write valid rows to `clean_table` and invalid rows, with failure reasons, to `quarantine`."""
    run_parallel(
        lambda: clean_table.overwrite(quality.drop_failing(df, rules)),
        lambda: quarantine.overwrite(quality.get_failing_rows(df, rules)),
    )


def validate_and_append(table: Table, batch: DataFrame, rules: quality.Rules) -> Row:
    """Append the entire batch if it is valid, or raise `RuleViolationError` without writing.

    Returns `row_count`, `violations` and `first_bad_seq_no`. On failure, these metrics are
    available in the error's `figures` attribute.
    """
    is_invalid = ~quality.passes_all(rules)
    metrics = quality.enforce_rules(
        batch,
        rules,
        F.count_if(is_invalid).alias("violations"),
        F.min(F.when(is_invalid, F.col(SEQUENCE))).alias("first_bad_seq_no"),
    )
    table.append(batch)
    return metrics


def stream_deduplicated_orders(
    bronze: DataFrame, table: Table, checkpoint_path: StorePath
) -> None:
    """Deduplicate an order stream across its full history and append new records to `table`.

    There is no watermark, so the state retains every record and `table` is never read. Aggregation
    is used instead of `dropDuplicates` so that duplicates are pre-aggregated within each task.
    """
    # In a streaming query this is the micro-batch timestamp, which stays the same on replay.
    batch_time = F.current_timestamp()
    new_records = (
        bronze.withColumn("_seen_at", batch_time)
        .groupBy(*ORDER_RECORD_COLUMNS)
        .agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.min("_seen_at").alias("_seen_at"),
        )
        .where(F.col("_seen_at") == batch_time)
        .select(
            *ORDER_RECORD_COLUMNS,
            parse_iso_time("order_date").alias("order_time"),
            "first_loaded_at"
        )
    )
    write_updates_to_table(new_records, checkpoint_path, table)


def _exclude_rolled_back_loads(lake: RetailLake, bronze: DataFrame) -> DataFrame:
    if LOAD_TIME not in bronze.columns or not lake.withdrawn_loads.exists():
        return bronze
    return equi_join(bronze, lake.withdrawn_loads.read(), [LOAD_TIME], "left_anti")
