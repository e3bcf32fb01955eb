"""End-to-end pipeline from source files to the star schema.

Each stage reads incrementally from the previous one and commits its progress atomically with its
output, so initial loads, incremental runs and restarts all use the same call.
"""

from collections.abc import Iterable
from datetime import UTC, datetime
from enum import StrEnum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import money_sum
from tillstar.functions.registry import register_functions
from tillstar.functions.sql import quoted
from tillstar.operators import scd2
from tillstar.operators.merge import fold_corrections
from tillstar.operators.skew import lookup_join
from tillstar.plans import customers, orders, products, silver
from tillstar.plans.tables import DATASETS, RetailLake
from tillstar.sources.datasets import Dataset, as_datasets
from tillstar.sources.files import StorePath
from tillstar.sources.frames import create_empty_df
from tillstar.sources.scratch import working_copies
from tillstar.streaming.ingest import ingest
from tillstar.streaming.runner import process_incrementally, read_unprocessed_rows
from tillstar.threads import map_parallel, run_parallel


class LakeMetrics(NamedTuple):
    """Row counts and total revenue for the run log."""

    bronze_orders: int
    customers: int
    product_versions: int
    fact_rows: int
    revenue: float
    without_customer: int


class Stage(StrEnum):
    """Pipeline stages, in execution order."""

    BRONZE = "bronze"
    SILVER = "silver"
    DIMENSIONS = "dimensions"
    FACT = "fact"


def run_lakehouse(
    lake: RetailLake,
    datasets: Iterable[Dataset | str] = DATASETS,
    run_time: datetime | None = None,
    stages: Iterable[Stage] = tuple(Stage),
) -> None:
    """Process new files in the lake's source folders through the given stages.

    Datasets run in parallel through the dimension stage; the fact table loads once all finish.
    Regions are fully refreshed whether or not they are listed in `datasets`.
    `run_time` (default: now) is the audit timestamp for upserted customers and the load time for
    rows that have none.
    """
    stages = set(map(Stage, stages))
    dimension_loaders = {
        "customers": partial(_load_customers, lake, run_time or datetime.now(UTC)),
        "products": partial(_load_products, lake),
    }

    def process_dataset(dataset: Dataset) -> None:
        if Stage.BRONZE in stages:
            ingest(lake, dataset, run_time)
        if Stage.SILVER in stages:
            silver.append_to_silver(lake, dataset.name)
        if Stage.DIMENSIONS in stages and dataset.name in dimension_loaders:
            dimension_loaders[dataset.name]()

    tasks = [
        partial(process_dataset, dataset)
        for dataset in as_datasets(datasets)
        if dataset.name != "regions"
    ]
    run_parallel(*tasks, partial(_replace_regions, lake, stages))
    if Stage.FACT in stages:
        with working_copies():
            _load_fact(lake)
        _create_sql_functions(lake)


def register_lake(lake: RetailLake) -> None:
    """Register an existing lake's tables and SQL functions in the session without loading data."""
    for table, _ in lake.flow():
        table.register()
    _create_sql_functions(lake)


def compact_lake(lake: RetailLake) -> None:
    """Compact the gold tables to remove superseded rows. Intended as periodic maintenance."""
    map_parallel(
        fold_corrections, [lake.dim_customers, lake.dim_products, lake.fact_orders]
    )


def unused_folders(lake: RetailLake, keep: int = 2) -> list[StorePath]:
    """List the data folders that are safe to purge while the pipeline is not running.

    Retains the latest `keep` versions of each table for in-flight queries, as well as any
    versions the downstream stage has not yet consumed.
    """
    unused = []
    for table, downstream in lake.flow():
        latest_version = table.version().number
        consumed_version = (
            downstream.version().progress.get(table.label, 0)
            if downstream
            else latest_version
        )
        unused += table.unused_folders(max(keep, latest_version - consumed_version, 1))
    return unused


def star_view(lake: RetailLake) -> DataFrame:
    """Denormalize the fact table with customer attributes and current product attributes."""
    fact = lake.fact_orders.read()
    dim_customers = lake.dim_customers.read().select(
        customers.KEY, customers.ID, *customers.ATTRIBUTES
    )
    dim_products = scd2.get_current_versions(
        lake.dim_products.read(), [products.ID]
    ).select(
        F.col(products.ID).alias(products.KEY), *products.ATTRIBUTES, "discounted_price"
    )
    # Customer attributes are wider, so join them last to avoid shuffling them again.
    uncorrected = lake.fact_orders.read_uncorrected()
    with_products = lookup_join(fact, dim_products, [products.KEY], skew_of=uncorrected)
    joined = lookup_join(
        with_products, dim_customers, [customers.KEY], skew_of=uncorrected
    )
    dimension_columns = (
        dim[quoted(name)]
        for dim in (dim_customers, dim_products)
        for name in dim.columns[1:]
    )
    return joined.select(
        *(fact[quoted(name)] for name in fact.columns), *dimension_columns
    )


def collect_lake_metrics(lake: RetailLake) -> LakeMetrics:
    """Compute the lake's current row counts and total revenue."""
    bronze = lake.bronze("orders")
    missing_customer_key = F.col(customers.KEY).isNull()
    fact = lake.fact_orders.read_narrowed(
        lambda df: df.withColumn("_keyless", missing_customer_key)
    )
    fact_metrics_df = fact.agg(
        F.count("*"), money_sum(F.col("total_amount")), F.count_if("_keyless")
    )
    *counts, fact_metrics = run_parallel(
        lambda: bronze.read().count() if bronze.exists() else 0,
        lake.dim_customers.read().count,
        lake.dim_products.read().count,
        fact_metrics_df.first,
    )
    return LakeMetrics(*counts, *fact_metrics)


def _create_sql_functions(lake: RetailLake) -> None:
    """Create the SQL functions in the gold schema unless a previous run created them all."""
    schema = lake.catalog_schema("gold")
    if not lake.spark.catalog.tableExists(f"{schema}.orders_by_year"):
        register_functions(lake.spark, lake.fact_orders.name, schema)


def _replace_regions(lake: RetailLake, stages: set[Stage]) -> None:
    """Fully refresh the region tables, since regions are manually maintained reference data."""
    source = lake.source("regions")
    bronze = lake.bronze_regions
    if Stage.BRONZE in stages and source.names():
        bronze.overwrite(lake.spark.read.parquet(str(source)))
    else:
        bronze.register()
    if Stage.SILVER in stages and lake.spark.catalog.tableExists(bronze.name):
        silver.publish_regions(lake)


def _load_customers(lake: RetailLake, run_time: datetime) -> None:
    upsert = partial(customers.upsert_dim_customers, lake, run_time=run_time)
    process_incrementally(lake.silver("customers"), lake.dim_customers, upsert)


def _load_products(lake: RetailLake) -> None:
    products.product_quality_gate(lake).follow(lake.silver("products"))
    process_incrementally(
        lake.product_stage,
        lake.dim_products,
        partial(products.apply_product_changes, lake),
    )


def _load_fact(lake: RetailLake) -> None:
    """Upsert new orders and, if a dimension has changed, resolve late-arriving dimension keys."""
    fact = lake.fact_orders
    source = lake.silver("orders")
    if not source.exists():
        return
    new_orders, progress = read_unprocessed_rows(source, fact)
    if new_orders is None:
        new_orders = create_empty_df(lake.spark, source.version().schema)
    dimensions = [
        (table, table.version()) for table in (lake.dim_customers, lake.dim_products)
    ]
    dimension_versions = {table.label: version.number for table, version in dimensions}
    orders.upsert_fact_orders(
        fact,
        orders.build_dimension_lookups(
            *(table.read(version) for table, version in dimensions)
        ),
        new_orders,
        {**progress, **dimension_versions},
        rekey=not fact.version().covers(dimension_versions),
    )
