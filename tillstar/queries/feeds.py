"""Shared helpers for reading archived feeds in queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.star import DimensionLookup
from tillstar.plans.orders import build_dimension_lookups
from tillstar.plans.silver import clean
from tillstar.plans.tables import DATASETS
from tillstar.sources.archive import read_feed
from tillstar.sources.frames import union_all


def read_raw(spark: SparkSession, archive: str, dataset: str) -> DataFrame:
    """Read a dataset's raw rows from the archive."""
    return read_feed(spark, archive, f"raw_{dataset}")


def read_cleaned(spark: SparkSession, archive: str, dataset: str) -> DataFrame:
    """Read a dataset and apply the silver cleaning transformations."""
    return clean(dataset, read_raw(spark, archive, dataset))


def load_dimension_lookups(spark: SparkSession, archive: str) -> list[DimensionLookup]:
    """Build the fact table's key lookups from the dimensions written by previous runs."""
    return build_dimension_lookups(
        read_feed(spark, archive, "prior_dim_customers"),
        read_feed(spark, archive, "prior_dim_products"),
    )


def union_dataset_reports(build_report: Callable[[str], DataFrame]) -> DataFrame:
    """Union the reports for orders, customers and products, tagged with a `dataset` column."""
    return union_all(
        build_report(name).select(F.lit(name).alias("dataset"), "*")
        for name in DATASETS
    )
