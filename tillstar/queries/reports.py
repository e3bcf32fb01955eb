"""Reports on sales and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.analytics import customers, sales
from tillstar.operators.ranking import add_ranks
from tillstar.queries.feeds import read_cleaned
from tillstar.sources.delivery import SEQUENCE


def customer_domain_counts(spark: SparkSession, archive: str) -> DataFrame:
    """Count customer records per email domain, sorted by descending count."""
    return customers.domain_counts(*_read_silver_datasets(spark, archive, "customers"))


def order_ranks_by_year(spark: SparkSession, archive: str) -> DataFrame:
    """Rank order rows by amount within each year using `dense_rank`, `rank` and `row_number`."""
    orders_df = read_cleaned(spark, archive, "orders").select(
        "order_id", SEQUENCE, "year", "total_amount"
    )
    rank_columns = {"dense_rank": "flag", "rank": "rank_flag", "row_number": "row_flag"}
    ranked_df = add_ranks(
        orders_df, ["year"], "total_amount", tie_break=[SEQUENCE], **rank_columns
    )
    return ranked_df.withColumns(
        {name: F.col(name).cast("int") for name in rank_columns.values()}
    )


def top_orders_per_year(
    spark: SparkSession, archive: str, count: int = 10
) -> DataFrame:
    """List the largest orders of each year."""
    return sales.largest_orders_per_year(
        *_read_silver_datasets(spark, archive, "orders"), count
    )


def top_orders_overall(spark: SparkSession, archive: str, count: int = 10) -> DataFrame:
    """List the largest orders of all time, with the customer's name."""
    return sales.largest_orders(
        *_read_silver_datasets(spark, archive, "orders", "customers"), count
    )


def latest_order_per_customer(spark: SparkSession, archive: str) -> DataFrame:
    """Return the latest order for each customer."""
    return customers.latest_orders(*_read_silver_datasets(spark, archive, "orders"))


def revenue_rollup_year_month(spark: SparkSession, archive: str) -> DataFrame:
    """Report orders, buyers and revenue by month, with year subtotals and a grand total."""
    return sales.revenue_rollup(*_read_silver_datasets(spark, archive, "orders"))


def revenue_cube_region_category(spark: SparkSession, archive: str) -> DataFrame:
    """Build a revenue cube by customer region and product category, with all subtotals."""
    feeds = _read_silver_datasets(
        spark, archive, "orders", "customers", "products", "regions"
    )
    return sales.revenue_cube(*feeds)


def revenue_by_domain_brand_year(spark: SparkSession, archive: str) -> DataFrame:
    """Report revenue by customer email domain, current product brand and year."""
    feeds = _read_silver_datasets(spark, archive, "orders", "customers", "products")
    return sales.revenue_by_domain_and_brand(*feeds)


def top_products_per_category_year(
    spark: SparkSession, archive: str, count: int = 5
) -> DataFrame:
    """List the best-selling products of each category and year."""
    return sales.best_sellers(
        *_read_silver_datasets(spark, archive, "orders", "products"), count
    )


def monthly_revenue_growth(spark: SparkSession, archive: str) -> DataFrame:
    """Report each product's monthly revenue with year-to-date and year-over-year comparisons."""
    return sales.monthly_growth(*_read_silver_datasets(spark, archive, "orders"))


def discount_impact_by_brand(spark: SparkSession, archive: str) -> DataFrame:
    """Compare amounts paid with the list and discounted prices in effect at order time."""
    return sales.discount_impact(
        *_read_silver_datasets(spark, archive, "orders", "products")
    )


def customer_lifetime_value(spark: SparkSession, archive: str) -> DataFrame:
    """Summarise each customer's purchase history and rank all customers by revenue."""
    return customers.lifetime_value(
        *_read_silver_datasets(spark, archive, "orders", "customers")
    )


def customer_cohort_retention(spark: SparkSession, archive: str) -> DataFrame:
    """Measure monthly customer retention, with cohorts defined by first-purchase month."""
    return customers.cohort_retention(*_read_silver_datasets(spark, archive, "orders"))


def customer_identity_clusters(spark: SparkSession, archive: str) -> DataFrame:
    """Cluster customer IDs linked directly or transitively by shared email addresses."""
    return customers.identity_clusters(
        *_read_silver_datasets(spark, archive, "customers")
    )


def approx_buyers_per_brand_year(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the number of distinct buyers per brand and year."""
    return sales.estimated_buyers(
        *_read_silver_datasets(spark, archive, "orders", "products")
    )


def approx_amount_quantiles(spark: SparkSession, archive: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each year's order amounts."""
    return sales.estimated_amount_percentiles(
        *_read_silver_datasets(spark, archive, "orders"), (50, 90, 99)
    )


def _read_silver_datasets(
    spark: SparkSession, archive: str, *datasets: str
) -> list[DataFrame]:
    return [read_cleaned(spark, archive, dataset) for dataset in datasets]
