"""Customer reports: email domains, purchase behavior and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import money_sum
from tillstar.functions.text import normalize_email
from tillstar.functions.times import month_index, utc_month
from tillstar.operators.components import connected_components
from tillstar.operators.dedupe import latest_with
from tillstar.operators.ranking import add_ranks
from tillstar.operators.skew import lookup_join
from tillstar.plans.customers import ID, distinct_customer_ids
from tillstar.plans.orders import current_orders
from tillstar.sources.delivery import SEQUENCE


def domain_counts(customers_df: DataFrame) -> DataFrame:
    """Count customer records with a non-null ID per email domain, sorted by descending count."""
    counts_df = customers_df.groupBy("domains").agg(
        F.count(ID).alias("total_customers")
    )
    return counts_df.orderBy(F.desc("total_customers"), "domains")


def latest_orders(orders_df: DataFrame) -> DataFrame:
    """Return each customer's order count and latest order, breaking ties by highest sequence number."""
    columns = [ID, "order_id", "order_date", "product_id", "total_amount", SEQUENCE]
    current_df = current_orders(orders_df).select(columns)
    return latest_with(
        current_df, [ID], ["order_date", SEQUENCE], order_count=F.count("*")
    ).drop(SEQUENCE)


def lifetime_value(orders_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Compute lifetime purchase metrics and the overall revenue rank for every known customer."""
    metrics_df = (
        current_orders(orders_df)
        .groupBy(ID)
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("product_id").alias("product_count"),
            money_sum(F.col("total_amount")).alias("revenue"),
            F.min("order_date").alias("first_order_at"),
            F.max("order_date").alias("last_order_at"),
        )
    )
    zero_filled_cols = {
        name: F.zeroifnull(name) for name in ("order_count", "product_count", "revenue")
    }
    all_customers_df = (
        distinct_customer_ids(customers_df)
        .join(metrics_df, ID, "left")
        .withColumns(zero_filled_cols)
    )
    return add_ranks(all_customers_df, [], "revenue", rank="revenue_rank")


def cohort_retention(orders_df: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by month of first purchase."""
    active_months_df = (
        current_orders(orders_df)
        .dropna(subset=[ID, "order_date"])
        .select(ID, utc_month("order_date").alias("month"))
        .distinct()
    )
    # In both windows, each partition has only one row per month.
    first_month = F.min("month").over(Window.partitionBy(ID))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = month_index("month") - month_index("cohort_month")
    return (
        active_months_df.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def identity_clusters(customers_df: DataFrame) -> DataFrame:
    """Cluster customers linked by shared email addresses.

    Return each customer ID with its cluster ID (the lowest member ID) and cluster size.
    """
    emails_df = customers_df.select(
        ID, normalize_email("email").alias("address")
    ).dropna()
    # Link each customer to the lowest ID with the same address to avoid generating all pairs.
    shared_emails_df = (
        emails_df.groupBy("address")
        .agg(F.min(ID).alias("first_id"), F.max(ID).alias("last_id"))
        .where("first_id != last_id")
        .drop("last_id")
    )
    edges_df = lookup_join(emails_df, shared_emails_df, ["address"], "inner").select(
        ID, "first_id"
    )
    components_df = connected_components(edges_df).toDF(ID, "cluster_id")
    sizes_df = components_df.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members_df = distinct_customer_ids(customers_df).join(components_df, ID, "left")
    members_df = members_df.withColumn("cluster_id", F.coalesce("cluster_id", ID))
    return lookup_join(
        members_df, sizes_df, ["cluster_id"], skew_of=components_df
    ).fillna({"cluster_size": 1})
