"""Revenue and order reports. Orders are deduplicated to their latest record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillstar.functions.money import discounted, exact_sum, money_sum
from tillstar.functions.times import month_index, utc_date, utc_month
from tillstar.operators.as_of import as_of_lookup
from tillstar.operators.ordered import ordered_groups
from tillstar.operators.ranking import top_k
from tillstar.operators.scd2 import START
from tillstar.operators.skew import lookup_join
from tillstar.plans.customers import get_latest_customers
from tillstar.plans.orders import current_orders
from tillstar.plans.products import current_products, product_versions
from tillstar.sources.delivery import SEQUENCE
from tillstar.sources.frames import create_local_df, union_all

# 2^14 HyperLogLog registers give a standard error of 0.8% using at most 16 kB per group.
SKETCH_BITS = 14
# The rank error of an approximate percentile is at most the group's row count divided by this.
PERCENTILE_ACCURACY = 10_000
# Over-fetch factor for top-N candidates, since some rows are duplicates or have been superseded.
CANDIDATE_FACTOR = 5


def largest_orders_per_year(orders_df: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` orders by amount per year, breaking ties by lowest order ID."""
    priced_df = current_orders(orders_df).where(F.col("total_amount").isNotNull())
    top_df = top_k(
        priced_df, ["year"], [F.desc("total_amount"), F.asc("order_id")], limit
    )
    return top_df.select("year", "place", "order_id", "customer_id", "total_amount")


def largest_orders(
    orders_df: DataFrame, customers_df: DataFrame, limit: int
) -> DataFrame:
    """Return the overall top `limit` orders by amount, with the customer's name.

    The top orders are collected first so that their customer IDs can be pushed down to the scan.
    """
    top_orders = _collect_top_current_orders(orders_df, limit)
    top_df = create_local_df(
        orders_df.sparkSession,
        [
            (n, o.order_id, o.customer_id, o.total_amount)
            for n, o in enumerate(top_orders, start=1)
        ],
        "place int, order_id string, customer_id string, total_amount double",
    )
    buyers_df = customers_df.where(
        F.col("customer_id").isin([order.customer_id for order in top_orders])
    )
    names_df = get_latest_customers(buyers_df).select("customer_id", "full_name")
    enriched_df = top_df.join(names_df, "customer_id", "left").orderBy("place")
    return enriched_df.select(
        "place", "order_id", "customer_id", "full_name", "total_amount"
    )


def revenue_rollup(orders_df: DataFrame) -> DataFrame:
    """Roll up order count, distinct buyers and revenue by month, by year and overall."""
    month_no = F.month(utc_date("order_date")).alias("month_no")
    buyer_totals_df = _pre_aggregate_totals(
        current_orders(orders_df), "year", month_no, "customer_id"
    )
    order_count, revenue = _final_agg_exprs()
    buyer_count = F.count_distinct("customer_id").alias("buyers")
    grain = _grouping_set_name({0: "month", 1: "year", 3: "total"})
    totals_df = buyer_totals_df.rollup("year", "month_no").agg(
        grain, order_count, buyer_count, revenue
    )
    return _drop_empty_groups(totals_df)


def revenue_cube(
    orders_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    regions_df: DataFrame,
) -> DataFrame:
    """Aggregate order count and revenue by region and category, with subtotals and a grand total."""
    with_region_df = _join_customers(orders_df, customers_df, "region_id")
    sales_df = _join_products(with_region_df, orders_df, products_df, "category")
    # Join region names after pre-aggregating, when far fewer rows remain.
    region_names_df = regions_df.groupBy("region_id").agg(
        F.min("region_name").alias("region_name")
    )
    pre_agg_df = _pre_aggregate_totals(sales_df, "region_id", "category").join(
        region_names_df, "region_id", "left"
    )
    grain = _grouping_set_name({0: "both", 1: "region", 2: "category", 3: "total"})
    totals_df = pre_agg_df.cube("region_name", "category").agg(
        grain, *_final_agg_exprs()
    )
    return _drop_empty_groups(totals_df)


def revenue_by_domain_and_brand(
    orders_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Aggregate order count and revenue by customer email domain, current product brand and year."""
    sales_df = _join_products(
        _join_customers(orders_df, customers_df, "domains"),
        orders_df,
        products_df,
        "brand",
    )
    return sales_df.groupBy("domains", "brand", "year").agg(*_total_agg_exprs())


def best_sellers(orders_df: DataFrame, products_df: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` products by revenue per year and current category."""
    valid_df = current_orders(orders_df).dropna(subset=["year", "product_id"])
    product_totals_df = valid_df.groupBy("product_id", "year").agg(*_total_agg_exprs())
    enriched_df = product_totals_df.join(
        current_products(products_df).select("product_id", "product_name", "category"),
        "product_id",
    )
    top_df = top_k(
        enriched_df,
        ["year", "category"],
        [F.desc("revenue"), F.asc("product_id")],
        limit,
    )
    return top_df.select(
        "year",
        "category",
        "place",
        "product_id",
        "product_name",
        "order_count",
        "revenue",
    )


def monthly_growth(orders_df: DataFrame) -> DataFrame:
    """Compute each product's monthly revenue, year-to-date total and year-over-year ratio."""
    monthly_df = (
        current_orders(orders_df)
        .dropna(subset=["order_date", "product_id"])
        .groupBy("product_id", utc_month("order_date").alias("month_start"))
        .agg(money_sum(F.col("total_amount")).alias("revenue"))
    )
    # Each product now has one row per month, so window partitions stay small even for hot keys.
    product_window = Window.partitionBy("product_id").orderBy(
        month_index("month_start")
    )
    ytd_window = Window.partitionBy("product_id", F.year("month_start")).orderBy(
        "month_start"
    )
    prior_revenue = F.col("prior_year_revenue")
    return monthly_df.withColumn(
        "prior_year_revenue",
        F.max("revenue").over(product_window.rangeBetween(-12, -12)),
    ).select(
        *monthly_df.columns,
        F.round(F.sum("revenue").over(ytd_window), 2).alias("year_to_date"),
        prior_revenue,
        F.when(prior_revenue > 0, F.col("revenue") / prior_revenue).alias(
            "growth_ratio"
        ),
    )


def orders_with_version(
    orders_df: DataFrame, products_df: DataFrame, *value_cols: str
) -> DataFrame:
    """As-of join orders to product versions on the order date, adding `START` and `value_cols`."""
    versions_df = product_versions(products_df).select("product_id", START, *value_cols)
    sales_df = current_orders(orders_df)
    return as_of_lookup(
        sales_df, versions_df, ["product_id"], "order_date", skew_of=orders_df
    )


def discount_impact(orders_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compare actual revenue with order value at list and discounted prices, per year and brand."""
    list_value = money_sum(F.col("quantity") * F.col("price"))
    return (
        orders_with_version(orders_df, products_df, "brand", "price")
        .where(
            "quantity IS NOT NULL AND total_amount IS NOT NULL AND price IS NOT NULL"
        )
        .groupBy("year", "brand")
        .agg(
            *_total_agg_exprs(),
            list_value.alias("list_value"),
            discounted(list_value).alias("discounted_value"),
        )
    )


def price_changes(products_df: DataFrame) -> DataFrame:
    """Return each product price change with its new-to-old ratio and the previous change time."""
    priced_df = product_versions(products_df).where(F.col("price").isNotNull())
    price_history_df = priced_df.selectExpr(
        "product_id", f"{START} AS changed_at", "price AS new_price"
    )
    old_price = F.col("old_price")
    new_price = F.col("new_price")
    changes = (
        ordered_groups(
            price_history_df, ["product_id"], ["changed_at"], skew_of=products_df
        )
        .with_previous({"old_price": new_price})
        .where(old_price != new_price)
        .with_previous({"previous_change_at": F.col("changed_at")})
    )
    ratio = F.try_divide(new_price, old_price).alias("price_ratio")
    return changes.rows.select(
        "product_id", "changed_at", old_price, new_price, ratio, "previous_change_at"
    )


def estimated_buyers(orders_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Count orders and approximate distinct buyers per brand and year.

    The aggregation shuffles HyperLogLog sketches instead of customer IDs.
    """
    sketch = F.hll_sketch_agg("customer_id", SKETCH_BITS)
    return (
        _join_products(current_orders(orders_df), orders_df, products_df, "brand")
        .groupBy("brand", "year")
        .agg(
            F.count("*").alias("order_count"),
            F.hll_sketch_estimate(sketch).alias("buyers"),
        )
    )


def estimated_amount_percentiles(
    orders_df: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate order amount percentiles per year, using a sketch to avoid a sort."""
    quantiles = [percentile / 100 for percentile in percentiles]
    amounts = F.percentile_approx("total_amount", quantiles, PERCENTILE_ACCURACY)
    return (
        current_orders(orders_df)
        .where(F.col("total_amount").isNotNull())
        .groupBy("year")
        .agg(
            F.count("*").alias("order_count"),
            F.map_from_arrays(F.lit(list(percentiles)), amounts).alias("amounts"),
        )
        .select("year", "order_count", F.explode("amounts").alias("pct", "amount"))
        .select("year", "pct", "order_count", "amount")
    )


def _collect_top_current_orders(orders_df: DataFrame, limit: int) -> list[Row]:
    """Collect the top `limit` current orders by amount, usually in two scans with minimal shuffle.

    The largest rows, including superseded ones, are selected as candidates. If `limit` of them are
    current, no other order can outrank them. Otherwise, fall back to deduplicating all orders.
    """
    valid_df = orders_df.where(F.col("order_id").isNotNull())

    def take_top(df: DataFrame, n: int) -> list[Row]:
        projected_df = df.select("order_id", "customer_id", "total_amount", SEQUENCE)
        return projected_df.orderBy(F.desc("total_amount"), "order_id").take(n)

    candidates = {
        row[SEQUENCE]: row.order_id
        for row in take_top(valid_df, CANDIDATE_FACTOR * limit)
    }
    candidates_df = valid_df.where(F.col("order_id").isin(set(candidates.values())))
    top_orders = [
        row
        for row in take_top(current_orders(candidates_df), limit)
        if row[SEQUENCE] in candidates
    ]
    return (
        top_orders
        if len(top_orders) == limit
        else take_top(current_orders(valid_df), limit)
    )


def _join_customers(
    orders_df: DataFrame, customers_df: DataFrame, value_col: str
) -> DataFrame:
    lookup_df = get_latest_customers(customers_df).select("customer_id", value_col)
    return lookup_join(
        current_orders(orders_df), lookup_df, ["customer_id"], skew_of=orders_df
    )


def _join_products(
    sales_df: DataFrame, feed_df: DataFrame, products_df: DataFrame, value_col: str
) -> DataFrame:
    lookup_df = current_products(products_df).select("product_id", value_col)
    return lookup_join(sales_df, lookup_df, ["product_id"], skew_of=feed_df)


def _total_agg_exprs() -> list[Column]:
    return [
        F.count("*").alias("order_count"),
        money_sum(F.col("total_amount")).alias("revenue"),
    ]


def _pre_aggregate_totals(orders_df: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Pre-aggregate at the finest grain so that a rollup or cube expands fewer rows.

    A zero-count placeholder row is added so that empty input still produces a grand total.
    """
    totals_df = orders_df.groupBy(*group_cols).agg(
        F.count("*").alias("order_count"),
        exact_sum(F.col("total_amount")).alias("revenue"),
    )
    return union_all(
        [
            totals_df,
            create_local_df(orders_df.sparkSession, [(0,)], "order_count bigint"),
        ]
    )


def _final_agg_exprs() -> list[Column]:
    return [
        F.sum("order_count").alias("order_count"),
        money_sum(F.col("revenue")).alias("revenue"),
    ]


def _grouping_set_name(names_by_id: dict[int, str]) -> Column:
    """Map `grouping_id()` to the name of its grouping set."""
    name_map = F.map_from_arrays(
        F.lit(list(names_by_id)), F.lit(list(names_by_id.values()))
    )
    return name_map[F.grouping_id().cast("int")].alias("grain")


def _drop_empty_groups(totals_df: DataFrame) -> DataFrame:
    """Drop groups with no orders, except the grand total, and make `grain` the first column."""
    other_cols = [name for name in totals_df.columns if name != "grain"]
    return totals_df.select("grain", *other_cols).where(
        "order_count > 0 OR grain = 'total'"
    )
