"""Forecast monthly orders per category from year-over-year growth and monthly seasonality.

Growth and seasonality are estimated both globally and per category. Category estimates are
shrunk toward the global ones according to order volume, so low-volume categories follow the
global pattern instead of overfitting to noise.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.functions.times import month_index, utc_date
from tillstar.plans.orders import current_orders
from tillstar.plans.products import current_products
from tillstar.sources.scratch import materialize

# Prior strength: the order count at which category and global estimates have equal weight.
PRIOR_ORDERS = 1_000.0
MONTHS_PER_YEAR = 12


def forecast_demand(
    orders: DataFrame,
    products: DataFrame,
    first_month: date,
    history: int,
    horizon: int,
) -> DataFrame:
    """Train on `history` months starting at `first_month` and forecast the next `horizon` months.

    `actual_orders` holds the observed counts for the forecast months, which are never trained on.
    """
    if history < MONTHS_PER_YEAR:
        raise ValueError("a season can only be learned from at least twelve months")
    counts = materialize(
        _monthly_counts(orders, products, first_month, history + horizon)
    )
    step = F.col("step")
    actual = F.col("actual_orders")
    expected = F.col("expected")
    is_train = step < history
    totals = dict(counts.where(is_train).groupBy("step").agg(F.sum(actual)).collect())
    baseline = _forecast_total_demand(
        [totals.get(month, 0) for month in range(history)], horizon
    )

    # Each category now has one row per month, so the window partitions are small.
    by_category = Window.partitionBy("category")
    by_season = Window.partitionBy("category", step % MONTHS_PER_YEAR)

    def lift(month_filter: Column, window: WindowSpec, prior: float) -> Column:
        """Return the smoothed ratio of actual to expected orders in the selected months."""
        actual_total = F.sum(F.when(month_filter, actual)).over(window) + prior
        expected_total = F.sum(F.when(month_filter, expected)).over(window) + prior
        return F.coalesce(F.try_divide(actual_total, expected_total), F.lit(1.0))

    is_later = is_train & (step >= MONTHS_PER_YEAR)
    is_earlier = step < history - MONTHS_PER_YEAR
    growth = lift(is_later, by_category, PRIOR_ORDERS) / lift(
        is_earlier, by_category, PRIOR_ORDERS
    )
    return (
        counts.where(is_train)
        .select("category")
        .distinct()
        .select("category", F.posexplode(F.lit(baseline)).alias("step", "expected"))
        .join(counts, ["category", "step"], "left")
        .fillna({"actual_orders": 0})
        .withColumn("expected", expected * lift(is_train, by_category, 0.0))
        .withColumn("expected", expected * F.pow(growth, step / MONTHS_PER_YEAR))
        .withColumn("expected", expected * lift(is_train, by_category, 0.0))
        .withColumn("expected", expected * lift(is_train, by_season, PRIOR_ORDERS))
        .where(~is_train)
        .select(
            "category",
            F.add_months(F.lit(first_month.replace(day=1)), step).alias("month_start"),
            actual,
            expected.alias("forecast_orders"),
        )
    )


def _monthly_counts(
    orders: DataFrame, products: DataFrame, first_month: date, num_months: int
) -> DataFrame:
    """Count orders per category and `step`, the month offset from `first_month`.

    Pre-aggregating to one row per product and month keeps bestsellers from skewing the join.
    """
    step = month_index(utc_date("order_date")) - month_index(F.lit(first_month))
    categories = current_products(products).select("product_id", "category").dropna()
    return (
        current_orders(orders)
        .groupBy("product_id", step.alias("step"))
        .count()
        .where(F.col("step").between(0, num_months - 1))
        .join(categories, "product_id")
        .groupBy("category", "step")
        .agg(F.sum("count").alias("actual_orders"))
    )


def _forecast_total_demand(totals: Sequence[int], horizon: int) -> list[float]:
    """Return fitted and forecast monthly order totals across all categories."""
    yoy_pairs = [
        pair
        for pair in zip(totals, totals[MONTHS_PER_YEAR:], strict=False)
        if all(pair)
    ]
    earlier, later = map(sum, zip(*yoy_pairs, strict=True)) if yoy_pairs else (1, 1)
    trend = [
        (later / earlier) ** (step / MONTHS_PER_YEAR)
        for step in range(len(totals) + horizon)
    ]
    # Months before the first order carry no seasonal signal.
    first_active = next((step for step, total in enumerate(totals) if total), 0)
    active_months = range(first_active, len(totals))

    def seasonal_level(step: int) -> float:
        months = [
            m for m in active_months if (m - step) % MONTHS_PER_YEAR == 0
        ] or active_months
        return sum(totals[m] for m in months) / sum(trend[m] for m in months)

    return [seasonal_level(step) * factor for step, factor in enumerate(trend)]
