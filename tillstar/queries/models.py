"""Machine learning models trained on order data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillstar.models.demand import forecast_demand
from tillstar.models.recommendations import recommend
from tillstar.models.repeat_purchase import score_repeat_purchases
from tillstar.models.segments import segment_customers
from tillstar.queries.feeds import read_cleaned


def customer_value_segments(
    spark: SparkSession, archive: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(read_cleaned(spark, archive, "orders"), as_of, count=5)


def repeat_purchase_model(
    spark: SparkSession, archive: str, as_of: date = date(2024, 7, 1)
) -> DataFrame:
    """Score how likely each customer is to order in the six months starting at `as_of`."""
    return score_repeat_purchases(
        read_cleaned(spark, archive, "orders"), as_of, horizon_months=6
    )


def category_demand_forecast(
    spark: SparkSession, archive: str, first_month: date = date(2022, 1, 1)
) -> DataFrame:
    """Forecast six months of monthly orders per category from 30 months of training data."""
    orders_df = read_cleaned(spark, archive, "orders")
    products_df = read_cleaned(spark, archive, "products")
    return forecast_demand(orders_df, products_df, first_month, history=30, horizon=6)


def product_recommendations(
    spark: SparkSession, archive: str, count: int = 10
) -> DataFrame:
    """Recommend the top `count` current products that each customer has not yet purchased."""
    return recommend(
        read_cleaned(spark, archive, "orders"),
        read_cleaned(spark, archive, "products"),
        count,
    )
