"""Tests that recommendations are ranked in partitions of bounded size."""

from pyspark.sql import functions as F

from tests.feeds import order, create_orders_df, product, create_products_df
from tillstar.models import recommendations


def test_partition_size_stays_bounded_with_many_customers(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "OFFERS_PER_TASK", 100)
    order_rows = (
        order(f"o{n}", n, customer_id=f"c{n}", product_id="p0") for n in range(400)
    )
    products_df = create_products_df(spark, *(product(f"p{n}", n) for n in range(8)))
    recommendations_df = recommendations.recommend(
        create_orders_df(spark, *order_rows), products_df, 5
    )
    partition_sizes = [
        size
        for _, size in recommendations_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) <= 150
