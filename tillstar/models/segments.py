"""RFM customer segmentation using k-means on recency, frequency and revenue."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import money_sum
from tillstar.functions.times import utc_date
from tillstar.plans.orders import current_orders
from tillstar.sources.scratch import materialize

FEATURES = ("recency_days", "order_count", "revenue")

Point = Sequence[float]


def segment_customers(orders: DataFrame, as_of: date, count: int) -> DataFrame:
    """Return each customer's `FEATURES` before `as_of` and a `segment` from 1 (best) to `count`."""
    order_date = utc_date("order_date")
    rfm_df = materialize(
        current_orders(orders)
        .where(F.col("customer_id").isNotNull() & (order_date < as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max(order_date)).alias("recency_days"),
            F.count("*").alias("order_count"),
            money_sum(F.col("total_amount")).alias("revenue"),
        )
    )
    point = _standardised_point(rfm_df)
    if point is None:
        return rfm_df.withColumn("segment", F.lit(1))
    points = rfm_df.withColumn("point", point)
    centroids = sorted(
        _fit_centroids(points, count), key=lambda c: c[::-1], reverse=True
    )
    return points.withColumn("segment", _nearest_centroid(centroids)).drop("point")


def _standardised_point(rfm_df: DataFrame) -> Column | None:
    """Return z-scores of the log-transformed features, or None if all features are constant."""
    log_cols = [
        F.log1p(F.greatest(_finite_or_null(name), F.lit(0.0))) for name in FEATURES
    ]
    # Floating-point error can give a constant column a standard deviation slightly above 0.
    moments = (
        F.struct(F.avg(x), F.when(F.min(x) < F.max(x), F.stddev_pop(x)))
        for x in log_cols
    )
    stats = rfm_df.agg(*moments).first()
    if not any(stddev for _, stddev in stats):
        return None
    return F.array(
        *(
            (x - mean) / stddev if stddev else F.lit(0.0)
            for x, (mean, stddev) in zip(log_cols, stats, strict=True)
        )
    )


def _finite_or_null(col_name: str) -> Column:
    return F.when(F.abs(col_name) < float("inf"), F.col(col_name))


def _fit_centroids(points: DataFrame, count: int) -> list[Point]:
    """Fit centroids for `count` non-empty clusters, capped at the number of distinct points."""
    vectors = points.select(array_to_vector("point").alias("features"))
    # The default solver fails if it is seeded with fewer than `count` distinct points.
    model = KMeans(k=count, seed=1, maxIter=100, tol=0.005, solver="row").fit(vectors)
    fitted_centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    nonempty_clusters = (
        points.select(_nearest_centroid(fitted_centroids)).distinct().collect()
    )
    centroids = [
        fitted_centroids[cluster_id - 1] for (cluster_id,) in nonempty_clusters
    ]
    # K-means can return fewer centroids than requested when most points are identical.
    while len(centroids) < count:
        distances = points.select(
            "point", F.array_min(_squared_distances(centroids)).alias("gap")
        )
        farthest = distances.orderBy(F.desc("gap"), "point").first()
        if farthest.gap < 1e-20:
            break
        centroids.append(farthest.point)
    return centroids


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return the 1-based index of the centroid nearest to a row's `point`."""
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _squared_distances(centroids: Sequence[Point]) -> Column:
    """Return the squared Euclidean distance from a row's `point` to each centroid."""
    squares = [
        [f"pow(point[{n}] - ({x!r}D), 2)" for n, x in enumerate(c)] for c in centroids
    ]
    return F.array(*(F.expr(" + ".join(terms)) for terms in squares))
