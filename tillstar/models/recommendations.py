"""Product recommendations based on category preferences and product popularity.

This is a mixture model: a customer picks a product group (the `shelf` column), then a product in
proportion to its share of that group's buyers. There is one group per category, weighted by the
customer's purchases in it, and a global group of all products, whose weight is fitted. The ranking
within a group is the same for every customer, so the best recommendations are among the top
unpurchased products in their groups. This gives the exact top-k without scoring every
customer-product pair.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.ordered import ordered_groups
from tillstar.operators.ranking import top_k
from tillstar.operators.skew import lookup_join
from tillstar.plans.orders import current_orders
from tillstar.plans.products import current_products
from tillstar.sources.scratch import materialize

ALL_CATEGORIES = "all"
# Grid search values for the global group's weight, in purchase pseudo-counts.
GLOBAL_WEIGHT_GRID = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0, 256.0)
# Target number of candidates ranked per task, regardless of the number of customers.
OFFERS_PER_TASK = 500_000


def recommend(orders: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Return the top `count` current, unpurchased products for each customer with an order.

    `score` is the predicted probability that the product is the customer's next purchase.
    """
    customer_orders = current_orders(orders).where(F.col("customer_id").isNotNull())
    purchases = materialize(
        customer_orders.select("customer_id", "product_id").distinct()
    )
    rankings = materialize(
        _rank_products_by_popularity(purchases, current_products(products))
    )
    positions = rankings.select("product_id", "shelf", "position")
    purchased_positions = materialize(
        lookup_join(purchases, positions, ["product_id"], "inner").drop("product_id")
    )
    preferences = materialize(
        _build_customer_preferences(purchases, purchased_positions)
    )
    global_weight = _fit_global_weight(preferences, rankings)

    candidates = _find_unpurchased_positions(
        preferences, purchased_positions, count
    ).join(preferences, ["customer_id", "shelf"])
    candidates = lookup_join(candidates, rankings, ["shelf", "position"], "inner")
    # A candidate from the global group lacks the category term here. Where that term applies, it
    # is also a top candidate in its category group, where it gets the full score.
    weight = F.col("on_shelf") * F.col("shelf_share") + global_weight * F.col(
        "range_share"
    )
    score = (weight / (F.col("purchases") + global_weight)).alias("score")
    # Each candidate appears at most twice, so map-side aggregation would only waste memory.
    num_partitions = _task_count(preferences, count)
    candidates = candidates.select("customer_id", "product_id", score).repartition(
        num_partitions, "customer_id"
    )
    scored = candidates.groupBy("customer_id", "product_id").agg(
        F.max("score").alias("score")
    )
    top_products = top_k(
        scored, ["customer_id"], [F.desc("score"), F.asc("product_id")], count
    )
    return top_products.select("customer_id", "place", "product_id", "score")


def _task_count(preferences: DataFrame, count: int) -> int:
    """Return the task count for `count` candidates per preference row, at least one per core."""
    num_cores = preferences.sparkSession.sparkContext.defaultParallelism
    return max(num_cores, ceil(preferences.count() * count / OFFERS_PER_TASK))


def _rank_products_by_popularity(
    purchases: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each product's `position` and share of buyers, within its category and globally."""
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    category_group = F.concat_ws(":", F.lit("category"), "category")
    # Apply add-one smoothing so that products with no purchases can still be recommended.
    smoothed_counts = materialize(
        products.join(buyer_counts, "product_id", "left").select(
            "product_id",
            (F.zeroifnull("buyers") + 1).alias("buyers"),
            F.explode(F.array(category_group, F.lit(ALL_CATEGORIES))).alias("shelf"),
        )
    )
    totals = smoothed_counts.groupBy("shelf").agg(F.sum("buyers").alias("shelf_buyers"))
    global_buyers = totals.agg(F.max("shelf_buyers")).first()[0] or 1
    with_sort_key = smoothed_counts.withColumn("rarity", -F.col("buyers"))
    ranked = ordered_groups(with_sort_key, ["shelf"], ["rarity", "product_id"])
    return lookup_join(
        ranked.with_row_number("position").rows,
        totals,
        ["shelf"],
        skew_of=smoothed_counts,
    ).select(
        "product_id",
        "shelf",
        "position",
        (F.col("buyers") / F.col("shelf_buyers")).alias("shelf_share"),
        (F.col("buyers") / global_buyers).alias("range_share"),
    )


def _build_customer_preferences(
    purchases: DataFrame, purchased_positions: DataFrame
) -> DataFrame:
    """Count each customer's purchases per group (`on_shelf`, 0 if global) and in total."""
    category_counts = (
        purchased_positions.where(F.col("shelf") != ALL_CATEGORIES)
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("on_shelf"))
    )
    global_rows = (
        purchases.select("customer_id")
        .distinct()
        .select("*", F.lit(ALL_CATEGORIES), F.lit(0))
    )
    preferences = category_counts.union(global_rows)
    totals = preferences.groupBy("customer_id").agg(
        F.sum("on_shelf").alias("purchases")
    )
    return lookup_join(preferences, totals, ["customer_id"], skew_of=purchases)


def _fit_global_weight(preferences: DataFrame, rankings: DataFrame) -> float:
    """Select the weight with the highest leave-one-out log-likelihood of purchase categories."""
    group_shares = rankings.groupBy("shelf").agg(F.sum("range_share").alias("size"))
    category_counts = lookup_join(
        preferences.where(F.col("on_shelf") > 0), group_shares, ["shelf"]
    )
    n_group = F.col("on_shelf")
    n_total = F.col("purchases")
    log_likelihoods = (
        F.sum(
            n_group
            * F.log((n_group - 1 + weight * F.col("size")) / (n_total - 1 + weight))
        )
        for weight in GLOBAL_WEIGHT_GRID
    )
    scores = category_counts.agg(
        *(F.round(F.zeroifnull(ll), 6) for ll in log_likelihoods)
    ).first()
    return max(zip(scores, GLOBAL_WEIGHT_GRID, strict=True))[1]


def _find_unpurchased_positions(
    preferences: DataFrame, purchased_positions: DataFrame, count: int
) -> DataFrame:
    """Return the first `count` unpurchased positions for each customer and product group.

    These are generated from the gaps after a sentinel position 0 and each purchased position.
    """
    boundaries = purchased_positions.unionByName(
        preferences.select("customer_id", "shelf", F.lit(0).alias("position"))
    )
    position = F.col("position")
    gaps = (
        ordered_groups(boundaries, ["customer_id", "shelf"], ["position"])
        .with_row_number("mark")
        .with_next({"next_bought": position})
    )
    # Each preceding purchased product raises the last required position by one.
    gap_end = F.least(F.col("next_bought") - 1, count + F.col("mark") - 1)
    unpurchased = F.explode(F.sequence(position + 1, gap_end)).alias("position")
    return gaps.rows.where(gap_end > position).select(
        "customer_id", "shelf", unpurchased
    )
