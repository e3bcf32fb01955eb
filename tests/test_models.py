"""Tests comparing approximations with exact results and model predictions with actual outcomes."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.expected import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.feeds import (
    customer,
    create_customers_df,
    order,
    create_orders_df,
    product,
    create_products_df,
)
from tillstar.analytics.customers import identity_clusters
from tillstar.models.recommendations import GLOBAL_WEIGHT_GRID, recommend
from tillstar.models.segments import segment_customers
from tillstar.plans.silver import clean_orders
from tillstar.queries import models, reports, with_shared_ctes
from tillstar.queries.feeds import read_cleaned


@pytest.fixture(scope="module")
def archive(data_folder):
    return str(data_folder / "sf0.01")


def fetch_rows(archive, sql):
    with connect_duckdb(archive) as connection:
        return connection.sql(with_shared_ctes(sql)).fetchall()


def test_approx_buyer_counts_are_within_tolerance(spark, archive):
    exact_counts = fetch_rows(
        archive,
        """SELECT (brand, year, count(*)), count(DISTINCT customer_id)
        FROM current_orders LEFT JOIN current_products USING (product_id) GROUP BY brand, year""",
    )
    rows = reports.approx_buyers_per_brand_year(spark, archive).collect()
    approx_counts = {row[:3]: row.buyers for row in rows}
    assert len(rows) == len(exact_counts)
    assert all(
        abs(approx_counts[key] - count) <= max(2, 0.05 * count)
        for key, count in exact_counts
    )


def test_approx_percentiles_are_within_rank_tolerance(spark, archive):
    sql = """SELECT year, list(total_amount ORDER BY total_amount)
        FROM current_orders WHERE total_amount IS NOT NULL GROUP BY year"""
    amounts_by_year = dict(fetch_rows(archive, sql))
    rows = reports.approx_amount_quantiles(spark, archive).collect()
    assert len(rows) == 3 * len(amounts_by_year)
    for year, percentile, count, amount in rows:
        ranks = np.flatnonzero(np.array(amounts_by_year[year]) == amount) + 1
        assert count == len(amounts_by_year[year])
        assert np.abs(ranks - count * percentile / 100).min() <= 0.001 * count + 1


def test_segments_are_compact_and_match_nearest_centroids(spark, archive):
    result = models.customer_value_segments(spark, archive).toArrow()
    features_sql = """
        SELECT customer_id, (DATE '2025-01-01' - max(order_day))::INT AS recency_days,
            count(*) AS order_count, round(coalesce(sum(total_amount), 0), 2) AS revenue
        FROM current_orders WHERE customer_id IS NOT NULL AND order_day < '2025-01-01' GROUP BY ALL
    """
    assert_matches_sql(result, with_shared_ctes(features_sql), archive)
    features = (
        result.select(["recency_days", "order_count", "revenue"]).to_pandas().to_numpy()
    )
    log_features = np.log1p(features.clip(0))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    segments = result["segment"].to_numpy() - 1
    assert set(segments) == set(range(5))
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_segments = (
        ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_segments == segments).mean() >= 0.95
    assert ((scaled_features - centroids[segments]) ** 2).sum() <= 0.5 * (
        scaled_features**2
    ).sum()


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_few_distinct_customer_profiles_get_separate_segments(spark, kinds):
    amounts = [10.0**exponent for exponent in range(kinds)] + [1.0] * 200
    order_rows = [
        order(f"o{n}", n, customer_id=f"c{n}", amount=amount)
        for n, amount in enumerate(amounts)
    ]
    segments_df = segment_customers(
        clean_orders(create_orders_df(spark, *order_rows)), date(2025, 1, 1), count=5
    )
    expected = [(10.0**exponent, kinds - exponent) for exponent in range(kinds)]
    assert_rows_equal(segments_df.select("revenue", "segment").distinct(), expected)


def test_repeat_purchase_model_beats_constant_baseline(spark, archive):
    result = models.repeat_purchase_model(spark, archive).toArrow()
    labels_sql = """
        SELECT customer_id, count(*) FILTER (order_day < '2024-07-01') AS order_count,
            bool_or(order_day BETWEEN '2024-07-01' AND '2024-12-31') AS bought
        FROM current_orders WHERE customer_id IS NOT NULL GROUP BY ALL HAVING order_count > 0
    """
    assert_matches_sql(result, with_shared_ctes(labels_sql), archive)
    labels = result["bought"].to_numpy()
    probabilities = result["probability"].to_numpy()
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert ((probabilities - labels) ** 2).mean() <= 0.9 * labels.var()


def test_forecast_beats_seasonal_naive_baseline(spark, archive):
    sql = """SELECT (category, date_trunc('month', order_day)::DATE), count(*)
        FROM current_orders JOIN current_products USING (product_id) GROUP BY ALL"""
    order_counts = Counter(dict(fetch_rows(archive, sql)))
    rows = models.category_demand_forecast(spark, archive).collect()
    assert len(rows) == 6 * len({row.category for row in rows}) > 0
    model_error = naive_error = 0
    for category, month, actual, forecast in rows:
        assert actual == order_counts[category, month] and forecast >= 0
        model_error += abs(forecast - actual)
        naive_error += abs(order_counts[category, month.replace(year=2023)] - actual)
    assert model_error < naive_error


def test_recommendations_beat_popularity_baseline_on_holdout(spark, archive):
    sql = """SELECT DISTINCT year >= 2024, customer_id, product_id
        FROM current_orders SEMI JOIN current_products USING (product_id)
        WHERE customer_id IS NOT NULL AND year IS NOT NULL"""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for is_holdout, customer_id, product_id in fetch_rows(archive, sql):
        (holdout if is_holdout else train)[customer_id].add(product_id)
    buyer_counts = Counter(
        product_id for purchases in train.values() for product_id in purchases
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )
    baseline_hits = sum(
        len(
            holdout[customer_id].intersection(
                [p for p in bestsellers if p not in purchases][:10]
            )
        )
        for customer_id, purchases in train.items()
    )
    train_df = read_cleaned(spark, archive, "orders").where(F.col("year") < 2024)
    recommendations = recommend(
        train_df, read_cleaned(spark, archive, "products"), 10
    ).collect()
    model_hits = sum(
        row.product_id in holdout[row.customer_id] - train[row.customer_id]
        for row in recommendations
    )
    assert model_hits > baseline_hits


@pytest.mark.usefixtures("at_scale")
def test_recommendations_match_brute_force_scoring(spark):
    rng = np.random.default_rng(5)
    catalog = {f"p{n}": [None, "Home", "Toys"][n % 3] for n in range(20)}
    purchase_counts = {"new": 0, "one": 1, "few": 4, "some": 7, "most": 18, "all": 20}
    purchases = {
        id_: rng.permutation(list(catalog))[:count].tolist()
        for id_, count in purchase_counts.items()
    }
    interactions = [
        (c, p)
        for c, products in purchases.items()
        for p in (*products, "unlisted", None)
    ]
    order_rows = [
        order(f"o{n}", n, customer_id=c, product_id=p)
        for n, (c, p) in enumerate(interactions * 2)
    ]
    product_rows = [
        product(p, n, category=category)
        for n, (p, category) in enumerate(catalog.items())
    ]
    smoothed_counts = Counter([*catalog, *(p for _, p in interactions if p in catalog)])

    def compute_score(c, p, weight):
        category_purchases = sum(catalog[other] == catalog[p] for other in purchases[c])
        category_total = sum(
            smoothed_counts[other] for other in catalog if catalog[other] == catalog[p]
        )
        likelihood = smoothed_counts[p] * (
            category_purchases / category_total + weight / smoothed_counts.total()
        )
        return likelihood / (len(purchases[c]) + weight)

    rows = sorted(
        recommend(
            create_orders_df(spark, *order_rows),
            create_products_df(spark, *product_rows),
            5,
        ).collect()
    )
    (fitted_weight,) = (
        weight
        for weight in GLOBAL_WEIGHT_GRID
        if all(
            row.score
            == pytest.approx(compute_score(row.customer_id, row.product_id, weight))
            for row in rows
        )
    )
    for c in purchases:
        expected_scores = sorted(
            (
                compute_score(c, p, fitted_weight)
                for p in catalog
                if p not in purchases[c]
            ),
            reverse=True,
        )
        customer_rows = [row for row in rows if row.customer_id == c]
        assert [row.score for row in customer_rows] == pytest.approx(
            expected_scores[:5]
        )
        assert not {row.product_id for row in customer_rows} & set(purchases[c])


def test_identity_clusters_link_accounts_transitively_by_valid_email(spark):
    # These email addresses are synthetic.
    emails = [
        ("c", "x@m"),
        ("b", " X@M"),
        ("b", "y@m"),
        ("a", "y@m"),
        (None, "y@m"),
        (None, "z@m"),
    ]
    emails += [("d", "z@m"), ("d", "é@m"), ("e", "É@m")]
    emails += [
        (id_, invalid_email)
        for id_ in "de"
        for invalid_email in (None, "", "@m", "x@m@m")
    ]
    customers_df = create_customers_df(
        spark, *(customer(id_, n, email=email) for n, (id_, email) in enumerate(emails))
    )
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    assert_rows_equal(identity_clusters(customers_df), expected)
