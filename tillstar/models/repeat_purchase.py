"""Predict repeat purchase probability using logistic regression on customer order history."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.times import utc_date
from tillstar.plans.orders import current_orders
from tillstar.sources.scratch import materialize

# Lookback windows for the order count features, in days before the cutoff.
LOOKBACK_DAYS = (90, 180, 365, 730)


def score_repeat_purchases(
    orders: DataFrame, as_of: date, horizon_months: int
) -> DataFrame:
    """Predict the `probability` that each customer orders again within the horizon.

    Only customers with orders before `as_of` are scored. The model is trained at a cutoff one
    horizon earlier, so its labels are known by `as_of`. The returned `bought` column is the
    actual outcome, which is for evaluation only and never used in training.
    """
    examples = materialize(_build_examples(orders, as_of, horizon_months))
    probability = _fit_model(examples.where(F.col("cut_off") < as_of)).alias(
        "probability"
    )
    scoring_df = examples.where(F.col("cut_off") == as_of)
    return scoring_df.select("customer_id", "order_count", "bought", probability)


def _fit_model(train_df: DataFrame) -> Column:
    """Fit the model and return a probability expression over `features`, avoiding a scoring UDF."""
    positive_rate = train_df.agg(F.avg(F.col("bought").cast("double"))).first()[0]
    if positive_rate in (None, 0.0, 1.0):
        return F.lit(0.5 if positive_rate is None else positive_rate)
    labelled_df = train_df.select(
        array_to_vector("features").alias("features"),
        F.col("bought").cast("double").alias("label"),
    )
    # Light regularization keeps the weights finite on small, perfectly separable datasets.
    model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(labelled_df)
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_examples(orders: DataFrame, as_of: date, horizon_months: int) -> DataFrame:
    """Build customer features and labels at the training and scoring cutoffs in a single pass."""
    cutoffs = F.array(F.add_months(F.lit(as_of), -horizon_months), F.lit(as_of))
    day, cutoff = F.col("day"), F.col("cut_off")
    days_before_cutoff = F.when(day < cutoff, F.datediff(cutoff, day))
    in_horizon = (day >= cutoff) & (day < F.add_months(cutoff, horizon_months))
    return (
        current_orders(orders)
        .dropna(subset=["customer_id", "order_date"])
        .select(
            "customer_id",
            utc_date("order_date").alias("day"),
            F.explode(cutoffs).alias("cut_off"),
        )
        .groupBy("customer_id", "cut_off")
        .agg(
            F.count(days_before_cutoff).alias("order_count"),
            F.bool_or(in_horizon).alias("bought"),
            _build_features(days_before_cutoff).alias("features"),
        )
        .where(F.col("order_count") > 0)
    )


def _build_features(days_before_cutoff: Column) -> Column:
    """Return log-transformed order counts and days since the last and first orders."""
    recent_counts = [F.count_if(days_before_cutoff <= days) for days in LOOKBACK_DAYS]
    features = [
        F.count(days_before_cutoff),
        *recent_counts,
        F.min(days_before_cutoff),
        F.max(days_before_cutoff),
    ]
    return F.array(*map(F.log1p, features))
