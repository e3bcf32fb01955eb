"""Logistic regression over hashed span features, trained on soft labels."""

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16
NUM_ITERATIONS = 300
LEARNING_RATE = 0.5
# L2 regularization strength. The penalty spreads weight across correlated features.
REG_PARAM = 0.05


def span_features(
    kind: Column,
    votes: Column,
    span: Column,
    left_context: Column,
    right_context: Column,
) -> Column:
    """Return hashed feature indices for a span's votes, shape, first, last and adjacent words."""
    shape = span
    for pattern, replacement in (r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]+", "0"):
        shape = F.regexp_replace(shape, pattern, replacement)
    values = [
        votes,
        F.left(shape, F.lit(8)),
        F.substring_index(span, " ", 1),
        F.substring_index(span, " ", -1),
        F.lower(F.regexp_extract(left_context, r"(\p{L}*)\P{L}*$", 1)),
        F.lower(F.regexp_extract(right_context, r"^\P{L}*(\p{L}*)", 1)),
    ]
    hashes = (F.xxhash64(kind, F.lit(k), value) for k, value in enumerate(values))
    return F.array(
        *(F.pmod(feature_hash, NUM_FEATURES).cast("int") for feature_hash in hashes)
    )


def fit_weights(features: list[list[int]], labels: list[float]) -> list[float]:
    """Fit weights with AdaGrad, minimizing cross-entropy against soft labels in [0, 1]."""
    weights = np.zeros(NUM_FEATURES)
    sum_sq_grads = np.full(NUM_FEATURES, 1e-8)
    indices = np.array(features)
    targets = np.array(labels)
    for _ in range(NUM_ITERATIONS if labels else 0):
        errors = 0.5 + 0.5 * np.tanh(0.5 * weights[indices].sum(axis=1)) - targets
        grads = np.bincount(
            indices.ravel(), errors.repeat(indices.shape[1]), NUM_FEATURES
        )
        grads += REG_PARAM * weights
        sum_sq_grads += grads**2
        weights -= LEARNING_RATE * grads / np.sqrt(sum_sq_grads)
    return weights.round(4).tolist()


def probability(features: Column, weights: list[float]) -> Column:
    """Return the predicted probability as a native expression, avoiding a join or Python UDF."""
    weight_array = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    log_odds = F.aggregate(
        features, F.lit(0.0), lambda acc, index: acc + weight_array[index]
    )
    return 1 / (1 + F.exp(-log_odds))
