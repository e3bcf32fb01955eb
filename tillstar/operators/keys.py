"""Deterministic surrogate keys that depend only on the data and are stable across task retries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.ordered import ordered_groups

NUM_KEY_BUCKETS = 8_192


def get_max_key(dimension: DataFrame, key_col: str) -> int:
    """Return the highest assigned key, or 0 for an empty dimension."""
    return dimension.agg(F.max(key_col)).first()[0] or 0


def with_dense_keys(
    df: DataFrame, order: Sequence[str], key_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive keys from `after + 1`, sorted by `order`, which must be unique per row."""
    numbered = ordered_groups(df, [], order).with_row_number(key_col).rows
    return numbered.withColumn(key_col, F.col(key_col) + after)


def with_sparse_keys(
    df: DataFrame, id_cols: Sequence[str], key_col: str, after: int = 0
) -> DataFrame:
    """Assign unique positive keys above `after` in one shuffle. `id_cols` must be unique per row.

    IDs are hashed into buckets with interleaved sequences: bucket `n` assigns `n + 1`,
    `n + 1 + NUM_KEY_BUCKETS` and so on. Gaps occur only when bucket sizes differ. Use this
    when gaps are acceptable, as it avoids the extra passes of `with_dense_keys`.
    """
    bucketed = df.withColumn(
        "_lane", F.pmod(F.xxhash64(*id_cols), F.lit(NUM_KEY_BUCKETS))
    )
    row_idx = (
        F.row_number()
        .over(Window.partitionBy("_lane").orderBy(*id_cols))
        .cast("bigint")
        - 1
    )
    return bucketed.withColumn(
        key_col, row_idx * NUM_KEY_BUCKETS + F.col("_lane") + max(after, 0) + 1
    ).drop("_lane")
