"""Skewed key detection and salted joins.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. A
lookup side that was just deduplicated by key does not, so such joins are salted here.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

from tillstar.functions.sql import column, quoted
from tillstar.jvm import get_broadcast_threshold, estimate_size_bytes

# A key with fewer rows than this session setting is never split.
MIN_SPLIT_ROWS_SETTING = "spark.tillstar.minPieceRows"
MIN_SPLIT_ROWS = 2_000
SAMPLES_PER_SPLIT = 20
MAX_SKEWED_KEYS = 4_096
# Salts are hash-partitioned. Many small buckets balance out, whereas a few large ones can collide.
SALTS_PER_SPLIT = 8

NUM_SPLITS_COL = "_pieces"
_SALT = "_salt"
_IS_ROW = "_is_row"


@dataclass(frozen=True)
class SkewedKeys:
    """Up to `MAX_SKEWED_KEYS` skewed keys and the number of splits for each."""

    keys: Sequence[str]
    table: DataFrame
    piece_rows: float
    total_pieces: int

    def tag(self, rows: DataFrame, null_safe: bool = True) -> DataFrame:
        """Add `NUM_SPLITS_COL`, which is null for rows whose key is not skewed."""
        return equi_join(
            rows, F.broadcast(self.table), self.keys, "left", null_safe=null_safe
        )


@dataclass(frozen=True)
class Sample:
    """A random sample used to estimate skew, and its sampling rate."""

    rows: DataFrame
    rate: float


@contextmanager
def sampled(rows: DataFrame, columns: Sequence[str]) -> Iterator[Sample]:
    """Yield a sample of `columns`, cached on first use and unpersisted on exit."""
    sample = _sample(rows.select(*dict.fromkeys(columns)))
    sample.rows.persist()
    try:
        yield sample
    finally:
        sample.rows.unpersist()


def detect_skewed_keys(
    rows: DataFrame | Sample, keys: Sequence[str]
) -> SkewedKeys | None:
    """Return the keys (including null) that exceed half an average shuffle partition, or None.

    Counts are estimated from a sample of the key columns. The estimate affects only how work is
    distributed, never the result.
    """
    sample = rows if isinstance(rows, Sample) else _sample(rows.select(*keys))
    rows, fraction = sample.rows, sample.rate
    spark = rows.sparkSession
    min_rows = _min_split_rows(spark)
    target_splits = 2 * _shuffle_partitions(spark)
    # The rollup's grand total has a null key and sorts first.
    top_key_counts = (
        rows.select(F.struct(*keys).alias("key"))
        .rollup("key")
        .count()
        .where(F.col("count") > min_rows * fraction)
        .orderBy(F.desc("count"), "key")
        .limit(1 + min(target_splits, MAX_SKEWED_KEYS))
        .select("key.*", (F.col("count") / fraction).alias(NUM_SPLITS_COL))
        .toArrow()
    )
    total_rows, *counts = top_key_counts[NUM_SPLITS_COL].to_pylist() or [0]
    rows_per_split = max(min_rows, total_rows / target_splits)
    split_counts = [
        ceil(count / rows_per_split) for count in counts if count > rows_per_split
    ]
    if not split_counts:
        return None
    table = top_key_counts.slice(1, len(split_counts)).select(list(keys))
    table = table.append_column(NUM_SPLITS_COL, pa.array(split_counts, pa.int32()))
    schema = rows.select(*keys).schema.toNullable().add(NUM_SPLITS_COL, "integer")
    return SkewedKeys(
        keys, spark.createDataFrame(table, schema), rows_per_split, sum(split_counts)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
    skew_of: DataFrame | Sample | None = None,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a `lookup` with at most one match per row.

    A lookup within the session's broadcast threshold is left to Spark, which avoids shuffling
    `rows`. Otherwise skewed keys are salted and their lookup rows are replicated for every salt,
    so each key must have few lookup rows, even with a `condition`.
    `skew_of` is a cheaper input for skew detection, such as the source of `rows` before
    deduplication, or an existing sample.
    """
    if how not in ("left", "inner", "full", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    join = partial(equi_join, how=how, null_safe=null_safe, condition=condition)
    skew_source = rows if skew_of is None else skew_of
    skewed_keys = (
        None
        if how != "full" and fits_broadcast(lookup)
        else detect_skewed_keys(skew_source, keys)
    )
    if skewed_keys is None:
        return join(rows, lookup, keys)
    num_salts = F.coalesce(F.col(NUM_SPLITS_COL) * SALTS_PER_SPLIT, F.lit(1))
    salted_df = skewed_keys.tag(rows).withColumn(
        _SALT, F.pmod(_deterministic_salt(rows, keys), num_salts)
    )
    replicated_df = skewed_keys.tag(lookup, null_safe)
    replicated_df = replicated_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined_df = join(
        salted_df.drop(NUM_SPLITS_COL).withColumn(_IS_ROW, F.lit(True)),
        replicated_df,
        [*keys, _SALT],
    )
    if how == "full":
        # A skewed key exists in `rows`, so its unmatched replicas are not truly unmatched lookup rows.
        joined_df = joined_df.where(F.col(_IS_ROW) | F.col(NUM_SPLITS_COL).isNull())
    return joined_df.drop(_SALT, _IS_ROW, NUM_SPLITS_COL)


def repartition_for_dedupe(
    rows: DataFrame, keys: Sequence[str], skew_of: DataFrame | None = None
) -> DataFrame:
    """Repartition rows with mostly unique keys before deduplicating them.

    This avoids partial aggregation before the shuffle, which requires a sort and widens each row.
    Skewed inputs need that aggregation and it is cheap for small ones, so both are returned as is.
    """
    skew_source = rows if skew_of is None else skew_of
    if fits_broadcast(skew_source) or detect_skewed_keys(skew_source, keys):
        return rows
    return rows.repartition(*keys)


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join on `keys` and an optional extra `condition`, keeping one copy of each join key."""
    right_keys = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if null_safe else "="
    predicates = [
        F.expr(f"{quoted(key)} {equality_op} {quoted(right_key)}")
        for key, right_key in right_keys.items()
    ]
    if condition is not None:
        predicates.append(condition)
    joined_df = left.join(right.withColumnsRenamed(right_keys), predicates, how)
    if how == "full":
        coalesced_keys = {
            key: F.coalesce(column(key), column(right_key))
            for key, right_key in right_keys.items()
        }
        joined_df = joined_df.withColumns(coalesced_keys)
    return joined_df.drop(*right_keys.values())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate for `rows` is within the broadcast threshold."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def _sample(rows: DataFrame) -> Sample:
    fraction = min(1.0, SAMPLES_PER_SPLIT / _min_split_rows(rows.sparkSession))
    return Sample(rows.sample(fraction, seed=0), fraction)


def _min_split_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_SPLIT_ROWS_SETTING, str(MIN_SPLIT_ROWS)))


def _deterministic_salt(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a salt that varies within a key but, unlike a random one, is stable on task retry.

    The first eligible non-key column, usually the row ID, spreads rows from the same file; the
    partition ID spreads exact duplicates. Hashing every column would prevent column pruning.
    """
    scalar_types = (StringType, NumericType, TimestampType)
    non_key_cols = [
        f.name
        for f in rows.schema
        if f.name not in keys and isinstance(f.dataType, scalar_types)
    ]
    return F.hash(F.spark_partition_id(), *map(column, non_key_cols[:1]))


def _shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
