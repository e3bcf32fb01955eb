"""Point-in-time (as-of) join: match each row to the version of its key valid at its timestamp.

A plain range join compares every row of a hot key with every version of that key. Instead, each
key's versions are grouped into blocks of `FANOUT`, which are grouped recursively into a multilevel
index. Rows traverse the index with one join per level and at most `FANOUT` candidates in each.
The upper levels contain only keys with long histories, and only the history is ever sorted.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import count, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.ordered import ordered_groups
from tillstar.operators.scd2 import END, START
from tillstar.operators.skew import Sample, fits_broadcast, lookup_join, sampled
from tillstar.sources.scratch import materialize

FANOUT = 32


def as_of_lookup(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    skew_of: DataFrame | None = None,
    fanout: int = FANOUT,
) -> DataFrame:
    """Add the columns of `history` as of each row's `time_col`, or nulls if no version matches.

    `history` must have one row per key and `START`. If it has `END`, timestamps between versions
    have no match. Where versions overlap, the later one is used. No rows are dropped or duplicated.
    `skew_of` is a cheaper DataFrame to sample for skew, with keys and times similar to `df`.
    """
    value_cols = [name for name in history.columns if name not in keys]
    ordered = ordered_groups(history.dropna(subset=[*keys, START]), keys, [START])
    versions = materialize(
        ordered.with_row_number("_number").with_next({"_until": F.col(START)}).rows
    )
    timestamp = F.col(time_col)
    in_range = (F.col(START) <= timestamp) & _before(timestamp, "_until")
    # Measure skew per block, so a salted join replicates one block rather than a whole history.
    join_keys = [*keys, "_block"]

    def descend_level(
        left_df: DataFrame, level: DataFrame, skew_sample: Sample
    ) -> DataFrame:
        joined = lookup_join(
            left_df, level, join_keys, condition=in_range, skew_of=skew_sample
        )
        return joined.withColumn("_block", F.zeroifnull("_own")).select(left_df.columns)

    is_valid = in_range & _before(timestamp, END) if END in value_cols else in_range
    leaf_level = versions.withColumn("_block", F.expr(f"(_number - 1) DIV {fanout}"))
    indexed_df = df.withColumn("_block", F.lit(0))
    # Pass one sample through the index alongside the rows, to avoid rescanning them at each level.
    with sampled(df if skew_of is None else skew_of, [*keys, time_col]) as sample:
        indexed_sample = replace(
            sample, rows=sample.rows.withColumn("_block", F.lit(0))
        )
        for level in _build_index_levels(versions, keys, fanout):
            indexed_df = descend_level(indexed_df, level, indexed_sample)
            indexed_sample = replace(
                indexed_sample,
                rows=descend_level(indexed_sample.rows, level, indexed_sample),
            )
        joined = lookup_join(
            indexed_df,
            leaf_level,
            join_keys,
            condition=is_valid,
            skew_of=indexed_sample,
        )
    return joined.select(*df.columns, *value_cols)


def _build_index_levels(
    versions: DataFrame, keys: Sequence[str], fanout: int
) -> list[DataFrame]:
    """Return index levels, top first, with each block's ID (`_own`), range and parent (`_block`).

    Each key's first block is omitted because unmatched rows default to it. The few remaining rows
    are materialized to give the planner accurate size statistics.
    """
    max_versions = versions.agg(F.max("_number")).first()[0] or 0
    sizes = list(
        takewhile(
            lambda size: size < max_versions, (fanout**level for level in count(1))
        )
    )
    if not sizes:
        return []
    blocks = materialize(
        versions.withColumn("_size", F.explode(F.lit(sizes)))
        .where("_number > _size")
        .groupBy(*keys, "_size", F.expr("(_number - 1) DIV _size AS _own"))
        .agg(F.min(START).alias(START), F.max_by("_until", START).alias("_until"))
        .withColumn("_block", F.expr(f"_own DIV {fanout}"))
    )
    levels = (blocks.where(F.col("_size") == size) for size in reversed(sizes))
    return [level if fits_broadcast(level) else materialize(level) for level in levels]


def _before(timestamp: Column, end_col: str) -> Column:
    return F.col(end_col).isNull() | (timestamp < F.col(end_col))
