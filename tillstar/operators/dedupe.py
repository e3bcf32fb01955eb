"""Deduplicate rows by key, using an explicit ordering to choose which row to keep."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.ranking import top_k

# Both operators sort by key, and Spark sorts fastest when the 8-byte sort prefixes differ. IDs
# often share a prefix, so the key's hash is used as the leading sort column.
_HASH = "_key_hash"


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by `order`. Nulls sort lowest, and null is a valid key.

    Each task keeps only its top row per key before the shuffle, so skewed keys are safe.
    Ties in `order` are broken arbitrarily, so tied rows should be exact duplicates.
    """
    hashed = rows.withColumn(_HASH, F.hash(*keys))
    sort_cols = [F.desc(name) for name in order]
    return top_k(hashed, [_HASH, *keys], sort_cols, 1, "_place").drop(_HASH, "_place")


def latest_with(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate like `latest`, also aggregating all rows of each key in the same shuffle.

    An aggregate replaces any existing column with the same name.
    """
    value_cols = [
        name for name in rows.columns if name not in keys and name not in aggregates
    ]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_survivor")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = rows.groupBy(F.hash(*keys).alias(_HASH), *keys)
    return grouped.agg(latest_row, *agg_exprs).select(*keys, "_survivor.*", *aggregates)
