"""Snapshot-based change data capture (CDC) for tables that are overwritten instead of updated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.ordered import ordered_groups
from tillstar.operators.skew import lookup_join


def snapshot_diff(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return inserts, updates and deletes from `old_df` to `new_df`, tagged with `change_type`.

    Both inputs must have unique, non-null keys. Deletes carry the old values.
    """
    values = F.struct(*(name for name in new_df.columns if name not in keys))
    before, after = F.col("_before"), F.col("_after")
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        old_df.select(*keys, values.alias("_before"))
        .join(new_df.select(*keys, values.alias("_after")), list(keys), "full")
        .where(~before.eqNullSafe(after))
        .select(
            change_type.alias("change_type"),
            *keys,
            F.coalesce(after, before).alias("_values")
        )
        .select("change_type", *keys, "_values.*")
    )


def snapshot_changes(
    snapshots: DataFrame, keys: Sequence[str], time_col: str, snapshot_times: DataFrame
) -> DataFrame:
    """Diff every snapshot against the previous one in a single join.

    `snapshot_times` must list the `time_col` value of every snapshot, including empty ones.
    """
    ordered_times = ordered_groups(
        snapshot_times.select(time_col).distinct(), [], [time_col]
    )
    next_times = ordered_times.with_next({"_following": F.col(time_col)}).rows.dropna()
    with_next_time = lookup_join(snapshots, next_times, [time_col], "inner")
    previous = with_next_time.withColumn(time_col, F.col("_following")).drop(
        "_following"
    )
    return snapshot_diff(previous, snapshots, [time_col, *keys])
