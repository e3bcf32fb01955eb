"""Ranking and top-k selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.ordered import OrderedGroups, ordered_groups

# For limits up to this threshold, Spark applies the per-group limit before the shuffle.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in `rank_col`.

    Each task emits at most `k` rows per group, so a skewed group is never shuffled in full.
    """
    if k > int(rows.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        # Spark does not push down a limit this large, so take the top k per partition first.
        tagged_df = rows.withColumn("_share", F.spark_partition_id())
        rows = _filter_by_row_number(
            tagged_df, [*keys, "_share"], order, k, rank_col
        ).drop("_share", rank_col)
    return _filter_by_row_number(rows, keys, order, k, rank_col)


def _filter_by_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def add_ranks(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *,
    dense_rank: str | None = None,
    rank: str | None = None,
    row_number: str | None = None,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Rank rows by `order_col`, descending with nulls last, within groups of any size.

    Each ranking that is given an output column name is added as a bigint. `tie_break` applies
    only to the row number and also sorts descending.
    """
    groups = ordered_groups(rows, keys, [order_col, *tie_break], descending=True)
    rank_window = groups.within_slice([order_col])
    # Apply the window with more sort columns first so that both windows share one sort.
    ranked_df = groups.frame.withColumn(
        "_number", F.row_number().over(groups.within_slice())
    )
    ranked_df = ranked_df.withColumns(
        {
            "_dense": F.dense_rank().over(rank_window),
            "_rank": F.rank().over(rank_window),
        }
    )
    if groups.is_sliced:
        row_offset = F.zeroifnull("_rows_before")
        tied_rank = F.when(F.col("_rank") == 1, F.col("_first_rank"))
        ranked_df = groups.with_summary(
            ranked_df, _rank_offsets(groups, order_col)
        ).withColumns(
            {
                "_dense": F.col("_dense") + F.zeroifnull("_values_before"),
                "_rank": F.coalesce(tied_rank, F.col("_rank") + row_offset),
                "_number": F.col("_number") + row_offset,
            }
        )
    output_names = {"_dense": dense_rank, "_rank": rank, "_number": row_number}
    rank_cols = [
        F.col(temp_col).cast("bigint").alias(name)
        for temp_col, name in output_names.items()
        if name
    ]
    return ranked_df.select(*rows.columns, *rank_cols)


def _rank_offsets(groups: OrderedGroups, order_col: str) -> DataFrame:
    """Compute each slice's row and distinct-value offsets, and the rank of any tie it continues."""
    sort_key = F.struct(order_col)
    value_counts_df = groups.sliced_rows.groupBy(*groups.slice_keys, order_col).agg(
        F.count("*").alias("_size")
    )
    summary_df = value_counts_df.groupBy(*groups.slice_keys).agg(
        F.sum("_size").alias("_rows"),
        F.count("*").alias("_values"),
        F.min_by("_size", sort_key).alias("_last_size"),
        F.max(sort_key)
        .eqNullSafe(F.lag(F.min(sort_key)).over(groups.across_slices))
        .alias("_continues"),
    )
    continues_tie = F.col("_continues").cast("int")
    new_value_count = F.col("_values") - continues_tie
    summary_df = summary_df.withColumns(
        {
            "_rows_before": groups.total_before(F.col("_rows")),
            "_values_before": groups.total_before(new_value_count) - continues_tie,
        }
    )
    # A tie that spans several slices keeps the rank from the slice where it started.
    last_rank = F.col("_rows_before") + F.col("_rows") - F.col("_last_size") + 1
    preceding_window = groups.across_slices.rowsBetween(Window.unboundedPreceding, -1)
    inherited_rank = F.max(F.when(new_value_count > 0, last_rank)).over(
        preceding_window
    )
    first_rank = F.when(F.col("_continues"), inherited_rank).alias("_first_rank")
    return summary_df.select(
        *groups.slice_keys, "_rows_before", "_values_before", first_rank
    )
