"""Skew-resistant window functions for groups of any size.

A standard window sorts each group in a single task, which does not scale to a bestseller's history
or a year of orders. This module range-partitions skewed groups into slices of consecutive rows. The
window runs within each slice, and a per-slice summary propagates counts and boundary values across
slices. If no group is skewed, the plan is just the standard window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillstar.operators.skew import (
    NUM_SPLITS_COL,
    SAMPLES_PER_SPLIT,
    SkewedKeys,
    Sample,
    equi_join,
    detect_skewed_keys,
    sampled,
)
from tillstar.sources.scratch import materialize

# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
SLICES_PER_SPLIT = 4
# Range bounds are embedded in the plan. Beyond this many splits, slices grow in size, not number.
MAX_PIECES = 8_192

SLICE = "_slice"
_ROW_ID = "_row_id"
_POSITION = "_position"
_ALL = "_all"
_EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order` within each group. See `ordered_groups`."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    descending: bool
    is_sliced: bool

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far, excluding internal helper columns."""
        return self.frame.drop(SLICE, _ROW_ID, _ALL)

    @property
    def slice_keys(self) -> list[str]:
        """The window partition columns."""
        return [*self.keys, SLICE] if self.is_sliced else list(self.keys)

    @property
    def sliced_rows(self) -> DataFrame:
        """The rows that belong to skewed groups."""
        return self.frame.where(F.col(SLICE).isNotNull())

    @property
    def across_slices(self) -> WindowSpec:
        """A window over a group's slice summaries, in the group's sort order."""
        return Window.partitionBy(*self.keys).orderBy(self._directed(SLICE))

    def within_slice(self, order: Sequence[str] | None = None) -> WindowSpec:
        """Return a window over one slice, or over the whole group if it is not sliced."""
        sort_cols = [self._directed(name) for name in order or self.order]
        return Window.partitionBy(*self.slice_keys).orderBy(*sort_cols)

    def total_before(self, count: Column) -> Column:
        """Sum `count` over the group's preceding slices. Use on a slice summary."""
        preceding_window = self.across_slices.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(count).over(preceding_window), F.lit(0))

    def with_summary(self, rows: DataFrame, summary_df: DataFrame) -> DataFrame:
        """Left-join each row to its slice summary. Rows in unsliced groups get nulls.

        The summary is safe to broadcast: there are at most a few slices per shuffle partition,
        regardless of row count.
        """
        return equi_join(
            rows, F.broadcast(summary_df), self.slice_keys, "left", null_safe=True
        )

    def where(self, condition: Column) -> Self:
        """Filter the rows. Subsequent window operations see only the remaining rows."""
        return replace(self, frame=self.frame.where(condition))

    def with_row_number(self, name: str) -> Self:
        """Add a 1-based bigint row number within each group."""
        df = self.frame.withColumn(
            name, F.row_number().over(self.within_slice()).cast("bigint")
        )
        if self.is_sliced:
            counts_df = self.sliced_rows.groupBy(*self.slice_keys).agg(
                F.count("*").alias("_before")
            )
            offsets_df = counts_df.withColumn(
                "_before", self.total_before(F.col("_before"))
            )
            df = self.with_summary(df, offsets_df)
            df = df.withColumn(name, F.col(name) + F.zeroifnull("_before")).drop(
                "_before"
            )
        return replace(self, frame=df)

    def with_previous(self, columns: Mapping[str, Column]) -> Self:
        """Add `columns` evaluated on the previous row (lag); null for a group's first row."""
        return self._with_neighbour(columns, F.lag, self._last_in_slice)

    def with_next(self, columns: Mapping[str, Column]) -> Self:
        """Add `columns` evaluated on the next row (lead); null for a group's last row."""
        return self._with_neighbour(columns, F.lead, self._first_in_slice)

    def with_last_known(self, name: str, value: Column) -> Self:
        """Forward-fill `value`: add the last non-null value up to and including each row."""
        running_window = self.within_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = self.across_slices.rowsBetween(Window.unboundedPreceding, -1)
        slice_value = F.last(value, ignorenulls=True).over(running_window)
        fallback = F.last(self._last_in_slice(value), ignorenulls=True).over(
            preceding_window
        )
        return replace(self, frame=self._with_fallback(name, slice_value, fallback))

    def _with_neighbour(
        self, columns: Mapping[str, Column], offset_fn, boundary_fn
    ) -> Self:
        # Wrap in a struct to distinguish an adjacent row with null values from no adjacent row.
        values_struct = F.struct(
            *(value.alias(name) for name, value in columns.items())
        )
        slice_value = offset_fn(values_struct).over(self.within_slice())
        fallback = offset_fn(boundary_fn(values_struct)).over(self.across_slices)
        df = self._with_fallback("_neighbour", slice_value, fallback)
        unpacked_cols = {name: F.col("_neighbour")[name] for name in columns}
        return replace(self, frame=df.withColumns(unpacked_cols).drop("_neighbour"))

    def _with_fallback(
        self, name: str, slice_value: Column, fallback: Column
    ) -> DataFrame:
        """Add `slice_value` as column `name`, using the cross-slice `fallback` where it is null."""
        df = self.frame.withColumn(name, slice_value)
        if not self.is_sliced:
            return df
        summary_df = self.sliced_rows.groupBy(*self.slice_keys).agg(
            fallback.alias("_outside")
        )
        df = self.with_summary(df, summary_df)
        return df.withColumn(name, F.coalesce(name, "_outside")).drop("_outside")

    def _first_in_slice(self, value: Column) -> Column:
        agg_fn = F.max_by if self.descending else F.min_by
        return agg_fn(value, F.when(value.isNotNull(), F.struct(*self.order)))

    def _last_in_slice(self, value: Column) -> Column:
        agg_fn = F.min_by if self.descending else F.max_by
        return agg_fn(value, F.when(value.isNotNull(), F.struct(*self.order)))

    def _directed(self, name: str) -> Column:
        return F.desc(name) if self.descending else F.asc(name)


def ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    descending: bool = False,
    skew_of: DataFrame | None = None,
) -> OrderedGroups:
    """Prepare `rows` for window operations. If `keys` is empty, all rows form one group.

    Nulls sort lowest, and the order of rows that tie on `order` is nondeterministic.
    `skew_of` is a cheaper DataFrame to sample instead of `rows`. It should have roughly the same
    key and sort values, such as the source of `rows` before deduplication.
    """
    if not keys:
        # A single global group is always sampled, so materialize it to avoid recomputation.
        keys = [_ALL]
        rows = materialize(rows.withColumn(_ALL, F.lit(True)))
        skew_of = None
    with sampled(rows if skew_of is None else skew_of, [*keys, *order]) as sample:
        skewed_keys = detect_skewed_keys(sample, keys)
        if skewed_keys is None:
            return OrderedGroups(rows, keys, order, descending, is_sliced=False)
        # Use the row ID as a tiebreaker so that large runs of duplicates can also be split.
        order = [*order, _ROW_ID]
        bounds, num_bounds = _compute_range_bounds(sample, skewed_keys, order)
    sliced_df = _with_slice(
        _with_position(rows, skewed_keys, order), bounds, num_bounds
    )
    # Materialize so windows and summaries see the same slice assignment, even after a task retry.
    return OrderedGroups(
        materialize(sliced_df), keys, order, descending, is_sliced=True
    )


def _with_position(
    rows: DataFrame, skewed_keys: SkewedKeys, order: Sequence[str]
) -> DataFrame:
    """Add a uniformly hashed row ID and, for rows with skewed keys, a sortable `_POSITION`."""
    tagged_df = skewed_keys.tag(rows).withColumn(
        _ROW_ID, F.xxhash64(F.monotonically_increasing_id())
    )
    position = F.when(
        F.col(NUM_SPLITS_COL).isNotNull(), F.struct(*skewed_keys.keys, *order)
    )
    return tagged_df.withColumn(_POSITION, position).drop(NUM_SPLITS_COL)


def _with_slice(rows: DataFrame, bounds: Column, num_bounds: int) -> DataFrame:
    """Replace `_POSITION` with `SLICE`, the number of range bounds at or below that position."""
    rows = rows.withColumn(SLICE, F.when(F.col(_POSITION).isNotNull(), 0))
    # Binary search, unrolled into one projection per step to stay within whole-stage codegen.
    for bit in reversed(range(num_bounds.bit_length())):
        step = 1 << bit
        reaches_bound = F.get(bounds, F.col(SLICE) + (step - 1)) <= F.col(_POSITION)
        rows = rows.withColumn(
            SLICE, F.col(SLICE) + F.when(reaches_bound, step).otherwise(0)
        )
    return rows.drop(_POSITION)


def _compute_range_bounds(
    sample: Sample, skewed_keys: SkewedKeys, order: Sequence[str]
) -> tuple[Column, int]:
    """Return a sorted constant array of range bounds, about one slice apart, and its length."""
    num_splits = min(skewed_keys.total_pieces, MAX_PIECES)
    rows_per_split = skewed_keys.piece_rows * skewed_keys.total_pieces / num_splits
    fraction = min(1.0, SAMPLES_PER_SPLIT / rows_per_split / sample.rate)
    stride = min(round(rows_per_split), SAMPLES_PER_SPLIT // SLICES_PER_SPLIT)
    subsample_df = _with_position(
        sample.rows.sample(fraction, seed=1), skewed_keys, order
    )
    positions_df = subsample_df.dropna(subset=_POSITION).select(f"{_POSITION}.*")
    # The limit yields one sorted partition, so IDs are consecutive and only bounds are collected.
    bounds_df = (
        positions_df.orderBy(*positions_df.columns)
        .limit(2 * SAMPLES_PER_SPLIT * num_splits)
        .where((F.monotonically_increasing_id() + 1) % stride == 0)
        .select(F.to_json(F.struct("*"), _EXACT_TIMES))
    )
    json_bounds = [bound for (bound,) in bounds_df.collect()]
    array_type = ArrayType(positions_df.schema.toNullable())
    bounds = F.from_json(F.lit(f"[{','.join(json_bounds)}]"), array_type, _EXACT_TIMES)
    return F.sort_array(bounds), len(json_bounds)
