"""SCD Type 1 dimensions: the latest values overwrite old ones, and surrogate keys never change."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.dedupe import latest
from tillstar.operators.keys import get_max_key, with_sparse_keys
from tillstar.operators.merge import MATCH, get_unmatched_rows, join_source_matches
from tillstar.sources.frames import union_all, add_missing_columns
from tillstar.sources.versions import SIDE

CREATED = "create_date"
UPDATED = "update_date"


def with_audit_dates(batch_df: DataFrame, run_time: datetime | Column) -> DataFrame:
    """Set the created and updated audit columns to `run_time`."""
    return batch_df.withColumns({CREATED: F.lit(run_time), UPDATED: F.lit(run_time)})


def get_new_members(
    dim_df: DataFrame, batch_df: DataFrame, id_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Return batch rows missing from the dimension, with surrogate keys above the current max."""
    return with_sparse_keys(
        get_unmatched_rows(batch_df, dim_df, id_cols),
        id_cols,
        key_col,
        get_max_key(dim_df, key_col),
    )


def get_changed_members(
    dim_df: DataFrame,
    batch_df: DataFrame,
    id_cols: Sequence[str],
    key_col: str,
    sequence_col: str | None = None,
) -> DataFrame:
    """Return the rows to upsert into the dimension. `SIDE` is true for updates.

    `batch_df` must have one row per ID and include the audit dates. Matched rows keep their
    surrogate key and creation date and get the batch's update date, even if unchanged. They take
    the batch's values unless the stored `sequence_col` is higher, so a late-arriving row cannot
    overwrite a newer one. Columns missing from the batch are preserved, and new columns are added.
    """
    dim_df = add_missing_columns(dim_df, batch_df)
    match = F.col(MATCH)
    should_update = F.lit(True)
    if sequence_col:
        should_update = F.col(sequence_col).isNull() | (
            match[sequence_col] >= F.col(sequence_col)
        )
    new_values = {
        name: F.when(should_update, match[name]).otherwise(F.col(name))
        for name in batch_df.columns
        if name not in (*id_cols, CREATED, UPDATED)
    }
    new_values |= {UPDATED: match[UPDATED], SIDE: F.lit(True)}
    updated_df = join_source_matches(dim_df, batch_df, id_cols, "inner").withColumns(
        new_values
    )
    return union_all(
        [updated_df.drop(MATCH), get_new_members(dim_df, batch_df, id_cols, key_col)]
    )


def preview_upsert(
    dim_df: DataFrame,
    batch_df: DataFrame,
    id_cols: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Return existing and new rows with an upsert `status`: new, changed, unchanged or absent."""
    match = F.col(MATCH)
    status = (
        F.when(match.isNull(), "absent")
        .when(match == F.struct(*attributes), "unchanged")
        .otherwise("changed")
    )
    existing_df = join_source_matches(
        dim_df, batch_df.select(*id_cols, *attributes), id_cols
    )
    new_df = get_unmatched_rows(batch_df, dim_df, id_cols).select(
        *id_cols, *attributes, F.lit("new").alias("status")
    )
    return union_all([existing_df.withColumn("status", status).drop(MATCH), new_df])


def build_change_log(
    df: DataFrame,
    id_cols: Sequence[str],
    load_col: str,
    sequence_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Return the old and new values for each update: one row per ID, load and changed attribute."""

    def build_change_struct(name: str) -> Column:
        old_value = F.col("_before")[name]
        new_value = F.col("_after")[name]
        change = F.struct(
            F.lit(name).alias("attribute"),
            old_value.cast("string").alias("old_value"),
            new_value.cast("string").alias("new_value"),
        )
        return F.when(~old_value.eqNullSafe(new_value), change)

    return (
        _get_state_transitions(df, id_cols, load_col, sequence_col, attributes)
        .where(F.col("_before").isNotNull())
        .select(
            *id_cols, load_col, F.inline(F.array(*map(build_change_struct, attributes)))
        )
        .where(F.col("attribute").isNotNull())
    )


def build_state_history(
    df: DataFrame,
    id_cols: Sequence[str],
    load_col: str,
    sequence_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Return each ID's successive states, valid from load `known_from` to `known_until`."""
    known_until = F.lead(load_col).over(Window.partitionBy(*id_cols).orderBy(load_col))
    return _get_state_transitions(
        df, id_cols, load_col, sequence_col, attributes
    ).select(
        *id_cols,
        "_after.*",
        F.col(load_col).alias("known_from"),
        known_until.alias("known_until")
    )


def _get_state_transitions(
    df: DataFrame,
    id_cols: Sequence[str],
    load_col: str,
    sequence_col: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Return the loads that change an ID's attributes, with the values in `_before` and `_after`.

    Rows are first deduplicated by ID and load, so the window size is bounded by the number of loads.
    """
    load_window = Window.partitionBy(*id_cols).orderBy(load_col)
    return (
        latest(df, [*id_cols, load_col], [sequence_col])
        .withColumn(
            "_after", F.max_by(F.struct(*attributes), sequence_col).over(load_window)
        )
        .withColumn("_before", F.lag("_after").over(load_window))
        .where("_before IS DISTINCT FROM _after")
    )
