"""SCD Type 2 dimensions: one row per version, valid from `START` (inclusive) to `END` (exclusive).

The stored history retains every version, including no-op changes, and records deletes as
tombstones. Both are needed to place late-arriving changes correctly. `collapse_versions` and
`drop_tombstones` clean up the history for downstream consumers.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.dedupe import latest, latest_with
from tillstar.operators.merge import filter_by_keys, exclude_keys
from tillstar.operators.ordered import ordered_groups
from tillstar.sources.frames import union_all
from tillstar.sources.versions import SIDE

START = "__start_at"
END = "__end_at"
IS_TOMBSTONE = "is_removal"
CLOSED_BY = "closed_by"


def as_versions(
    changes_df: DataFrame, keys: Sequence[str], sequence_col: str
) -> DataFrame:
    """Rename `sequence_col` to `START`, dropping changes with a null key or sequence value."""
    if sequence_col in keys:
        raise ValueError(
            f"{sequence_col} is part of the key, so it cannot order a key's versions"
        )
    for name in (*keys, sequence_col):
        changes_df = changes_df.where(F.col(name).isNotNull())
    return changes_df.withColumnRenamed(sequence_col, START)


def with_tombstones(versions_df: DataFrame, deletes_df: DataFrame) -> DataFrame:
    """Union versions and deletes, flagging the deletes with `IS_TOMBSTONE`."""
    tombstones_df = deletes_df.withColumn(IS_TOMBSTONE, F.lit(True))
    return union_all(
        [versions_df.withColumn(IS_TOMBSTONE, F.lit(False)), tombstones_df]
    )


def build_history(
    versions_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    skew_of: DataFrame | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Deduplicate versions by key and `START`, and set `END` to the next version's start.

    Among versions with the same start, a tombstone takes priority, then the highest `precedence`.
    `aggregates` are computed over all of those duplicates.
    """
    lead_cols = {END: F.col(START)}
    if IS_TOMBSTONE in versions_df.columns:
        precedence = [IS_TOMBSTONE, *precedence]
        lead_cols[CLOSED_BY] = F.when(F.col(IS_TOMBSTONE), "removal").otherwise(
            "change"
        )
    dedupe_fn = latest_with if aggregates else latest
    deduped_df = dedupe_fn(versions_df, [*keys, START], precedence, **aggregates)
    skew_source = versions_df if skew_of is None else skew_of
    return (
        ordered_groups(deduped_df, keys, [START], skew_of=skew_source)
        .with_next(lead_cols)
        .rows
    )


def apply_changes(
    history_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    *,
    restate: bool = False,
) -> DataFrame:
    """Merge new versions into the history, leaving keys with no new versions unchanged.

    The result does not depend on how versions are batched or on the order of the batches.
    With `restate`, a new version replaces an existing one with the same start regardless of
    `precedence`. Use it when the history was loaded from a different feed.
    """
    unaffected_df = exclude_keys(history_df, versions_df.select(*keys))
    rebuilt_df = _rebuild_affected_history(
        history_df, versions_df, keys, precedence, restate
    )
    return union_all([unaffected_df, rebuilt_df.drop("_stored", "_stored_rows")])


def get_changed_versions(
    history_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    *,
    restate: bool = False,
) -> DataFrame:
    """Return only the versions `apply_changes` would insert or update. `SIDE` is true for updates.

    A change emits only its own row and the version it closes, however long the key's history is.
    """
    rebuilt_df = _rebuild_affected_history(
        history_df, versions_df, keys, precedence, restate
    )
    is_unchanged = F.col("_stored").eqNullSafe(_version_end_struct(rebuilt_df)) & (
        F.col("_stored_rows") == 1
    )
    changed_df = rebuilt_df.where(~is_unchanged).withColumn(
        SIDE, F.col("_stored_rows") > 0
    )
    return changed_df.drop("_stored", "_stored_rows")


def _version_end_struct(history_df: DataFrame) -> Column:
    return F.struct(*(name for name in (END, CLOSED_BY) if name in history_df.columns))


def _rebuild_affected_history(
    history_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    restate: bool,
) -> DataFrame:
    """Rebuild the history for the keys in `versions_df`.

    Existing rows retained after deduplication carry their previous end in `_stored`.
    """
    affected_df = filter_by_keys(history_df, versions_df.select(*keys))
    existing_df = affected_df.withColumns(
        {"_stored": _version_end_struct(affected_df), "_restates": F.lit(False)}
    )
    incoming_df = versions_df.withColumn("_restates", F.lit(restate))
    return build_history(
        union_all([existing_df, incoming_df]).drop(END, CLOSED_BY),
        keys,
        ["_restates", *precedence],
        skew_of=history_df.select(*keys, START).union(versions_df.select(*keys, START)),
        _stored_rows=F.count("_stored"),
    ).drop("_restates")


def apply_snapshot(
    history_df: DataFrame,
    snapshot_df: DataFrame,
    keys: Sequence[str],
    snapshot_time: datetime,
) -> DataFrame:
    """Merge a full snapshot into the history.

    The snapshot must have one row per key and be newer than all previously applied data. Open
    versions that changed or are missing from it are closed, and new values open new versions.
    """
    value_cols = [name for name in snapshot_df.columns if name not in keys]
    values_struct = F.struct(*value_cols)
    current_df = history_df.where(F.col(END).isNull()).select(
        *keys, values_struct.alias("_old"), START
    )
    joined_df = current_df.join(
        snapshot_df.select(*keys, values_struct.alias("_new")), list(keys), "full"
    )
    changed_at = F.when(~F.col("_old").eqNullSafe(F.col("_new")), F.lit(snapshot_time))
    old_version = F.struct(
        F.col("_old").alias("_values"), F.col(START), changed_at.alias(END)
    )
    new_version = F.struct(
        F.col("_new").alias("_values"), changed_at.alias(START), F.lit(None).alias(END)
    )
    versions_df = (
        joined_df.select(*keys, F.inline(F.array(old_version, new_version)))
        .where(F.col("_values").isNotNull() & F.col(START).isNotNull())
        .select(*keys, "_values.*", START, END)
    )
    return history_df.where(F.col(END).isNotNull()).unionByName(versions_df)


def drop_tombstones(history_df: DataFrame) -> DataFrame:
    """Drop tombstone rows from the history. `CLOSED_BY` still records what closed each version."""
    return history_df.where(~F.col(IS_TOMBSTONE)).drop(IS_TOMBSTONE)


def get_current_versions(
    history_df: DataFrame, keys: Sequence[str], precedence: Sequence[str] = ()
) -> DataFrame:
    """Return at most one open version per key, even if an invalid history has several."""
    return latest(
        history_df.where(F.col(END).isNull()), keys, [START, *precedence]
    ).drop(END)


def get_versions_as_of(
    history_df: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the versions in effect at each of `timestamps`, with the timestamp in `as_of`."""
    as_of = F.col("as_of")
    timestamp_array = F.array(
        *(F.lit(timestamp) for timestamp in sorted(set(timestamps)))
    )
    is_effective = (F.col(START) <= as_of) & (
        F.col(END).isNull() | (as_of < F.col(END))
    )
    return history_df.select(F.explode(timestamp_array).alias("as_of"), "*").where(
        is_effective
    )


def collapse_versions(
    history_df: DataFrame,
    keys: Sequence[str],
    tracked_cols: Sequence[str],
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Merge each run of contiguous versions with identical `tracked_cols` into one version.

    Other columns come from the run's last version, and `version_count` is the run length.
    """

    def build_state_struct(time_col: str) -> Column:
        return F.struct(*tracked_cols, F.col(time_col).alias("_at"))

    is_run_start = ~F.col("_previous").eqNullSafe(build_state_struct(START))
    runs_df = (
        ordered_groups(history_df, keys, [START], skew_of=skew_of)
        .with_previous({"_previous": build_state_struct(END)})
        .with_last_known("_run", F.when(is_run_start, F.col(START)))
        .rows.drop("_previous")
    )
    collapsed_df = latest_with(
        runs_df, [*keys, "_run"], [START], version_count=F.count("*")
    )
    return collapsed_df.withColumn(START, F.col("_run")).drop("_run")


def find_invalid_intervals(
    history_df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return keys with gaps, overlaps or empty intervals, or without exactly one open version."""
    intervals_df = history_df.select(*keys, START, END, *precedence).distinct()
    groups = ordered_groups(
        intervals_df, keys, [START, *precedence], skew_of=history_df
    )
    start = F.col(START)
    end = F.col(END)
    next_start = F.col("_next_start")
    overlaps_next = next_start.isNotNull() & (end.isNull() | (end > next_start))
    return (
        groups.with_next({"_next_start": start})
        .rows.groupBy(*keys)
        .agg(
            F.count("*").alias("version_count"),
            F.count_if(end.isNull()).alias("open_rows"),
            F.count_if(end <= start).alias("empty_rows"),
            F.count_if(end < next_start).alias("gap_count"),
            F.count_if(overlaps_next).alias("overlap_count"),
        )
        .where("open_rows != 1 OR empty_rows + gap_count + overlap_count > 0")
    )
