"""Upserts: update matched target rows and insert unmatched source rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tillstar.operators.skew import equi_join, fits_broadcast, lookup_join
from tillstar.sources.scratch import materialize, working_copies
from tillstar.sources.table import Table
from tillstar.sources.versions import SIDE, Progress

# Struct column holding the matching source row's values, or null if there is no match.
MATCH = "_match"

Update = Callable[[DataFrame], DataFrame]


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows match one target row. `conflicts` lists all such keys."""

    def __init__(self, conflicts: DataFrame, example: object):
        super().__init__(
            f"several source rows match one target row, for example {example}"
        )
        self.conflicts = conflicts


def join_source_matches(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join source values to `target` as a `MATCH` struct. `source` must have one row per key."""
    values = F.struct(*([name for name in source.columns if name not in keys] or keys))
    matches = source.select(*keys, values.alias(MATCH))
    join_fn = equi_join if fits_broadcast(target) else lookup_join
    return join_fn(target, matches, keys, how, null_safe=null_safe)


def get_unmatched_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return source rows whose key is not in `target`. `source` must have one row per key."""
    target_keys = target.select(*keys)
    target_keys = target_keys if fits_broadcast(target_keys) else target_keys.distinct()
    return equi_join(source, target_keys, keys, "left_anti")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, skew_of: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose key is in `keys_df`, using a null-safe semi join.

    A large table is first filtered to the min/max range of the keys, so the scan can skip files
    and pages outside it. If `keys_df` can be broadcast, the remaining rows are not shuffled.
    `skew_of` is a cheaper DataFrame than `df` to check for hot keys.
    """
    if fits_broadcast(df):
        return equi_join(
            df, keys_df.distinct(), keys_df.columns, "left_semi", null_safe=True
        )
    first_field = keys_df.schema[0]
    skew_df = df if skew_of is None else skew_of
    supports_pruning = isinstance(first_field.dataType, (IntegralType, StringType))
    if (
        supports_pruning
        and df.schema[first_field.name].dataType == first_field.dataType
    ):
        key = F.col(first_field.name)
        low, high, has_null = keys_df.agg(
            F.min(key), F.max(key), F.bool_or(key.isNull())
        ).first()
        in_range = key.between(low, high) | key.isNull() & F.lit(bool(has_null))
        df = df.where(in_range)
        skew_df = skew_df.where(in_range)
    return lookup_join(
        df,
        keys_df.distinct(),
        keys_df.columns,
        "left_semi",
        null_safe=True,
        skew_of=skew_df,
    )


def exclude_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in `keys_df`, the complement of `filter_by_keys`."""
    return lookup_join(
        df, keys_df.distinct(), keys_df.columns, "left_anti", null_safe=True
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = True,
    widen: bool = False,
) -> DataFrame:
    """Return `target` with `source` merged in. At most one source row may match each target row.

    A single full outer join produces the unchanged, updated and inserted rows. Columns are matched
    by name and may differ only if `widen` enables schema evolution: updated rows then keep their
    target-only values, and values missing from both sides are null. With `null_safe`, null keys
    match each other; without it, every merge reinserts rows with a null key.
    """
    differing = sorted(set(target.columns) ^ set(source.columns))
    if differing and not widen:
        raise ValueError(
            f"source and target differ in the columns {differing}; allow widening"
        )
    match = F.col(MATCH)
    new_values = {
        name: (
            F.when(match.isNull(), F.col(name)).otherwise(match[name])
            if name in target.columns
            else match[name]
        )
        for name in source.columns
        if name not in keys
    }
    joined = join_source_matches(target, source, keys, "full", null_safe=null_safe)
    return joined.withColumns(new_values).drop(MATCH)


def find_ambiguous_keys(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = True,
    details: Sequence[Column] = (),
) -> DataFrame:
    """Return duplicate source keys that exist in `target`. `details` aggregate the source rows."""
    duplicate_keys = (
        source.groupBy(*keys)
        .agg(F.count("*").alias("source_rows"), *details)
        .where(F.col("source_rows") > 1)
    )
    target_counts = target.groupBy(*keys).agg(F.count("*").alias("target_rows"))
    return equi_join(duplicate_keys, target_counts, keys, "inner", null_safe=null_safe)


def upsert_table(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = True,
    widen: bool = False,
    source_is_unique: bool = False,
    conflict_details: Sequence[Column] = (),
    progress: Progress | None = None,
) -> None:
    """Upsert `source` into `table`, creating the table if it does not exist.

    If the table has keys and `keys` includes them, only rows for the source's keys are written.
    Otherwise the whole table is rewritten. An ambiguous merge fails before any write; set
    `source_is_unique` to skip that check when the source is already deduplicated by key.
    """
    if not table.exists() or table.version().covers(progress):
        table.append(source, progress)
        return
    if not source_is_unique:
        ambiguous_keys = find_ambiguous_keys(
            table.read(), source, keys, null_safe=null_safe, details=conflict_details
        )
        conflicts = materialize(ambiguous_keys)
        if example := conflicts.first():
            raise AmbiguousMergeError(conflicts, example)

    def apply_upsert(target: DataFrame) -> DataFrame:
        return upsert(target, source, keys, null_safe=null_safe, widen=widen)

    if table.keys and set(table.keys) <= set(keys):
        with working_copies():
            source = materialize(source)
            update_rows_by_key(table, source.select(table.keys), apply_upsert, progress)
    else:
        update_table(table, apply_upsert, progress)


def update_rows_by_key(
    table: Table,
    keys_df: DataFrame,
    update_fn: Update,
    progress: Progress | None = None,
) -> None:
    """Replace the rows matching `keys_df` with `update_fn(rows)`, without rewriting existing files.

    `update_fn` may add keys and must return at least one row for each existing key. The written
    rows are propagated to downstream consumers.
    """
    if base_version := table.begin(progress):
        with working_copies():
            matched_df = materialize(filter_by_keys(table.read(base_version), keys_df))
            existing_keys = (
                matched_df.select(table.keys).distinct().withColumn(SIDE, F.lit(True))
            )
            updated_df = lookup_join(
                update_fn(matched_df),
                existing_keys,
                table.keys,
                null_safe=True,
                skew_of=matched_df,
            )
            table.amend(base_version, updated_df, progress)


def update_table(
    table: Table, update_fn: Update, progress: Progress | None = None
) -> None:
    """Overwrite the table with `update_fn(rows)`, without propagating the change downstream."""
    if base_version := table.begin(progress):
        with working_copies():
            table.rewrite(base_version, update_fn(table.read(base_version)), progress)


def fold_corrections(table: Table) -> None:
    """Compact a table with corrections so that readers need not filter out superseded rows."""
    if table.version().is_corrected:
        partition_cols = [table.partition_by] if table.partition_by else []
        update_table(table, lambda df: df.hint("rebalance", *partition_cols))
