"""Fact tables: replace natural keys with dimension keys without dropping or duplicating rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.jvm import estimate_size_bytes
from tillstar.operators.merge import filter_by_keys
from tillstar.operators.skew import equi_join, fits_broadcast, lookup_join
from tillstar.sources.scratch import materialize


@dataclass(frozen=True)
class DimensionLookup:
    """A mapping from a `natural` key to a dimension `key`. `entries` may repeat a natural key."""

    natural: str
    key: str
    entries: DataFrame

    @classmethod
    def of_surrogates(
        cls, dim_df: DataFrame, natural_key_col: str, key_col: str
    ) -> Self:
        """Create a surrogate key lookup. A natural key with several surrogates gets the lowest."""
        return cls(natural_key_col, key_col, dim_df.select(natural_key_col, key_col))

    @classmethod
    def of_ids(cls, dim_df: DataFrame, natural_key_col: str, key_col: str) -> Self:
        """Create a lookup for a dimension keyed by its natural key, with any number of versions."""
        return cls(natural_key_col, key_col, dim_df.select(natural_key_col))

    def pairs(self, fact_keys_df: DataFrame | None = None) -> DataFrame:
        """Return one row per natural key, with its dimension key.

        If the single-column `fact_keys_df` is given, natural keys not in it may be filtered out.
        This avoids shuffling a large dimension for a small batch.
        """
        entries_df = self.entries.where(F.col(self.natural).isNotNull())
        is_large = fact_keys_df is not None and not fits_broadcast(entries_df)
        if is_large and estimate_size_bytes(fact_keys_df) < estimate_size_bytes(
            entries_df.select(self.natural)
        ):
            entries_df = filter_by_keys(entries_df, fact_keys_df.toDF(self.natural))
        if self.key in entries_df.columns:
            return entries_df.groupBy(self.natural).agg(F.min(self.key).alias(self.key))
        return entries_df.distinct().withColumn(self.key, F.col(self.natural))

    @property
    def waiting(self) -> str:
        """The name of the fact column that holds a natural key until its dimension row arrives."""
        return f"waiting_{self.natural}"

    def match(self) -> Column:
        """Return the lookup status: `found`, `missing` (null natural key) or `unknown`."""
        return (
            F.when(F.col(self.key).isNotNull(), "found")
            .when(F.col(self.natural).isNull(), "missing")
            .otherwise("unknown")
        )


def with_dimension_keys(
    df: DataFrame, lookups: Sequence[DimensionLookup], skew_of: DataFrame | None = None
) -> DataFrame:
    """Add each dimension's key, which is null if the natural key is null or unmatched.

    Pass `skew_of` if `df` is expensive to compute. Otherwise its natural keys may be scanned again.
    """
    result_df = df
    skew_source = df if skew_of is None else skew_of
    for lookup in lookups:
        fact_keys_df = df.select(lookup.natural)
        uses_natural_key = lookup.entries.dtypes == fact_keys_df.dtypes
        if uses_natural_key and skew_of is None and not fits_broadcast(lookup.pairs()):
            result_df = _with_natural_key(result_df, lookup, fact_keys_df)
        else:
            result_df = lookup_join(
                result_df,
                lookup.pairs(fact_keys_df),
                [lookup.natural],
                skew_of=skew_source,
            )
    return result_df


def build_fact(
    df: DataFrame,
    lookups: Sequence[DimensionLookup],
    *,
    keep_waiting: bool = False,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Replace natural keys with dimension keys.

    With `keep_waiting`, unmatched natural keys are retained for `resolve_late_arriving_keys`.
    """
    fact_df = with_dimension_keys(df, lookups, skew_of)
    if keep_waiting:
        fact_df = fact_df.withColumns(
            {
                lookup.waiting: F.when(
                    F.col(lookup.key).isNull(), F.col(lookup.natural)
                )
                for lookup in lookups
            }
        )
    return fact_df.drop(*(lookup.natural for lookup in lookups))


def resolve_late_arriving_keys(
    fact_df: DataFrame, lookups: Sequence[DimensionLookup]
) -> DataFrame:
    """Return the fact rows that now match a late-arriving dimension row, with the key backfilled."""
    pending_df = fact_df.where(
        reduce(or_, (F.col(lookup.waiting).isNotNull() for lookup in lookups))
    )
    if not all(fits_broadcast(lookup.entries) for lookup in lookups):
        # Large lookups scan this small DataFrame several times and need an accurate size estimate.
        pending_df = materialize(pending_df)
    result_df = pending_df.withColumn("_resolved", F.lit(False))
    matched_key = F.col("_found")
    for lookup in lookups:
        mapping_df = lookup.pairs(pending_df.select(lookup.waiting)).toDF(
            lookup.waiting, "_found"
        )
        updates = {
            lookup.key: F.coalesce(F.col(lookup.key), matched_key),
            lookup.waiting: F.when(matched_key.isNull(), F.col(lookup.waiting)),
            "_resolved": F.col("_resolved") | matched_key.isNotNull(),
        }
        result_df = lookup_join(
            result_df, mapping_df, [lookup.waiting], skew_of=pending_df
        )
        result_df = result_df.withColumns(updates).drop("_found")
    return result_df.where("_resolved").drop("_resolved")


def _with_natural_key(
    df: DataFrame, lookup: DimensionLookup, fact_keys_df: DataFrame
) -> DataFrame:
    """Set the dimension key to the natural key, or to null if it is not in the dimension.

    Only unmatched keys are joined, so `df` is not shuffled as long as there are few of them.
    """
    join_keys = [lookup.natural]
    unmatched_df = equi_join(
        fact_keys_df.distinct(), lookup.pairs(fact_keys_df), join_keys, "left_anti"
    )
    unmatched_df = materialize(unmatched_df).withColumn("_unknown", F.lit(True))
    dim_key = F.when(F.col("_unknown").isNull(), F.col(lookup.natural))
    flagged_df = lookup_join(df, unmatched_df, join_keys, skew_of=fact_keys_df)
    return flagged_df.withColumn(lookup.key, dim_key).drop("_unknown")
