"""Tests that profiling counts distinct values separately for each column."""

from tests.expected import assert_rows_equal, get_physical_plan
from tillstar.operators.profile import MAX_PASSES, profile_columns
from tillstar.sources.scratch import materialize


def test_profile_uses_one_pruned_scan_per_column(frame):
    df = materialize(frame("name string, size int", ("ab", 1), (" ", 1), (None, 2)))
    profile_df = profile_columns(df)
    scans = [
        line
        for line in get_physical_plan(profile_df).splitlines()
        if line.startswith("ReadSchema")
    ]
    assert scans == ["ReadSchema: struct<name:string>", "ReadSchema: struct<size:int>"]
    assert_rows_equal(
        profile_df, [("name", 3, 1, 2, 1, 2), ("size", 3, 0, 2, None, None)]
    )


def test_profiles_wide_table_with_more_columns_than_passes(spark):
    cardinalities = range(1, MAX_PASSES + 3)
    df = spark.range(50).selectExpr(
        "'x' AS text", *(f"id % {n} AS c{n}" for n in cardinalities)
    )
    counts_df = profile_columns(df).select("column_name", "distinct_count")
    assert_rows_equal(counts_df, [("text", 1), *((f"c{n}", n) for n in cardinalities)])
