"""Tests for DataFrame and table upserts."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.expected import assert_rows_equal, get_physical_plan, rows_written
from tillstar.operators.diff import snapshot_diff
from tillstar.operators.merge import (
    AmbiguousMergeError,
    fold_corrections,
    filter_by_keys,
    exclude_keys,
    upsert,
    upsert_table,
)
from tillstar.sources.scratch import materialize
from tillstar.streaming.runner import process_incrementally

ROW_SCHEMA = "id string, part int, value int"
KEYS = st.tuples(st.sampled_from([None, "", "a", "A"]), st.sampled_from([None, 1]))
VALUES = st.sampled_from([None, 1, 2])


@pytest.mark.usefixtures("either_scale")
@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    stored=st.lists(st.tuples(KEYS, VALUES), min_size=8, max_size=20),
    offered=st.dictionaries(KEYS, VALUES),
    null_safe=st.booleans(),
)
def test_upsert_matches_row_by_row_merge(frame, stored, offered, null_safe):
    matched_keys = {
        key for key, _ in stored if key in offered and (null_safe or None not in key)
    }
    expected = [
        (*key, offered[key] if key in matched_keys else value) for key, value in stored
    ]
    expected += [
        (*key, value) for key, value in offered.items() if key not in matched_keys
    ]
    target_df = frame(ROW_SCHEMA, *((*key, value) for key, value in stored))
    source_df = frame(ROW_SCHEMA, *((*key, value) for key, value in offered.items()))
    assert_rows_equal(
        upsert(target_df, source_df, ["id", "part"], null_safe=null_safe), expected
    )


@pytest.mark.usefixtures("at_scale")
def test_large_merge_scans_each_side_once(spark):
    target_df = materialize(spark.range(200).selectExpr("id", "'old' AS value"))
    source_df = materialize(spark.range(190, 210).selectExpr("id", "'new' AS value"))
    merged_df = upsert(target_df, source_df, ["id"])
    assert get_physical_plan(merged_df).count(
        "Location:"
    ) == 2 and "Broadcast" not in get_physical_plan(merged_df)
    assert_rows_equal(merged_df, target_df.where("id < 190").union(source_df))


@pytest.mark.usefixtures("either_scale")
def test_splitting_by_keys_keeps_every_row_once(frame):
    df = frame("id string", *[("a",)] * 9, (None,), ("b",), ("",))
    keys_df = frame("id string", ("a",), ("a",), (None,), ("z",))
    assert_rows_equal(filter_by_keys(df, keys_df), [*[("a",)] * 9, (None,)])
    assert_rows_equal(exclude_keys(df, keys_df), [("b",), ("",)])


def test_upsert_creates_missing_table_and_is_idempotent(lake, frame):
    table = lake.table("gold", "stock")
    upsert_table(table, frame(ROW_SCHEMA, ("a", 1, 1), ("b", 1, 1)), ["id", "part"])
    for _ in range(2):
        upsert_table(
            table, frame(ROW_SCHEMA, ("a", 1, None), ("c", None, 3)), ["id", "part"]
        )
        assert_rows_equal(
            table.read_by_name(), [("a", 1, None), ("b", 1, 1), ("c", None, 3)]
        )


def test_ambiguous_merge_raises_before_writing(lake, frame):
    table = lake.table("gold", "stock")
    table.create(frame(ROW_SCHEMA, ("a", 1, 1)))
    source_df = frame(
        ROW_SCHEMA, ("a", 1, 2), ("a", 1, 3), ("new", 1, 1), ("new", 1, 1)
    )
    with pytest.raises(AmbiguousMergeError) as exc_info:
        upsert_table(table, source_df, ["id"])
    assert_rows_equal(exc_info.value.conflicts, [("a", 2, 1)])
    assert table.version().number == 1 and not table.unused_folders()


def test_mismatched_columns_require_schema_widening(lake, frame):
    table = lake.table("gold", "contacts")
    table.create(frame("id string, name string", ("a", "Ann"), ("b", "Bo")))
    cities_df = frame("city string, id string", ("Alba", "a"), ("Bree", "c"))
    with pytest.raises(ValueError, match="allow widening"):
        upsert_table(table, cities_df, ["id"])
    upsert_table(table, cities_df, ["id"], widen=True)
    expected = [("a", "Ann", "Alba"), ("b", "Bo", None), ("c", None, "Bree")]
    assert_rows_equal(table.read_by_name(), expected)


@pytest.mark.usefixtures("either_scale")
def test_keyed_table_writes_only_upserted_rows_until_compaction(lake, frame):
    table = lake.table("gold", "stock", "part", keys=["id"])
    unchanged_rows = [("beside", None, 1), *((f"stays-{i}", 1, i) for i in range(200))]
    table.create(
        frame(
            ROW_SCHEMA, ("moves", None, 1), (None, 1, 1), (None, 2, 1), *unchanged_rows
        )
    )
    with rows_written(table) as write_counts:
        upsert_table(
            table,
            frame(ROW_SCHEMA, ("moves", 1, 2), ("new", 2, 2), (None, 3, 2)),
            ["id"],
        )
        upsert_table(table, frame(ROW_SCHEMA, ("moves", 2, 3)), ["id"])
    assert write_counts == [5]
    expected = [
        ("moves", 2, 3),
        ("new", 2, 2),
        (None, 3, 2),
        (None, 3, 2),
        *unchanged_rows,
    ]
    for is_compacted in (False, True):
        for df in (table.read(), table.read_by_name()):
            assert_rows_equal(df, expected)
            assert ("Join" not in get_physical_plan(df)) == is_compacted
        fold_corrections(table)


@pytest.mark.parametrize("size", [1, 20_000])
def test_incremental_consumer_skips_merges_regardless_of_table_size(spark, lake, size):
    source_table = lake.table("silver", "stock", "part")
    target_table = lake.table("gold", "stock")
    source_table.create(spark.range(size).selectExpr("id", "1 AS part"))
    upsert_table(
        source_table, spark.range(-200, 0).selectExpr("id", "2 AS part"), ["id"]
    )
    process_incrementally(source_table, target_table, target_table.append)
    assert (source_table.read().count(), target_table.read().count()) == (
        size + 200,
        size,
    )


def test_snapshot_diff_distinguishes_null_values_from_missing_rows(frame):
    old_df = frame(
        "id int, price double", (1, None), (2, None), (3, 1.0), (4, float("nan"))
    )
    new_df = frame(
        "id int, price double", (1, None), (3, None), (4, float("nan")), (5, None)
    )
    expected = [("delete", 2, None), ("update", 3, None), ("insert", 5, None)]
    assert_rows_equal(snapshot_diff(old_df, new_df, ["id"]), expected)
