"""Tests that tables stay consistent for readers whether a write succeeds or fails."""

import pytest
from pyspark.errors import SparkRuntimeException

from tests.expected import assert_rows_equal, rows_written
from tillstar.sources.files import StorePath
from tillstar.sources.lake import Lake
from tillstar.sources.scratch import SHARED_FOLDER_SETTING, materialize, working_copies
from tillstar.sources.table import Table
from tillstar.streaming.runner import process_incrementally
from tillstar.threads import run_parallel


def test_failed_overwrite_preserves_rows_and_needs_no_cleanup(spark, lake, frame):
    table = lake.table("silver", "numbers")
    table.overwrite(frame("id bigint", (1,)))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('made-up fault'), id) AS id"
    )
    with pytest.raises(SparkRuntimeException):
        table.overwrite(failing_df)
    assert_rows_equal(spark.table(table.name), [(1,)])
    table.overwrite(frame("id bigint", (2,)))
    assert_rows_equal(spark.table(table.name), [(2,)])
    assert len(table.unused_folders()) == 2 and len(table.unused_folders(keep=2)) == 1


def test_readers_keep_snapshot_during_self_overwrite(lake, frame):
    table = lake.table("silver", "numbers")
    table.create(frame("id int", (1,)))
    path_df = table.read()
    catalog_df = table.read_by_name()
    table.overwrite(path_df.selectExpr("id + 1 AS id"))
    assert_rows_equal(path_df.union(catalog_df), [(1,), (1,)])
    assert_rows_equal(table.read().union(table.read_by_name()), [(2,), (2,)])


def test_create_fails_if_table_or_name_exists(lake, frame):
    table = lake.table("gold", "numbers")
    table.create(frame("id int", (1,)))
    for conflicting_table in (
        table,
        Table(lake.folder("gold", "elsewhere"), table.name),
    ):
        with pytest.raises(FileExistsError):
            conflicting_table.create(frame("id int", (2,)))
    assert_rows_equal(table.read_by_name(), [(1,)])


def test_rewrite_rejects_stale_version(lake, frame):
    table = lake.table("gold", "numbers")
    table.create(frame("id int", (1,)))
    stale_version = table.version()
    table.append(frame("id int", (2,)))
    with pytest.raises(FileExistsError):
        table.rewrite(stale_version, frame("id int", (3,)))
    assert_rows_equal(table.read_by_name(), [(1,), (2,)])


def test_retried_write_only_completes_catalog_registration(spark, lake, frame):
    table = lake.table("gold", "numbers")
    Table(table.path).append(frame("id int", (1,)), {"feed": 0})
    assert not spark.catalog.tableExists(table.name)
    table.append(frame("id int", (1,)), {"feed": 0})
    assert_rows_equal(spark.table(table.name), [(1,)])


@pytest.mark.parametrize("chosen", ["2024", None, "a/b=c, {d}"])
def test_overwrite_partition_does_not_rewrite_other_partitions(lake, frame, chosen):
    partitions = ["2024", None, "a/b=c, {d}", "other"]
    table = lake.table("silver", "numbers", "part")
    table.create(frame("id int, part string", *((1, part) for part in partitions)))
    with rows_written(table) as written:
        table.overwrite_partition(
            chosen, frame("id int, part string", *((2, p) for p in partitions))
        )
    assert written == [1]
    for df in (table.read(), table.read_by_name()):
        assert_rows_equal(
            df, [(2 if part == chosen else 1, part) for part in partitions]
        )


def test_resolves_table_by_path_or_name(spark, lake, frame):
    table = lake.table("gold", "numbers", "part")
    table.create(frame("id int, part int", (1, 1)))
    Table.by_name(spark, table.name).append(frame("id int, part int", (2, None)))
    for df in (Table.by_path(spark, str(table.path)).read(), spark.table(table.name)):
        assert_rows_equal(df, [(1, 1), (2, None)])
    with pytest.raises(ValueError, match="partitioned by part"):
        Table(table.path).read()
    with pytest.raises(FileNotFoundError):
        Table.by_path(spark, str(lake.root))


def test_schema_evolution_allows_only_lossless_type_changes(spark, lake, frame):
    table = lake.table("silver", "fees", "part")
    table.append(frame("fee bigint, wrap string, part int", (4, None, 1)))
    table.append(frame("fee double, wrap boolean, part int", (4.5, True, 2)))
    table.append(frame("fee int, part int", (5, 2)))
    with pytest.raises(ValueError, match="holds fee as double"):
        table.append(frame("fee string, part int", ("free", 1)))
    for df in (table.read(), spark.table(table.name)):
        assert_rows_equal(df, [(4.0, None, 1), (4.5, True, 2), (5.0, None, 2)])


def test_empty_overwrite_truncates_partitioned_table(lake, frame):
    table = lake.table("silver", "numbers", "part")
    table.create(frame("id int, part int", (1, 1)))
    table.overwrite(frame("id int, part int"))
    assert_rows_equal(table.read().union(table.read_by_name()), [])


def test_appends_avoid_rewrites_and_stay_readable_as_plain_parquet(spark, lake):
    table = Table(lake.folder("bronze", "numbers"))
    downstream = lake.table("silver", "numbers")
    with rows_written(table) as written:
        for i in range(30):
            table.append(spark.range(i, i + 1, numPartitions=1))
    assert written == [30] and table.version().number == 30
    process_incrementally(table, downstream, downstream.append)
    for df in (
        table.read(),
        downstream.read(),
        spark.read.parquet(str(table.path)).select("id"),
    ):
        assert_rows_equal(df, spark.range(30))


def test_rejects_type_widening_that_loses_precision(lake, frame):
    table = lake.table("silver", "ids")
    table.append(frame("id bigint", (2**53 + 1,)))
    with pytest.raises(ValueError, match="holds id as bigint"):
        table.append(frame("id double", (0.5,)))


def test_type_change_does_not_drop_catalog_view(spark, lake, frame):
    table = lake.table("silver", "values")
    table.overwrite(frame("value int", (1,)))
    spark.sql(f"ALTER VIEW {table.name} SET TBLPROPERTIES ('team' = 'sales')")
    table.overwrite(frame("value string", ("one",)))
    assert_rows_equal(spark.table(table.name), [("one",)])
    assert ("team", "sales") in spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect()


def test_working_copies_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with working_copies():
        inner_files = run_parallel(lambda: materialize(outer_df))[0].inputFiles()
    assert inner_files and not any(
        StorePath(spark, file).exists() for file in inner_files
    )
    assert outer_df.count() == 3


@pytest.mark.parametrize("name", ["", "..", "a/b", "a; DROP TABLE b"])
def test_rejects_unsafe_table_names(lake, name):
    with pytest.raises(ValueError, match="a name must be"):
        lake.table("gold", name)


def test_lake_root_supports_special_characters(spark, frame, tmp_path):
    table = Lake(spark, str(tmp_path / "my lake's 100%"), "odd_root").table(
        "gold", "numbers", "id"
    )
    for row_id in (1, 2):
        table.append(frame("value int, id int", (0, row_id)))
    assert_rows_equal(table.read().union(table.read_by_name()), [(0, 1), (0, 2)] * 2)


def test_materialize_uses_configured_shared_folder(spark, monkeypatch, tmp_path):
    overrides = {SHARED_FOLDER_SETTING: tmp_path.as_uri()}
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf, "get", lambda *args: overrides.get(args[0]) or original_get(*args)
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)
