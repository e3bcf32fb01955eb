"""Tests that loads and tables are written compressed and without a sort that could spill."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.expected import assert_rows_equal
from tillstar.sources.archive import replay
from tillstar.sources.writing import (
    MAX_CONCURRENT_WRITERS,
    CONCURRENT_WRITERS_SETTING,
    write_parquet,
)
from tillstar.threads import map_parallel


def test_replayed_loads_and_tables_use_zstd_compression(spark, lake):
    feed_df = spark.range(6).selectExpr("id", "timestamp_seconds(id % 2) AS loaded_at")
    assert len(list(replay(lake, {"orders": feed_df}))) == 2
    lake.bronze("orders").create(feed_df)
    files = Path(urlparse(str(lake.root)).path).rglob("*.parquet")
    footers = [footer for footer in map(pq.read_metadata, files) if footer.num_rows]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


@pytest.mark.parametrize("own_setting", [{}, {CONCURRENT_WRITERS_SETTING: "2"}])
def test_writes_handle_more_partitions_than_writers_and_preserve_config(
    spark, lake, configure, own_setting
):
    configure(own_setting)
    df = spark.range(100, numPartitions=1).selectExpr(
        "id", f"id % {MAX_CONCURRENT_WRITERS + 2} AS part"
    )
    folders = [lake.folder("copies", name) for name in "ab"]
    map_parallel(lambda folder: write_parquet(df, folder, ["part"]), folders)
    for folder in folders:
        assert_rows_equal(spark.read.parquet(str(folder)), df)
    assert spark.conf.get(CONCURRENT_WRITERS_SETTING, None) == own_setting.get(
        CONCURRENT_WRITERS_SETTING
    )
