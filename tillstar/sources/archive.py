"""Read archived feeds and replay them one load at a time to backfill a lake.

An archive is a folder with one Parquet table per feed. A load is the set of rows that share a
load timestamp, so there is one load per run regardless of row count. Feeds are partitioned by
load in a single pass to avoid a full scan for each load.
"""

from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.times import from_microseconds, to_microseconds
from tillstar.sources.delivery import LOAD_TIME
from tillstar.sources.files import StorePath
from tillstar.sources.lake import Lake
from tillstar.sources.scratch import new_scratch_path
from tillstar.sources.writing import write_parquet
from tillstar.threads import map_parallel


def get_feed_path(archive: str, feed: str) -> str:
    """Return the path of a feed in an archive."""
    return f"{archive}/{feed}.parquet"


def read_feed(spark: SparkSession, archive: str, feed: str) -> DataFrame:
    """Read all rows of an archived feed."""
    return spark.read.parquet(get_feed_path(archive, feed))


def get_last_load_time(rows: DataFrame) -> datetime:
    """Return the latest load timestamp, or the Unix epoch if there are no rows."""
    return from_microseconds(rows.agg(F.unix_micros(F.max(LOAD_TIME))).first()[0] or 0)


def loads(rows: DataFrame, by: str = LOAD_TIME) -> dict[datetime, DataFrame]:
    """Return one DataFrame per load, keyed by load timestamp in ascending order."""
    spark = rows.sparkSession
    load_paths = _split_by_load(rows, by, new_scratch_path(spark, "loads"))
    return {
        load_time: spark.read.schema(rows.schema).parquet(str(path))
        for load_time, path in load_paths.items()
    }


def deliver_feeds(lake: Lake, feeds: Mapping[str, DataFrame]) -> None:
    """Append entire feeds, keyed by dataset name, to the lake's source folders in parallel."""
    map_parallel(
        lambda dataset: write_parquet(
            feeds[dataset], lake.source(dataset), mode="append"
        ),
        feeds,
    )


def replay(lake: Lake, feeds: Mapping[str, DataFrame]) -> Iterator[datetime]:
    """Replay feeds into the lake's source folders, yielding the load timestamp after each load.

    Each load is delivered by a folder rename, so its files become visible together.
    """

    def stage_feed(dataset: str) -> dict[datetime, StorePath]:
        lake.source(dataset).make_folder()
        return _split_by_load(feeds[dataset], LOAD_TIME, lake.folder("replay", dataset))

    staged_loads = dict(zip(feeds, map_parallel(stage_feed, feeds), strict=True))
    for load_time in sorted(set().union(*staged_loads.values())):
        for dataset, load_paths in staged_loads.items():
            if load_time in load_paths:
                load_paths[load_time].move_to(
                    lake.source(dataset) / f"load-{to_microseconds(load_time)}"
                )
        yield load_time


def _split_by_load(
    rows: DataFrame, by: str, target: StorePath
) -> dict[datetime, StorePath]:
    numbered_df = rows.withColumn("load_number", F.unix_micros(by))
    write_parquet(numbered_df, target, ["load_number"])
    load_numbers = sorted(int(name.partition("=")[2]) for name in target.names())
    return {
        from_microseconds(number): target / f"load_number={number}"
        for number in load_numbers
    }
