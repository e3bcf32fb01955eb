"""Write compressed Parquet files, using concurrent writers to avoid sorting by partition."""

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.files import StorePath

# Every row is stored once per layer, which justifies stronger compression than the default.
COMPRESSION_CODEC = "zstd"
CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Each open file has its own buffers. Past this limit, a task sorts its remaining rows instead.
MAX_CONCURRENT_WRITERS = 16

_lock = Lock()
# Number of active writes that rely on the config override, keyed by session id.
_active_writes: Counter[int] = Counter()


def write_parquet(
    df: DataFrame,
    folder: StorePath,
    partition_cols: Sequence[str] = (),
    mode: str | None = None,
) -> None:
    """Write `df` as Parquet, partitioned by `partition_cols`. Row order is not guaranteed.

    Concurrent writers avoid Spark's default sort by partition, which spills on full-sized splits.
    """
    with _enable_concurrent_writers(df.sparkSession):
        df.write.parquet(str(folder), mode, list(partition_cols), COMPRESSION_CODEC)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers until the session's last active write ends, unless already set."""
    with _lock:
        owns_setting = (
            id(spark) in _active_writes
            or spark.conf.get(CONCURRENT_WRITERS_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(CONCURRENT_WRITERS_SETTING, MAX_CONCURRENT_WRITERS)
            _active_writes[id(spark)] += 1
    try:
        yield
    finally:
        with _lock:
            if owns_setting:
                _active_writes[id(spark)] -= 1
                if not _active_writes[id(spark)]:
                    del _active_writes[id(spark)]
                    spark.conf.unset(CONCURRENT_WRITERS_SETTING)
