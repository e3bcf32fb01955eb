"""SparkSession builder with default settings tuned for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tillstar.jvm import suppress_warnings

# These settings only affect performance and output portability, not query results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A run generates more classes than the default cache holds, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression slows down the planning of each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# This logger prints a harmless stack trace whenever a path is a glob pattern.
NOISY_LOGGER = "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("tillstar").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    suppress_warnings(spark, NOISY_LOGGER)
    return spark
