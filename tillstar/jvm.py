"""Wrappers for the Spark Scala and Hadoop APIs that PySpark does not expose.

All direct JVM access lives in this module, so check it after upgrading Spark.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    """Convert a path string to a Hadoop `Path`."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def get_file_system(spark: SparkSession, path: str) -> JavaObject:
    """Return the Hadoop `FileSystem` for a path, configured with the session's credentials."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path(spark, path).getFileSystem(hadoop_conf)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by `explain("cost")`. It uses file sizes, so no job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """`spark.sql.autoBroadcastJoinThreshold` in bytes; negative if broadcasts are switched off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def suppress_warnings(spark: SparkSession, logger_name: str) -> None:
    """Set a Spark logger's level to ERROR."""
    configurator = getattr(
        spark._jvm, "org.apache.logging.log4j.core.config.Configurator"
    )
    configurator.setLevel(logger_name, "ERROR")
