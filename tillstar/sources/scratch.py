"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillstar.jvm import get_file_system, hadoop_path
from tillstar.sources.files import StorePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Each application's scratch folder, keyed by (application ID, shared folder).
_app_scratch_folders: dict[tuple[str, str], str] = {}
# Tracks only paths generated and written by `materialize`, so `release` deletes nothing else.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_materialization_scope: ContextVar[list[DataFrame] | None] = ContextVar(
    "working_copies", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> StorePath:
    """Return a unique path under the shared checkpoint folder, deleted on application exit."""
    shared_folder = _get_shared_folder(spark)
    cache_key = spark.sparkContext.applicationId, shared_folder
    if cache_key not in _app_scratch_folders:
        _app_scratch_folders[cache_key] = str(
            StorePath(spark, shared_folder).make_temporary_folder("tillstar")
        )
    return (
        StorePath(spark, _app_scratch_folders[cache_key])
        / f"{prefix}-{uuid4().hex[:16]}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to avoid recomputation.

    This truncates lineage like `checkpoint()`, but uses Parquet so that later reads benefit from
    column pruning and the planner has accurate size statistics.
    """
    path = str(new_scratch_path(rows.sparkSession, "step"))
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    if (scope := _materialization_scope.get()) is not None:
        scope.append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results no longer in use. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            spark = df.sparkSession
            get_file_system(spark, path).delete(hadoop_path(spark, path), True)


@contextmanager
def working_copies() -> Iterator[None]:
    """Release all DataFrames materialized in this context on exit, e.g. after a micro-batch."""
    materialized_dfs: list[DataFrame] = []
    token = _materialization_scope.set(materialized_dfs)
    try:
        yield
    finally:
        _materialization_scope.reset(token)
        release(*materialized_dfs)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return "file://" + tempfile.gettempdir()
