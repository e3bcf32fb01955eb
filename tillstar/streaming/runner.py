"""Run streams over all available data, and load tables incrementally from other tables.

Spark replays a batch if a run stops before the checkpoint records it, so every batch is passed
with its `Progress`. Tables commit that progress atomically with the data and skip batches they
have already committed, which gives exactly-once semantics.
"""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillstar.sources.files import StorePath
from tillstar.sources.scratch import working_copies
from tillstar.sources.table import Table
from tillstar.sources.versions import Progress

BatchJob = Callable[[DataFrame, Progress], None]

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The state row count is only used for a metric, and tracking it costs a lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(folder: StorePath, schema: StructType | str) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders."""
    reader = folder.spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(str(folder.make_folder()))


def process_available_batches(
    stream_df: DataFrame, state_path: StorePath, job: BatchJob, mode: str = "append"
) -> None:
    """Run `job` on each batch since the checkpoint in `state_path`; raise its errors unwrapped."""
    errors = []

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, so batch 0 of a new checkpoint is not a replay.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        try:
            with working_copies():
                job(batch_df, {query_id: batch_id})
        except Exception as error:
            errors.append(error)
            raise

    try:
        _run(stream_df.writeStream.outputMode(mode).foreachBatch(run_batch), state_path)
    except StreamingQueryException:
        if not errors:
            raise
    if errors:
        raise errors[0]


def write_stream_to_folder(
    stream_df: DataFrame, state_path: StorePath, folder: StorePath
) -> StreamingQuery:
    """Append a stream to a Parquet folder using Spark's built-in exactly-once file sink."""
    writer = (
        stream_df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", str(folder))
    )
    return _run(writer, state_path)


def process_table_appends(table: Table, state_path: StorePath, job: BatchJob) -> None:
    """Stream a table's newly loaded rows to `job`, as they were originally loaded."""
    if table.exists():
        process_available_batches(table.stream_loads(), state_path, job)


def write_updates_to_table(
    stream_df: DataFrame, state_path: StorePath, table: Table
) -> None:
    """Append an aggregation's updates to a table, using RocksDB for keyed, on-disk state."""

    def run_batch(batch_df: DataFrame, progress: Progress) -> None:
        if table.begin(progress):
            table.append(batch_df, progress)
        else:
            # State is only saved when the batch is evaluated, so replays must be evaluated too.
            batch_df.write.format("noop").mode("append").save()

    conf = stream_df.sparkSession.conf
    original_settings = {name: conf.get(name, None) for name in ROCKSDB_STATE_SETTINGS}
    try:
        for name, value in ROCKSDB_STATE_SETTINGS.items():
            conf.set(name, value)
        process_available_batches(stream_df, state_path, run_batch, "update")
    finally:
        for name, value in original_settings.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def process_incrementally(source: Table, target: Table, job: BatchJob) -> None:
    """Run `job`, which writes to `target`, on the rows loaded into `source` since its last write.

    The offset is stored in `target` itself, so no checkpoint is needed.
    """
    unprocessed_df, progress = read_unprocessed_rows(source, target)
    if unprocessed_df is None:
        target.register()
    else:
        with working_copies():
            job(unprocessed_df, progress)


def read_unprocessed_rows(
    source: Table, target: Table
) -> tuple[DataFrame | None, Progress]:
    """Return any rows from `source` appends and overwrites past `target`'s offset, with progress."""
    offset = target.version().progress.get(source.label, 0)
    version = source.version()
    return source.read_loads(offset, version), {source.label: version.number}


def _run(writer: DataStreamWriter, state_path: StorePath) -> StreamingQuery:
    writer = writer.option("checkpointLocation", str(state_path / "checkpoint"))
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return query
