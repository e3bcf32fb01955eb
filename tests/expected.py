"""Compare Spark results with expected rows, or with DuckDB results over the same files."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.table import Table


def day(day_of_month: int) -> datetime:
    """Return local midnight on the given day of January 2024."""
    return datetime(2024, 1, day_of_month).astimezone()


def assert_rows_equal(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, in any order. NaNs compare equal."""

    def normalize_rows(rows: DataFrame | Iterable[tuple]) -> list[str]:
        return sorted(
            repr(
                [
                    value.astimezone() if isinstance(value, datetime) else value
                    for value in row
                ]
            )
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        )

    assert normalize_rows(actual) == normalize_rows(expected)


@contextmanager
def rows_written(table: Table) -> Iterator[list[int]]:
    """Count the rows a `with` block writes to a table, asserting existing files are unchanged."""

    def get_file_mtimes() -> dict[Path, int]:
        parquet_files = Path(urlparse(str(table.path)).path).rglob("*.parquet")
        return {file: file.stat().st_mtime_ns for file in parquet_files}

    before, row_counts = get_file_mtimes(), []
    yield row_counts
    assert before.items() <= get_file_mtimes().items()
    row_counts.append(
        sum(
            pq.read_metadata(file).num_rows
            for file in get_file_mtimes().keys() - before
        )
    )


@contextmanager
def bytes_shuffled(spark: SparkSession) -> Iterator[list[int]]:
    """Measure the size of the shuffle files left by a `with` block in a local session."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    before, shuffle_bytes = list_shuffle_files(), [0]
    yield shuffle_bytes
    for file in list_shuffle_files() - before:
        with suppress(FileNotFoundError):
            shuffle_bytes[0] += file.stat().st_size


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Avoids `explain`, since capturing stdout is not thread-safe."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def connect_duckdb(archive: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each feed in the archive."""
    conn = duckdb.connect(config={"threads": 2})
    conn.execute("SET TimeZone = 'UTC'")
    for feed in Path(archive).glob("*.parquet"):
        files = feed / "*.parquet" if feed.is_dir() else feed
        conn.execute(f"CREATE VIEW {feed.stem} AS FROM read_parquet('{files}')")
    return conn


def assert_matches_sql(actual: pa.Table, sql: str, archive: Path | str) -> None:
    """Assert that types and rows, including duplicates, match on the columns `sql` selects."""
    with connect_duckdb(archive) as conn:
        conn.execute(f"CREATE TABLE expected AS {sql}")
        expected = conn.table("expected")
        conn.register("actual", actual.select(expected.columns))
        assert conn.table("actual").types == expected.types
        missing = conn.sql("FROM expected EXCEPT ALL FROM actual").fetchall()
        unexpected = conn.sql("FROM actual EXCEPT ALL FROM expected").fetchall()
    assert not (missing or unexpected), (
        f"{len(missing)} rows are missing, such as {sorted(missing, key=repr)[:3]}; "
        f"{len(unexpected)} are surplus, such as {sorted(unexpected, key=repr)[:3]}"
    )
