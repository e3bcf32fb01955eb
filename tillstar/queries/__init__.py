"""Jobs and reports, each called as `query(spark, archive)` on a directory of archived feeds.

Queries that write tables create a new lake under `spark.checkpoint.dir` and return the data read
back from it. The `sql` directory holds independent DuckDB queries for the expected results.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "silver",
    "customers",
    "products",
    "orders",
    "streams",
    "lakehouse",
    "quality",
    "reports",
    "models",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of all query modules, keyed by name."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_expected_sql(name: str) -> str | None:
    """Return DuckDB SQL for a query's expected result, or None if it has no SQL equivalent.

    Columns whose exact values are unspecified are omitted.
    """
    sql_file = resources.files(__name__) / "sql" / f"{name}.sql"
    return with_shared_ctes(sql_file.read_text()) if sql_file.is_file() else None


def with_shared_ctes(sql: str) -> str:
    """Prepend the shared CTEs to make a SQL statement self-contained."""
    ctes = (resources.files(__name__) / "sql" / "shared_terms.sql").read_text()
    return f"{ctes}SELECT * FROM (\n{sql})"
