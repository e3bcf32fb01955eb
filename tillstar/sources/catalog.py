"""Register Parquet folders in the catalog. Data files are never managed by the catalog.

External folders are registered as external tables. The library's own tables are views over their
folders, since only a view can switch to new files, columns and types atomically.
"""

from pyspark.sql import SparkSession

from tillstar.functions.sql import quote_literal, quoted
from tillstar.sources.files import StorePath, escape_glob
from tillstar.sources.frames import build_alignment_exprs, parse_column_types
from tillstar.sources.versions import BATCH, SIDE, Segment, Version

FOLDER_PROPERTY = "tillstar.folder"
VERSION_PROPERTY = "tillstar.version"


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog schema if it does not exist."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {quote_literal(location)}")


def register_folder(spark: SparkSession, name: str, location: str) -> None:
    """Register Parquet data as an external table, unless the table already exists."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION {quote_literal(location)}"
    )


def register_version(name: str, folder: StorePath, version: Version) -> None:
    """Create or alter a view to point to a table version, without ever dropping the view."""
    spark = folder.spark
    expected_properties = {
        FOLDER_PROPERTY: str(folder),
        VERSION_PROPERTY: str(version.number),
    }
    properties_sql = ", ".join(
        f"{quote_literal(key)} = {quote_literal(value)}"
        for key, value in expected_properties.items()
    )
    if not spark.catalog.tableExists(name):
        if "." in name:
            create_schema(spark, name.rpartition(".")[0], str(folder.parent))
        spark.sql(
            f"CREATE VIEW {name} TBLPROPERTIES ({properties_sql}) AS {_build_version_query(folder, version)}"
        )
    elif not expected_properties.items() <= _get_table_properties(spark, name).items():
        spark.sql(f"ALTER VIEW {name} AS {_build_version_query(folder, version)}")
        spark.sql(f"ALTER VIEW {name} SET TBLPROPERTIES ({properties_sql})")


def get_table_folder(spark: SparkSession, name: str) -> str:
    """Return the folder of a table registered by `register_version`."""
    if folder := _get_table_properties(spark, name).get(FOLDER_PROPERTY):
        return folder
    raise FileNotFoundError(f"{name} was not written by this library")


def _get_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())


def _build_version_query(folder: StorePath, version: Version) -> str:
    """Build the SQL equivalent of `Table.read` for a table version."""

    def build_scan_sql(segment: Segment, glob_suffix: str) -> str:
        base_path = str(folder / segment.name)
        columns = ", ".join(
            build_alignment_exprs(
                parse_column_types(segment.schema), version.schema, recast=True
            )
        )
        relation = f"parquet.{quoted(escape_glob(base_path) + glob_suffix)} WITH (basePath {quote_literal(base_path)})"
        return f"SELECT {columns}, {BATCH} FROM {relation} WHERE {version.live_folders_sql()}"

    stored_sql = " UNION ALL ".join(
        build_scan_sql(s, "") for s in version.segments if s.has_files
    )
    if not stored_sql:
        return (
            f"SELECT {', '.join(build_alignment_exprs({}, version.schema))} WHERE false"
        )
    query = f"SELECT {', '.join(map(quoted, parse_column_types(version.schema)))} FROM ({stored_sql}) stored"
    if not version.is_corrected:
        return query
    correction_scans = (
        build_scan_sql(s, f"/{BATCH}=*/{SIDE}=true")
        for s in version.segments
        if s.has_side
    )
    corrections_sql = " UNION ALL ".join(correction_scans)
    return f"{query} LEFT ANTI JOIN ({corrections_sql}) correction ON {version.superseded_sql()}"
