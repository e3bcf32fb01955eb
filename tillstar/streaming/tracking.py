"""Track a feed's schema evolution across loads without ingesting its data.

Field metadata stays in Spark tables, so this scales to feeds that use data values as field names.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.json_fields import NESTED
from tillstar.functions.text import INTEGER_TYPES
from tillstar.sources.datasets import Dataset
from tillstar.sources.delivery import Delivery
from tillstar.sources.frames import union_all
from tillstar.sources.lake import Lake
from tillstar.sources.records import Records
from tillstar.sources.schemas import NUMERIC_TYPES
from tillstar.sources.table import Table
from tillstar.sources.versions import Progress
from tillstar.streaming.arrivals import drain_files
from tillstar.streaming.runner import process_incrementally

SCHEMA_HISTORY_SCHEMA = """
    loaded_at timestamp, field_name string, data_type string, status string, seen array<string>
"""


def get_schema_history_table(lake: Lake, dataset_name: str) -> Table:
    """Return the table of each field's `seen` types, common type and change status per load."""
    return Table(lake.folder("schemas", dataset_name), schema=SCHEMA_HISTORY_SCHEMA)


def track_schema(lake: Lake, dataset: Dataset, loaded_at: datetime) -> None:
    """Merge the fields of newly arrived files into the schema and append it to the history."""
    fields_table = Table(lake.folder("fields", dataset.name))
    history_table = get_schema_history_table(lake, dataset.name)

    def append_field_types(records: Records, _: Delivery, progress: Progress) -> None:
        fields_table.append(
            records.field_types().select("field_name", "found_type"), progress
        )

    def update_history(fields_df: DataFrame, progress: Progress) -> None:
        base = history_table.version()
        previous_df = (
            history_table.read_loads(base.number - 1, base)
            if base.number
            else history_table.read(base)
        )
        known_types_df = previous_df.selectExpr(
            "field_name", "data_type", "explode_outer(seen) AS found_type"
        )
        merged_df = (
            union_all([known_types_df, fields_df])
            .groupBy("field_name")
            .agg(
                F.max("data_type").alias("was"),
                F.collect_set("found_type").alias("seen"),
            )
        )
        old_type = F.col("was")
        new_type = _resolve_common_type(F.col("seen"))
        status = (
            F.when(old_type.isNull(), "added")
            .when(old_type == new_type, "same")
            .otherwise("retyped")
        )
        columns = {
            "loaded_at": F.lit(loaded_at),
            "data_type": new_type,
            "status": status,
        }
        history_table.amend(
            base, merged_df.withColumns(columns).select(previous_df.columns), progress
        )

    drain_files(lake, dataset, fields_table, append_field_types, loaded_at)
    process_incrementally(fields_table, history_table, update_history)


def _resolve_common_type(seen_types: Column) -> Column:
    def contains_only(types: tuple[str, ...]) -> Column:
        return (F.size(seen_types) > 0) & (
            F.size(F.array_except(seen_types, F.lit(list(types)))) == 0
        )

    return (
        F.when(contains_only(INTEGER_TYPES), "long")
        .when(contains_only(NUMERIC_TYPES), "double")
        .when(
            (F.size(seen_types) == 1) & ~F.array_contains(seen_types, NESTED),
            F.get(seen_types, 0),
        )
        .otherwise("string")
    )
