"""Data profiling: per-column statistics and frequent values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.sql import column, quoted
from tillstar.sources.frames import create_local_df, union_all

# Wider tables profile several columns per pass to keep the query plan small.
MAX_PASSES = 16


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, exact distinct and blank counts, and max string length, per column.

    Each column is scanned and aggregated in its own pass, so a task holds only one column's
    distinct values for its partition. Materialize `df` first if it is expensive to compute.
    """
    col_indices = range(len(df.columns))
    col_batches = (col_indices[start::MAX_PASSES] for start in col_indices[:MAX_PASSES])
    stats_df = union_all(_compute_column_stats(df, batch) for batch in col_batches)
    col_metadata = [(index, *field) for index, field in enumerate(df.dtypes)]
    columns_df = create_local_df(
        df.sparkSession, col_metadata, "_column int, column_name string, type string"
    )
    # The stats have one row per column, or no rows at all if the table is empty.
    return columns_df.join(F.broadcast(stats_df), "_column", "left").selectExpr(
        "column_name",
        "zeroifnull(row_count) AS row_count",
        "zeroifnull(null_count) AS null_count",
        "zeroifnull(distinct_count) AS distinct_count",
        "if(type = 'string', zeroifnull(blank_count), NULL) AS blank_count",
        "max_length",
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Return the non-null values that occur in at least `min_fraction` of rows, with their counts.

    A frequent-items sketch yields at most `2 / min_fraction` candidates per column, with no false
    negatives. Only the candidates are then counted, so neither pass shuffles the long tail.
    """
    key_cols = ["key_column", "key_value"]
    strings_df = df.select(
        [column(name).cast("string").alias(name) for name in columns]
    )
    sketches_df = strings_df.freqItems(
        [quoted(name) for name in columns], min_fraction / 2
    ).toDF(*columns)
    candidates_df = sketches_df.unpivot([], None, *key_cols).withColumn(
        "key_value", F.explode("key_value")
    )
    total_rows = df.count()
    return (
        strings_df.unpivot([], None, *key_cols)
        .join(F.broadcast(candidates_df), key_cols, "left_semi")
        .groupBy(key_cols)
        .agg(
            F.count("*").alias("estimated_rows"),
            F.lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .where(F.col("estimated_rows") / max(total_rows, 1) >= min_fraction)
    )


def _compute_column_stats(df: DataFrame, col_indices: Sequence[int]) -> DataFrame:
    """Compute statistics for the columns at `col_indices`, keyed by index in `_column`.

    Each cell is unpivoted into a narrow row with one slot per data type, then grouped by value,
    so string statistics are computed once per distinct value.
    """
    selected_fields = {
        index: field for index, field in enumerate(df.dtypes) if index in col_indices
    }
    slot_types = list(
        dict.fromkeys(
            ["string", *(data_type for _, data_type in selected_fields.values())]
        )
    )

    def build_slot_expr(slot_type: str) -> str:
        when_clauses = " ".join(
            f"WHEN {index} THEN {quoted(name) if data_type == slot_type else 'NULL'}"
            for index, (name, data_type) in selected_fields.items()
        )
        return f"CAST(CASE _column {when_clauses} END AS {slot_type}) AS slot_{slot_types.index(slot_type)}"

    exploded_df = df.selectExpr(
        "*", f"explode(array({', '.join(map(str, selected_fields))})) AS _column"
    )
    values_df = exploded_df.selectExpr("_column", *map(build_slot_expr, slot_types))
    is_null = " AND ".join(f"{slot_col} IS NULL" for slot_col in values_df.columns[1:])
    return (
        values_df.groupBy(values_df.columns)
        .agg(F.count("*").alias("cells"))
        .groupBy("_column")
        .agg(
            F.expr("sum(cells) AS row_count"),
            F.expr(f"sum(cells) FILTER (WHERE {is_null}) AS null_count"),
            F.expr(f"count_if(NOT ({is_null})) AS distinct_count"),
            F.expr("sum(cells) FILTER (WHERE trim(slot_0) = '') AS blank_count"),
            F.expr("max(length(slot_0)) AS max_length"),
        )
    )
