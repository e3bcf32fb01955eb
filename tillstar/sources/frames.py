"""Helpers for aligning DataFrames to a schema and creating them from small driver-side data."""

from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegralType,
    MapType,
    StructField,
    StructType,
    TimestampType,
)

from tillstar.functions.sql import column, quoted


@lru_cache(maxsize=1_024)
def parse_schema(schema: str) -> tuple[StructField, ...]:
    """Parse a DDL schema string into its fields."""
    return tuple(StructType.fromDDL(schema))


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema string into a mapping of column names to SQL types."""
    return get_field_types(parse_schema(schema))


def get_field_types(fields: Iterable[StructField]) -> dict[str, str]:
    """Map each field name to its SQL type."""
    return {field.name: to_sql_type(field.dataType) for field in fields}


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, which embeds the rows in the plan and avoids Python workers."""
    spark_schema = StructType(list(parse_schema(schema)))
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return align_to_schema(spark.range(0).where("false").select(), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def add_missing_columns(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Add the columns of `reference_df` that are missing from `df`, filled with nulls."""
    if set(reference_df.columns) <= set(df.columns):
        return df
    return df.unionByName(reference_df.where("false"), allowMissingColumns=True)


def get_lower_bounds(df: DataFrame, column_names: Sequence[str]) -> list[Column]:
    """Return the minimum of each integer or timestamp column as a literal.

    The bound is null (unknown) for other types and for columns that are empty or contain nulls.
    """

    def build_min_expr(name: str) -> Column:
        expr = column(name)
        data_type = df.select(column(name)).schema[0].dataType
        if data_type == TimestampType():
            expr = F.unix_micros(expr)
        elif not isinstance(data_type, IntegralType):
            expr = F.lit(None).cast("bigint")
        # Wrap in a struct so that nulls sort first instead of being ignored.
        return F.min(F.struct(expr.alias("value")))["value"]

    def to_literal(name: str, min_value: int | None) -> Column:
        is_timestamp = df.select(column(name)).schema[0].dataType == TimestampType()
        return (
            F.timestamp_micros(F.lit(min_value)) if is_timestamp else F.lit(min_value)
        )

    return list(
        map(
            to_literal, column_names, df.agg(*map(build_min_expr, column_names)).first()
        )
    )


def nullify_columns(
    df: DataFrame, column_names: Iterable[str], condition: Column
) -> DataFrame:
    """Set the given columns to null where `condition` is true. Nulls are cheap to shuffle."""
    keep_value = ~condition.eqNullSafe(True)
    return df.withColumns(
        {name: F.when(keep_value, column(name)) for name in column_names}
    )


def align_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match `schema` exactly, filling missing columns with nulls."""
    source_types = get_field_types(df.schema)
    if list(source_types.items()) == list(parse_column_types(schema).items()):
        return df
    return df.selectExpr(build_alignment_exprs(source_types, schema))


def build_alignment_exprs(
    source_types: Mapping[str, str], schema: str, recast: bool = False
) -> list[str]:
    """Build the SQL expressions that align the columns in `source_types` to `schema`."""

    def build_column_expr(name: str, data_type: str) -> str:
        if source_types.get(name) == data_type and not recast:
            return quoted(name)
        return f"CAST({quoted(name) if name in source_types else 'NULL'} AS {data_type}) {quoted(name)}"

    return [build_column_expr(*field) for field in parse_column_types(schema).items()]


def to_sql_type(data_type: DataType) -> str:
    """Format a type like `simpleString`, quoting nested field names so it can be parsed back."""
    match data_type:
        case StructType():
            fields = (
                f"{quoted(field.name)}:{to_sql_type(field.dataType)}"
                for field in data_type
            )
            return f"struct<{','.join(fields)}>"
        case ArrayType():
            return f"array<{to_sql_type(data_type.elementType)}>"
        case MapType():
            return f"map<{to_sql_type(data_type.keyType)},{to_sql_type(data_type.valueType)}>"
    return data_type.simpleString()
