"""Register shared functions for use in Spark SQL.

Each registration replaces any existing definition and returns the function name. Functions are
temporary (session-scoped), or persisted in the catalog if `schema` is given. Spark inlines SQL
UDFs into the query plan, so they add no overhead and do not block predicate pushdown.
"""

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import DISCOUNT_FACTOR


def register_discount(spark: SparkSession, schema: str | None = None) -> str:
    """Register `discounted(price)`, which applies the standard discount."""
    definition = f"(price DOUBLE) RETURNS DOUBLE RETURN price * {DISCOUNT_FACTOR}D"
    return _create_function(spark, schema, "discounted", definition)


def register_upper_brand(spark: SparkSession, schema: str | None = None) -> str:
    """Register `upper_brand(brand)`, which uppercases with a Unicode collation to ignore the JVM locale."""
    body = "collate(upper(collate(brand, 'UNICODE')), 'UTF8_BINARY')"
    return _create_function(
        spark, schema, "upper_brand", f"(brand STRING) RETURNS STRING RETURN {body}"
    )


def register_upper_brand_python(spark: SparkSession) -> str:
    """Register `upper_brand_python(brand)`, a pandas UDF that uppercases using Python's rules.

    Use this as a template for formatters that SQL cannot express. Python UDFs are session-scoped.
    """

    @F.pandas_udf("string")
    def upper_brand_python(brands: pd.Series) -> pd.Series:
        return brands.str.upper()

    spark.udf.register("upper_brand_python", upper_brand_python)
    return "upper_brand_python"


def register_orders_of_year(
    spark: SparkSession, fact_table: str, schema: str | None = None
) -> str:
    """Register the table function `orders_of_year(year)`, which filters `fact_table` by year.

    Spark only resolves table functions by unqualified name, so a persistent one requires
    `USE schema` first. If `schema` is given, also create the view `schema.orders_by_year`, which
    can be filtered by year instead.
    """
    definition = (
        "(wanted_year DOUBLE) RETURNS TABLE (order_id STRING, year DOUBLE) "
        f"RETURN SELECT order_id, year FROM {fact_table} WHERE year = wanted_year"
    )
    _create_function(spark, schema, "orders_of_year", definition)
    if schema:
        columns = "CAST(order_id AS STRING) AS order_id, CAST(year AS DOUBLE) AS year"
        view = f"{schema}.orders_by_year"
        ddl_command = "ALTER" if spark.catalog.tableExists(view) else "CREATE"
        spark.sql(f"{ddl_command} VIEW {view} AS SELECT {columns} FROM {fact_table}")
    return "orders_of_year"


def register_functions(
    spark: SparkSession, fact_table: str, schema: str | None = None
) -> list[str]:
    """Register all SQL UDFs, skipping the table function if `fact_table` does not exist yet."""
    names = [register_discount(spark, schema), register_upper_brand(spark, schema)]
    if spark.catalog.tableExists(fact_table):
        names.append(register_orders_of_year(spark, fact_table, schema))
    return names


def _create_function(
    spark: SparkSession, schema: str | None, name: str, definition: str
) -> str:
    function_type, name = (
        ("FUNCTION", f"{schema}.{name}") if schema else ("TEMPORARY FUNCTION", name)
    )
    spark.sql(f"CREATE OR REPLACE {function_type} {name}{definition}")
    return name
