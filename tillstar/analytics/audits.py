"""Data quality audits for the source feeds and the stored fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.rescued import RESCUED_DATA_COLUMN, rescued_keys, rescued_text
from tillstar.functions.text import parse_number_sql
from tillstar.functions.times import utc_date, utc_year
from tillstar.operators.scd1 import build_change_log
from tillstar.operators.skew import lookup_join
from tillstar.plans import customers, products
from tillstar.plans.orders import current_orders
from tillstar.plans.silver import ORDER_RECORD_COLUMNS
from tillstar.sources.delivery import SEQUENCE


def reconcile(
    bronze_df: DataFrame, keys: Sequence[str], required_cols: Sequence[str] = ()
) -> DataFrame:
    """Break down the bronze row count into duplicate, rejected, superseded and gold rows.

    A row is rejected if any column in `keys` or `required_cols` is null.
    """
    is_valid_expr = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, *required_cols))
    )
    key_counts_df = bronze_df.groupBy(*keys, is_valid_expr.alias("is_valid")).agg(
        F.count("*").alias("rows"), F.count_distinct(SEQUENCE).alias("sent")
    )
    row_count = F.col("rows")
    distinct_count = F.col("sent")
    is_valid = F.col("is_valid")
    metrics = {
        "bronze_rows": row_count,
        "copy_rows": row_count - distinct_count,
        "rejected_rows": F.when(~is_valid, distinct_count),
        "superseded_rows": F.when(is_valid, distinct_count - 1),
        "gold_rows": F.when(is_valid, 1),
    }
    return key_counts_df.agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items())
    )


def audit_fact_keys(
    fact_df: DataFrame, dim_customers_df: DataFrame, dim_products_df: DataFrame
) -> DataFrame:
    """Count a fact table's null foreign keys, orphaned foreign keys and duplicate orders per year."""
    dimensions = {
        "customer": (customers.KEY, dim_customers_df.select(customers.KEY)),
        "product": (products.KEY, dim_products_df.select(products.ID).distinct()),
    }
    joined_df, count_exprs = fact_df, []
    for name, (key, dim_keys_df) in dimensions.items():
        match_flag = F.col(f"has_{name}")
        lookup_df = dim_keys_df.toDF(key).withColumn(f"has_{name}", F.lit(True))
        joined_df = lookup_join(joined_df, lookup_df, [key], skew_of=fact_df)
        count_exprs += [
            F.count_if(F.col(key).isNull()).alias(f"null_{name}_keys"),
            F.count_if(F.col(key).isNotNull() & match_flag.isNull()).alias(
                f"dangling_{name}_keys"
            ),
        ]
    duplicate_count = F.count("order_id") - F.count_distinct("order_id")
    return joined_df.groupBy(utc_year("order_date").alias("year")).agg(
        F.count("*").alias("row_count"),
        *count_exprs,
        duplicate_count.alias("surplus_rows"),
    )


def audit_late_arrivals(orders_df: DataFrame) -> DataFrame:
    """Count new, updated and stale orders per load, with their median and maximum age in days.

    The exact median is computed from a histogram of ages to avoid sorting an entire load.
    """
    age_days = F.datediff(utc_date("loaded_at"), utc_date("order_date"))
    order_loads_df = (
        orders_df.where(F.col("order_id").isNotNull())
        .groupBy("order_id", "loaded_at")
        .agg(F.max(SEQUENCE).alias("newest"), F.max_by(age_days, SEQUENCE).alias("age"))
    )
    # After aggregation, each order has one row per load.
    order_window = Window.partitionBy("order_id").orderBy("loaded_at")
    prior_loads_window = order_window.rowsBetween(Window.unboundedPreceding, -1)
    age_histogram_df = (
        order_loads_df.withColumn("before", F.max("newest").over(prior_loads_window))
        .groupBy("loaded_at", "age")
        .agg(
            F.count("age").alias("dated"),
            F.count_if(F.col("before").isNull()).alias("new_orders"),
            F.count_if(F.col("before") <= F.col("newest")).alias("updated_orders"),
            F.count_if(F.col("before") > F.col("newest")).alias("stale_orders"),
        )
    )
    load_window = Window.partitionBy("loaded_at")
    midpoint_offset = 2 * F.sum("dated").over(load_window.orderBy("age")) - F.sum(
        "dated"
    ).over(load_window)
    lower_median = F.min(F.when(F.col("past_half") >= 0, F.col("age")))
    upper_median = F.min(F.when(F.col("past_half") > 0, F.col("age")))
    return (
        age_histogram_df.withColumn("past_half", midpoint_offset)
        .groupBy("loaded_at")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("new_orders", "updated_orders", "stale_orders")
            ),
            ((lower_median + upper_median) / 2).alias("median_age_days"),
            F.max("age").alias("max_age_days"),
        )
    )


def count_corrections(orders_df: DataFrame) -> DataFrame:
    """Count corrections to existing orders per load and field, including changes from and to null."""
    tracked_cols = [name for name in ORDER_RECORD_COLUMNS if name != "order_id"]
    valid_df = orders_df.where(F.col("order_id").isNotNull())
    return (
        build_change_log(valid_df, ["order_id"], "loaded_at", SEQUENCE, tracked_cols)
        .groupBy("loaded_at", "attribute")
        .agg(
            F.count("*").alias("corrected_orders"),
            F.count_if(F.col("old_value").isNull()).alias("filled_in"),
            F.count_if(F.col("new_value").isNull()).alias("emptied"),
        )
    )


def summarize_rescued_fields(bronze_df: DataFrame) -> DataFrame:
    """Return the row count, file count and first and last load time of each rescued field.

    Unparseable text is reported under a null field name.
    """
    field_names = F.coalesce(rescued_keys(), F.array(F.lit(None).cast("string")))
    return (
        bronze_df.where(F.col(RESCUED_DATA_COLUMN).isNotNull())
        .select(F.explode(field_names).alias("field_name"), "source_file", "loaded_at")
        .groupBy("field_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def recover_amounts(bronze_orders_df: DataFrame) -> DataFrame:
    """Return orders with a null amount, parsing it from rescued data where unambiguous."""
    is_amount_null = F.col("total_amount").isNull()
    # Extract the rescued text only for null amounts to keep the shuffle small.
    with_rescued_df = bronze_orders_df.withColumn(
        "rescued_text", F.when(is_amount_null, rescued_text("total_amount"))
    )
    raw_amount = F.col("rescued_text")
    parsed_amount = F.expr(parse_number_sql("rescued_text"))
    outcome = (
        F.when(parsed_amount.isNotNull(), "recovered")
        .when(raw_amount.isNotNull(), "unreadable")
        .otherwise("absent")
    )
    return (
        current_orders(with_rescued_df)
        .where(is_amount_null)
        .select(
            "order_id",
            raw_amount,
            parsed_amount.alias("recovered_amount"),
            outcome.alias("outcome"),
        )
    )
