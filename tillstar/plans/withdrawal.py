"""Roll back a bad load from silver and gold after later loads have been applied."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators import scd1, scd2
from tillstar.operators.merge import (
    filter_by_keys,
    exclude_keys,
    get_unmatched_rows,
    update_table,
)
from tillstar.operators.scd2 import END, START
from tillstar.operators.skew import equi_join, lookup_join
from tillstar.plans import customers, orders, products
from tillstar.plans.lakehouse import Stage, run_lakehouse
from tillstar.plans.tables import DATASETS, RetailLake
from tillstar.sources.delivery import LOAD_TIME, SEQUENCE, SOURCE_FILE
from tillstar.sources.frames import create_local_df, union_all
from tillstar.sources.scratch import materialize
from tillstar.sources.table import Table
from tillstar.threads import map_parallel, run_parallel

ID_COLUMNS = {"orders": orders.ID, "customers": customers.ID, "products": products.ID}
_IS_AFFECTED = "_concerned"


def roll_back_load(lake: RetailLake, loaded_at: datetime) -> DataFrame:
    """Roll back a load from silver and gold, and return the gold rows that changed.

    Bronze retains the load and identifies the affected IDs; only those are rebuilt from silver.
    The fact table is written before the dimensions to avoid orphaned foreign keys.
    If interrupted, call again to complete the rollback.
    """
    run_lakehouse(lake, DATASETS, stages=[Stage.SILVER, Stage.DIMENSIONS, Stage.FACT])
    in_load = F.col(LOAD_TIME).eqNullSafe(loaded_at)
    if lake.withdrawn_loads.read().where(in_load).isEmpty():
        lake.withdrawn_loads.append(
            create_local_df(lake.spark, [(loaded_at,)], "loaded_at timestamp")
        )

    def delete_load_rows(table: Table) -> None:
        if not table.read().where(in_load).isEmpty():
            update_table(table, lambda df: df.where(~in_load))

    def get_affected_ids(dataset: str) -> DataFrame:
        ids_df = lake.bronze(dataset).read().where(in_load).select(ID_COLUMNS[dataset])
        return materialize(ids_df.dropna().distinct())

    def get_remaining_rows(dataset: str) -> DataFrame:
        flagged_df = _flag_affected_rows(
            lake.silver(dataset).read(), affected_ids[dataset], F.lit(False)
        )
        return materialize(flagged_df.where(_IS_AFFECTED).drop(_IS_AFFECTED))

    map_parallel(delete_load_rows, [*map(lake.silver, DATASETS), lake.product_stage])
    affected_ids = dict(
        zip(DATASETS, map_parallel(get_affected_ids, DATASETS), strict=True)
    )
    remaining_rows = dict(
        zip(DATASETS, map_parallel(get_remaining_rows, DATASETS), strict=True)
    )
    before_df = _get_gold_lineage(lake, affected_ids)

    customers_df = _rebuild_customers(
        lake.dim_customers.read(),
        affected_ids["customers"],
        remaining_rows["customers"],
    )
    products_df = _rebuild_products(
        lake.dim_products.read(), affected_ids["products"], remaining_rows["products"]
    )
    customers_df, products_df = map_parallel(materialize, [customers_df, products_df])

    def rebuild_fact(existing_df: DataFrame) -> DataFrame:
        uncorrected_df = lake.fact_orders.read_uncorrected()
        flagged_df = _flag_affected_rows(
            existing_df, affected_ids["orders"], in_load, uncorrected_df
        )
        retained_df = flagged_df.where(~F.col(_IS_AFFECTED)).drop(_IS_AFFECTED)
        new_lookups = orders.build_dimension_lookups(customers_df, products_df)
        old_lookups = orders.build_dimension_lookups(
            lake.dim_customers.read(), lake.dim_products.read()
        )
        for old, new in zip(old_lookups, new_lookups, strict=True):
            removed_keys_df = get_unmatched_rows(
                old.pairs(), new.entries, [old.natural]
            ).toDF("_gone", old.key)
            key_resets = {
                old.key: F.when(F.col("_gone").isNull(), F.col(old.key)),
                old.waiting: F.coalesce("_gone", old.waiting),
            }
            retained_df = lookup_join(
                retained_df,
                materialize(removed_keys_df),
                [old.key],
                skew_of=uncorrected_df,
            )
            retained_df = retained_df.withColumns(key_resets).drop("_gone")
        return union_all(
            [
                retained_df,
                orders.build_latest_facts(remaining_rows["orders"], new_lookups),
            ]
        )

    update_table(lake.fact_orders, rebuild_fact)
    run_parallel(
        lambda: update_table(lake.dim_customers, lambda _: customers_df),
        lambda: update_table(lake.dim_products, lambda _: products_df),
    )
    return _diff_gold_rows(before_df, _get_gold_lineage(lake, affected_ids))


def _flag_affected_rows(
    df: DataFrame,
    ids_df: DataFrame,
    heuristic: Column,
    superset_df: DataFrame | None = None,
) -> DataFrame:
    """Add an `_IS_AFFECTED` column that is true where the row's ID is in `ids_df`.

    The IDs must be distinct and non-null, and the `heuristic` predicate must never be null.
    Only IDs are shuffled to find where the heuristic is wrong. As long as there are few such
    overrides, the full rows are not shuffled. `superset_df` is a cheaper DataFrame to read that
    contains every row of `df`.
    """
    superset_df = df if superset_df is None else superset_df
    predicted_df = superset_df.select(*ids_df.columns, heuristic.alias("_guess"))
    joined_df = lookup_join(
        predicted_df, ids_df.withColumn("_listed", F.lit(True)), ids_df.columns
    )
    is_affected = F.col("_listed").isNotNull()
    mismatched_df = joined_df.where(F.col("_guess") != is_affected)
    overrides_df = materialize(
        mismatched_df.select(
            *ids_df.columns, is_affected.alias(_IS_AFFECTED)
        ).distinct()
    )
    flagged_df = lookup_join(df, overrides_df, ids_df.columns, skew_of=superset_df)
    return flagged_df.withColumn(
        _IS_AFFECTED, F.coalesce(F.col(_IS_AFFECTED), heuristic)
    )


def _rebuild_customers(
    existing_df: DataFrame, ids_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    identity_df = existing_df.select(
        customers.KEY, customers.ID, scd1.CREATED, scd1.UPDATED
    )
    attributes_df = customers.get_latest_customers(silver_df).drop(
        LOAD_TIME, SOURCE_FILE
    )
    return union_all(
        [
            exclude_keys(existing_df, ids_df),
            identity_df.join(attributes_df, customers.ID),
        ]
    )


def _rebuild_products(
    existing_df: DataFrame, ids_df: DataFrame, silver_df: DataFrame
) -> DataFrame:
    versions_df = products.prepare_product_changes(silver_df).drop(
        LOAD_TIME, SOURCE_FILE
    )
    rebuilt_df = scd2.build_history(versions_df, [products.ID], [SEQUENCE])
    return union_all([exclude_keys(existing_df, ids_df), rebuilt_df])


def _get_gold_lineage(
    lake: RetailLake, ids_by_dataset: dict[str, DataFrame]
) -> DataFrame:
    """Return the gold rows for the given IDs, each with its source record's sequence number."""
    gold_tables = zip(
        ID_COLUMNS,
        [lake.fact_orders, lake.dim_customers, lake.dim_products],
        strict=True,
    )
    return union_all(
        filter_by_keys(table.read(), ids_by_dataset[name]).select(
            F.lit(name).alias("dataset"),
            F.col(ID_COLUMNS[name]).cast("string").alias("record_id"),
            SEQUENCE,
            *([START, END] if name == "products" else []),
        )
        for name, table in gold_tables
    )


def _diff_gold_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    join_keys = ["dataset", "record_id", START]
    old_df = before_df.withColumnsRenamed({SEQUENCE: "old_seq_no", END: "_old_end"})
    new_df = after_df.withColumnRenamed(SEQUENCE, "new_seq_no")
    outcome = (
        F.when(F.col("new_seq_no").isNull(), "removed")
        .when(F.col("new_seq_no") != F.col("old_seq_no"), "restored")
        .when(~F.col(END).eqNullSafe(F.col("_old_end")), "extended")
    )
    return (
        equi_join(old_df, new_df, join_keys, "left", null_safe=True)
        .select(*join_keys, outcome.alias("outcome"), "old_seq_no", "new_seq_no", END)
        .where("outcome IS NOT NULL")
    )
