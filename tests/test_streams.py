"""Tests for stream crash recovery and idempotent batch replay."""

from functools import partial
from math import nan
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from tests.expected import assert_rows_equal, day, rows_written
from tests.feeds import (
    ORDERS_SCHEMA,
    customer,
    create_customers_df,
    order,
    create_orders_df,
    product,
    create_products_df,
)
from tests.stops import SimulatedCrash, corrupt_parquet_pages, crash_once_after
from tillstar.operators.merge import update_table
from tillstar.plans import customers, orders, products, silver
from tillstar.plans.revenue import DailyRevenue
from tillstar.sources.table import Table
from tillstar.streaming.gate import QualityGate
from tillstar.streaming.runner import (
    process_available_batches,
    process_table_appends,
    write_stream_to_folder,
    read_parquet_stream,
)


@pytest.fixture
def stream_with_stops(lake, monkeypatch):
    """Return a runner that streams each batch, crashes after the first write and restarts."""

    def run(process_batch, *batches):
        for batch_df in batches:
            batch_df.write.parquet(str(lake.source("feed")), "append")
            stream_df = read_parquet_stream(lake.source("feed"), batch_df.schema)
            crash_once_after(monkeypatch, Table, "amend")
            with pytest.raises(SimulatedCrash):
                process_available_batches(stream_df, lake.state("feed"), process_batch)
            process_available_batches(stream_df, lake.state("feed"), process_batch)

    return run


def test_surrogate_keys_are_stable_and_increase_for_new_customers(
    spark, lake, stream_with_stops
):
    loads = [[customer("z", 1)], [customer("a", 2), customer("z", 3, city="Bree")]]
    batches = [
        silver.clean_customers(create_customers_df(spark, *rows)) for rows in loads
    ]
    key_snapshots = []
    for batch_df in batches:
        stream_with_stops(partial(customers.upsert_dim_customers, lake), batch_df)
        key_snapshots.append(
            dict(
                lake.dim_customers.read().select(customers.ID, customers.KEY).collect()
            )
        )
    keys_before, keys_after = key_snapshots
    assert keys_before["z"] == keys_after["z"] < keys_after["a"]


def test_fact_upsert_moves_corrected_order_across_partitions_and_ignores_stale_row(
    spark, lake, stream_with_stops
):
    loads = [
        [order("moved", 1, date="2023-05-05"), order("kept", 5), order(None, 2)],
        [order("moved", 6, date=None), order("kept", 4, date="2022-05-05")],
    ]
    lookups = orders.build_dimension_lookups(
        lake.dim_customers.read(), lake.dim_products.read()
    )
    batches = [silver.clean_orders(create_orders_df(spark, *rows)) for rows in loads]
    stream_with_stops(
        partial(orders.upsert_fact_orders, lake.fact_orders, lookups), *batches
    )
    fact_df = spark.table(lake.fact_orders.name).select("order_id", "year")
    assert_rows_equal(fact_df, [("moved", None), ("kept", 2024)])
    assert lake.fact_orders.version().number == 2


def test_stream_deduplication_is_append_only(spark, lake, monkeypatch):
    table = lake.table("silver", "order_records")
    loads = [
        [order("a", 1), order("a", 2), order(None, 3, amount=nan)],
        [order("a", 4), order("a", 5, amount=None), order(None, 6, amount=nan)],
        [order("a", 7), order("a", 8, amount=None)],
    ]
    stream_df = read_parquet_stream(lake.source("feed"), ORDERS_SCHEMA)
    with rows_written(table) as write_counts, monkeypatch.context() as patch:
        patch.delattr(Table, "read")
        for rows in loads:
            create_orders_df(spark, *rows).write.parquet(
                str(lake.source("feed")), "append"
            )
            crash_once_after(monkeypatch, Table, "amend")
            with pytest.raises(SimulatedCrash):
                silver.stream_deduplicated_orders(stream_df, table, lake.state("feed"))
            silver.stream_deduplicated_orders(stream_df, table, lake.state("feed"))
    result_df = table.read().select("order_id", "total_amount")
    assert_rows_equal(result_df, [("a", 10.0), ("a", None), (None, nan)])
    assert write_counts == [3]


def test_new_order_records_are_written_only_once(spark, lake, monkeypatch):
    table = lake.table("silver", "order_records")
    written_paths = []
    original_write = DataFrameWriter.parquet
    create_orders_df(spark, order("a", 1), order("a", 2)).write.parquet(
        str(lake.source("feed"))
    )

    def record_write(writer, path, *args, **kwargs):
        written_paths.append(path)
        original_write(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    stream_df = read_parquet_stream(lake.source("feed"), ORDERS_SCHEMA)
    silver.stream_deduplicated_orders(stream_df, table, lake.state("feed"))
    assert len(written_paths) == 1 and table.read().count() == 1


@pytest.mark.usefixtures("at_scale")
def test_small_batch_avoids_full_ledger_scan(spark, lake):
    revenue = DailyRevenue(lake)
    for id_prefix in "ab":
        batch_df = create_orders_df(
            spark, *(order(f"{id_prefix}{seq_no}", seq_no) for seq_no in range(20))
        )
        revenue.apply(silver.clean_orders(batch_df))
    # Leave only the first batch's Parquet footers intact, so reading any of its rows would fail.
    for file in Path(urlparse(str(revenue.ledger.path)).path).glob(
        "*/_batch=1/*.parquet"
    ):
        corrupt_parquet_pages(file)
    revenue.apply(
        silver.clean_orders(create_orders_df(spark, order("b3", 99, amount=0.0)))
    )
    assert_rows_equal(revenue.read(), [(day(5).date(), 40, 390.0)])


def test_daily_revenue_retracts_superseded_orders(spark, lake, stream_with_stops):
    loads = [
        [
            order("a", 1, date="2024-01-01"),
            order("b", 2, amount=nan),
            order("c", 9, date=None),
        ],
        [order("a", 3, amount=0.1), order("b", 4, amount=0.2), order("c", 8)],
    ]
    revenue = DailyRevenue(lake)
    batches = [silver.clean_orders(create_orders_df(spark, *rows)) for rows in loads]
    stream_with_stops(revenue.apply, *batches)
    assert_rows_equal(revenue.read(), [(day(5).date(), 2, 0.3), (None, 1, 10.0)])


def test_incremental_consumer_reads_original_appends_and_skips_updates(lake, frame):
    source_table = lake.table("silver", "prices", "price")
    target_table = lake.table("gold", "prices")
    for price in (1, 10):
        source_table.append(frame("price int, id int", (price, 0)))
        update_table(source_table, lambda df: df.selectExpr("price * 2 AS price", "id"))
        process_table_appends(source_table, lake.state("follower"), target_table.append)
    assert_rows_equal(source_table.read(), [(4, 0), (20, 0)])
    assert_rows_equal(target_table.read(), [(1, 0), (10, 0)])


def test_product_streams_recover_and_preserve_violation_counts(
    spark, lake, monkeypatch
):
    product_rows = [
        product("a", 1, name=""),
        product(None, 2, name=None),
        product("b", 3, name=None),
    ]
    lake.silver("products").append(
        silver.clean_products(create_products_df(spark, *product_rows))
    )
    for crash_point in ((Table, "append"), (products, "apply_product_changes")):
        crash_once_after(monkeypatch, *crash_point)
        with pytest.raises(SimulatedCrash):
            products.stream_dim_products(lake)
    history_table = products.stream_dim_products(lake)
    assert_rows_equal(
        spark.table(history_table.name).select("product_id", "__end_at"), [("a", None)]
    )
    counts_df = spark.table(lake.product_rule_log.name).drop("batch_id", "loaded_at")
    assert_rows_equal(counts_df, [("rule1", 3, 1, 2), ("rule2", 3, 2, 2)])


def test_republishing_silver_propagates_only_new_rows_to_product_history(spark, lake):
    changes = [product("a", seq_no, changed_at=day(seq_no)) for seq_no in (1, 2, 2)]
    for row_count in (1, 3):
        silver.publish_silver(
            lake, "products", create_products_df(spark, *changes[:row_count])
        )
        products.stream_dim_products(lake)
    assert_rows_equal(
        lake.dim_products.read().select("seq_no", "__end_at"), [(1, day(2)), (2, None)]
    )
    checked_counts_df = (
        lake.product_rule_log.read().where("rule_name = 'rule1'").select("checked_rows")
    )
    assert_rows_equal(checked_counts_df, [(1,), (2,)])
    assert lake.silver("products").read_by_name().count() == 3


def test_quality_gate_logs_metrics_for_every_batch_and_feeds_downstream_stream(
    spark, lake, configure
):
    configure({"spark.sql.streaming.numRecentProgressUpdates": 2})
    for i in range(5):
        batch_df = spark.range(-i, 2, numPartitions=1).selectExpr(
            "nullif(id, 0) AS amount"
        )
        batch_df.write.parquet(str(lake.source("feed")), "append")
    reader = spark.readStream.schema("amount bigint").option("maxFilesPerTrigger", 1)
    rules = {"known": "amount IS NOT NULL", "positive": "amount > 0"}
    quality_gate = QualityGate(
        rules, lake.table("silver", "stage"), lake.table("silver", "counts")
    )
    process_available_batches(
        reader.parquet(str(lake.source("feed"))), lake.state("gate"), quality_gate.check
    )
    counts_df = spark.table(quality_gate.log.name).select("rule_name", "failed_rows")
    assert_rows_equal(
        counts_df, [("known", 1)] * 5 + [("positive", i + 1) for i in range(5)]
    )
    output_path = lake.folder("gold", "received")
    write_stream_to_folder(
        quality_gate.stage.stream_loads(), lake.state("reader"), output_path
    )
    assert_rows_equal(spark.read.parquet(str(output_path)), [(1,)] * 5)
