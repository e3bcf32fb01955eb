"""Test SCD Type 1 and Type 2 dimensions using synthetic customers and products."""

from random import Random

import pytest

from tests.expected import assert_rows_equal, day, rows_written
from tests.feeds import (
    customer,
    create_customers_df,
    order,
    create_orders_df,
    product,
    create_products_df,
)
from tests.stops import SimulatedCrash, crash_once_after
from tillstar.operators import scd2
from tillstar.plans import customers, products
from tillstar.plans.repairs import repair_product_intervals
from tillstar.plans.silver import clean_customers, publish_silver
from tillstar.sources.table import Table

VERSIONS_SCHEMA = "id string, price int, __start_at int, seq int"
HISTORY_SCHEMA = f"{VERSIONS_SCHEMA}, __end_at int"


def get_surrogate_keys(lake):
    return dict(lake.dim_customers.read().select(customers.ID, customers.KEY).collect())


@pytest.mark.parametrize("initial_load", [True, False])
def test_incorrect_initial_load_flag_preserves_surrogate_keys(
    spark, lake, initial_load
):
    publish_silver(lake, "customers", create_customers_df(spark, customer("b", 1)))
    customers.load_dim_customers(lake, initial_load=initial_load, run_time=day(1))
    keys_before = get_surrogate_keys(lake)
    publish_silver(
        lake,
        "customers",
        create_customers_df(spark, customer("a", 2), customer("b", 3)),
    )
    customers.load_dim_customers(lake, initial_load=initial_load, run_time=day(2))
    keys_after = get_surrogate_keys(lake)
    assert 1 <= keys_before["b"] == keys_after["b"] < keys_after["a"]
    dates_df = lake.dim_customers.read().select(
        customers.ID, "create_date", "update_date"
    )
    assert_rows_equal(dates_df, [("a", day(2), day(2)), ("b", day(1), day(2))])


@pytest.mark.usefixtures("either_scale")
def test_late_arriving_row_does_not_overwrite_newer_row(spark, lake):
    initial_batch = [customer("a", 5, city="new"), customer("b", 1), customer(None, 2)]
    late_batch = [customer("a", 4, city="old", loaded_at=day(2))]
    for batch in (initial_batch, late_batch):
        customers.upsert_dim_customers(
            lake, clean_customers(create_customers_df(spark, *batch))
        )
    result_df = lake.dim_customers.read().select(customers.ID, "city", "update_date")
    assert_rows_equal(result_df, [("a", "new", day(2)), ("b", "Alba", day(1))])


def test_inferred_member_is_inserted_once_and_keeps_its_key_on_update(spark, lake):
    orders_df = create_orders_df(
        spark, order("o1", 1, customer_id="a"), order("o2", 2, customer_id=None)
    )
    assert customers.add_inferred_customers(lake, orders_df).count() == 1
    assert customers.add_inferred_customers(lake, orders_df).count() == 0
    key = get_surrogate_keys(lake)["a"]
    customers.upsert_dim_customers(
        lake, clean_customers(create_customers_df(spark, customer("a", 1)))
    )
    assert_rows_equal(
        lake.dim_customers.read().select(customers.KEY, "city"), [(key, "Alba")]
    )


def test_rejects_key_column_as_sequence_column(frame):
    with pytest.raises(ValueError, match="part of the key"):
        scd2.as_versions(frame(VERSIONS_SCHEMA), ["id"], "id")


@pytest.mark.usefixtures("either_scale")
def test_history_is_independent_of_batching_order_and_replays(frame):
    rng = Random(4)
    changes = [
        (rng.choice("aaabc"), rng.choice([None, 1, 2]), rng.randrange(20), seq)
        for seq in range(60)
    ]
    latest_versions = {
        (id_, start): (id_, price, start, seq) for id_, price, start, seq in changes
    }
    expected = [
        (
            *version,
            min(
                (s for i, s in latest_versions if i == id_ and s > start), default=None
            ),
        )
        for (id_, start), version in latest_versions.items()
    ]
    rng.shuffle(changes)
    history_df = frame(HISTORY_SCHEMA)
    for batch in (changes[:40], changes[40:], changes[:3]):
        updated_df = scd2.apply_changes(
            history_df, frame(VERSIONS_SCHEMA, *batch), ["id"], ["seq"]
        )
        history_df = frame(HISTORY_SCHEMA, *updated_df.collect())
    assert_rows_equal(history_df, expected)


def test_late_arriving_change_is_closed_by_existing_tombstone(frame):
    def build_batch(versions, deletes):
        deletes_df = frame("id string, __start_at int", *deletes)
        return scd2.with_tombstones(frame(VERSIONS_SCHEMA, *versions), deletes_df)

    history_df = scd2.build_history(
        build_batch([("a", 1, 10, 1)], [("a", 30), ("x", 5)]), ["id"], ["seq"]
    )
    late_df = build_batch([("a", 2, 20, 2), ("a", 3, 30, 3), ("a", 4, 40, 4)], [])
    history_df = scd2.drop_tombstones(
        scd2.apply_changes(history_df, late_df, ["id"], ["seq"])
    )
    assert_rows_equal(
        history_df.select("price", scd2.START, scd2.END, scd2.CLOSED_BY),
        [(1, 10, 20, "change"), (2, 20, 30, "removal"), (4, 40, None, None)],
    )


def test_collapse_versions_merges_only_contiguous_equal_values(frame):
    intervals = [(None, 1, 2), (None, 2, 3), (5, 3, 4), (None, 4, 5), (None, 6, None)]
    history_df = frame(
        HISTORY_SCHEMA,
        *(("a", price, start, start, end) for price, start, end in intervals),
    )
    collapsed_df = scd2.collapse_versions(history_df, ["id"], ["price"])
    assert_rows_equal(
        collapsed_df.select("price", scd2.START, scd2.END, "version_count"),
        [(None, 1, 3, 2), (5, 3, 4, 1), (None, 4, 5, 1), (None, 6, None, 1)],
    )


def test_snapshot_replay_is_idempotent(lake, frame):
    history_table = lake.dim_products_from_extracts
    product_schema = "product_id string, product_name string, category string, brand string, price double"

    def apply_snapshot(snapshot_day, product_id):
        row = (product_id, "Lamp", None, None, 1.0, day(snapshot_day), snapshot_day)
        snapshot_df = frame(
            f"{product_schema}, snapshot_at timestamp, seq_no bigint", row
        )
        products.apply_product_snapshot(lake, snapshot_df, day(snapshot_day))

    for snapshot_day, product_id in [(1, "a"), (2, "b"), (2, "b"), (1, "a"), (3, "a")]:
        apply_snapshot(snapshot_day, product_id)
    assert_rows_equal(
        history_table.read().select(products.ID, scd2.START, scd2.END),
        [("a", day(1), day(2)), ("b", day(2), day(3)), ("a", day(3), None)],
    )
    closed_version_df = history_table.read().where("product_id = 'a' AND NOT is_open")
    assert "/_batch=2/" in closed_version_df.selectExpr("input_file_name()").first()[0]


def test_quarantine_recovery_backfills_name_as_of_change_time(spark, lake, monkeypatch):
    valid_rows = [
        product("a", 8, changed_at=day(2)),
        product("a", 9, name="Light", changed_at=day(4)),
    ]
    null_name_rows = [product("a", n, name=None, changed_at=day(n)) for n in (1, 3, 5)]
    unrecoverable_rows = [product("a", 6, name=None, changed_at=None), product(None, 7)]
    clean_table = lake.table("silver", "clean")
    quarantine_table = lake.table("silver", "quarantine")
    clean_table.create(create_products_df(spark, *valid_rows))
    quarantine_table.create(
        create_products_df(spark, *null_name_rows, *unrecoverable_rows)
    )
    crash_once_after(monkeypatch, Table, "append")
    with pytest.raises(SimulatedCrash):
        products.recover_quarantined_products(quarantine_table, clean_table)
    for _ in ("restart", "repeat"):
        products.recover_quarantined_products(quarantine_table, clean_table)
        expected_names = [(3, "Lamp"), (5, "Light"), (8, "Lamp"), (9, "Light")]
        assert_rows_equal(
            clean_table.read().select("seq_no", "product_name"), expected_names
        )
        assert_rows_equal(quarantine_table.read().select("seq_no"), [(1,), (6,), (7,)])


def test_interval_repair_does_not_reopen_withdrawn_products(lake, frame):
    def create_history_df(*intervals):
        rows = [
            (id_, day(start), end and day(end), start) for id_, start, end in intervals
        ]
        schema = (
            "product_id string, __start_at timestamp, __end_at timestamp, seq_no bigint"
        )
        return frame(schema, *rows)

    valid = [("withdrawn", 1, 5), ("listed", 1, None)]
    invalid = [
        ("gap", 1, 2),
        ("gap", 3, 4),
        ("open", 1, None),
        ("open", 2, None),
        ("empty", 3, 3),
    ]
    repaired = [
        ("gap", 1, 3),
        ("gap", 3, 4),
        ("open", 1, 2),
        ("open", 2, None),
        ("empty", 3, None),
    ]
    lake.dim_products.create(create_history_df(*valid, *invalid))
    repair_product_intervals(lake)
    assert_rows_equal(lake.dim_products.read(), create_history_df(*valid, *repaired))


@pytest.mark.usefixtures("either_scale")
def test_single_customer_upsert_writes_one_row(spark, lake):
    def upsert_customers(*rows):
        customers.upsert_dim_customers(
            lake, clean_customers(create_customers_df(spark, *rows))
        )

    upsert_customers(*(customer(f"c{number}", number) for number in range(50)))
    with rows_written(lake.dim_customers) as write_counts:
        upsert_customers(customer("c7", 99, city="Bree"))
    assert write_counts == [1]
    city_counts_df = lake.dim_customers.read_by_name().groupBy("city").count()
    assert_rows_equal(city_counts_df, [("Alba", 49), ("Bree", 1)])


@pytest.mark.usefixtures("either_scale")
def test_backdated_change_writes_only_new_and_preceding_versions(spark, lake):
    def apply_changes(*id_day_pairs):
        changes = [product(id_, n, changed_at=day(n)) for id_, n in id_day_pairs]
        products.apply_product_changes(lake, create_products_df(spark, *changes))

    apply_changes(("other", 1), ("a", 1), ("a", 3), ("a", 7), ("a", 9))
    with rows_written(lake.dim_products) as write_counts:
        apply_changes(("a", 5))
    assert write_counts == [2]
    versions_df = lake.dim_products.read_by_name().where("product_id = 'a'")
    expected_intervals = [(day(n), day(n + 2)) for n in (1, 3, 5, 7)] + [(day(9), None)]
    assert_rows_equal(versions_df.select(scd2.START, scd2.END), expected_intervals)
