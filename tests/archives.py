"""Generate small archives that cover the edge cases allowed in the feeds.

All names, addresses and corrupt records here are synthetic test data.
"""

import json
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from math import nan
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
LOAD_TIMES = [datetime(year, 1, 1, 2, tzinfo=UTC) for year in (2023, 2024, 2025)]
TIMESTAMPS = [
    datetime(2023, 1, 1, tzinfo=UTC) + timedelta(days=73 * n) for n in range(-6, 11)
]

EDGE_CASE_IDS = [None, "", " ", "c1", "C1 ", "Ω", "😀", "Ａ"]
CUSTOMERS = ["C1"] * 20 + [f"C{n}" for n in range(2, 30)] + EDGE_CASE_IDS
PRODUCTS = ["P1"] * 15 + [f"P{n}" for n in range(2, 22)] + EDGE_CASE_IDS
ORDERS = ["O1"] * 60 + [f"O{n}" for n in range(2, 160)] + EDGE_CASE_IDS
STRING_VALUES = [
    None,
    "",
    " ",
    "Alba",
    "alba ",
    "Straße",
    "é",
    "é",
    "two\nlines",
    "a/b=c",
    "it's",
]
EMAILS = [
    *(f"user{n}@postbox.example" for n in range(40)),
    *(None, "", "@", "a@", "plain", "a@mailnest.example@x", " USER1@Postbox.example "),
]
AMOUNTS = [None, 0.0, -0.0, -12.5, 0.1, 0.2, 1234.56, *[9.99] * 4]
DATES = [
    *(timestamp.strftime("%Y-%m-%d") for timestamp in TIMESTAMPS),
    *(timestamp.strftime("%Y-%m-%d 12:30:00") for timestamp in TIMESTAMPS),
    *(
        "2023-12-31T23:30:00-02:00",
        "2025-01-01T00:30:00+02:00",
        " 2024-02-29T01:02:03.456Z ",
    ),
    *(None, "", "pending", "31.12.2023", "2023-02-30", "1970-01-01", "2099-12-31"),
]
RESCUED_VALUES = [
    *[None] * 6,
    '{"total_amount":" -12.50 ","_file_path":"a"}',
    '{"total_amount":"12,50","Total_Amount":"3"}',
    '{"total_amount":7,"note":{"total_amount":"1"},"gone":null}',
    *('{"total_amount":"1', "{}", "[1]", "null", "", '{"a":1} tail'),
]
OUTLET_VALUES = {
    "order_id": ["O1", "O2", "O3", "", None, 7],
    "customer_id": ["C1", "C2", None],
    "quantity": [1, 2, -3, None, " 4 ", "3 pcs", 2.0, 2**31],
    "total_amount": [5, 9.99, 1e-7, None, "12.50", "12,50", "1e3"],
}
EVOLVED_OUTLET_VALUES = {
    "Customer_ID": ["C3"],
    "channel": ["web", "shop", 1],
    "coupon_code": [None, "X1"],
    "gift_wrap": [True, False, "true"],
    "shipping_fee": [4, 4.5, "4"],
    "ship_to": [{"city": "Alba"}, [1]],
    "a.b`c": ["odd name"],
}
MALFORMED_PAYLOADS = [
    None,
    "",
    "no json",
    '{"order_id":"O',
    "[{}]",
    "3",
    "null",
    '{"a":1} tail',
]


def write_archive(output_dir: Path, size: int, seed: int = 0) -> str:
    """Write all feeds, with about `size` rows each, and return the output directory."""
    rng = Random(seed)

    def one_of(values: list, data_type: pa.DataType | str = "string") -> tuple:
        return data_type, lambda row: rng.choice(values)

    def generate_payload(row: dict) -> str | None:
        if row["source_file"] == "sound":
            return json.dumps(
                {name: values[0] for name, values in OUTLET_VALUES.items()}
            )
        if rng.random() < 0.15:
            return rng.choice(MALFORMED_PAYLOADS)
        fields = OUTLET_VALUES | (
            EVOLVED_OUTLET_VALUES if row["loaded_at"] > LOAD_TIMES[0] else {}
        )
        selected_fields = [name for name in fields if rng.random() < 0.7]
        return json.dumps({name: rng.choice(fields[name]) for name in selected_fields})

    string_col = one_of(STRING_VALUES)
    timestamp_col = one_of([*TIMESTAMPS, None], TIMESTAMP_TYPE)
    region_col = one_of([None, 1, 2, 3, 4], "int64")
    load_cols = {
        "loaded_at": one_of(LOAD_TIMES, TIMESTAMP_TYPE),
        "source_file": one_of(["a", "b", "sound"]),
    }
    ingestion_cols = {"_rescued_data": one_of(RESCUED_VALUES), **load_cols}
    contact_cols = {
        "customer_id": one_of(CUSTOMERS),
        "email": one_of(EMAILS),
        "city": string_col,
    }
    product_cols = {
        "product_id": one_of(PRODUCTS),
        "product_name": one_of([None, "", "Lamp", "Lamp", "Lamp"]),
        "category": one_of([None, "Home", "Home", "Toys"]),
        "brand": one_of([None, "Straße", "Straße", "é "]),
        "price": one_of([None, nan, 0.0, -1.5, *[19.99] * 6], "float64"),
    }
    sale_cols = {
        "quantity": one_of([None, 0, -1, 2], "int32"),
        "total_amount": one_of(AMOUNTS, "float64"),
    }
    feeds = {
        "raw_orders": {
            "order_id": one_of(ORDERS),
            "customer_id": one_of([*CUSTOMERS, "stranger"]),
            "product_id": one_of([*PRODUCTS, "unlisted"]),
            "order_date": one_of(DATES),
            **sale_cols,
            **ingestion_cols,
        },
        "raw_customers": {
            **contact_cols,
            **{
                "first_name": string_col,
                "last_name": string_col,
                "region_id": region_col,
            },
            **ingestion_cols,
        },
        "raw_products": {**product_cols, "changed_at": timestamp_col, **ingestion_cols},
        "product_removals": {
            "product_id": one_of(PRODUCTS),
            "removed_at": timestamp_col,
            **load_cols,
        },
        "product_snapshots": {
            **product_cols,
            "snapshot_at": one_of(TIMESTAMPS[:4], TIMESTAMP_TYPE),
        },
        "drifting_orders": {**load_cols, "payload": ("string", generate_payload)},
        "prior_dim_products": {
            **product_cols,
            "product_id": one_of(PRODUCTS[:30]),
            "product_name": one_of(["Lamp"]),
            "__start_at": one_of(TIMESTAMPS[:8], TIMESTAMP_TYPE),
            "__end_at": one_of([*TIMESTAMPS[:8], *[None] * 4], TIMESTAMP_TYPE),
        },
        "prior_fact_orders": {
            "order_id": one_of(ORDERS),
            "order_date": timestamp_col,
            **sale_cols,
            "dim_customer_key": one_of([None, None, 1, 2**33 + 1, 5], "int64"),
            "dim_product_key": one_of(PRODUCTS),
        },
    }
    for name, columns in feeds.items():
        base_table = _generate_table(
            columns, 3 * size if name == "raw_orders" else size
        )
        base_table = base_table.append_column(
            "seq_no", pa.array(range(len(base_table)), "int64")
        )
        duplicate_indices = [rng.choice([0, n]) for n in range(0, len(base_table), 3)]
        table = base_table.take(
            pa.array([*range(len(base_table)), *duplicate_indices], "int64")
        )
        pq.write_table(table, output_dir / f"{name}.parquet")

    audit_cols = dict.fromkeys(
        ["create_date", "update_date"], one_of(TIMESTAMPS[:2], TIMESTAMP_TYPE)
    )
    dim_customers = _generate_table(
        {
            **contact_cols,
            "full_name": string_col,
            "region_id": region_col,
            **audit_cols,
        },
        size // 4,
    )
    surrogate_keys = pa.array(
        [n * 2**33 + 1 for n in range(len(dim_customers))], "int64"
    )
    dim_customers = dim_customers.add_column(0, "dim_customer_key", surrogate_keys)
    pq.write_table(dim_customers, output_dir / "prior_dim_customers.parquet")
    raw_region_cols = {
        "region_id": region_col,
        "region_name": string_col,
        "_rescued_data": one_of(RESCUED_VALUES),
    }
    pq.write_table(
        _generate_table(raw_region_cols, min(size, 8)),
        output_dir / "raw_regions.parquet",
    )
    return str(output_dir)


def _generate_table(
    columns: dict[str, tuple[pa.DataType | str, Callable]], size: int
) -> pa.Table:
    rows = [{} for _ in range(size)]
    for name, (_, generate_value) in columns.items():
        for row in rows:
            row[name] = generate_value(row)
    schema = pa.schema([(name, data_type) for name, (data_type, _) in columns.items()])
    return pa.Table.from_pylist(rows, schema)
