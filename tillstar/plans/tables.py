"""Table definitions for the retail lake."""

from tillstar.sources.lake import Lake
from tillstar.sources.table import Table
from tillstar.streaming.gate import RULE_LOG_SCHEMA

# Datasets that are ingested incrementally as new files arrive.
DATASETS = ("orders", "customers", "products")

# Initial gold table schemas. Additional source columns are added through schema evolution.
DIM_CUSTOMERS_SCHEMA = """
    dim_customer_key bigint, customer_id string, full_name string, email string, domains string,
    city string, region_id bigint, create_date timestamp, update_date timestamp, seq_no bigint
"""
DIM_PRODUCTS_SCHEMA = """
    product_id string, product_name string, category string, brand string, price double,
    discounted_price double, __start_at timestamp, __end_at timestamp, seq_no bigint
"""
SNAPSHOT_HISTORY_SCHEMA = """
    product_id string, product_name string, category string, brand string, price double,
    __start_at timestamp, __end_at timestamp, is_open boolean
"""
FACT_ORDERS_SCHEMA = """
    order_id string, order_date timestamp, year int, quantity int, total_amount double,
    dim_customer_key bigint, dim_product_key string, seq_no bigint, loaded_at timestamp,
    first_loaded_at timestamp, waiting_customer_id string, waiting_product_id string
"""


class RetailLake(Lake):
    """A lake with orders, customers, products and regions, and their star schema."""

    @property
    def bronze_regions(self) -> Table:
        """Manually maintained region list, fully overwritten rather than ingested incrementally."""
        return self.table("bronze", "regions")

    def silver(self, dataset: str) -> Table:
        """Return a dataset's table of cleaned rows, including all versions and duplicates."""
        return self.table("silver", dataset, "year" if dataset == "orders" else None)

    @property
    def withdrawn_loads(self) -> Table:
        """Rolled-back loads, which stay in bronze but must not be reprocessed into silver."""
        return self.table("silver", "withdrawn_loads", schema="loaded_at timestamp")

    @property
    def dim_customers(self) -> Table:
        """SCD Type 1 customer dimension, with the latest values for each customer."""
        return self.table(
            "gold",
            "dim_customers",
            schema=DIM_CUSTOMERS_SCHEMA,
            keys=["dim_customer_key"],
        )

    @property
    def product_stage(self) -> Table:
        """Staging table for product changes that passed the data quality rules."""
        return self.table("gold", "dim_products_stage")

    @property
    def product_rule_log(self) -> Table:
        """Violation counts for product changes, per batch and rule."""
        return self.table("gold", "product_rule_log", schema=RULE_LOG_SCHEMA)

    @property
    def dim_products(self) -> Table:
        """SCD Type 2 product dimension, with one row per product version."""
        keys = ["product_id", "__start_at"]
        return self.table("gold", "dim_products", schema=DIM_PRODUCTS_SCHEMA, keys=keys)

    @property
    def dim_products_from_extracts(self) -> Table:
        """SCD Type 2 product dimension built from full snapshots, partitioned by `is_open`."""
        return self.table(
            "gold",
            "dim_products_from_extracts",
            "is_open",
            schema=SNAPSHOT_HISTORY_SCHEMA,
        )

    @property
    def fact_orders(self) -> Table:
        """Fact table with one row per order and foreign keys to both dimensions."""
        options = {
            "keys": ["order_id"],
            "awaiting": ["waiting_customer_id", "waiting_product_id"],
        }
        return self.table(
            "gold", "fact_orders", "year", schema=FACT_ORDERS_SCHEMA, **options
        )

    def flow(self) -> list[tuple[Table, Table | None]]:
        """Return each table a run writes, paired with its incremental consumer, if any."""
        return [
            *((self.bronze(dataset), self.silver(dataset)) for dataset in DATASETS),
            (self.bronze_regions, None),
            (self.silver("regions"), None),
            (self.silver("customers"), self.dim_customers),
            (self.silver("products"), self.product_stage),
            (self.silver("orders"), self.fact_orders),
            (self.product_stage, self.dim_products),
            (self.withdrawn_loads, None),
            (self.product_rule_log, None),
            (self.dim_customers, None),
            (self.dim_products, None),
            (self.fact_orders, None),
        ]
