"""Customer dimension (SCD Type 1) with surrogate keys and audit timestamps."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import extract_email_domain
from tillstar.operators import scd1
from tillstar.operators.dedupe import latest, latest_with
from tillstar.operators.scd1 import CREATED, UPDATED
from tillstar.operators.skew import repartition_for_dedupe, fits_broadcast
from tillstar.operators.star import DimensionLookup
from tillstar.plans.tables import DIM_CUSTOMERS_SCHEMA, RetailLake
from tillstar.sources.delivery import LOAD_TIME, SEQUENCE, SOURCE_FILE
from tillstar.sources.frames import nullify_columns, create_empty_df, get_lower_bounds
from tillstar.sources.scratch import materialize
from tillstar.sources.table import Table
from tillstar.sources.versions import BATCH, Progress, Version

ID = "customer_id"
KEY = "dim_customer_key"
ATTRIBUTES = ("full_name", "email", "domains", "city", "region_id")

logger = logging.getLogger(__name__)


def get_latest_customers(silver: DataFrame) -> DataFrame:
    """Return the latest record for each customer."""
    return latest(silver.where(F.col(ID).isNotNull()), [ID], [SEQUENCE])


def distinct_customer_ids(rows: DataFrame) -> DataFrame:
    """Return the distinct non-null customer IDs."""
    return rows.select(ID).where(F.col(ID).isNotNull()).distinct()


def customer_key_lookup(dimension: DataFrame) -> DimensionLookup:
    """Build a lookup from customer ID to surrogate key."""
    return DimensionLookup.of_surrogates(dimension, ID, KEY)


def adopt_dim_customers(lake: RetailLake, stored: DataFrame) -> None:
    """Initialize the dimension from an externally built one, preserving its surrogate keys."""
    lake.dim_customers.create(
        _align_to_dimension_schema(
            stored.withColumn("domains", extract_email_domain("email"))
        )
    )


def load_dim_customers(
    lake: RetailLake, *, initial_load: bool, run_time: datetime | None = None
) -> Table:
    """Merge the full silver customer table into the dimension as of `run_time` (default: now).

    `initial_load` indicates whether the caller expects to create the dimension. A mismatch with
    the table's actual state only logs a warning, because regenerating the surrogate keys of an
    existing dimension would reassign them to different customers.
    """
    dimension = lake.dim_customers
    if initial_load == dimension.exists():
        action = (
            "exists, so it is merged into"
            if initial_load
            else "is absent, so it is created"
        )
        logger.warning("%s %s", dimension.name, action)
    silver = lake.silver("customers").read_by_name()
    upsert_dim_customers(lake, silver, run_time=run_time or datetime.now(UTC))
    return dimension


def upsert_dim_customers(
    lake: RetailLake,
    silver: DataFrame,
    progress: Progress | None = None,
    run_time: datetime | None = None,
) -> None:
    """Upsert a batch of silver customers into the dimension, creating it if needed.

    Only customers in the batch are written. If `run_time` is omitted, audit timestamps are
    derived from the load times of each customer's rows.
    """
    dimension = lake.dim_customers
    base_version = dimension.begin(progress)
    if base_version is None:
        return
    stored = dimension.read(base_version)
    if base_version.number and not fits_broadcast(stored):
        stored = _nullify_superseded_values(dimension, base_version, silver)
        # Repartition up front so deduplication and the subsequent joins share one shuffle.
        silver = repartition_for_dedupe(silver.where(F.col(ID).isNotNull()), [ID])
    if run_time:
        batch = scd1.with_audit_dates(get_latest_customers(silver), run_time)
    else:
        valid_rows = silver.where(F.col(ID).isNotNull()).drop(SOURCE_FILE)
        audit_dates = {CREATED: F.min(LOAD_TIME), UPDATED: F.max(LOAD_TIME)}
        batch = latest_with(valid_rows, [ID], [SEQUENCE], **audit_dates)
    batch = batch.drop(LOAD_TIME, SOURCE_FILE)
    dimension.amend(
        base_version,
        scd1.get_changed_members(stored, batch, [ID], KEY, SEQUENCE),
        progress,
    )


def add_inferred_customers(lake: RetailLake, orders: DataFrame) -> DataFrame:
    """Insert an inferred member for each customer in `orders` that is missing from the dimension.

    Facts get a surrogate key immediately, and the late-arriving customer record populates the
    attributes. Returns the inferred members with their `order_count`.
    """
    dimension = lake.dim_customers
    base_version = dimension.version()
    referenced_customers = (
        orders.where(F.col(ID).isNotNull())
        .groupBy(ID)
        .agg(F.min(LOAD_TIME).alias(CREATED), F.count("*").alias("order_count"))
    )
    inferred_members = materialize(
        scd1.get_new_members(
            dimension.read(base_version), referenced_customers, [ID], KEY
        )
    )
    rows = inferred_members.select(KEY, ID, CREATED, F.col(CREATED).alias(UPDATED))
    dimension.amend(base_version, _align_to_dimension_schema(rows))
    return inferred_members.select(ID, KEY, CREATED, "order_count")


def _nullify_superseded_values(
    dimension: Table, base_version: Version, silver: DataFrame
) -> DataFrame:
    """Read the dimension, nulling out values that any matching batch row would overwrite."""
    (min_sequence,) = get_lower_bounds(silver, [SEQUENCE])
    update_columns = set(silver.columns) - {
        KEY,
        ID,
        CREATED,
        LOAD_TIME,
        SOURCE_FILE,
        BATCH,
    }

    def prune_values(stored: DataFrame) -> DataFrame:
        columns = [name for name in stored.columns if name in update_columns]
        return (
            nullify_columns(stored, columns, F.col(SEQUENCE) <= min_sequence)
            if SEQUENCE in columns
            else stored
        )

    return dimension.read_narrowed(prune_values, base_version)


def _align_to_dimension_schema(rows: DataFrame) -> DataFrame:
    """Align rows to the dimension schema, filling missing columns with nulls."""
    return create_empty_df(rows.sparkSession, DIM_CUSTOMERS_SCHEMA).unionByName(
        rows, allowMissingColumns=True
    )
