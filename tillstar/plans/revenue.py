"""Incrementally maintained daily order totals.

An append-only ledger records each applied order row together with the row it superseded. Totals
add the new values and retract the old ones, so a batch never recomputes a full day. The ledger is
sorted by order ID, so reads can skip files and pages outside the batch's ID range.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.times import utc_date
from tillstar.operators.merge import filter_by_keys, update_table
from tillstar.plans.orders import ID
from tillstar.sources.delivery import SEQUENCE
from tillstar.sources.lake import Lake
from tillstar.sources.table import Table
from tillstar.sources.versions import Progress
from tillstar.streaming.runner import process_incrementally

# Use decimals so that retracted amounts cancel exactly.
AMOUNT_TYPE = "decimal(28,9)"
LEDGER_ENTRY_TYPE = "struct<seq_no: bigint, order_day: date, total_amount: double>"
LEDGER_SCHEMA = (
    f"order_id string, entry {LEDGER_ENTRY_TYPE}, superseded {LEDGER_ENTRY_TYPE}"
)
TOTALS_SCHEMA = (
    "order_day date, odd_amount double, order_count bigint, amount decimal(38,9)"
)


class DailyRevenue:
    """Daily order counts and revenue, based on the latest record for each order."""

    def __init__(self, lake: Lake):
        self.ledger = Table(lake.folder("gold", "revenue_ledger"), schema=LEDGER_SCHEMA)
        self.totals = lake.table("gold", "daily_totals", schema=TOTALS_SCHEMA)

    def apply(self, silver: DataFrame, progress: Progress | None = None) -> None:
        """Update the totals with a batch of silver orders. Late-arriving data is always accepted."""
        self.ledger.append(self._entries(silver).sort(ID), progress)
        process_incrementally(self.ledger, self.totals, self._post)

    def read(self) -> DataFrame:
        """Return `order_day`, `order_count` and `revenue` for each day with orders."""
        non_decimal_total = F.zeroifnull(
            F.sum(F.col("odd_amount") * F.col("order_count"))
        )
        revenue = (
            F.round(F.zeroifnull(F.sum("amount")), 2).cast("double") + non_decimal_total
        )
        by_day = self.totals.read().groupBy("order_day")
        return by_day.agg(
            F.sum("order_count").alias("order_count"), revenue.alias("revenue")
        )

    def _entries(self, silver: DataFrame) -> DataFrame:
        """Build an entry for each order whose latest batch row is newer than any in the ledger."""
        order_day = utc_date("order_date").alias("order_day")
        batch = silver.where(F.col(ID).isNotNull()).select(
            ID, SEQUENCE, order_day, "total_amount"
        )
        existing_entries = filter_by_keys(self.ledger.read(), batch.select(ID)).select(
            ID, "entry.*"
        )
        in_ledger = F.col("is_noted")
        return (
            batch.withColumn("is_noted", F.lit(False))
            .unionByName(existing_entries.withColumn("is_noted", F.lit(True)))
            .groupBy(ID)
            .agg(
                _latest_ledger_entry(~in_ledger).alias("entry"),
                _latest_ledger_entry(in_ledger).alias("superseded"),
            )
            .where(
                "entry IS NOT NULL AND (superseded IS NULL OR entry.seq_no > superseded.seq_no)"
            )
        )

    def _post(self, entries: DataFrame, progress: Progress) -> None:
        delta_pair = F.array(
            _revenue_delta("entry", 1), _revenue_delta("superseded", -1)
        )
        deltas = entries.select(F.inline(delta_pair))

        def apply_deltas(stored: DataFrame) -> DataFrame:
            return (
                stored.unionByName(deltas)
                .groupBy("order_day", "odd_amount")
                .agg(
                    F.sum("order_count").alias("order_count"),
                    F.sum("amount").alias("amount"),
                )
                .where(F.col("order_count") > 0)
            )

        update_table(self.totals, apply_deltas, progress=progress)


def _latest_ledger_entry(condition: Column) -> Column:
    """Return an order's latest row matching `condition` as a ledger entry, or null if none match.

    Aggregating each field separately allows hash aggregation; a struct would force a sort.
    """
    sequence = F.when(condition, F.col(SEQUENCE))
    values = (
        F.max_by(name, sequence).alias(name) for name in ("order_day", "total_amount")
    )
    return F.when(
        F.max(sequence).isNotNull(), F.struct(F.max(sequence).alias(SEQUENCE), *values)
    )


def _revenue_delta(entry_column: str, sign: int) -> Column:
    """Return a ledger entry's signed contribution to the daily totals.

    Amounts that cannot be cast to decimal, such as NaN, are counted in separate rows. Summing them
    would permanently corrupt the day's total, even after the order is corrected.
    """
    entry = F.col(entry_column)
    amount = (entry["total_amount"] * sign).try_cast(AMOUNT_TYPE)
    return F.struct(
        entry["order_day"].alias("order_day"),
        F.when(amount.isNull(), entry["total_amount"]).alias("odd_amount"),
        F.when(entry.isNull(), 0).otherwise(sign).alias("order_count"),
        amount.alias("amount"),
    )
