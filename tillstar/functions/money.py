"""Column expressions for prices and monetary sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fraction of the list price charged after the standard discount.
DISCOUNT_FACTOR = 0.90


def discounted(price: Column) -> Column:
    """Apply the standard discount to a price, without rounding."""
    return price * DISCOUNT_FACTOR


def exact_sum(amount: Column) -> Column:
    """Sum amounts without rounding, for use as a partial aggregate; nulls count as 0.

    Whole cents and fractional remainders are summed separately. Doubles add integers exactly, so
    the total does not drift with the number or order of rows, and this is much cheaper than a
    decimal sum.
    """
    cents = amount * 100
    whole_cents = F.rint(cents)
    total_cents = F.sum(whole_cents) + F.sum(F.nanvl(cents - whole_cents, F.lit(0.0)))
    return F.coalesce(total_cents / 100, F.lit(0.0))


def money_sum(amount: Column) -> Column:
    """Sum amounts and round to cents; nulls count as 0."""
    return F.round(exact_sum(amount), 2)
