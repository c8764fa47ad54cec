"""Exact monetary arithmetic, so threshold checks do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"


def as_total(amount: Column) -> Column:
    """Cast an amount to `TOTAL_TYPE`, replacing null with zero."""
    return coalesce(amount.cast(TOTAL_TYPE), lit(0).cast(TOTAL_TYPE))


def total(amount: Column | str) -> Column:
    """Aggregate function: sum the non-null amounts, returning zero if there are none."""
    return as_total(F.sum(amount))


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(18,0)") / 100).cast(AMOUNT_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
