"""Deviation metrics: percent change, percent difference and severity bands."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, when

from benefold.functions.money import safe_divide

# Sentinel percent change for an increase from a baseline of exactly zero.
ZERO_BASELINE_CHANGE = 999.0


def pct_change(previous: Column, current: Column) -> Column:
    """Return the unrounded percent change. A zero baseline gives 999 for an increase, else 0."""
    from_zero = when(current > 0, ZERO_BASELINE_CHANGE).otherwise(0.0)
    return when(previous == 0, from_zero).otherwise(
        safe_divide((current - previous) * 100, previous)
    )


def _absolute_difference(observed: Column, expected: Column) -> Column:
    return F.abs(observed.cast("decimal(20,0)") - expected)


def pct_diff(observed: Column, expected: Column) -> Column:
    """Return the absolute difference between two counts as a percentage of `expected`.

    The result is null if `expected` is zero. It is rounded to two places in decimal arithmetic,
    so ties always round away from zero.
    """
    percent = try_divide(_absolute_difference(observed, expected) * 100, expected)
    return F.round(percent, 2).cast("double")


def severity_band(observed: Column, expected: Column) -> Column:
    """Classify a count's deviation: Low below 20%, Medium below 50%, High up to 100%, else Critical.

    Returns Unknown if the expected count is zero, since the percentage is undefined.
    """
    abs_diff = _absolute_difference(observed, expected)
    return (
        when(expected == 0, "Unknown")
        .when(abs_diff * 5 < expected, "Low")
        .when(abs_diff * 2 < expected, "Medium")
        .when(abs_diff <= expected, "High")
        .otherwise("Critical")
    )
