"""Exact order statistics for groups of any size.

Rows are aggregated to value counts and prefix-scanned in blocks, so no task sorts an entire group.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when, zeroifnull

from benefold.operators.scan import prefix_scan


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per key, with a quantile column for each name in `probabilities`.

    The quantile for probability p is the value at rank ceil(p * n). `value_col` must be a non-null
    integer column.
    """
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("_n"))
    cumulative_count = zeroifnull("_n_before") + col("_n")
    quantiles = []
    for name, p in probabilities.items():
        reaches_rank = cumulative_count * p.denominator >= col("_n_total") * p.numerator
        quantiles.append(F.min(when(reaches_rank, col(value_col))).alias(name))
    return (
        prefix_scan(counts, keys, value_col, F.sum, ["_n"])
        .groupBy(*keys)
        .agg(*quantiles)
    )


def ks_distance(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    first_col: str,
    second_col: str,
) -> DataFrame:
    """Compute the two-sample Kolmogorov-Smirnov `distance` and both sample sizes for each key.

    `counts` has one row per key and integer `value_col`; `first_col` and `second_col` hold that
    value's frequency in each sample. Keys with an empty sample are excluded.
    """
    first_cdf, second_cdf = (
        try_divide(zeroifnull(f"{name}_before") + col(name), col(f"{name}_total"))
        for name in (first_col, second_col)
    )
    return (
        prefix_scan(counts, keys, value_col, F.sum, [first_col, second_col])
        .groupBy(*keys)
        .agg(
            F.sum(first_col).alias(first_col),
            F.sum(second_col).alias(second_col),
            F.max(F.abs(first_cdf - second_cdf)).alias("distance"),
        )
        .filter(col("distance").isNotNull())
    )
