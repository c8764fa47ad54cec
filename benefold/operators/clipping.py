"""Sigma clipping: remove outliers iteratively, since large outliers mask smaller ones.

For n values totalling `sum`, a value is kept while |n * value - sum| is at most the clipping radius
`reach`, n * sigmas * stddev. The check uses integer arithmetic, so boundary values are kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_multiply,
    try_subtract,
    try_sum,
)

from benefold.operators.joins import stack
from benefold.operators.skew import lookup_join
from benefold.sources.scratch import materialize


def _moment_aggregates(value_col: str) -> list[Column]:
    decimal_value = col(value_col).cast("decimal(18,0)")
    return [
        count("*").alias("n_kept"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
        F.sum(decimal_value).alias("sum"),
        try_sum(decimal_value * decimal_value).alias("squares"),
        stddev_pop(value_col).alias("deviation"),
    ]


def _clipping_radius(sigmas: int) -> Column:
    """Return the floor of the radius, falling back to floating point on decimal(38,0) overflow."""
    n, total = col("n_kept"), col("sum")
    scaled_variance = try_subtract(
        try_multiply("squares", n), try_multiply(total, total)
    )
    radius_squared = try_multiply(scaled_variance, lit(sigmas**2))
    rounded = sqrt(radius_squared).cast("decimal(38,0)")
    radius = rounded - (try_multiply(rounded, rounded) > radius_squared).cast("int")
    return coalesce(radius, (col("deviation") * n * sigmas).cast("decimal(38,0)"))


def sigma_clip(
    df: DataFrame, keys: Sequence[str], value_col: str, *, sigmas: int, max_rounds: int
) -> DataFrame:
    """Iteratively drop values more than `sigmas` standard deviations from their key's current mean.

    Keys must be non-null and `value_col` must hold positive integers. Returns one row per key with
    the initial count `n_values`, the number of `rounds` that removed values, and the `n_kept`,
    `sum` and `greatest` of the remaining values.

    The remaining values always form a range, so each round is one aggregation and only the bounds
    carry over to the next. `df` is scanned once per round and should be materialized.
    """
    bounds = {
        "low": greatest("least", expr("(sum - reach + n_kept - 1) div n_kept")),
        "high": least("greatest", expr("(sum + reach) div n_kept")),
    }
    has_outliers = (col("low") > col("least")) | (col("high") < col("greatest"))
    state = (
        df.groupBy(*keys)
        .agg(*_moment_aggregates(value_col))
        .withColumns({"n_values": col("n_kept"), "rounds": lit(0)})
    )
    converged = []
    for _ in range(max_rounds):
        state = materialize(
            state.withColumn("reach", _clipping_radius(sigmas)).withColumns(bounds),
            "clipping",
        )
        if state.filter(has_outliers).isEmpty():
            break
        converged.append(state.filter(~has_outliers))
        ranges = state.filter(has_outliers).select(*keys, "n_values", "rounds", *bounds)
        state = (
            lookup_join(df, ranges, keys, "inner")
            .filter(col(value_col).between(col("low"), col("high")))
            .groupBy(*keys, "n_values", (col("rounds") + 1).alias("rounds"))
            .agg(*_moment_aggregates(value_col))
        )
    output_cols = "n_values", "n_kept", col("rounds").cast("bigint"), "sum", "greatest"
    return stack([*converged, state]).select(*keys, *output_cols)
