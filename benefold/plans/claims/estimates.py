"""Approximate claim statistics, computed in a single pass with bounded-size sketches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_union,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    unix_date,
    when,
    zeroifnull,
)

from benefold.functions.dates import date_bucket, month_start
from benefold.functions.money import from_cents, to_cents
from benefold.functions.sketches import distinct_estimate, distinct_sketch
from benefold.plans.claims.costs import WINDOW_DAYS
from benefold.plans.claims.staging import get_dated_claims
from benefold.sources.inputs import Inputs

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# KLL sketch size. Keeps the quantile rank error within about 0.05% of the group size.
QUANTILE_SKETCH_SIZE = 6_000


def amount_quantiles(claims: DataFrame) -> DataFrame:
    """Return the claim count and approximate p50, p90 and p99 amounts by claim type and month."""
    sketch = kll_sketch_agg_bigint(to_cents(col("amount")), QUANTILE_SKETCH_SIZE)
    estimates = {
        name: from_cents(kll_sketch_get_quantile_bigint("sketch", lit(prob)))
        for name, prob in QUANTILES.items()
    }
    return (
        get_dated_claims(claims.filter(col("amount").isNotNull()))
        .groupBy("claim_type", month_start(col("service_date")).alias("service_month"))
        .agg(count("*").alias("n_claims"), sketch.alias("sketch"))
        .withColumns(estimates)
        .drop("sketch")
    )


def estimate_rolling_cardinality(claims: DataFrame) -> DataFrame:
    """Return 90-day row counts and approximate distinct claims and employers per service date.

    One HLL sketch is built per day, and dates are bucketed into 90-day blocks. A day's window is
    its own block up to that day, plus the previous block after the same offset. Both parts are
    running unions, so each sketch is merged twice instead of 90 times.
    """
    service_date = col("service_date")
    is_current_block = col("is_own")
    offset = pmod(unix_date(service_date), WINDOW_DAYS)
    block_window = Window.partitionBy("block")
    prefix_frame = block_window.orderBy(offset).rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_frame = block_window.orderBy(offset.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def aggregate_blocks(
        agg_fn: Callable[[Column], Column], name: str
    ) -> tuple[Column, Column]:
        return (
            agg_fn(when(is_current_block, col(name))).over(prefix_frame),
            agg_fn(when(~is_current_block, col(name))).over(suffix_frame),
        )

    current_count, previous_count = aggregate_blocks(F.sum, "rows")

    def estimate_distinct(name: str) -> Column:
        current, previous = aggregate_blocks(hll_union_agg, name)
        merged = when(previous_count > 0, hll_union(current, previous)).otherwise(
            current
        )
        return distinct_estimate(merged).alias(f"approx_{name}")

    return (
        get_dated_claims(claims)
        .groupBy(service_date)
        .agg(
            count("*").alias("rows"),
            distinct_sketch(col("claim_id")).alias("claims"),
            distinct_sketch(col("company_ein")).alias("companies"),
        )
        .withColumn("is_own", explode(lit([True, False])))
        .withColumn(
            "block",
            date_bucket(service_date, WINDOW_DAYS) + (~is_current_block).cast("int"),
        )
        .select(
            is_current_block,
            service_date,
            (current_count + zeroifnull(previous_count)).alias("n_rows"),
            estimate_distinct("claims"),
            estimate_distinct("companies"),
        )
        .filter(is_current_block)
        .drop("is_own")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per claim type and month in a single pass."""
    return amount_quantiles(Inputs(spark, data_dir).claims())


def approx_rolling_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rolling row counts with distinct claim and employer counts to monitor duplicates."""
    return estimate_rolling_cardinality(Inputs(spark, data_dir).claims())
