"""Claim reporting lag and completion factors by service month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    months_between,
    struct,
    when,
)

from benefold.feeds import CLAIMS
from benefold.functions.dates import month_start
from benefold.functions.money import as_total, safe_divide, total
from benefold.plans.claims.staging import VERSION_ORDER, get_dated_claims
from benefold.sources.inputs import Inputs


def lag_triangle(claims: DataFrame) -> DataFrame:
    """Aggregate claims by type, service month and `lag_months` to their earliest `updated_at`.

    Each claim counts once, using its latest version. `completion` is the fraction of the month's
    currently known cost that was reported by that lag. Unreported claims cause recent costs,
    including rolling costs, to be understated. Rows without an ID are deduplicated by value.
    """
    fallback_key = when(col("claim_id").isNull(), struct(*CLAIMS.columns))
    current_claims = (
        claims.groupBy("claim_id", fallback_key)
        .agg(
            F.max(struct(*VERSION_ORDER)).alias("current"),
            F.min("updated_at").alias("filed"),
        )
        .select(
            "current.*", month_start(col("filed").cast("date")).alias("filed_month")
        )
    )
    service_month = month_start(col("service_date"))
    lag = greatest(months_between("filed_month", service_month).cast("bigint"), lit(0))
    cohort = Window.partitionBy("claim_type", "service_month")
    cumulative_cost = F.sum("cost").over(cohort.orderBy("lag_months"))
    return (
        get_dated_claims(current_claims)
        .groupBy(
            "claim_type", service_month.alias("service_month"), lag.alias("lag_months")
        )
        .agg(count("*").alias("n_claims"), total("amount").alias("cost"))
        .withColumn("cost_so_far", as_total(cumulative_cost))
        .withColumn(
            "completion", safe_divide(col("cost_so_far"), F.sum("cost").over(cohort))
        )
    )


def claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lag triangle of each service month's cumulative cost by reporting lag."""
    return lag_triangle(Inputs(spark, data_dir).claims())
