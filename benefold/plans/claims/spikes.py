"""Detect spikes in the rolling 90-day claim cost and analyze their causes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from benefold.feeds import CLAIMS
from benefold.functions.dates import date_bucket
from benefold.functions.money import TOTAL_TYPE, safe_divide
from benefold.operators.joins import join_null_safe
from benefold.operators.rolling import daily_window, compare_periods
from benefold.plans.claims.costs import DAY_KEYS, WINDOW_DAYS, daily_costs
from benefold.plans.claims.staging import get_dated_claims, get_distinct_dated_claims
from benefold.sources.inputs import Inputs

SPIKE_FACTOR = 3


def compare_costs(
    daily: DataFrame, offset_days: int, cost_col: str = "day_cost"
) -> DataFrame:
    """Add each employer's `current` 90-day cost and the `previous` one, `offset_days` earlier."""
    compared = compare_periods(
        daily,
        ["company_ein"],
        "service_date",
        cost_col,
        days=WINDOW_DAYS,
        offset=offset_days,
    )
    return compared.withColumns(
        {name: col(name).cast(TOTAL_TYPE) for name in ("current", "previous")}
    )


def is_spike(previous: Column, current: Column) -> Column:
    """Flag costs that more than tripled or rose from zero or null, excluding negative baselines."""
    baseline = zeroifnull(previous)
    return (baseline >= 0) & (current > baseline * SPIKE_FACTOR)


def compare_raw_and_deduplicated_spikes(claims: DataFrame) -> DataFrame:
    """Return the spike dates found in the raw claims, the deduplicated claims or both.

    Both versions have the same service dates, so they share one aggregation and one sort.
    """
    daily = (
        get_dated_claims(claims)
        .groupBy(CLAIMS.columns)
        .agg(F.sum("amount").alias("all_copies"))
        .groupBy(*DAY_KEYS)
        .agg(F.sum("all_copies").alias("raw"), F.sum("amount").alias("staged"))
    )
    for version in ("raw", "staged"):
        daily = compare_costs(daily, 1, version).withColumns(
            {
                f"{version}_90d_cost": col("current"),
                f"in_{version}": is_spike(col("previous"), col("current")),
            }
        )
    in_raw = col("in_raw")
    in_staged = col("in_staged")
    found_in = (
        when(in_raw & in_staged, "both")
        .when(in_raw, "raw_only")
        .otherwise("staged_only")
    )
    return daily.filter(in_raw | in_staged).select(
        "company_ein",
        col("service_date").alias("window_end"),
        "raw_90d_cost",
        "staged_90d_cost",
        found_in.alias("found_in"),
    )


def _top_n_claims(claims: DataFrame, date_col: str, top_n: int) -> DataFrame:
    window = Window.partitionBy("company_ein", date_col).orderBy(
        desc("amount"), desc("service_date"), asc_nulls_last("claim_id")
    )
    return claims.withColumn("place", row_number().over(window)).filter(
        col("place") <= top_n
    )


def find_top_claims_per_spike(claims: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the largest claims in each spike's 90-day window, with their share of its cost.

    A window's top N claims must also be in their day's top N, which Spark selects before the
    shuffle. A window spans at most two 90-day buckets, so each spike joins only to those buckets.
    """
    dated_claims = get_dated_claims(claims)
    service_date = col("service_date")
    end = col("window_end")
    start = date_sub(end, WINDOW_DAYS - 1)
    buckets = sequence(date_bucket(start, WINDOW_DAYS), date_bucket(end, WINDOW_DAYS))
    spikes = (
        compare_costs(daily_costs(dated_claims), 1)
        .filter(is_spike(col("previous"), col("current")))
        .select("company_ein", service_date.alias("window_end"), "current")
        .withColumn("block", explode(buckets))
    )
    candidates = _top_n_claims(
        dated_claims.filter(col("amount") > 0), "service_date", top_n
    ).withColumn("block", date_bucket(service_date, WINDOW_DAYS))
    joined = join_null_safe(candidates, spikes, ["company_ein", "block"], "inner")
    return _top_n_claims(
        joined.filter(service_date.between(start, end)), "window_end", top_n
    ).select(
        "company_ein",
        "window_end",
        col("place").cast("bigint"),
        "claim_id",
        "service_date",
        "amount",
        safe_divide(col("amount"), col("current")).alias("share"),
    )


def find_alert_episodes(claims: DataFrame) -> DataFrame:
    """Group consecutive claim days whose 90-day cost is over three times that of the prior 90 days.

    This is a gaps-and-islands grouping: the running count of non-alert days is constant within an
    episode, so it serves as the group key.
    """
    is_alert = coalesce(col("previous") > 0, lit(False)) & is_spike(
        col("previous"), col("current")
    )
    running_window = daily_window(["company_ein"], "service_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    earliest_peak_order = struct("current", -unix_date("service_date"))
    return (
        compare_costs(daily_costs(get_distinct_dated_claims(claims)), WINDOW_DAYS)
        .withColumn("calm_days", count_if(~is_alert).over(running_window))
        .filter(is_alert)
        .groupBy("company_ein", "calm_days")
        .agg(
            F.min("service_date").alias("first_day"),
            F.max("service_date").alias("last_day"),
            count("*").alias("n_alerts"),
            max_by("service_date", earliest_peak_order).alias("peak_day"),
            F.max("current").alias("peak_cost"),
        )
        .drop("calm_days")
    )


def spikes_after_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spikes before and after deduplication to identify those caused by duplicate rows."""
    return compare_raw_and_deduplicated_spikes(Inputs(spark, data_dir).claims())


def spike_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest claims per spike as a starting point for investigation."""
    return find_top_claims_per_spike(Inputs(spark, data_dir).claims())


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive alerts into episodes so that a sustained spike is reported once."""
    return find_alert_episodes(Inputs(spark, data_dir).claims())
