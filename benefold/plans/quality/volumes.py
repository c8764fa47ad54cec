"""Volume, freshness and duplicate checks for the feeds."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    grouping,
    lag,
    lead,
    lit,
    map_from_arrays,
    sequence,
    when,
    zeroifnull,
)

from benefold.feeds import CLAIMS
from benefold.functions.dates import days_between
from benefold.functions.deviation import pct_change
from benefold.operators.joins import stack_named
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.scratch import materialize

# The age in days beyond which an employer's feed is stale.
FRESHNESS_LIMITS = {"claims": 30, "employees": 90, "plans": 365}
BASELINE_DAYS = 28
VOLUME_FACTOR = 3


def _load_day() -> Column:
    return col("updated_at").cast("date").alias("load_day")


def check_freshness(
    feeds: Mapping[str, DataFrame],
    employers: DataFrame,
    limits: Mapping[str, int] = FRESHNESS_LIMITS,
) -> DataFrame:
    """Return the age and freshness status of each feed for every `company_ein` in `employers`.

    Ages are relative to the latest timestamp across all feeds, so reruns are deterministic.
    """
    latest_updates = materialize(
        stack_named(feeds, "feed", ["company_ein", "updated_at"])
        .groupBy("feed", "company_ein")
        .agg(F.max("updated_at").alias("last_updated_at")),
        "latest-stamps",
    )
    as_of_date = latest_updates.agg(F.max("last_updated_at").cast("date")).scalar()
    limit_per_feed = map_from_arrays(
        lit(list(feeds)), lit([limits[name] for name in feeds])
    )
    age = col("age_days")
    status = (
        when(age.isNull(), "never").when(age > col("limit"), "stale").otherwise("fresh")
    )
    return (
        employers.select("company_ein", explode(limit_per_feed).alias("feed", "limit"))
        .join(latest_updates, ["feed", "company_ein"], "left")
        .withColumn(
            "age_days", days_between(col("last_updated_at").cast("date"), as_of_date)
        )
        .select(
            "feed", "company_ein", "last_updated_at", "age_days", status.alias("status")
        )
    )


def compute_daily_volumes(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per feed and `load_day`, zero-filling missing days in each feed's date range."""
    next_day = lead("load_day").over(Window.partitionBy("feed").orderBy("load_day"))
    empty_days_after = zeroifnull(datediff(next_day, "load_day") - 1)
    return (
        stack_named(feeds, "feed", ["updated_at"])
        .groupBy("feed", _load_day())
        .count()
        .withColumn("empty_days_after", empty_days_after)
        .withColumn("offset", explode(sequence(lit(0), "empty_days_after")))
        .select(
            "feed",
            date_add("load_day", "offset").alias("load_day"),
            when(col("offset") == 0, col("count")).otherwise(0).alias("n_rows"),
        )
    )


def compute_volume_changes(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return daily volumes with their absolute and percentage day-over-day change."""
    prev_n_rows = lag("n_rows").over(Window.partitionBy("feed").orderBy("load_day"))
    n_rows = col("n_rows")
    return compute_daily_volumes(feeds).withColumns(
        {"delta": n_rows - prev_n_rows, "pct_change": pct_change(prev_n_rows, n_rows)}
    )


def flag_volume_anomalies(volumes: DataFrame, *, fail_fast: bool = False) -> DataFrame:
    """Compare each day's volume with the prior 28-day mean and flag anomalies in `is_held`.

    With `fail_fast`, every day from a feed's first anomaly onward is flagged.
    """
    window = Window.partitionBy("feed").orderBy("load_day")
    lookback = window.rowsBetween(-BASELINE_DAYS, -1)
    baseline_sum = when(
        count("*").over(lookback) == BASELINE_DAYS, F.sum("n_rows").over(lookback)
    )
    projected_sum = col("n_rows") * BASELINE_DAYS
    verdict = (
        when(projected_sum > baseline_sum * VOLUME_FACTOR, "too_high")
        .when(projected_sum * VOLUME_FACTOR < baseline_sum, "too_low")
        .otherwise("pass")
    )
    is_anomalous = col("verdict") != "pass"
    return volumes.withColumns(
        {"baseline": baseline_sum / BASELINE_DAYS, "verdict": verdict}
    ).withColumn(
        "is_held", bool_or(is_anomalous).over(window) if fail_fast else is_anomalous
    )


def apply_volume_gate(
    claims: DataFrame, outputs: Outputs, *, fail_fast: bool = False
) -> DataFrame:
    """Publish or quarantine each day's entire batch based on volume, and return a daily report."""
    volumes = compute_daily_volumes({CLAIMS.name: claims})
    verdicts = materialize(
        flag_volume_anomalies(volumes, fail_fast=fail_fast), "verdicts"
    )
    # At most one row per calendar day, so this is safe to broadcast regardless of feed size.
    held_days = broadcast(
        verdicts.filter("is_held").select(col("load_day").alias("held_day"))
    )
    is_held_day = col("updated_at").cast("date") == col("held_day")
    outputs.parquet("held_claims", claims.join(held_days, is_held_day, "left_semi"))
    published = outputs.parquet(
        "published_claims", claims.join(held_days, is_held_day, "left_anti")
    )
    return verdicts.join(
        published.groupBy(_load_day()).count(), "load_day", "left"
    ).select(
        "load_day",
        "n_rows",
        "baseline",
        "verdict",
        zeroifnull("count").alias("n_published"),
    )


def profile_duplicates(claims: DataFrame) -> DataFrame:
    """Count new claims, revisions, rows without an ID and duplicates for each load day.

    Grouping sets aggregate by content, by claim ID and by day in a single scan. Each group is then
    attributed to the day it was first seen.
    """
    is_day_group = grouping("load_day") == 0
    is_content_group = grouping("amount") == 0
    kind = (
        when(is_day_group, "day")
        .when(col("claim_id").isNull(), when(is_content_group, "without_id"))
        .otherwise(when(is_content_group, "version").otherwise("id"))
    )
    n_ids, n_versions, n_without_id = (
        count_if(col("kind") == name) for name in ("id", "version", "without_id")
    )
    n_rows = F.sum(when(col("kind") == "day", col("size")))
    return (
        claims.select(*CLAIMS.columns, "updated_at", _load_day())
        .groupingSets(
            [CLAIMS.columns, ["claim_id"], ["load_day"]], *CLAIMS.columns, "load_day"
        )
        .agg(
            kind.alias("kind"),
            F.min("updated_at").alias("first"),
            count("*").alias("size"),
        )
        .groupBy(col("first").cast("date").alias("load_day"))
        .agg(
            n_rows.alias("n_rows"),
            n_ids.alias("n_new_claims"),
            (n_versions - n_ids).alias("n_revisions"),
            n_without_id.alias("n_without_id"),
            (n_rows - n_versions - n_without_id).alias("n_repeats"),
        )
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each expected employer's feeds are fresh, stale or never received."""
    inputs = Inputs(spark, data_dir)
    employers = inputs.expected_headcounts().withColumnRenamed(
        "company_name", "company_ein"
    )
    return check_freshness(inputs.feeds(), employers)


def row_count_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row count changes per feed to highlight missing or oversized deliveries."""
    return compute_volume_changes(Inputs(spark, data_dir).feeds())


def claim_volume_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fail_fast: bool = False
) -> DataFrame:
    """Publish daily claim batches of normal volume and quarantine unusually large or small ones."""
    claims = Inputs(spark, data_dir).claims()
    return apply_volume_gate(claims, Outputs(spark, output_dir), fail_fast=fail_fast)


def claim_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of new claims, revisions, rows without an ID and duplicates."""
    return profile_duplicates(Inputs(spark, data_dir).claims())
