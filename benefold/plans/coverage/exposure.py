"""Match claims to plan coverage.

The join keys are EIN and claim type; null keys never match. Claims are never joined to individual
plans. Plans are first merged into a non-overlapping timeline, so each date has at most one match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from benefold.feeds import PLANS
from benefold.functions.dates import month_start
from benefold.functions.money import total
from benefold.operators.intervals import find_gaps, build_effective_timeline, stitch
from benefold.operators.joins import join_as_of
from benefold.operators.skew import salted_join
from benefold.plans.claims.staging import get_distinct_dated_claims
from benefold.plans.coverage.periods import MIN_LAPSE_DAYS
from benefold.plans.coverage.terms import COVERAGE_KEYS
from benefold.plans.staging import cast_feed
from benefold.sources.inputs import Inputs

UNCOVERED_REASONS = ("no_plan", "before_first", "after_last", "in_gap")


def _get_joinable_terms(plans: DataFrame) -> DataFrame:
    return cast_feed(plans, PLANS).dropna(subset=COVERAGE_KEYS)


def _aggregate_daily_claims(claims: DataFrame) -> DataFrame:
    return (
        get_distinct_dated_claims(claims)
        .withColumnsRenamed({"claim_type": "plan_type", "service_date": "day"})
        .groupBy(*COVERAGE_KEYS, "day")
        .agg(count("*").alias("n_claims"), F.sum("amount").alias("cost"))
    )


def with_coverage(
    claims: DataFrame, plans: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Add `reason` and `last_covered_day` to staged claims. Both are null for covered claims.

    Each claim is checked against an array of merged coverage periods. The periods are disjoint, so
    the date range bounds the array size. Pass the raw claims as `census` to detect hot keys more
    cheaply.
    """
    join_keys = ["company_ein", "claim_type"]
    periods = (
        stitch(_get_joinable_terms(plans), COVERAGE_KEYS)
        .groupBy("company_ein", col("plan_type").alias("claim_type"))
        .agg(
            sort_array(collect_list(struct("start_date", "end_date"))).alias("periods")
        )
    )
    service_date = col("service_date")
    started_periods = col("begun")
    last_end = try_element_at(started_periods, lit(-1))["end_date"]
    reason = (
        when(col("periods").isNull(), "no_plan")
        .when(size(started_periods) == 0, "before_first")
        .when(
            (last_end < service_date) & (size(started_periods) == size("periods")),
            "after_last",
        )
        .when(last_end < service_date, "in_gap")
    )
    return (
        salted_join(claims, periods, join_keys, census=census)
        .withColumn(
            "begun",
            F.filter("periods", lambda period: period["start_date"] <= service_date),
        )
        .select(
            *claims.columns,
            when(service_date.isNotNull(), reason).alias("reason"),
            when(last_end < service_date, last_end).alias("last_covered_day"),
        )
    )


def compute_lapse_exposure(claims: DataFrame, plans: DataFrame) -> DataFrame:
    """Return the claim count and total claim cost for each coverage lapse.

    Lapses are disjoint and claims are pre-aggregated by day, so each day matches at most one lapse.
    """
    gaps = find_gaps(
        _get_joinable_terms(plans), COVERAGE_KEYS, min_days=MIN_LAPSE_DAYS
    ).alias("gap")
    daily_claims = _aggregate_daily_claims(claims).alias("days")
    key_conditions = [col(f"gap.{key}") == col(f"days.{key}") for key in COVERAGE_KEYS]
    is_in_gap = col("day").between(col("gap_start"), col("gap_end"))
    return (
        gaps.join(daily_claims, [*key_conditions, is_in_gap], "left")
        .groupBy(*(f"gap.{key}" for key in COVERAGE_KEYS), "gap_start", "gap_end")
        .agg(
            zeroifnull(F.sum("n_claims")).alias("n_claims"),
            total("cost").alias("exposure"),
        )
    )


def compute_cost_by_carrier(claims: DataFrame, plans: DataFrame) -> DataFrame:
    """Sum monthly claim cost by carrier, using the most recently started plan covering each day."""
    timeline = build_effective_timeline(
        _get_joinable_terms(plans), COVERAGE_KEYS, "carrier_name"
    )
    return (
        join_as_of(_aggregate_daily_claims(claims), timeline, COVERAGE_KEYS, "day")
        .groupBy(
            coalesce("covered", lit(False)).alias("covered"),
            "carrier_name",
            month_start(col("day")).alias("service_month"),
        )
        .agg(F.sum("n_claims").alias("n_claims"), total("cost").alias("cost"))
    )


def uncovered_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims not covered by any plan, with the reason for each."""
    inputs = Inputs(spark, data_dir)
    claims = inputs.claims()
    classified = with_coverage(
        get_distinct_dated_claims(claims), inputs.plans(), census=claims
    )
    return classified.filter(col("reason").isNotNull())


def gap_claim_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims per coverage lapse so that the costliest lapses can be prioritized."""
    inputs = Inputs(spark, data_dir)
    return compute_lapse_exposure(inputs.claims(), inputs.plans())


def carrier_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's monthly liability without double-counting claims."""
    inputs = Inputs(spark, data_dir)
    return compute_cost_by_carrier(inputs.claims(), inputs.plans())


def carrier_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dates on which the effective carrier changes, or coverage ends or resumes."""
    terms = _get_joinable_terms(Inputs(spark, data_dir).plans())
    return build_effective_timeline(terms, COVERAGE_KEYS, "carrier_name")
