"""Forecasting each employer's cost for the next 90 days.

The last 90 days are a noisy baseline: a single large claim can dominate them and rarely recurs.
The forecast is instead an exponentially weighted rate of capped amounts, times a scale factor. The
excess over the cap is credibility-weighted by how often the employer has such claims. Half-life,
cap and scale factor are tuned by backtesting on the last 90 known days, using only earlier claims.
"""

import itertools
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from benefold.functions.money import total
from benefold.plans.claims.costs import WINDOW_DAYS
from benefold.plans.claims.staging import get_distinct_dated_claims
from benefold.sources.inputs import Inputs
from benefold.sources.scratch import materialize

# Hyperparameter grid. Each defaults to its first value if the history is too short to compare them.
HALF_LIVES = (90, 45, 180)
CAPS_IN_TYPICAL_CLAIMS = (16, 4, 64)
SCALE_FACTORS = sorted(
    (step / 20 for step in range(10, 31)), key=lambda factor: abs(factor - 1)
)
# Number of claims above the cap at which an employer's excess cost gets 50% credibility.
HALF_CREDIBLE_CLAIMS = 10


def _geometric_mean_amount(past_claims: DataFrame) -> Column:
    """Return the geometric mean of positive amounts, using integer sums for determinism."""
    scaled_log = floor(log("amount") * 1000)
    mean_log = try_divide(F.sum(scaled_log), count(scaled_log)) / 1000
    return past_claims.agg(exp(mean_log)).scalar()


def _daily_decay(half_life: int) -> float:
    return 0.5 ** (1 / half_life)


def _decay_weights(offset_days: int) -> dict[str, Column]:
    """Return a claim weight column per half-life, as of `offset_days` before the cutoff."""
    age = col("age") - offset_days
    return {
        f"weight_{offset_days}_{half_life}": when(
            age > 0, F.pow(_daily_decay(half_life), age - 1)
        )
        for half_life in HALF_LIVES
    }


def _history_days() -> Column:
    return F.max(when(col("is_plausible"), col("age")))


def _exact_integer_sum(value: Column) -> Column:
    """Sum integer parts exactly, without overflow for up to 10^17 of the largest amounts."""
    return F.sum(coalesce(value.try_cast("bigint"), value.cast("decimal(38,0)")))


def _smoothed_costs(offset_days: int) -> Column:
    """Aggregate a 90-day cost per half-life and cap, as of `offset_days` before the cutoff."""
    cents = col("cents")
    days_observed = greatest(_history_days() - offset_days, lit(WINDOW_DAYS))

    def estimate_cost(claim_cents: Column, half_life: int) -> Column:
        decay = _daily_decay(half_life)
        weighted_sum = _exact_integer_sum(
            claim_cents * col(f"weight_{offset_days}_{half_life}")
        )
        weighted_days = (1 - F.pow(decay, days_observed)) / (1 - decay)
        return zeroifnull(weighted_sum) / weighted_days * (WINDOW_DAYS / 100)

    costs = []
    for half_life, cap_multiplier in itertools.product(
        HALF_LIVES, CAPS_IN_TYPICAL_CLAIMS
    ):
        cap = col("typical") * (cap_multiplier * 100)
        n_above_cap = count_if((col("age") > offset_days) & (cents > cap))
        credibility = n_above_cap / (n_above_cap + HALF_CREDIBLE_CLAIMS)
        uncapped = estimate_cost(cents, half_life)
        capped = estimate_cost(least(cents, cap), half_life)
        costs.append(credibility * uncapped + (1 - credibility) * capped)
    return array(*costs)


def _select_best_params(company_costs: DataFrame) -> Column:
    """Select the `candidate` and `factor` with the lowest total absolute backtest error.

    Employers with less than a full period of history before the backtest do not contribute.
    """
    error = F.abs(col("cost") * col("factor") - col("previous_cost").cast("double"))
    error = when(col("history_days") >= 2 * WINDOW_DAYS, error).otherwise(0)
    return (
        company_costs.select("*", posexplode("backtests").alias("candidate", "cost"))
        .select("*", posexplode(lit(SCALE_FACTORS)).alias("preference", "factor"))
        .groupBy("candidate", "preference", "factor")
        .agg(_exact_integer_sum(error).alias("error"))
        .agg(F.min(struct("error", "candidate", "preference", "factor")))
        .scalar()
    )


def forecast_costs(
    claims: DataFrame, cutoff: date, plausible_days: int = 3650
) -> DataFrame:
    """Return actual and predicted costs for the 90 days from `cutoff`, and the prior 90-day cost.

    The forecast uses only claims with a service date before `cutoff`; employers without any are
    excluded. Sums use integer arithmetic, so the forecast is deterministic.

    Claims of any age are included, but those older than `plausible_days`, such as placeholder dates
    like 1900-01-01, do not extend the employer's observed history length.
    """
    age = datediff(lit(cutoff), "service_date")
    amount = col("amount")
    claims_with_age = materialize(
        get_distinct_dated_claims(claims)
        .filter(col("company_ein").isNotNull() & (age > -WINDOW_DAYS))
        .select("company_ein", age.alias("age"), "amount"),
        "aged-claims",
    )
    age = col("age")
    cents = greatest(amount.cast("double") * 100, lit(0.0))
    company_costs = materialize(
        claims_with_age.withColumn(
            "typical", _geometric_mean_amount(claims_with_age.filter(age > 0))
        )
        .withColumn("is_plausible", age <= plausible_days)
        .withColumns(
            {"cents": cents, **_decay_weights(0), **_decay_weights(WINDOW_DAYS)}
        )
        .groupBy("company_ein")
        .agg(
            F.max(age).alias("oldest"),
            _history_days().alias("history_days"),
            total(when(age.between(1, WINDOW_DAYS), amount)).alias("previous_cost"),
            total(when(age <= 0, amount)).alias("actual_cost"),
            _smoothed_costs(WINDOW_DAYS).alias("backtests"),
            _smoothed_costs(0).alias("forecasts"),
        )
        .filter(col("oldest") > 0),
        "smoothed-costs",
    )
    predicted = col("forecasts")[col("best.candidate")] * col("best.factor")
    return company_costs.withColumn("best", _select_best_params(company_costs)).select(
        "company_ein", "previous_cost", "actual_cost", predicted.alias("predicted_cost")
    )


def company_cost_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2024, 7, 1),
    plausible_days: int = 3650,
) -> DataFrame:
    """Forecast costs for the 90 days from `cutoff`, a more stable baseline than the last period."""
    return forecast_costs(Inputs(spark, data_dir).claims(), cutoff, plausible_days)
