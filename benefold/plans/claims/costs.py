"""Daily, rolling 90-day and per-employee claim costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, year, zeroifnull

from benefold.functions.dates import month_start
from benefold.functions.money import as_total, safe_divide, total
from benefold.operators.joins import join_as_of
from benefold.operators.rolling import daily_window, aggregate_daily, trailing_sum
from benefold.operators.skew import salted_join
from benefold.plans.claims.staging import get_dated_claims, get_distinct_dated_claims
from benefold.plans.employees.headcounts import compute_headcount_changes
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.scratch import materialize

WINDOW_DAYS = 90
DAY_KEYS = ("company_ein", "service_date")


def daily_costs(dated_claims: DataFrame) -> DataFrame:
    """Aggregate by employer and service date; `day_cost` and `largest` are null without amounts."""
    return dated_claims.groupBy(*DAY_KEYS).agg(
        count("*").alias("n_claims"),
        F.sum("amount").alias("day_cost"),
        F.max("amount").alias("largest"),
    )


def _staged_daily_costs(claims: DataFrame) -> DataFrame:
    metrics = {
        "n_claims": (F.sum, lit(1)),
        "day_cost": (F.sum, col("amount")),
        "largest": (F.max, col("amount")),
    }
    return aggregate_daily(
        get_dated_claims(claims), ["company_ein"], "service_date", metrics, claims
    )


def rolling_costs(claims: DataFrame, *, is_staged: bool = False) -> DataFrame:
    """Return daily cost and 90-day claim count, cost and maximum per employer and service date.

    Set `is_staged` for a stored, deduplicated table that is cheap to scan; it needs one shuffle.
    """
    window = daily_window(["company_ein"], "service_date")
    daily = (
        _staged_daily_costs(claims)
        if is_staged
        else daily_costs(get_distinct_dated_claims(claims))
    )
    return daily.select(
        *DAY_KEYS,
        as_total(col("day_cost")).alias("day_cost"),
        trailing_sum("n_claims", window, WINDOW_DAYS).alias("claims_90d"),
        as_total(trailing_sum("day_cost", window, WINDOW_DAYS)).alias("cost_90d"),
        F.max("largest")
        .over(window.rangeBetween(1 - WINDOW_DAYS, 0))
        .alias("largest_90d"),
    )


def monthly_cost_per_employee(claims: DataFrame, employees: DataFrame) -> DataFrame:
    """Divide each employer's monthly cost by the number of employees who started by month end."""
    costs = (
        get_distinct_dated_claims(claims)
        .filter(col("company_ein").isNotNull())
        .groupBy("company_ein", month_start(col("service_date")).alias("month"))
        .agg(total("amount").alias("cost"))
    )
    return join_as_of(
        costs, compute_headcount_changes(employees), ["company_ein"], "month"
    ).select(
        "company_ein",
        col("month").alias("service_month"),
        "cost",
        zeroifnull("n_active").alias("n_active"),
        safe_divide(col("cost"), col("n_active")).alias("cost_per_employee"),
    )


def company_industries(lookup: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each employer's `industry` from its alphabetically first domain that has one."""
    return (
        lookup.join(responses.filter(col("response.industry").isNotNull()), "domain")
        .groupBy("company_ein")
        .agg(min_by("response.industry", "domain").alias("industry"))
    )


def industry_benchmarks(
    claims: DataFrame, industries: DataFrame, expected: DataFrame
) -> DataFrame:
    """Return each employer's yearly cost per expected employee, with its industry benchmark."""
    headcounts = expected.filter(col("expected") > 0).withColumnRenamed(
        "company_name", "company_ein"
    )
    yearly_costs = materialize(
        get_distinct_dated_claims(claims)
        .groupBy(
            "company_ein", year("service_date").cast("bigint").alias("service_year")
        )
        .agg(total("amount").alias("cost"))
        .join(headcounts.join(industries, "company_ein", "left"), "company_ein")
        .fillna({"industry": "Unknown"}),
        "yearly-costs",
    )
    benchmark_keys = ["industry", "service_year"]
    benchmarks = yearly_costs.groupBy(benchmark_keys).agg(
        safe_divide(F.sum("cost"), F.sum("expected")).alias("industry_cost_per_head")
    )
    return salted_join(yearly_costs, benchmarks, benchmark_keys).select(
        "company_ein",
        "service_year",
        "industry",
        "cost",
        safe_divide(col("cost"), col("expected")).alias("cost_per_head"),
        "industry_cost_per_head",
    )


def rolling_90d_costs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily and trailing 90-day costs for each employer and service date."""
    facts = rolling_costs(Inputs(spark, data_dir).claims())
    return Outputs(spark, output_dir).parquet("rolling_90d_costs", facts)


def cost_per_employee_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide monthly cost by headcount to make small and large employers comparable."""
    inputs = Inputs(spark, data_dir)
    return monthly_cost_per_employee(inputs.claims(), inputs.employees())


def industry_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employer's yearly cost per employee with its industry benchmark."""
    inputs = Inputs(spark, data_dir)
    industries = company_industries(inputs.company_lookup(), inputs.enrichment_cache())
    return industry_benchmarks(
        inputs.claims(), industries, inputs.expected_headcounts()
    )
