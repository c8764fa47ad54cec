"""Employer headcounts. The feed has no termination date, so headcounts never decrease."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    expr,
    greatest,
    hll_union_agg,
    last_day,
    lead,
    least,
    lit,
    sequence,
    when,
)

from benefold.feeds import EMPLOYEES
from benefold.functions.dates import month_start
from benefold.functions.sketches import distinct_estimate, distinct_sketch
from benefold.operators.joins import stack
from benefold.plans.staging import cast_feed
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs


def compute_headcount_changes(employees: DataFrame) -> DataFrame:
    """Compute `n_joined` and cumulative `n_active` for each employer and `month` with new hires."""
    cumulative_window = Window.partitionBy("company_ein").orderBy("month")
    return (
        cast_feed(employees, EMPLOYEES)
        .dropna(subset=["company_ein", "person_id"])
        .groupBy("company_ein", "person_id")
        .agg(month_start(F.min("start_date")).alias("month"))
        .filter(col("month").isNotNull())
        .groupBy("company_ein", "month")
        .agg(count("*").alias("n_joined"))
        .withColumn("n_active", F.sum("n_joined").over(cumulative_window))
    )


def monthly_roster(
    employees: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return month-end headcounts within a date range, starting at each employer's first hire.

    Each change is exploded over the months it applies to, which avoids a calendar table join.
    """
    next_change = lead("month").over(Window.partitionBy("company_ein").orderBy("month"))
    effective_from = greatest("month", month_start(lit(first_month)))
    effective_to = least(add_months(next_change, -1), month_start(lit(last_month)))
    months = sequence("lasts_from", "lasts_to", expr("INTERVAL 1 MONTH"))
    new_hires = when(col("shown") == col("month"), col("n_joined")).otherwise(0)
    return (
        compute_headcount_changes(employees)
        .withColumns({"lasts_from": effective_from, "lasts_to": effective_to})
        .filter(col("lasts_from") <= col("lasts_to"))
        .withColumn("shown", explode(months))
        .select(
            "company_ein",
            last_day("shown").alias("month_end"),
            "n_active",
            new_hires.alias("n_joined"),
        )
    )


def estimate_headcounts(employees: DataFrame) -> DataFrame:
    """Estimate distinct employees per employer, and overall by merging the HLL sketches."""
    companies = employees.groupBy("company_ein").agg(
        distinct_sketch(col("person_id")).alias("people"), lit("company").alias("scope")
    )
    overall = companies.agg(
        hll_union_agg("people").alias("people"), lit("all").alias("scope")
    )
    return stack([companies, overall]).select(
        "scope", "company_ein", distinct_estimate(col("people")).alias("approx_people")
    )


def active_roster_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_month: date = date(2022, 1, 1),
    last_month: date = date(2024, 12, 1),
) -> DataFrame:
    """Write each employer's monthly headcount and new hire count."""
    roster = monthly_roster(
        Inputs(spark, data_dir).employees(), first_month, last_month
    )
    return Outputs(spark, output_dir).parquet("monthly_roster", roster)


def approx_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate headcounts per employer and overall without shuffling person IDs."""
    return estimate_headcounts(Inputs(spark, data_dir).employees())
