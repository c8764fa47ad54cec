"""The coverage gap report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from benefold.feeds import PLANS
from benefold.functions.dates import days_between
from benefold.operators.neighbours import find_adjacent_gaps
from benefold.plans.coverage.terms import COVERAGE_KEYS
from benefold.plans.reports.publishing import ReportFile
from benefold.plans.staging import cast_feed
from benefold.sources.inputs import InputOptions, Inputs
from benefold.sources.outputs import Outputs

GAPS_FILE = ReportFile("sql_gaps", order=("company_name", "gap_start"))


def coverage_gaps(
    plans: DataFrame, *, min_days: int = 7, strict: bool = False
) -> DataFrame:
    """Find gaps of at least `min_days` between consecutive plans per employer and plan type.

    Each plan is compared only with its immediate predecessor, so a short plan nested in a long one
    can produce a false gap; use `coverage.periods.lapses` for true lapses. Downstream consumers
    expect `gap_length_days` to be `gap_start - gap_end`, so a seven-day gap is reported as -6.
    """
    terms = cast_feed(plans, PLANS, strict=strict)
    return find_adjacent_gaps(
        terms, COVERAGE_KEYS, "carrier_name", min_days=min_days
    ).select(
        coalesce("company_ein", lit("")).alias("company_name"),
        "gap_start",
        "gap_end",
        days_between(col("gap_end"), col("gap_start")).alias("gap_length_days"),
        col("previous_label").alias("previous_carrier"),
        col("next_label").alias("next_carrier"),
    )


def coverage_gaps_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    single_file: bool = False,
    options: InputOptions = InputOptions(),
) -> DataFrame:
    """Write sql_gaps.csv, which shows where a plan did not follow on from the one before."""
    gaps = coverage_gaps(Inputs(spark, data_dir, options).plans(), strict=strict)
    return GAPS_FILE.publish(gaps, Outputs(spark, output_dir), single_file)
