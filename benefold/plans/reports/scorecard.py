"""Per-employer scorecard combining the coverage gap, cost spike and roster reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, zeroifnull

from benefold.functions.dates import days_between
from benefold.operators.joins import stack
from benefold.plans.reports.gaps import coverage_gaps
from benefold.plans.reports.roster import roster_mismatch
from benefold.plans.reports.spikes import find_cost_spikes
from benefold.sources.inputs import Inputs


def build_scorecard(gaps: DataFrame, spikes: DataFrame, roster: DataFrame) -> DataFrame:
    """Return one summary row for each employer that appears in any of the three reports."""
    gap_days = days_between(col("gap_start"), col("gap_end")) + 1
    return (
        stack([gaps, spikes, roster])
        .filter(col("company_name") != "")
        .groupBy("company_name")
        .agg(
            count("gap_start").alias("n_gaps"),
            F.max(gap_days).alias("longest_gap_days"),
            count("window_end").alias("n_spikes"),
            F.max("window_end").alias("last_spike_day"),
            zeroifnull(F.max("observed")).alias("observed"),
            zeroifnull(F.max("expected")).alias("expected"),
            coalesce(F.max("severity"), lit("Unknown")).alias("severity"),
        )
    )


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the three reports per employer to show which employers need attention."""
    inputs = Inputs(spark, data_dir)
    return build_scorecard(
        coverage_gaps(inputs.plans()),
        find_cost_spikes(inputs.claims()),
        roster_mismatch(inputs.employees(), inputs.expected_headcounts()),
    )
