"""The cost spike report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, zeroifnull

from benefold.functions.deviation import pct_change
from benefold.plans.claims.costs import WINDOW_DAYS, daily_costs
from benefold.plans.claims.spikes import compare_costs, is_spike
from benefold.plans.claims.staging import get_dated_claims
from benefold.plans.reports.publishing import ReportFile
from benefold.sources.inputs import InputOptions, Inputs
from benefold.sources.outputs import Outputs

SPIKES_FILE = ReportFile("sql_spikes", order=("company_name", "window_start"))


def find_cost_spikes(
    claims: DataFrame, *, offset_days: int = 1, strict: bool = False
) -> DataFrame:
    """Find service dates where an employer's 90-day cost more than triples or rises from zero.

    The baseline is the 90-day window ending `offset_days` earlier. Claims are not deduplicated.
    `pct_change` is 999 when the baseline is exactly zero and null when there is no baseline.
    """
    daily_totals = daily_costs(get_dated_claims(claims, strict=strict))
    previous_cost = col("previous")
    current_cost = col("current")
    return (
        compare_costs(daily_totals, offset_days)
        .filter(is_spike(previous_cost, current_cost))
        .select(
            col("company_ein").alias("company_name"),
            date_sub("service_date", WINDOW_DAYS - 1).alias("window_start"),
            col("service_date").alias("window_end"),
            zeroifnull(previous_cost).cast("double").alias("prev_90d_cost"),
            current_cost.cast("double").alias("current_90d_cost"),
            pct_change(previous_cost, current_cost).alias("pct_change"),
        )
    )


def cost_spikes_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    single_file: bool = False,
    options: InputOptions = InputOptions(),
) -> DataFrame:
    """Write sql_spikes.csv, which warns of sudden jumps in an employer's 90-day cost."""
    spikes = find_cost_spikes(Inputs(spark, data_dir, options).claims(), strict=strict)
    return SPIKES_FILE.publish(spikes, Outputs(spark, output_dir), single_file)


def cost_spikes_disjoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes between non-overlapping 90-day windows, which also detects gradual increases."""
    return find_cost_spikes(Inputs(spark, data_dir).claims(), offset_days=WINDOW_DAYS)
