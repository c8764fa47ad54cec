"""Find employer coverage periods, gaps and overlaps."""

from pyspark.sql import DataFrame, SparkSession

from benefold.feeds import PLANS
from benefold.operators.intervals import find_gaps, find_overlaps, stitch
from benefold.operators.neighbours import chain
from benefold.plans.coverage.terms import COVERAGE_KEYS
from benefold.plans.staging import cast_feed
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs

# A coverage gap counts as a lapse if it lasts longer than a week.
MIN_LAPSE_DAYS = 8


def lapses(plans: DataFrame, min_days: int = MIN_LAPSE_DAYS) -> DataFrame:
    """Return coverage gaps of at least `min_days` days, with the previous and next carrier."""
    gaps = find_gaps(
        cast_feed(plans, PLANS), COVERAGE_KEYS, min_days=min_days, label="carrier_name"
    )
    return gaps.withColumnsRenamed(
        {"previous_label": "previous_carrier", "next_label": "next_carrier"}
    )


def find_overlapping_coverage(plans: DataFrame) -> DataFrame:
    """Return the intervals in which multiple carriers cover the same employer and plan type."""
    terms = cast_feed(plans, PLANS).dropna(subset=[*COVERAGE_KEYS, "carrier_name"])
    overlaps = find_overlaps(terms, COVERAGE_KEYS, "carrier_name")
    return overlaps.withColumnRenamed("max_labels", "max_carriers")


def merge_plan_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive plan intervals using the same logic as the gap report."""
    return chain(cast_feed(Inputs(spark, data_dir).plans(), PLANS), COVERAGE_KEYS)


def stitched_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge plans into continuous coverage periods per employer and plan type."""
    return stitch(cast_feed(Inputs(spark, data_dir).plans(), PLANS), COVERAGE_KEYS)


def stitched_coverage_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the gaps longer than a week during which no plan was active."""
    gaps = lapses(Inputs(spark, data_dir).plans())
    return Outputs(spark, output_dir).parquet("coverage_gaps", gaps)


def double_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the periods in which an employer paid two or more carriers for the same benefit."""
    return find_overlapping_coverage(Inputs(spark, data_dir).plans())
