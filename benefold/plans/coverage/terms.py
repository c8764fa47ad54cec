"""Stage and validate the plans feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from benefold.feeds import PLANS
from benefold.functions.dates import parse_day
from benefold.functions.text import is_blank
from benefold.operators.validation import Rule, ValidationResult
from benefold.plans.staging import deduplicate_records, staged, cast_feed
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.scratch import materialize

# Coverage is evaluated separately for each employer and plan type.
COVERAGE_KEYS = ("company_ein", "plan_type")


def plan_rules() -> list[Rule]:
    """Return the validation rules for plans with unparsed dates.

    Open-ended and single-day terms are valid.
    """
    start = parse_day(col("start_date"))
    end = parse_day(col("end_date"))
    return [
        Rule("company_ein", "missing_ein", is_blank(col("company_ein"))),
        Rule("plan_type", "missing_type", is_blank(col("plan_type"))),
        Rule("carrier_name", "missing_carrier", is_blank(col("carrier_name"))),
        Rule("start_date", "bad_start", start.isNull()),
        Rule("end_date", "bad_end", col("end_date").isNotNull() & end.isNull()),
        Rule("end_date", "inverted", end < start),
    ]


def stage_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plans and parse their dates for downstream processing."""
    return staged(Inputs(spark, data_dir).plans(), PLANS)


def validate_plans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid plans, quarantine rejected ones and return one row per rule violation."""
    plans = materialize(deduplicate_records(Inputs(spark, data_dir).plans()), "plans")
    validation = ValidationResult(plans, plan_rules())
    outputs = Outputs(spark, output_dir)
    outputs.parquet("valid_plans", cast_feed(validation.accepted(), PLANS))
    quarantined = outputs.parquet("quarantined_plans", validation.rejected())
    return quarantined.select(
        *PLANS.columns, explode("errors.error_reason").alias("error_reason")
    )
