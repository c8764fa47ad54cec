"""Stage and validate the claims feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from benefold.feeds import CLAIMS
from benefold.functions.dates import parse_day
from benefold.functions.text import is_blank
from benefold.operators.staging import get_latest_records
from benefold.operators.validation import WARN, Rule, ValidationResult
from benefold.plans.staging import deduplicate_records, staged, cast_feed
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs

# The latest `updated_at` selects the current version. Other columns break ties deterministically.
VERSION_ORDER = ("updated_at", "amount", "service_date", "company_ein", "claim_type")


def get_dated_claims(claims: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return typed claims with a parseable service date, including duplicates."""
    return cast_feed(claims, CLAIMS, strict=strict).filter(
        col("service_date").isNotNull()
    )


def get_distinct_dated_claims(claims: DataFrame) -> DataFrame:
    """Deduplicate the dated claims, keeping distinct versions of the same claim ID."""
    return deduplicate_records(get_dated_claims(claims))


def get_current_claims(claims: DataFrame) -> DataFrame:
    """Return the latest record for each non-null claim ID, with its raw values."""
    return get_latest_records(claims, "claim_id", VERSION_ORDER)


def claim_rules() -> list[Rule]:
    """Return the validation rules for claims with unparsed service dates.

    Non-positive amounts (such as reversals) and service dates after `updated_at` only warn.
    """
    service_date = parse_day(col("service_date"))
    return [
        Rule("claim_id", "missing", col("claim_id").isNull()),
        Rule("company_ein", "missing", is_blank(col("company_ein"))),
        Rule("service_date", "missing", service_date.isNull()),
        Rule("amount", "missing", col("amount").isNull()),
        Rule("amount", "not_positive", col("amount") <= 0, WARN),
        Rule(
            "service_date",
            "future",
            service_date > col("updated_at").cast("date"),
            WARN,
        ),
    ]


def stage_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate claims and parse their service dates for downstream processing."""
    return staged(Inputs(spark, data_dir).claims(), CLAIMS)


def validate_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid claims, quarantine rejected ones and log every rule violation."""
    validation = ValidationResult(Inputs(spark, data_dir).claims(), claim_rules())
    outputs = Outputs(spark, output_dir)
    outputs.parquet("valid_claims", cast_feed(validation.accepted(), CLAIMS))
    outputs.parquet("quarantined_claims", validation.rejected())
    errors = validation.errors().select(
        col("claim_id").alias("row_id"), "field", "error_reason", "action"
    )
    return outputs.parquet("claim_errors", errors)
