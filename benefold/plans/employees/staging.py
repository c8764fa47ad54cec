"""Staging and validating the employee feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from benefold.feeds import EMPLOYEES
from benefold.functions.emails import email_domain, is_valid_email
from benefold.functions.expressions import quoted
from benefold.functions.text import normalize_name, strip
from benefold.operators.staging import deduplicate_with_counts
from benefold.operators.validation import WARN, Rule, ValidationResult
from benefold.plans.staging import cast_feed
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.scratch import materialize

# Placeholder for a null email in the error log.
MISSING_EMAIL = "nan"


def with_email_parts(df: DataFrame) -> DataFrame:
    """Add the `email_valid` flag and the email `domain`."""
    email = col("email")
    return df.withColumns(
        {"email_valid": is_valid_email(email), "domain": email_domain(email)}
    )


def filter_valid_emails(employees: DataFrame) -> DataFrame:
    """Keep rows with a valid email and add `domain`, without deduplicating."""
    return with_email_parts(employees).filter("email_valid").drop("email_valid")


def staged_employees(employees: DataFrame) -> DataFrame:
    """Cast records, keep each one's first occurrence with a `copies` count, and validate emails."""
    records = cast_feed(employees, EMPLOYEES).drop("updated_at")
    if "company_ein" not in records.columns:
        records = records.withColumn("company_ein", lit(None).cast("string"))
    staged = with_email_parts(deduplicate_with_counts(records, "row_pos"))
    return staged.select(*map(quoted, staged.drop("copies").columns), "copies")


def employee_rules() -> list[Rule]:
    """Return the validation rules for staged employees. Rejected records skip the date check."""
    display_email = coalesce(strip(col("email")), lit(MISSING_EMAIL))
    email_valid = col("email_valid")
    return [
        Rule("email", concat(lit("bad_email:"), display_email), ~email_valid),
        Rule("start_date", "missing", email_valid & col("start_date").isNull(), WARN),
    ]


def build_error_log(staged: DataFrame) -> DataFrame:
    """Return one row per rule violation. `row_id` is `row_pos` if the feed has no ID column."""
    id_column = "person_id" if "person_id" in staged.columns else "row_pos"
    errors = ValidationResult(staged, employee_rules()).errors()
    return errors.select(
        "row_pos", col(id_column).alias("row_id"), "field", "error_reason"
    )


def publish_errors(
    errors: DataFrame, outputs: Outputs, single_file: bool = False
) -> None:
    """Write validation_errors.csv: email errors first, and each kind in the order of the feed."""
    sorted_errors = errors.orderBy(col("field") != "email", "row_pos").drop("row_pos")
    outputs.csv("validation_errors", sorted_errors, single_file=single_file)


def stage_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the staged employees, before cleaning rejects or repairs any records."""
    staged = staged_employees(Inputs(spark, data_dir).employees(ordered=True))
    return Outputs(spark, output_dir).parquet("staged_employees", staged)


def validation_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write validation_errors.csv alone, so that senders can fix emails and start dates."""
    staged = staged_employees(Inputs(spark, data_dir).employees(ordered=True))
    errors = materialize(build_error_log(staged), "errors")
    publish_errors(errors, Outputs(spark, output_dir))
    return errors.drop("row_pos")


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize employee names for display and matching."""
    employees = Inputs(spark, data_dir).employees(ordered=True)
    return employees.select(
        "row_pos", normalize_name(col("full_name")).alias("normalized_name")
    )
