"""The roster mismatch report."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, zeroifnull

from benefold.functions.deviation import pct_diff, severity_band
from benefold.plans.reports.publishing import ReportFile
from benefold.sources.inputs import InputOptions, Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.parquet_files import literal_table

ROSTER_FILE = ReportFile("sql_roster", order=("company_name",))

# Either a DataFrame with `company_name` and `expected` columns, or (EIN, headcount) pairs.
ExpectedHeadcounts = DataFrame | Mapping[str, int] | Iterable[tuple[str, int]]


def grade_headcounts(counts: DataFrame) -> DataFrame:
    """Rate the severity of each employer's headcount mismatch, treating null counts as zero."""
    expected = zeroifnull("expected")
    observed = zeroifnull("observed")
    return counts.select(
        "company_name",
        expected.alias("expected"),
        observed.alias("observed"),
        pct_diff(observed, expected).alias("pct_diff"),
        severity_band(observed, expected).alias("severity"),
    )


def roster_mismatch(employees: DataFrame, expected: ExpectedHeadcounts) -> DataFrame:
    """Compare distinct employee counts with expected headcounts using a full outer join on EIN.

    EINs are not normalized, so null, empty and padded values appear as separate employers.
    """
    if not isinstance(expected, DataFrame):
        schema = "company_name string, expected bigint"
        expected = literal_table(employees.sparkSession, dict(expected).items(), schema)
    observed = employees.groupBy(col("company_ein").alias("company_name")).agg(
        count_distinct("person_id").alias("observed")
    )
    return grade_headcounts(observed.join(expected, "company_name", "full"))


def roster_mismatch_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    expected: ExpectedHeadcounts | None = None,
    single_file: bool = False,
    options: InputOptions = InputOptions(),
) -> DataFrame:
    """Write sql_roster.csv, which grades how far each roster is from the agreed headcount."""
    inputs = Inputs(spark, data_dir, options)
    expected = inputs.expected_headcounts() if expected is None else expected
    roster = roster_mismatch(inputs.employees(), expected)
    return ROSTER_FILE.publish(roster, Outputs(spark, output_dir), single_file)
