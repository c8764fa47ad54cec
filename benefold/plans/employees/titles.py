"""Forward-filling missing job titles and tracing them to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from benefold.operators.joins import stack
from benefold.operators.scan import find_fill_sources
from benefold.plans.employees.staging import staged_employees
from benefold.sources.inputs import Inputs
from benefold.sources.scratch import materialize

_PERSON_KEYS = ["company_ein", "full_name"]


def forward_fill_titles_by_person(employees: DataFrame) -> DataFrame:
    """Forward-fill null titles from earlier rows with the same employer and name."""
    titles = employees.select("row_pos", "title", *_PERSON_KEYS)
    has_keys = col("company_ein").isNotNull() & col("full_name").isNotNull()
    fill_sources = find_fill_sources(
        titles.filter(has_keys), "title", "row_pos", keys=_PERSON_KEYS
    )
    return stack(
        [fill_sources, titles.filter(~has_keys | col("title").isNotNull())]
    ).select(
        "row_pos",
        coalesce("title", "donor.title").alias("title"),
        col("donor.row_pos").alias("donor_pos"),
    )


def find_title_fill_sources(staged: DataFrame) -> DataFrame:
    """For each valid record with a null title, find the row that cleaning forward-fills it from."""

    def matches_fill_source(column: str) -> Column:
        return coalesce(col(column) == col("donor")[column], lit(False))

    id_columns = ["person_id", "company_ein"]
    valid_employees = materialize(
        staged.filter("email_valid").select("row_pos", "title", *id_columns), "titles"
    )
    return find_fill_sources(
        valid_employees, "title", "row_pos", details=id_columns
    ).select(
        "row_pos",
        col("donor.row_pos").alias("donor_pos"),
        col("donor.title").alias("title"),
        matches_fill_source("person_id").alias("same_person"),
        matches_fill_source("company_ein").alias("same_company"),
    )


def fill_titles_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill titles conservatively, using only rows with the same employer and name."""
    return forward_fill_titles_by_person(
        Inputs(spark, data_dir).employees(ordered=True)
    )


def borrowed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each title filled during cleaning to its source row, often a different employee's."""
    return find_title_fill_sources(
        staged_employees(Inputs(spark, data_dir).employees(ordered=True))
    )
