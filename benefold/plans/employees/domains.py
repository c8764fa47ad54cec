"""Audit the imputation of employer EINs from email domains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
    zeroifnull,
)

from benefold.functions.deviation import severity_band
from benefold.functions.text import is_empty
from benefold.operators.joins import stack
from benefold.operators.skew import lookup_join
from benefold.plans.employees.cleaning import get_domain_owners, repaired_ein
from benefold.plans.employees.staging import with_email_parts, filter_valid_emails
from benefold.sources.inputs import Inputs


def find_employer_conflicts(employees: DataFrame, lookup: DataFrame) -> DataFrame:
    """Count rows and distinct people per EIN and domain where the domain maps to another EIN."""
    ein_domain_counts = (
        filter_valid_emails(employees)
        .filter(~is_empty(col("company_ein")))
        .groupBy("company_ein", "domain")
        .agg(count("*").alias("n_rows"), count_distinct("person_id").alias("n_people"))
    )
    domain_owners = lookup.withColumnRenamed("company_ein", "lookup_ein")
    return (
        lookup_join(ein_domain_counts, domain_owners, ["domain"], "inner")
        .filter(col("company_ein") != col("lookup_ein"))
        .select("company_ein", "domain", "lookup_ein", "n_rows", "n_people")
    )


def find_unmapped_domains(employees: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the domains missing from `lookup`, each with its most frequent non-empty EIN."""
    is_missing_ein = is_empty(col("company_ein"))
    candidate = struct((-col("count")).alias("rank"), "company_ein", "count")
    return (
        filter_valid_emails(employees)
        .groupBy("domain", "company_ein")
        .count()
        .groupBy("domain")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_missing_ein, col("count")).otherwise(0)).alias(
                "n_without_ein"
            ),
            F.min(when(~is_missing_ein, candidate)).alias("winner"),
        )
        .join(lookup, "domain", "left_anti")
        .withColumns(
            {
                "suggested_ein": col("winner.company_ein"),
                "n_votes": zeroifnull("winner.count"),
            }
        )
        .drop("winner")
    )


def build_cleaned_roster(
    employees: DataFrame, lookup: DataFrame, expected: DataFrame
) -> DataFrame:
    """Count distinct people per employer before and after cleaning.

    Severity is based on the cleaned count. Only rows with a missing EIN are joined to the lookup.
    """
    records = with_email_parts(employees)
    without_ein = records.filter(col("email_valid") & is_empty(col("company_ein")))
    without_ein = without_ein.select("domain", "company_ein", "person_id").distinct()
    repaired = lookup_join(without_ein, get_domain_owners(lookup), ["domain"]).select(
        repaired_ein().alias("company_ein"), "person_id", lit(True).alias("is_clean")
    )
    is_clean = col("email_valid") & ~is_empty(col("company_ein"))
    raw = records.select(
        "company_ein",
        "person_id",
        lit(True).alias("is_raw"),
        is_clean.alias("is_clean"),
    )
    has_person_id = col("person_id").isNotNull()
    count_cols = ["expected", "observed_raw", "observed_clean"]
    return (
        stack([raw, repaired])
        .filter(col("company_ein").isNotNull())
        .groupBy(col("company_ein").alias("company_name"), "person_id")
        .agg(bool_or("is_raw").alias("is_raw"), bool_or("is_clean").alias("is_clean"))
        .groupBy("company_name")
        .agg(
            count_if(has_person_id & col("is_raw")).alias("observed_raw"),
            count_if(has_person_id & col("is_clean")).alias("observed_clean"),
        )
        .join(expected, "company_name", "full")
        .select("company_name", *(zeroifnull(name).alias(name) for name in count_cols))
        .withColumn("severity", severity_band(col("observed_clean"), col("expected")))
    )


def ein_domain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conflicts where the EIN and the email domain identify different employers."""
    inputs = Inputs(spark, data_dir)
    return find_employer_conflicts(inputs.employees(), inputs.company_lookup())


def unresolved_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest EINs for unmapped domains to extend the lookup used for EIN imputation."""
    inputs = Inputs(spark, data_dir)
    return find_unmapped_domains(inputs.employees(), inputs.company_lookup())


def roster_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile headcounts after cleaning to separate data quality issues from real mismatches."""
    inputs = Inputs(spark, data_dir)
    return build_cleaned_roster(
        inputs.employees(), inputs.company_lookup(), inputs.expected_headcounts()
    )
