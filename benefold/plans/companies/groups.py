"""Infer corporate groups from employees who use another employer's email domain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from benefold.functions.emails import email_domain
from benefold.operators.components import summarize_components
from benefold.operators.skew import lookup_join
from benefold.sources.inputs import Inputs


def find_corporate_groups(employees: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each company in the lookup with the minimum EIN and size of its connected component.

    One person on another company's domain may be a typo, so an edge requires at least two.
    Comparing the minimum and maximum person IDs checks this without a distinct count.
    """
    companies = lookup.select("company_ein").dropna().distinct()
    domain_usage = (
        employees.groupBy("company_ein", email_domain(col("email")).alias("domain"))
        .agg(F.min("person_id").alias("first"), F.max("person_id").alias("last"))
        .dropna()
    )
    domain_owners = lookup.withColumnRenamed("company_ein", "owner")
    edges = (
        lookup_join(domain_usage, domain_owners, ["domain"], "inner")
        .filter(col("company_ein") != col("owner"))
        .groupBy("company_ein", "owner")
        .agg((F.min("first") < F.max("last")).alias("has_two_people"))
        .filter("has_two_people")
        .select("company_ein", "owner")
    )
    edges = lookup_join(edges, companies, ["company_ein"], "inner", census=employees)
    aggregations = [F.min("node").alias("group_ein"), count("*").alias("group_size")]
    groups = summarize_components(companies.toDF("node"), edges, aggregations)
    return groups.withColumnRenamed("node", "company_ein")


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employers whose employees share email domains."""
    inputs = Inputs(spark, data_dir)
    return find_corporate_groups(inputs.employees(), inputs.company_lookup())
