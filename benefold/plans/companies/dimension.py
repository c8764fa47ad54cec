"""Build the employer dimension and its surrogate keys."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from benefold.functions.eins import UNKNOWN_COMPANY_KEY, company_key
from benefold.operators.joins import stack
from benefold.plans.companies.enrichment import ENRICHMENT_COLUMNS
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.parquet_files import literal_table


def company_keys(lookup: DataFrame) -> DataFrame:
    """Return the surrogate key of each lookup EIN, plus a null-EIN row for unknown companies."""
    known_eins = lookup.select("company_ein").dropna().distinct()
    schema = "company_ein string, company_key bigint"
    unknown_member = literal_table(
        lookup.sparkSession, [(None, UNKNOWN_COMPANY_KEY)], schema
    )
    return known_eins.withColumn("company_key", company_key(col("company_ein"))).union(
        unknown_member
    )


def check_unique_keys(companies: DataFrame) -> None:
    """Raise on a surrogate key collision. Only the hashed keys of malformed EINs can collide."""
    hashed = companies.filter(col("company_key") < 0)
    collision = hashed.groupBy("company_key").count().filter(col("count") > 1).first()
    if collision:
        raise ValueError(f"several companies have the key {collision.company_key}")


def build_company_attributes(
    feeds: Iterable[DataFrame],
    lookup: DataFrame,
    responses: DataFrame,
    template: DataFrame,
) -> DataFrame:
    """Return one row per EIN in the lookup or any feed, with its main domain and enrichment data.

    The main domain is the first in sort order with a cached response, or else the first overall.
    """
    domains = lookup.join(
        responses.withColumn("is_cached", lit(True)), "domain", "left"
    )
    candidate = struct(
        col("is_cached").isNull().alias("is_uncached"), "domain", "response"
    )
    domain_summary = domains.groupBy("company_ein").agg(
        count("*").alias("n_domains"), F.min(candidate).alias("main")
    )
    sample_response = template.select("sample_response").scalar()
    attributes = [
        when(col("main.is_uncached"), sample_response[name]).otherwise(
            col("main.response")[name]
        )
        for name in ENRICHMENT_COLUMNS
    ]
    return (
        stack(feed.select("company_ein") for feed in feeds)
        .distinct()
        .join(domain_summary, "company_ein", "full")
        .filter(col("company_ein") != "")
        .select(
            company_key(col("company_ein")).alias("company_key"),
            "company_ein",
            zeroifnull("n_domains").alias("n_domains"),
            col("main.domain").alias("main_domain"),
            *(
                attribute.alias(name)
                for name, attribute in zip(ENRICHMENT_COLUMNS, attributes)
            ),
        )
    )


def company_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per employer with a surrogate key that is stable across loads."""
    inputs = Inputs(spark, data_dir)
    companies = build_company_attributes(
        inputs.feeds().values(),
        inputs.company_lookup(),
        inputs.enrichment_cache(),
        inputs.enrichment_template(),
    )
    return Outputs(spark, output_dir).parquet(
        "companies", companies, audit=check_unique_keys
    )
