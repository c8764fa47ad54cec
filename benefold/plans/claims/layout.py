"""Claim tables for downstream jobs: clustered by month and employer, or with surrogate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64

from benefold.feeds import CLAIMS
from benefold.functions.dates import month_start
from benefold.functions.eins import UNKNOWN_COMPANY_KEY
from benefold.functions.money import total
from benefold.operators.skew import lookup_join
from benefold.plans.companies.dimension import check_unique_keys, company_keys
from benefold.plans.staging import staged
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.scratch import materialize


def cluster_by_month(df: DataFrame) -> DataFrame:
    """Add `service_month`, then range-partition and sort by month, employer and service date.

    Unlike hash partitioning, range partitioning balances tasks even when a month or employer is
    heavily skewed. It also gives each file a narrow range of employers, enabling data skipping.
    """
    sort_cols = ["service_month", "company_ein", "service_date"]
    return (
        df.withColumn("service_month", month_start(col("service_date")))
        .repartitionByRange(*sort_cols, xxhash64(*df.columns))
        .sortWithinPartitions(*sort_cols)
    )


def claim_facts(claims: DataFrame, key_lookup: DataFrame) -> DataFrame:
    """Look up each claim's `company_key` by EIN, using `UNKNOWN_COMPANY_KEY` if unmatched."""
    return lookup_join(claims, key_lookup, ["company_ein"]).select(
        *claims.columns,
        col("company_key").isNotNull().alias("known_company"),
        coalesce("company_key", lit(UNKNOWN_COMPANY_KEY)).alias("company_key"),
    )


def publish_claim_facts(
    claims: DataFrame, key_lookup: DataFrame, outputs: Outputs
) -> DataFrame:
    """Publish the fact table, raising `ValueError` instead if the join changed the row count."""
    n_staged = claims.count()

    def check_row_count(written_df: DataFrame) -> None:
        if (n_written := written_df.count()) != n_staged:
            raise ValueError(
                f"{n_written} facts were made from {n_staged} staged claims"
            )

    return outputs.parquet(
        "claim_facts", claim_facts(claims, key_lookup), audit=check_row_count
    )


def write_partitioned_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish claims laid out for data skipping by month and employer, and return a summary."""
    claims = cluster_by_month(staged(Inputs(spark, data_dir).claims(), CLAIMS))
    stored = Outputs(spark, output_dir).parquet(
        "claims", claims, partition_by=["service_month"]
    )
    return stored.groupBy("service_month", "company_ein").agg(
        count("*").alias("n_claims"),
        total("amount").alias("total_amount"),
        F.min("service_date").alias("first_day"),
        F.max("service_date").alias("last_day"),
    )


def claims_fact_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish claims with employer surrogate keys, checking that the row count is unchanged."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    key_lookup = company_keys(inputs.company_lookup())
    key_lookup = outputs.parquet("company_keys", key_lookup, audit=check_unique_keys)
    claims = materialize(staged(inputs.claims(), CLAIMS), "staged-claims")
    return publish_claim_facts(claims, key_lookup, outputs)
