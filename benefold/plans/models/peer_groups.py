"""Peer groups of employers with a similar mix of claim types."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from benefold.feeds import BENEFIT_TYPES
from benefold.operators.clustering import k_means
from benefold.plans.staging import deduplicate_records
from benefold.sources.inputs import Inputs
from benefold.sources.scratch import materialize


def claim_mix(claims: DataFrame, min_claims: int) -> DataFrame:
    """Compute each benefit type's share of claims for employers with at least `min_claims`."""
    claim_type = col("claim_type")
    shares = [
        (count_if(claim_type == name) / count("*")).alias(name)
        for name in BENEFIT_TYPES
    ]
    return (
        deduplicate_records(claims)
        .filter(col("company_ein").isNotNull() & claim_type.isin(*BENEFIT_TYPES))
        .groupBy("company_ein")
        .agg(count("*").alias("n_claims"), *shares)
        .filter(col("n_claims") >= min_claims)
    )


def assign_peer_groups(
    claims: DataFrame, *, groups: int = 5, min_claims: int = 20
) -> DataFrame:
    """Run k-means on claim mix to get each employer's `peer_group` and centroid `distance`."""
    mix = materialize(claim_mix(claims, min_claims), "claim-mix")
    return k_means(mix, BENEFIT_TYPES, groups).select(
        "company_ein", "n_claims", col("cluster").alias("peer_group"), "distance"
    )


def company_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employers by claim type mix for peer benchmarking."""
    return assign_peer_groups(Inputs(spark, data_dir).claims())
