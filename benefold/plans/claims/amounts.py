"""Claim amount distributions: outliers, drift and baselines."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count_if,
    posexplode,
    sqrt,
    try_divide,
)

from benefold.feeds import CLAIMS
from benefold.functions.dates import month_start
from benefold.functions.money import TOTAL_TYPE, from_cents, safe_divide, to_cents
from benefold.operators.clipping import sigma_clip
from benefold.operators.distributions import ks_distance, exact_quantiles
from benefold.operators.skew import lookup_join
from benefold.plans.claims.staging import get_distinct_dated_claims
from benefold.plans.staging import deduplicate_records
from benefold.sources.inputs import Inputs
from benefold.sources.scratch import materialize

# Tukey's outer fence lies this many interquartile ranges above the third quartile.
IQR_MULTIPLIER = 3
# The critical value of the two-sample Kolmogorov-Smirnov test at the 1% level.
DRIFT_CRITICAL_VALUE = 1.63


def _positive_claims(claims: DataFrame) -> DataFrame:
    records = deduplicate_records(claims.filter(col("amount") > 0))
    return records.withColumn("cents", to_cents(col("amount")))


def find_iqr_outliers(claims: DataFrame) -> DataFrame:
    """Return distinct claims above Tukey's outer fence for their type's positive amounts.

    The raw rows are filtered by the fences before deduplication, so only outliers are reshuffled.
    """
    probs = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    q1 = from_cents(col("q1"))
    q3 = from_cents(col("q3"))
    fences = exact_quantiles(
        _positive_claims(claims), ["claim_type"], "cents", probs
    ).withColumns(
        {
            "q1": q1,
            "q3": q3,
            "fence": (q3 + (q3 - q1) * IQR_MULTIPLIER).cast(TOTAL_TYPE),
        }
    )
    fences = materialize(fences, "fences")
    joined = lookup_join(
        claims, fences, ["claim_type"], null_safe=True, has_copies=True
    )
    outliers = deduplicate_records(joined.filter(col("amount") > col("fence")))
    return outliers.select(*CLAIMS.columns, "q1", "q3", "fence")


def monthly_drift(claims: DataFrame) -> DataFrame:
    """Compute the month-over-month KS distance of amounts for each claim type, and flag drift."""
    month = month_start(col("service_date"))
    keys = ["claim_type", "service_month"]
    counts = (
        get_distinct_dated_claims(claims.filter(col("amount").isNotNull()))
        .select(
            "claim_type",
            to_cents(col("amount")).alias("cents"),
            posexplode(array(month, add_months(month, 1))).alias(
                "age", "service_month"
            ),
        )
        .groupBy(*keys, "cents")
        .agg(
            count_if(col("age") == 0).alias("n_current"),
            count_if(col("age") == 1).alias("n_previous"),
        )
    )
    n = col("n_current").cast("double")
    m = col("n_previous").cast("double")
    threshold = DRIFT_CRITICAL_VALUE * sqrt(try_divide(n + m, n * m))
    distances = ks_distance(counts, keys, "cents", "n_current", "n_previous")
    return distances.withColumn("drifted", col("distance") > threshold)


def clipped_baselines(
    claims: DataFrame, *, sigmas: int = 3, max_rounds: int = 10
) -> DataFrame:
    """Return each employer's mean and maximum positive amount after sigma clipping."""
    records = _positive_claims(claims.filter(col("company_ein").isNotNull()))
    # A row hash replaces the dropped columns so a hot employer's claims can still be salted.
    amounts = records.select("company_ein", "cents", F.hash("*").alias("claim"))
    amounts = materialize(amounts, "amounts")
    clipped = sigma_clip(
        amounts, ["company_ein"], "cents", sigmas=sigmas, max_rounds=max_rounds
    )
    return clipped.select(
        "company_ein",
        col("n_values").alias("n_claims"),
        "n_kept",
        "rounds",
        safe_divide(col("sum"), col("n_kept") * 100).alias("mean_amount"),
        from_cents(col("greatest")).alias("largest_kept"),
    )


def claim_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier claims within each claim type, using exact quartiles."""
    return find_iqr_outliers(Inputs(spark, data_dir).claims())


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test claim amounts for month-over-month distribution drift to detect price changes."""
    return monthly_drift(Inputs(spark, data_dir).claims())


def clipped_claim_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employer's baseline claim cost, excluding outliers."""
    return clipped_baselines(Inputs(spark, data_dir).claims())
