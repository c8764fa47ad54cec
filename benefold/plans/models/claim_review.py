"""Ranking claims for review by histogram-based outlier score (HBOS).

The model is a histogram of each feature within each benefit type, following Goldstein and Dengel,
"Histogram-based outlier score" (2012). Each feature contributes log2(largest bin count / claim's
bin count) bits to the score, so a claim that is mildly anomalous on several features can outrank
one that crosses a single threshold.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    floor,
    greatest,
    lit,
    log2,
    rint,
    signum,
    when,
    zeroifnull,
)

from benefold.feeds import BENEFIT_TYPES, CLAIMS
from benefold.functions.dates import is_weekend
from benefold.operators.skew import salted_join
from benefold.plans.coverage.exposure import UNCOVERED_REASONS, with_coverage
from benefold.plans.staging import cast_feed
from benefold.sources.inputs import Inputs
from benefold.sources.scratch import materialize

FEATURES = (
    "amount",
    "amount_for_employer",
    "type_for_employer",
    "filing_delay",
    "weekend",
    "coverage",
)
# Bin indices are logarithms of 64-bit numbers, so they stay well within +/- _NUM_BINS / 2.
_NUM_BINS = 256


def _log2_bin(value: Column) -> Column:
    """Return the log2 bin index of a value's magnitude, preserving its sign."""
    return signum(value) * ceil(log2(F.abs(value) + 1))


def claim_traits(claims: DataFrame, plans: DataFrame) -> DataFrame:
    """Return staged claims with `<feature>_cell` IDs encoding the feature, benefit type and bin."""
    records = (
        cast_feed(claims, CLAIMS)
        .groupBy(CLAIMS.columns)
        .agg(F.min("updated_at").cast("date").alias("filed_on"))
    )
    benefit_index = zeroifnull(
        array_position(lit(list(BENEFIT_TYPES)), col("claim_type"))
    )
    records = materialize(
        with_coverage(records, plans, census=claims).withColumn(
            "benefit", benefit_index
        ),
        "claims",
    )

    company_window = Window.partitionBy("company_ein")
    company_stats = (
        records.groupBy("company_ein", "benefit")
        .agg(count("*").alias("n"), avg(floor(log2("amount") * 16)).alias("usual_size"))
        .withColumn("type_share", col("n") / F.sum("n").over(company_window))
    )
    # A null date or amount gets its own bin in only one feature, to avoid double-counting.
    feature_bins = {
        "amount": _log2_bin(col("amount")),
        "amount_for_employer": zeroifnull(
            rint(log2("amount") - col("usual_size") / 16)
        ),
        "type_for_employer": floor(log2("type_share")),
        "filing_delay": _log2_bin(datediff("filed_on", "service_date")),
        "weekend": is_weekend(col("service_date")).eqNullSafe(True),
        "coverage": array_position(lit(list(UNCOVERED_REASONS)), col("reason")),
    }

    def encode_cell(feature: str) -> Column:
        histogram_index = col("benefit").cast("int") * len(FEATURES) + FEATURES.index(
            feature
        )
        bin_index = zeroifnull(feature_bins[feature].cast("int") + _NUM_BINS // 2)
        return (histogram_index * _NUM_BINS + bin_index).alias(f"{feature}_cell")

    enriched = salted_join(records, company_stats, ["company_ein", "benefit"])
    return enriched.select(*CLAIMS.columns, *map(encode_cell, FEATURES))


def fit_rarity_model(features: DataFrame) -> DataFrame:
    """Compute the rarity of each `cell` in `centibits`. Returns at most a few thousand rows."""
    max_bin_count = F.max("count").over(
        Window.partitionBy(floor(col("cell") / _NUM_BINS))
    )
    return (
        features.select(
            explode(array(*(f"{name}_cell" for name in FEATURES))).alias("cell")
        )
        .groupBy("cell")
        .count()
        .select(
            "cell", floor(log2(max_bin_count / col("count")) * 100).alias("centibits")
        )
    )


def score_claims(features: DataFrame, rarity_model: DataFrame) -> DataFrame:
    """Compute each claim's `score` in bits and its top contributing feature, `main_trait`.

    A cell not seen in training is treated as twice as rare as the model's rarest cell.
    """
    unseen_rarity = rarity_model.agg(F.max("centibits") + 100).first()[0]
    for feature in FEATURES:
        rarity_lookup = broadcast(
            rarity_model.toDF(f"{feature}_cell", f"{feature}_rarity")
        )
        features = features.join(rarity_lookup, f"{feature}_cell", "left")
    scores = {name: coalesce(f"{name}_rarity", lit(unseen_rarity)) for name in FEATURES}
    max_score = col("rarest")
    top_feature = coalesce(
        *(when(score == max_score, name) for name, score in scores.items())
    )
    return features.withColumn("rarest", greatest(*scores.values())).select(
        *CLAIMS.columns,
        (sum(scores.values()) / 100).alias("score"),
        when(max_score > 0, top_feature).alias("main_trait"),
    )


def rank_for_review(scored: DataFrame) -> DataFrame:
    """Add `review_rank`, starting at 1 for the highest score. Ties share a rank.

    Scores have two decimals and stay below a few hundred bits, so their cardinality is bounded.
    Ranking the score histogram avoids a global sort of the claims.
    """
    preceding_window = Window.orderBy(desc("score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = zeroifnull(F.sum("count").over(preceding_window)) + 1
    ranks = scored.groupBy("score").count().select("score", rank.alias("review_rank"))
    return scored.join(broadcast(ranks), "score", "left").select(
        *scored.columns, "review_rank"
    )


def claim_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank all claims so that the most anomalous are reviewed first."""
    inputs = Inputs(spark, data_dir)
    features = materialize(
        claim_traits(inputs.claims(), inputs.plans()), "claim-traits"
    )
    return rank_for_review(
        score_claims(features, materialize(fit_rarity_model(features), "rarity"))
    )
