"""Evaluating the claim ranking against audit results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, floor, max_by, struct

from benefold.functions.money import safe_divide
from benefold.plans.models.claim_review import claim_anomaly_scores
from benefold.sources.inputs import Inputs


def compute_yield_by_score(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute cumulative claim counts and review metrics for each integer `min_score` threshold.

    Each claim uses the highest score across its versions and its latest conclusive verdict, with
    ties broken by highest `review_id`. Among reviewed claims at or above the threshold, `precision`
    is the fraction marked wrong; `recall` is the fraction of all wrong claims they include. The
    unpartitioned windows process only one row per integer score.
    """
    verdicts = (
        reviews.filter(col("verdict").isin("sound", "wrong"))
        .groupBy("claim_id")
        .agg(max_by("verdict", struct("reviewed_at", "review_id")).alias("verdict"))
    )
    counts = {
        "n_claims": F.count("*"),
        "n_reviewed": F.count("verdict"),
        "n_wrong": count_if(col("verdict") == "wrong"),
    }
    cumulative_window = Window.orderBy(desc("min_score"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        scored.dropna(subset="claim_id")
        .groupBy("claim_id")
        .agg(floor(F.max("score")).alias("min_score"))
        .join(verdicts, "claim_id", "left")
        .groupBy("min_score")
        .agg(
            *(
                F.sum(count).over(cumulative_window).alias(name)
                for name, count in counts.items()
            )
        )
        .withColumn("precision", safe_divide(col("n_wrong"), col("n_reviewed")))
        .withColumn(
            "recall", safe_divide(col("n_wrong"), F.max("n_wrong").over(full_window))
        )
    )


def claim_review_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many incorrect claims each score threshold catches, to choose a review cutoff."""
    reviews = Inputs(spark, data_dir).claim_reviews()
    return compute_yield_by_score(claim_anomaly_scores(spark, data_dir), reviews)
