"""Quality rules that reject documents whose statistics are outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from benefold.llm.columns import text_or_empty
from benefold.llm.robust_covariance import (
    chi_square_quantile,
    fit_group_models,
    squared_distance,
    join_models,
)
from benefold.llm.text_statistics import STATISTICS, text_statistics
from benefold.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Maps each feature expression to its minimum standard deviation. Proportions use the arcsine
# square root transform, which makes their variance independent of their magnitude.
FEATURES = {
    "ln(word_chars / n_words)": 0.07,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_upper / word_chars))": 0.06,
    "asin(sqrt(n_punctuation / word_chars))": 0.04,
    "asin(sqrt(n_digits / word_chars))": 0.12,
    "asin(sqrt(n_repeat_words / n_words))": 0.12,
    "asin(sqrt(n_dup_lines / n_lines))": 0.18,
}


def _group_key(*columns: str) -> Column:
    return xxhash64(lit(len(columns)), to_json(struct(*columns)))


def apply_quality_rules(
    docs_df: DataFrame, tail_probability: float = 1e-9, min_group: int = 50
) -> DataFrame:
    """Return each row's `doc_id`, text statistics, `base_failed`, `distance` and `kept` flag.

    A text fails the base rules if it is too short (including null or empty) or too repetitive.
    Other texts get a Mahalanobis distance from a robust model of their `lang` and `source`, and
    are rejected if less than `tail_probability` of a normal distribution lies beyond it. A source
    with fewer than `min_group` such texts falls back to the model for its language; if that group
    is also too small, the distance is null and the text is kept.

    Null is a regular grouping value for language and source. Texts are not truncated. Every row
    is counted and returned regardless of its id; other columns are ignored. Empty input produces
    empty output.
    """
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    group_keys = array(_group_key("lang", "source"), _group_key("lang")).alias("groups")
    stats_df = materialize(
        docs_df.select(
            "doc_id", group_keys, text_statistics(text_or_empty()).alias("counts")
        )
        .select("doc_id", "groups", "counts.*")
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        .withColumn("point", when(~col("base_failed"), array(*map(expr, FEATURES)))),
        "statistics",
    )
    points_df = stats_df.filter(~col("base_failed")).select(
        "doc_id", explode("groups").alias("group"), "point"
    )
    models_df = fit_group_models(points_df, list(FEATURES.values())).filter(
        col("n") >= min_group
    )

    stats_df = stats_df.withColumn("distance", lit(None))
    for level in range(2):
        distance = coalesce("distance", sqrt(squared_distance(len(FEATURES))))
        joined_df = join_models(
            stats_df.withColumn("group", col("groups")[level]), models_df
        )
        stats_df = joined_df.withColumn("distance", distance).select(stats_df.columns)
    max_distance = chi_square_quantile(1 - tail_probability, len(FEATURES)) ** 0.5
    is_kept = ~col("base_failed") & coalesce(col("distance") <= max_distance, lit(True))
    return stats_df.select(
        "doc_id", *STATISTICS, "base_failed", "distance", is_kept.alias("kept")
    )
