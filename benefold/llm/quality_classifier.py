"""Document quality scoring with a byte-level network trained on a labelled sample."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, xxhash64

from benefold.llm.batches import map_texts
from benefold.llm.byte_network import Network, train
from benefold.llm.columns import text_or_empty
from benefold.sources.scratch import materialize

N_FOLDS = 5
MIN_SCORE = 0.3


def held_out() -> Column:
    """Return whether `doc_id` is in the held-out evaluation fold. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS).eqNullSafe(0)


def training_sample(
    docs_df: DataFrame, labels_df: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample untruncated `text` values with their `quality` labels.

    Rows are taken in ascending hash order (`draw`), up to `max_documents` and `max_bytes`.
    """
    valid_labels_df = labels_df.filter(col("quality").isin(0, 1) & ~held_out())
    distinct_labels_df = valid_labels_df.select(
        "doc_id", col("quality").cast("int")
    ).distinct()
    sampled_labels_df = (
        distinct_labels_df.join(docs_df.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id", "quality"))
        .limit(max_documents)
    )
    candidates_df = materialize(
        docs_df.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .select(xxhash64("doc_id", "quality", "text").alias("draw"), "text", "quality")
        .withColumn("size", length("text"))
        .filter(col("size") <= max_bytes),
        "labelled",
    )
    sizes_df = (
        candidates_df.select("draw", "size")
        .distinct()
        .orderBy("draw")
        .limit(max_documents)
    )
    cumulative_df = sizes_df.withColumn(
        "bytes", F.sum("size").over(Window.orderBy("draw"))
    )
    cutoff_hash = (
        cumulative_df.filter(col("bytes") <= max_bytes).agg(F.max("draw")).scalar()
    )
    return candidates_df.filter(col("draw") <= cutoff_hash).distinct()


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 4096,
    max_bytes: int = 32 << 20,
) -> Network:
    """Fit a model on at most `max_documents` labelled documents totalling at most `max_bytes`.

    `labels_df` has `doc_id` and `quality`. Held-out ids, null ids and labels other than 0 or 1 are
    ignored. Rows are deduplicated, and an id with both labels counts once per label. Text is the
    only model input. With no training data, the model scores every text 0.5.
    """
    sample = (
        training_sample(docs_df, labels_df, max_documents, max_bytes)
        .toArrow()
        .sort_by("draw")
    )
    return train(sample["text"].to_pylist(), sample["quality"].to_pylist())


def quality_score(model: Network) -> Column:
    """Return the probability that a row's `text` is high quality, scored without truncation.

    Null is scored as an empty string. No other column is used, so equal texts get equal scores.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.to_pylist()))

    return map_texts(text_or_empty().cast("binary"), score_batch, "double")


def keep_good_documents(
    docs_df: DataFrame, model: Network, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return rows scoring at least `min_score`, unchanged. Empty input produces empty output."""
    return docs_df.filter(quality_score(model) >= min_score)
