"""Queries that run each operator on a full input table with its production parameters."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from benefold.llm.columns import text_or_empty
from benefold.llm.jaccard_join import JaccardJoin
from benefold.llm.line_dedup import dedup_lines
from benefold.llm.mixing import SourceMixture, assign_cyclic_weights
from benefold.llm.packing import pack
from benefold.llm.page_differencing import extract_main_text
from benefold.llm.quality_classifier import (
    MIN_SCORE,
    fit_quality_model,
    held_out,
    quality_score,
)
from benefold.llm.quality_rules import apply_quality_rules
from benefold.llm.sharding import assign_shards, shard_for_key
from benefold.llm.simhash import fingerprint_documents, with_neighbour_counts
from benefold.llm.token_counts import count_tokens, read_word_pieces
from benefold.llm.tokenizing import token_pieces, vocabulary_path
from benefold.sources.filesystem import escape_glob
from benefold.sources.scratch import materialize

N_SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from the input directory."""
    return spark.read.parquet(escape_glob(posixpath.join(input_dir, f"{name}.parquet")))


def similar_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return JaccardJoin(read_table(spark, input_dir, "documents")).classes()


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's fingerprint and the count of others within Hamming distance 3."""
    fingerprints_df = fingerprint_documents(read_table(spark, input_dir, "documents"))
    return with_neighbour_counts(materialize(fingerprints_df, "fingerprints"))


def shard_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard if one were added.

    `size` is the record size: the text's bytes plus an 8-byte length field. `law` records that
    shard assignment depends only on the key.
    """
    payload = text_or_empty().cast("binary")
    records_df = read_table(spark, input_dir, "documents").select(
        "doc_id",
        (length(payload).cast("bigint") + 8).alias("size"),
        crc32(payload).alias("text_crc32"),
        lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key("doc_id", N_SHARDS + 1)
    return assign_shards(records_df, N_SHARDS).withColumn(
        "grown_shard", shard_after_resize
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove document lines that differ from an earlier line by at most one character."""
    return dedup_lines(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and outlier rules."""
    results_df = apply_quality_rules(read_table(spark, input_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "distance"
    )


def document_token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words, greedy word-piece tokens and out-of-vocabulary words."""
    vocab = read_word_pieces(vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir))
    counts_df = count_tokens(read_table(spark, input_dir, "documents"), vocab)
    return counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown")


def packing_manifest(docs_df: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks_df = token_pieces(docs_df, tokenizer_path, SEQUENCE_TOKENS, END_ID)
    return pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_manifest` for all documents."""
    return packing_manifest(read_table(spark, input_dir, "documents"), tokenizer_dir)


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = extract_main_text(
        read_table(spark, input_dir, "pages").select("page_id", "url", "html")
    )
    return pages_df.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized source mixture."""
    docs_df = read_table(spark, input_dir, "documents")
    sampled_words = (col("size") * col("copies")).alias("taken")
    return (
        SourceMixture(docs_df, assign_cyclic_weights(docs_df, SOURCE_WEIGHTS))
        .allocation()
        .select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on non-held-out labels."""
    docs_df = read_table(spark, input_dir, "documents")
    model = fit_quality_model(docs_df, read_table(spark, input_dir, "labels"))
    scored_df = docs_df.select(
        "doc_id", held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))
