"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns, regardless of name, and keep `n_chars` consistent with the text. Every stage handles texts
of any length without truncation and accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit

from benefold.llm.columns import unpack_row, pack_row
from benefold.llm.jaccard_join import JaccardJoin
from benefold.llm.line_dedup import dedup_lines
from benefold.llm.mixing import SourceMixture, assign_cyclic_weights
from benefold.llm.quality_classifier import fit_quality_model, keep_good_documents
from benefold.llm.queries import SOURCE_WEIGHTS, packing_manifest, read_table
from benefold.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents accepted by a quality classifier trained on `labels` in `sf_dir`.

    Only the text is scored, with null treated as empty, so duplicate rows get the same result.
    """
    return keep_good_documents(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents this leaves wordless.

    Documents are ordered by id (nulls last), then by content. Null and empty texts pass through
    unchanged, and rows with the same id and text get the same result.
    """
    metadata = pack_row().withField("text", lit("")).alias("row")
    deduplicated_df = dedup_lines(
        docs.select(metadata, "doc_id", "text"), drop_emptied=True
    )
    n_chars = length("text").cast("bigint")
    recomputed_cols = {"n_chars": n_chars} if "n_chars" in docs.columns else {}
    return unpack_row(deduplicated_df, text=col("text"), **recomputed_cols)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates.

    Documents are ordered by id (nulls last), then by content. Identical rows count as duplicates,
    as do all null, empty and blank texts.
    """
    return JaccardJoin(docs).representatives()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so each source has its target share of the words.

    Null counts as its own source. Texts without words are dropped, and duplicate rows are sampled
    the same number of times.
    """
    return SourceMixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, including duplicates, a position in a training sequence.

    A null or empty text yields one chunk containing only the EOS token. Document ids may be null
    or duplicated.
    """
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
