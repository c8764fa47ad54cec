"""SimHash fingerprinting and all-pairs neighbour search within a Hamming radius.

See Charikar, "Similarity estimation techniques from rounding algorithms" (STOC 2002), and Manku,
Jain and Das Sarma, "Detecting near-duplicates for web crawling" (WWW 2007).
"""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    expr,
    inline_outer,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    shiftleft,
    size,
    xxhash64,
    zeroifnull,
)

from benefold.llm.columns import digest, text_or_empty, unpack_row, pack_row, words
from benefold.operators.skew import lookup_join, repeat_rows
from benefold.sources.scratch import materialize

BITS = 64
MAX_TERM_WEIGHT = 16
# Fingerprints in the same hash table bucket are compared in chunks of roughly this size.
CHUNK_SIZE = 512


def simhash(df: DataFrame, text: str = "text") -> DataFrame:
    """Compute the 64-bit `fingerprint` of `text`, grouped by the other columns, which identify it.

    Terms are word bigrams. Each occurrence adds its weight to the bits set in its hash and
    subtracts it from the rest. The weight is the capped term length: long terms tend to be rare,
    and length, unlike term frequency, does not depend on the corpus. Tied bits are 0, and a null
    or wordless text has fingerprint 0. Duplicate rows do not change the fingerprint and are
    counted in `copies`.
    """
    keys = [name for name in df.columns if name != text]
    next_words = F.slice("_word", 2, size("_word"))
    term_length = octet_length("_word") + coalesce(octet_length("_following"), lit(0))
    terms_df = (
        df.select(*keys, words(text_or_empty(text)).alias("_word"))
        .withColumn("_following", next_words)
        .select(*keys, inline_outer(arrays_zip("_word", "_following")))
        .select(
            *keys,
            xxhash64("_word", "_following").alias("_hash"),
            least(coalesce(term_length, lit(0)), lit(MAX_TERM_WEIGHT)).alias("_weight"),
            col("_following").isNull().alias("_last"),
        )
    )
    # The shifts sign-extend one hash bit into a mask that selects the weight without branching.
    bit_weight_exprs = [
        f"sum(_weight & shiftright(shiftleft(_hash, {bit}), {BITS - 1}))"
        for bit in range(BITS)
    ]
    bit_weights_df = terms_df.groupBy(keys).agg(
        expr(f"array({', '.join(bit_weight_exprs)})").alias("_for"),
        F.sum("_weight").alias("_cast"),
        count_if("_last").alias("copies"),
    )

    def append_bit(acc: Column, bit_weight: Column) -> Column:
        net_weight = 2 * bit_weight - col("_cast")
        return shiftleft(acc, 1).bitwiseOR((net_weight > 0).cast("bigint"))

    fingerprint = aggregate("_for", lit(0).cast("bigint"), append_bit)
    return bit_weights_df.select(*keys, fingerprint.alias("fingerprint"), "copies")


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row, including duplicates and null ids.

    Equal texts get equal fingerprints regardless of length; see `simhash` for empty texts. Other
    columns are ignored. Empty input produces empty output.
    """
    keyed_df = docs_df.select("doc_id", digest(text_or_empty()).alias("digest"), "text")
    return repeat_rows(simhash(keyed_df).drop("digest"), "copies")


def hamming_distance(a: Column, b: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(a.bitwiseXOR(b))


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - hamming_distance(a, b) / BITS


def table_masks(radius: int, n_blocks: int) -> list[int]:
    """Return a bitmask per hash table that selects the leading blocks of its permutation.

    `radius` differing bits affect at most `radius` blocks, so at least one mask excludes them all.
    """
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(
            f"there must be more blocks than the radius, and at most {BITS}"
        )
    boundaries = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    unsigned_masks = map(sum, combinations(block_masks, n_blocks - radius))
    return [
        int.from_bytes(mask.to_bytes(BITS // 8), signed=True) for mask in unsigned_masks
    ]


def hamming_neighbours(
    fingerprints_df: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """Return each `fingerprint` with its `neighbours`, the others within Hamming distance `radius`.

    A fingerprint may span several rows, which together list each neighbour exactly once.
    Fingerprints without neighbours are omitted. The input is deduplicated and nulls are dropped.
    """
    masks = array(*(lit(mask).cast("bigint") for mask in table_masks(radius, n_blocks)))
    fingerprint = col("fingerprint")
    bucket_keys = ["table", "leading"]
    entries_df = (
        materialize(
            fingerprints_df.select(fingerprint).dropna().distinct(), "fingerprints"
        )
        .select(fingerprint, posexplode(masks).alias("table", "mask"))
        .select(
            fingerprint, "table", fingerprint.bitwiseAND(col("mask")).alias("leading")
        )
    )
    collisions_df = materialize(
        entries_df.groupBy(bucket_keys).count().filter(col("count") > 1), "slots"
    )
    candidates_df = materialize(
        lookup_join(
            entries_df,
            collisions_df,
            bucket_keys,
            "inner",
            census=collisions_df,
            weight="count",
        ),
        "members",
    )
    n_chunks = ceil(col("count") / CHUNK_SIZE)
    chunks_df = candidates_df.groupBy(
        *bucket_keys, pmod(xxhash64(fingerprint), n_chunks).alias("chunk")
    ).agg(collect_list(fingerprint).alias("others"))
    probes_df = candidates_df.withColumn(
        "chunk", explode(sequence(lit(0), n_chunks - 1))
    )

    def is_first_match(other: Column) -> Column:
        earlier_masks = F.slice(masks, 1, col("table"))
        already_seen = exists(
            earlier_masks,
            lambda mask: fingerprint.bitwiseXOR(other).bitwiseAND(mask) == 0,
        )
        return (
            (hamming_distance(fingerprint, other) <= radius)
            & (fingerprint != other)
            & ~already_seen
        )

    return (
        probes_df.join(chunks_df, [*bucket_keys, "chunk"])
        .select(fingerprint, F.filter("others", is_first_match).alias("neighbours"))
        .filter(size("neighbours") > 0)
    )


def with_neighbour_counts(
    df: DataFrame, radius: int = 3, n_blocks: int = 6
) -> DataFrame:
    """Add `n_neighbours`, the count of other fingerprints within `radius` bits of `fingerprint`.

    `df` is read several times and should be materialized.
    """
    grouped_neighbours = hamming_neighbours(df, radius, n_blocks).groupBy("fingerprint")
    counts_df = materialize(
        grouped_neighbours.agg(F.sum(size("neighbours")).alias("n")), "neighbours"
    )
    keyed_df = df.select(pack_row(), "fingerprint", "doc_id")
    joined_df = lookup_join(keyed_df, counts_df, ["fingerprint"], by=["doc_id"])
    return unpack_row(joined_df, n_neighbours=zeroifnull("n"))
