"""Blocking for the Jaccard join: assign candidates to blocks and select block pairs to compare.

A tile is a pair of blocks to compare, identified by the block IDs `low` and `high`. A tiles
DataFrame has one row per text per tile, containing the text's `key` and its own `block`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from benefold.llm import minhash
from benefold.operators.skew import lookup_join
from benefold.sources.scratch import materialize

# Target number of texts per block. Blocks hold fewer texts if they would exceed the word limit.
BLOCK_TEXTS = 512
BLOCK_WORDS = 1 << 20

TILE_KEYS = ["low", "high"]
_BITMAP_KEYS = ["block", "bench"]


def find_candidates(texts: DataFrame, band_width: int) -> DataFrame:
    """Return texts that share LSH `buckets` with other texts, with their `anchor` and `load`.

    The anchor is the minimum key hash across a text's shared buckets, so similar texts usually
    have the same anchor. The load is the fraction of a block's capacity that the text uses.
    """
    band_exprs = ", ".join(
        f"xxhash64({start}, substring(signature, {start + 1}, {band_width}))"
        for start in range(0, minhash.NUM_PERMUTATIONS - band_width + 1, band_width)
    )
    load = greatest(col("n_words") / BLOCK_WORDS, lit(1 / BLOCK_TEXTS)).alias("load")
    entries = texts.select(
        "key", load, expr(f"explode(array({band_exprs}))").alias("bucket")
    )
    buckets = materialize(
        entries.groupBy("bucket")
        .agg(count("*").alias("count"), F.min(xxhash64("key")).alias("least"))
        .filter(col("count") > 1),
        "buckets",
    )
    return materialize(
        lookup_join(
            entries, buckets, ["bucket"], "inner", census=buckets, weight="count"
        )
        .groupBy("key", "load")
        .agg(F.min("least").alias("anchor"), collect_list("bucket").alias("buckets")),
        "candidates",
    )


def _block(offset: int = 0) -> Column:
    return xxhash64("anchor", pmod(col("part") + offset, "parts"))


def assign_blocks(candidates: DataFrame) -> DataFrame:
    """Hash-partition each anchor's texts into `parts`, adding each text's `part` and `block`."""
    part_counts = candidates.groupBy("anchor").agg(ceil(F.sum("load")).alias("parts"))
    return (
        lookup_join(candidates, part_counts, ["anchor"], by=["key"])
        .withColumn("part", pmod(xxhash64("key"), "parts"))
        .withColumn("block", _block())
    )


def _to_tiles(block_pairs: DataFrame) -> DataFrame:
    low = least("block", "other")
    high = greatest("block", "other")
    return block_pairs.select(low.alias("low"), high.alias("high"), "block", "key")


def _assign_bitmap_positions(blocked: DataFrame) -> DataFrame:
    """Assign each text a 64-bit bitmap within its block (`bench`) and a mask in it (`bit`)."""
    position = row_number().over(Window.partitionBy("block").orderBy("key")) - 1
    bitmap_cols = {
        "bench": expr("seat div 64"),
        "bit": expr("shiftleft(1L, seat % 64)"),
    }
    return materialize(
        blocked.withColumn("seat", position).withColumns(bitmap_cols), "seats"
    )


def _build_bitmaps(indexed: DataFrame, place: Sequence[str]) -> DataFrame:
    """Aggregate a `members` bitmap and text `count` by the `place` columns and bitmap keys."""
    return materialize(
        indexed.withColumn("bucket", explode("buckets"))
        .groupBy(*place, *_BITMAP_KEYS)
        .agg(bit_or("bit").alias("members"), count("*").alias("count")),
        "benches",
    )


def _summarize_block_membership(bitmaps: DataFrame, place: Sequence[str]) -> DataFrame:
    """List the blocks (`other`) in each `place` group; `several` flags multiple texts there."""
    has_multiple = (F.sum("count") > 1).alias("several")
    return bitmaps.groupBy(*place, col("block").alias("other")).agg(has_multiple)


def _join_partner_blocks(
    indexed: DataFrame, bitmaps: DataFrame, partners: DataFrame, place: Sequence[str]
) -> DataFrame:
    """Return one tile row per text and partner block, joining `partners` on the `place` columns.

    Near-duplicates share dozens of buckets that all map to the same blocks. Partners are therefore
    deduplicated per bitmap, and per-text rows are only produced for the final tiles.
    """
    partner_list = sort_array(collect_list(struct("other", "several"))).alias(
        "partners"
    )
    lookup = materialize(partners.groupBy(*place).agg(partner_list), "partners")
    members = bit_or("members").alias("members")
    block_pairs = (
        lookup_join(
            bitmaps,
            lookup,
            place,
            "inner",
            null_safe=True,
            weight="count",
            by=_BITMAP_KEYS,
        )
        .groupBy(*_BITMAP_KEYS, "partners")
        .agg(members)
        .select(*_BITMAP_KEYS, "members", inline("partners"))
        .filter((col("block") != col("other")) | col("several"))
        .groupBy(*_BITMAP_KEYS, "other")
        .agg(members)
    )
    is_member = col("members").bitwiseAND(col("bit")) != 0
    return _to_tiles(indexed.join(block_pairs, _BITMAP_KEYS).filter(is_member))


def all_tiles(candidates: DataFrame) -> DataFrame:
    """Return a tile row for each text and each block with a candidate match, including its own."""
    indexed = _assign_bitmap_positions(assign_blocks(candidates))
    bucket_keys = ["bucket"]
    bitmaps = _build_bitmaps(indexed, bucket_keys)
    return _join_partner_blocks(
        indexed, bitmaps, _summarize_block_membership(bitmaps, bucket_keys), bucket_keys
    )


def tiles_outside_crowds(candidates: DataFrame, crowds: DataFrame) -> DataFrame:
    """Return tiles for all candidate pairs except those within the same large group (`crowd`).

    Each group gets dedicated blocks. Partner blocks are listed once per group, so intra-group
    tiles are never generated, even as intermediate rows.
    """
    group = col("crowd")
    bucket_keys = ["bucket", "crowd"]
    anchor = when(group.isNull(), col("anchor")).otherwise(
        xxhash64(lit("crowd"), group)
    )
    regrouped = candidates.join(crowds.select("key", group), "key", "left")
    indexed = _assign_bitmap_positions(
        assign_blocks(materialize(regrouped.withColumn("anchor", anchor), "candidates"))
    )
    bitmaps = _build_bitmaps(indexed, bucket_keys)
    summary = materialize(_summarize_block_membership(bitmaps, bucket_keys), "blocks")
    others = summary.withColumnRenamed("crowd", "other_crowd")
    partners = lookup_join(
        others, summary.select(bucket_keys).distinct(), ["bucket"], "inner"
    ).filter(group.isNull() | ~group.eqNullSafe(col("other_crowd")))
    return _join_partner_blocks(indexed, bitmaps, partners, bucket_keys)


def ring_tiles(blocked: DataFrame) -> DataFrame:
    """Pair each block with its two ring neighbours. Each anchor must have at least three blocks."""
    return _to_tiles(blocked.withColumn("other", explode(array(_block(-1), _block(1)))))


def centre_tiles(blocked: DataFrame, centres: DataFrame) -> DataFrame:
    """Pair each block with the centre text (`key`) that `centres` lists for its `anchor`."""
    blocks = blocked.select("anchor", "block").distinct()
    centre_rows = lookup_join(blocks, centres, ["anchor"], "inner").select(
        "key", "anchor", "block"
    )
    block_pairs = blocked.select("key", "block", "anchor").union(centre_rows)
    return _to_tiles(block_pairs.toDF("key", "block", "other"))
