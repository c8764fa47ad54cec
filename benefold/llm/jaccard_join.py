"""Self-join documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts and compute a MinHash signature for each distinct text.
2. Treat texts that share an LSH band as candidates and assign them to blocks of bounded size.
   Two blocks form a tile if there is a candidate pair between them.
3. Within each tile, drop unlikely pairs by Bayesian pruning on the signatures.
4. Fetch the texts of the remaining pairs only, and compute their exact similarity.

A large group (`crowd`) of n near-duplicates has n^2 links, which are never materialized as rows.
Comparisons are also skipped when the result can be inferred: texts close to a common centre are
linked by the triangle inequality, and texts that are already connected belong to the same class.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, to_json, xxhash64

from benefold.functions.expressions import nulls_last_sort_key
from benefold.llm import jaccard_blocks as blocks
from benefold.llm import minhash
from benefold.llm.batches import DictionaryEncodedWords, map_texts
from benefold.llm.columns import digest, text_or_empty, pack_row
from benefold.llm.jaccard_tiles import (
    VerifiedTile,
    most_typical,
    find_candidate_partners,
)
from benefold.operators.components import connected_components
from benefold.operators.joins import stack
from benefold.operators.skew import lookup_join, shuffle_partitions, salted_join
from benefold.sources.scratch import materialize

# Search for large groups when an anchor has more blocks than this. Affects performance only.
CROWD_BLOCKS = 8


def _compute_signatures(keyed: DataFrame, width: int) -> DataFrame:
    """Return `key`, `signature`, `n_words`, `first_id` and `copies` for each distinct text."""

    def minhash_batch(texts: pa.Array) -> pa.Array:
        words = DictionaryEncodedWords(texts)
        signatures = pa.array(map(np.ndarray.tobytes, minhash.signatures(words, width)))
        return pa.StructArray.from_arrays(
            [signatures, words.counts], ["signature", "n_words"]
        )

    signature_col = map_texts(
        col("text"), minhash_batch, "signature binary, n_words bigint"
    )
    return (
        keyed.select("key", "doc_id", signature_col.alias("signed"))
        .groupBy("key", "signed.signature", "signed.n_words")
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("copies"))
    )


def _group_by_tile(df: DataFrame):
    """Group by tile with an explicit partition count, as tiles are CPU-heavy for their size."""
    return df.repartition(shuffle_partitions(df), *blocks.TILE_KEYS).groupBy(
        blocks.TILE_KEYS
    )


def _filter_large_groups(members: DataFrame) -> DataFrame:
    """Keep `members` of groups that fill a block; smaller groups would only shrink the tiles."""
    members = materialize(members.select("key", "load", "crowd"), "crowds")
    large = (
        members.groupBy("crowd")
        .agg(F.sum("load").alias("load"))
        .filter(col("load") >= 1)
    )
    return lookup_join(members, large.select("crowd"), ["crowd"], "semi", by=["key"])


class JaccardJoin:
    """Link documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Every link is verified exactly. The false negative rate of LSH banding, and of each pruning
    round, is about `tolerance` at the threshold and falls quickly above it.

    Words are split on ASCII whitespace and are case-sensitive. A text with fewer than `width`
    words is a single shingle, so null, empty and blank texts all match. Texts may be of any length.
    Each row counts as a document, including duplicate rows and rows with null or duplicate IDs.
    Other columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        tolerance: float = 1e-4,
    ):
        if not (0 < threshold <= 1 and 0 < tolerance < 1 and width > 0):
            raise ValueError(
                "threshold and tolerance are probabilities, and width is at least 1"
            )
        self._docs, self._width = docs, width
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._id_type = docs.schema["doc_id"].dataType.simpleString()
        self._key = digest(text_or_empty()).alias("key")
        self._keyed = docs.select("doc_id", self._key, text_or_empty().alias("text"))
        self._texts = materialize(_compute_signatures(self._keyed, width), "signatures")
        self._band_width = minhash.band_width(threshold, tolerance)
        self._needed = minhash.min_matches_per_round(threshold, tolerance)
        self._candidates = blocks.find_candidates(self._texts, self._band_width)

    def _join_by_text(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df, lookup, ["key"], how, census=self._texts, weight="copies", by=["doc_id"]
        )

    def _verified(
        self,
        tiles: DataFrame,
        threshold: Fraction,
        output_fn: Callable[[VerifiedTile], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Prune each tile's pairs, verify the rest against `threshold` and apply `output_fn`."""
        width = self._width
        band_width = self._band_width
        min_matches = self._needed
        pruned = _group_by_tile(tiles.join(self._texts, "key")).applyInArrow(
            lambda tile: find_candidate_partners(tile, band_width, min_matches),
            f"low bigint, high bigint, key binary, first_id {self._id_type}, copies bigint, "
            "seat bigint, partners binary",
        )
        candidates = materialize(pruned, "plausible")
        text_keys = candidates.select("key").distinct()
        texts = (
            self._join_by_text(self._keyed, text_keys, "semi")
            .select("key", "text")
            .distinct()
        )
        with_texts = salted_join(
            candidates, texts, ["key"], "inner", by=blocks.TILE_KEYS
        )
        return _group_by_tile(with_texts).applyInArrow(
            lambda tile: output_fn(VerifiedTile(tile, width, threshold)), schema
        )

    def _summaries(self, tiles: DataFrame, threshold: Fraction) -> DataFrame:
        """Return each linked text's `key`, link count and component `root` for each tile."""
        schema = "key binary, n_links bigint, root binary"
        return materialize(
            self._verified(tiles, threshold, VerifiedTile.summary, schema), "links"
        )

    def _cliques(self, skewed: DataFrame) -> DataFrame:
        """Return link summaries for large groups in which every pair of texts is linked.

        Jaccard distance is a metric, so texts within half the maximum distance of a centre are
        within the maximum distance of each other. This takes only one comparison per text.
        """
        sample = (
            skewed.filter(col("part") == 0)
            .select("key", "anchor")
            .join(self._texts, "key")
        )
        centres = sample.groupBy("anchor").applyInArrow(
            most_typical, "anchor bigint, key binary"
        )
        tiles = blocks.centre_tiles(skewed, materialize(centres, "centres"))
        matched = (
            self._summaries(tiles, (1 + self._threshold) / 2).select("key").distinct()
        )
        groups = _filter_large_groups(
            skewed.join(matched, "key").withColumnRenamed("anchor", "crowd")
        )
        members = materialize(
            groups.join(self._texts.select("key", "copies"), "key"), "crowds"
        )
        totals = members.groupBy("crowd").agg(
            F.sum("copies").alias("n_rows"), F.min("key").alias("root")
        )
        return lookup_join(members, totals, ["crowd"], by=["key"]).select(
            "key", "crowd", (col("n_rows") - col("copies")).alias("n_links"), "root"
        )

    def _connected_crowds(self, skewed: DataFrame) -> DataFrame:
        """Summarize large groups connected through adjacent blocks, with `n_links` set to 1."""
        summaries = self._summaries(blocks.ring_tiles(skewed), self._threshold)
        components = connected_components(summaries.select("key", "root")).toDF(
            "key", "crowd"
        )
        return _filter_large_groups(skewed.join(components, "key")).select(
            "key", "crowd", lit(1).alias("n_links"), col("crowd").alias("root")
        )

    def _all_summaries(
        self, find_groups: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return link summaries for the large groups and all remaining candidate pairs."""
        skewed = blocks.assign_blocks(self._candidates).filter(
            col("parts") > CROWD_BLOCKS
        )
        if skewed.isEmpty():
            return self._summaries(blocks.all_tiles(self._candidates), self._threshold)
        groups = materialize(find_groups(skewed), "crowds")
        tiles = blocks.tiles_outside_crowds(self._candidates, groups)
        return stack([groups.drop("crowd"), self._summaries(tiles, self._threshold)])

    def links(self) -> DataFrame:
        """Return adjacency lists: a `doc_id` and its `links`, each an `other_id` and `jaccard`.

        Each distinct text is identified by its minimum document ID. Its links may span several
        rows, which together list every matching text exactly once.
        """
        link_type = f"struct<other_id: {self._id_type}, jaccard: double>"
        schema = f"doc_id {self._id_type}, links array<{link_type}>"
        tiles = blocks.all_tiles(self._candidates)
        return self._verified(tiles, self._threshold, VerifiedTile.links, schema)

    def _classes_of_texts(self, edges: DataFrame) -> DataFrame:
        """Return `n_links` and the class's `first` document for each duplicated or linked text."""
        components = connected_components(edges.select("key", "root")).toDF(
            "key", "component"
        )
        linked = (
            edges.groupBy("key")
            .agg(F.sum("n_links").alias("n_links"))
            .join(components, "key")
        )
        members = materialize(
            self._texts.join(linked, "key", "left")
            .select(
                "key",
                "first_id",
                coalesce("component", "key").alias("component"),
                (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
            .filter(col("n_links") > 0),
            "members",
        )
        first_doc = F.min(nulls_last_sort_key("first_id", "key")).alias("first")
        classes = salted_join(
            members, members.groupBy("component").agg(first_doc), ["component"]
        )
        return materialize(classes.select("key", "n_links", "first"), "classes")

    def classes(self) -> DataFrame:
        """Return each row's `doc_id`, `class_id` and number of similar rows (`n_links`).

        A class is a connected component of the link graph, identified by its minimum `doc_id`.
        """
        classes = self._classes_of_texts(self._all_summaries(self._cliques))
        joined = self._join_by_text(self._keyed, classes, "left")
        return joined.select(
            "doc_id",
            coalesce("first.first_id", "doc_id").alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def representatives(self) -> DataFrame:
        """Return one document per class: lowest ID, nulls last, with ties broken by content."""
        classes = self._classes_of_texts(self._all_summaries(self._connected_crowds))
        keyed = self._docs.select(pack_row(), "doc_id", self._key)
        joined = self._join_by_text(keyed, classes, "left")
        is_first = col("doc_id").eqNullSafe(col("first.first_id"))
        deduped = (
            joined.filter(is_first & (col("key") == col("first.key")))
            .groupBy("key")
            .agg(min_by("row", xxhash64(to_json("row"))).alias("row"))
        )
        return (
            joined.filter(col("first").isNull())
            .select("row.*")
            .union(deduped.select("row.*"))
        )
