"""Per-tile pruning and verification for the Jaccard join.

A tile holds the candidate texts of one or two blocks. Pairs exist only within a tile, as bitmaps
and array entries; the output has at most one row per text.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from benefold.llm import minhash
from benefold.llm.batches import DictionaryEncodedWords, raw_bytes, slices

_COLUMNS_PER_PRODUCT = 4096
# Above this many pairs per text, a matrix product is faster than pairwise set intersections.
_DENSE_PAIRS_PER_TEXT = 4


def _to_byte_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return raw_bytes(column.combine_chunks())[0].reshape(len(column), -1)


def most_typical(block: pa.Table) -> pa.Table:
    """Return the `anchor` and `key` of the medoid, whose signature best matches the others."""
    block = block.sort_by("key")
    scores = sum(
        np.bincount(values)[values] for values in _to_byte_matrix(block["signature"]).T
    )
    return block.select(["anchor", "key"]).slice(int(np.argmax(scores)), 1)


def find_candidate_partners(
    tile: pa.Table, band_width: int, min_matches: list[int]
) -> pa.Table:
    """Return texts in pairs that pass pruning, with a row index (`seat`) and `partners` bitmap."""
    signatures = _to_byte_matrix(tile["signature"])
    blocks = tile["block"].to_numpy()
    low = np.flatnonzero(blocks == blocks.min())
    high = np.flatnonzero(blocks == blocks.max())
    candidates = minhash.any_band_matches(signatures[low], signatures[high], band_width)
    left, right = np.nonzero(
        np.triu(candidates, 1) if len(low) == len(tile) else candidates
    )
    left, right = minhash.prune_candidate_pairs(
        signatures, low[left], high[right], min_matches
    )

    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[left, right] = True
    paired_indices = np.flatnonzero(adjacency.any(axis=0) | adjacency.any(axis=1))
    bitmaps = np.packbits(adjacency[np.ix_(paired_indices, paired_indices)], axis=1)
    return (
        tile.select(["low", "high", "key", "first_id", "copies"])
        .take(paired_indices)
        .append_column("seat", pa.array(np.arange(len(paired_indices))))
        .append_column(
            "partners", pa.array(map(np.ndarray.tobytes, bitmaps), pa.binary())
        )
    )


def _intersection_sizes(
    text_ids: np.ndarray, shingles: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count shared shingles per pair. Shingles must be distinct per text and sorted by text ID."""
    sizes = np.bincount(text_ids)
    if len(left) <= _DENSE_PAIRS_PER_TEXT * len(sizes):
        sets = np.split(shingles, np.cumsum(sizes)[:-1])
        common = (
            np.intersect1d(sets[a], sets[b], assume_unique=True)
            for a, b in zip(left, right)
        )
        return np.fromiter(map(len, common), np.int64)
    is_shared = np.bincount(shingles) > 1
    text_ids = text_ids[is_shared[shingles]]
    shingles = shingles[is_shared[shingles]]
    chunk_ids, columns = np.divmod(
        np.cumsum(is_shared)[shingles] - 1, _COLUMNS_PER_PRODUCT
    )
    overlaps = np.zeros(len(left), np.int64)
    for mask in (chunk_ids == chunk_id for chunk_id in np.unique(chunk_ids)):
        incidence = np.zeros((len(sizes), columns[mask].max() + 1), np.float32)
        incidence[text_ids[mask], columns[mask]] = 1
        overlaps += (incidence @ incidence.T)[left, right].astype(np.int64)
    return overlaps


def _intersection_union_sizes(
    column: pa.Array, pairs: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle intersection and union sizes for a (2, n) array of indices into `column`."""
    paired_indices = np.unique(pairs)
    left, right = np.searchsorted(paired_indices, pairs)
    codes, text_ids = DictionaryEncodedWords(column.take(paired_indices)).shingle_codes(
        width
    )
    entries = np.sort(text_ids * len(codes) + codes)
    text_ids, shingles = np.divmod(
        entries[np.diff(entries, prepend=-1) > 0], len(codes)
    )
    sizes = np.bincount(text_ids)
    intersection = _intersection_sizes(text_ids, shingles, left, right)
    return intersection, sizes[left] + sizes[right] - intersection


def _batched_intersection_union_sizes(
    column: pa.Array, pairs: np.ndarray, width: int
) -> np.ndarray:
    """Run `_intersection_union_sizes` on two slices of texts at a time.

    This limits memory use, since shingles take twenty times as much memory as their text.
    """
    starts = [text_slice.start for text_slice in slices(column)]
    left_slice, right_slice = np.searchsorted(starts, pairs, side="right")
    batch_ids = left_slice * len(starts) + right_slice
    sizes = np.empty_like(pairs)
    for mask in (batch_ids == batch_id for batch_id in np.unique(batch_ids)):
        sizes[:, mask] = _intersection_union_sizes(column, pairs[:, mask], width)
    pa.default_memory_pool().release_unused()
    return sizes


class VerifiedTile:
    """The pairs in a tile whose exact word-shingle Jaccard similarity is at least `threshold`."""

    def __init__(self, tile: pa.Table, width: int, threshold: Fraction):
        self._tile = tile.sort_by("seat")
        left, right = np.nonzero(
            np.unpackbits(_to_byte_matrix(self._tile["partners"]), axis=1)
        )
        column = self._tile["text"].combine_chunks()
        intersection, union = _batched_intersection_union_sizes(
            column, np.stack([left, right]), width
        )
        is_match = intersection * threshold.denominator >= union * threshold.numerator
        self._texts = np.concatenate([left[is_match], right[is_match]])
        self._others = np.concatenate([right[is_match], left[is_match]])
        self._jaccard = np.tile(intersection[is_match] / union[is_match], 2)

    def _roots(self) -> np.ndarray:
        roots = np.arange(len(self._tile))
        while (roots[self._texts] != roots[self._others]).any():
            np.minimum.at(roots, self._texts, roots[self._others])
            roots = roots[roots]
        return roots

    def summary(self) -> pa.Table:
        """Return each linked text's number of linked rows and its connected component's `root`."""
        copies = self._tile["copies"].to_numpy()
        keys = self._tile["key"]
        n_links = np.bincount(self._texts, copies[self._others], len(keys)).astype(
            np.int64
        )
        table = pa.table(
            {"key": keys, "n_links": n_links, "root": keys.take(self._roots())}
        )
        return table.filter(n_links > 0)

    def links(self) -> pa.Table:
        """Return an adjacency list for each linked text, identifying texts by `first_id`."""
        order = np.argsort(self._texts, kind="stable")
        ids = self._tile["first_id"].combine_chunks()
        text_indices, starts = np.unique(self._texts[order], return_index=True)
        neighbours = pa.StructArray.from_arrays(
            [ids.take(self._others[order]), self._jaccard[order]],
            ["other_id", "jaccard"],
        )
        adjacency_lists = pa.ListArray.from_arrays(
            np.append(starts, len(order)), neighbours
        )
        return pa.table({"doc_id": ids.take(text_indices), "links": adjacency_lists})
