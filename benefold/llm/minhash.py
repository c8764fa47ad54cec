"""MinHash signatures of word shingles, with LSH banding and pruning for Jaccard similarity.

One byte of each minimum is kept (Li and König, "b-bit minwise hashing", WWW 2010). Pruning
follows Satuluri and Parthasarathy, "Bayesian locality sensitive hashing" (VLDB 2012).
"""

import numpy as np
from xxhash import xxh3_64_intdigest

from benefold.llm.batches import DictionaryEncodedWords, lengths_to_offsets

NUM_PERMUTATIONS = 192
HASHES_PER_ROUND = 32
_COLLISION_PROBABILITY = 1 / 256
# Fibonacci hashing constant (2^64 / golden ratio): mixes every input bit into the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PERMUTATIONS = np.array(
    [xxh3_64_intdigest(b"", seed) | 1 for seed in range(NUM_PERMUTATIONS)], np.uint64
)


def signatures(words: DictionaryEncodedWords, width: int) -> np.ndarray:
    """Compute MinHash signatures as one row of `NUM_PERMUTATIONS` bytes per text."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, [*words.spellings(), b""]), np.uint64
    )
    columns, counts = words.shingles(width)
    hashes = np.zeros(counts.sum(), np.uint64)
    for column in columns:
        hashes += word_hashes[column]
        hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 32
    starts = lengths_to_offsets(counts)[:-1]
    permuted = np.empty_like(hashes)
    min_hashes = [
        np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts)
        for factor in _PERMUTATIONS
    ]
    return (np.column_stack(min_hashes) * _HASH_MULTIPLIER >> 56).astype(np.uint8)


def band_width(threshold: float, tolerance: float) -> int:
    """Return the largest LSH band width with a false negative rate <= `tolerance` at `threshold`."""
    for width in range(8, 0, -1):
        if (1 - threshold**width) ** (NUM_PERMUTATIONS // width) <= tolerance:
            return width
    raise ValueError(
        f"{NUM_PERMUTATIONS} values are too few to find a similarity of {threshold}"
    )


def min_matches_per_round(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum matches after each round for P(similarity >= threshold) >= tolerance.

    The prior is uniform, and the posterior is integrated on a grid that includes similarity 1.
    """
    similarity = np.linspace(0, 1, 2001)
    match_prob = similarity + (1 - similarity) * _COLLISION_PROBABILITY
    min_matches = []
    for n_hashes in range(HASHES_PER_ROUND, NUM_PERMUTATIONS + 1, HASHES_PER_ROUND):
        matches = np.arange(n_hashes + 1)[:, None]
        likelihood = match_prob**matches * (1 - match_prob) ** (n_hashes - matches)
        posterior = likelihood[:, similarity >= threshold].sum(axis=1) / likelihood.sum(
            axis=1
        )
        min_matches.append(int(np.argmax(posterior >= tolerance)))
    return min_matches


def any_band_matches(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean matrix marking the (`left`, `right`) signature pairs that share a band."""

    def pack_bands(rows: np.ndarray) -> np.ndarray:
        values = rows[:, : NUM_PERMUTATIONS // width * width].reshape(
            len(rows), -1, width
        )
        return (values @ 256 ** np.arange(width, dtype=np.uint64)).T

    return (pack_bands(left)[:, :, None] == pack_bands(right)[:, None, :]).any(axis=0)


def prune_candidate_pairs(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray, min_matches: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that pass every pruning round, dropping each at its first failure."""
    matches = np.zeros(len(left), np.int64)
    for values, required in zip(
        np.hsplit(hashes, len(min_matches)), min_matches, strict=True
    ):
        matches += (values[left] == values[right]).sum(axis=1, dtype=np.uint8)
        keep_mask = matches >= required
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
        if not len(left):
            break
    return left, right
