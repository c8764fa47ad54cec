"""Helpers for processing texts within a task in size-bounded slices."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

BATCH_BYTES = 1 << 22
SLICE_BYTES = 1 << 20
MAX_CACHED_WORDS = 1 << 19
MAX_CACHED_WORD_LENGTH = 64


def limit_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    The JVM and the worker each hold several copies of a batch. Batch size does not affect results.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(config_key, spark.conf.get(config_key, str(BATCH_BYTES)))


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split `texts` into consecutive slices of at most `max_bytes`, excluding their first text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    split_points = np.flatnonzero(np.diff(ends // max_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(texts)])
    )


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to `text` as an Arrow UDF, with one result per row. `text` must not be null."""
    limit_batch_size(SparkSession.active())

    @arrow_udf(result_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in slices(texts)]
        )

    return apply_in_slices(text)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive spans of `lengths`, followed by the end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the byte length of each text."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], np.diff(bounds)


class DictionaryEncodedWords:
    """The words of a batch of texts, dictionary-encoded so each distinct word is processed once.

    `codes` holds all words in order as indices into `vocabulary`. Text i has `counts[i]` words,
    starting at `offsets[i]`.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
        token_offsets = tokens.offsets.to_numpy()
        self.vocabulary = encoded.dictionary
        self.codes = np.delete(codes, empty_indices)
        self.offsets = token_offsets - np.searchsorted(empty_indices, token_offsets)
        self.counts = np.diff(self.offsets)

    def spellings(self) -> list[bytes]:
        """Return the vocabulary as UTF-8 byte strings."""
        return self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which has one entry per vocabulary word, over the words of each text."""
        return np.diff(lengths_to_offsets(values[self.codes])[self.offsets])

    def shingles(self, width: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return all shingles of `width` words as columns of codes, and the shingle count per text.

        A shorter text yields one shingle, padded with the out-of-vocabulary code `len(vocabulary)`.
        """
        pad_lengths = np.maximum(width - self.counts, 0)
        padded = np.insert(
            self.codes, np.repeat(self.offsets[1:], pad_lengths), len(self.vocabulary)
        )
        lengths = self.counts + pad_lengths
        counts = lengths - width + 1
        starts = span_indices(lengths_to_offsets(lengths)[:-1], counts)
        return [padded[i:][starts] for i in range(width)], counts

    def shingle_codes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a collision-free code for each shingle and the index of the text it belongs to."""
        columns, counts = self.shingles(width)
        base = len(self.vocabulary) + 1
        codes = np.zeros(counts.sum(), np.int64)
        upper_bound = 1
        for column in columns:
            if upper_bound * base >= 2**63:
                codes, upper_bound = _reindex_codes(codes), len(codes)
            codes = codes * base + column
            upper_bound = upper_bound * base
        return _reindex_codes(codes), np.repeat(np.arange(len(counts)), counts)


def _reindex_codes(codes: np.ndarray) -> np.ndarray:
    return np.unique(codes, return_inverse=True)[1]


class WordCache:
    """Memoizes `compute` for the first words seen, which tend to include the frequent ones."""

    def __init__(self, compute: Callable[[list[bytes]], Iterable]):
        self._compute = compute
        self._known = {}

    def __call__(self, words: list[bytes]) -> list:
        results = list(map(self._known.get, words))
        misses = [i for i, result in enumerate(results) if result is None]
        has_capacity = len(self._known) < MAX_CACHED_WORDS
        for i, result in zip(
            misses, self._compute([words[i] for i in misses]), strict=True
        ):
            results[i] = result
            if has_capacity and len(words[i]) <= MAX_CACHED_WORD_LENGTH:
                self._known[words[i]] = result
        return results
