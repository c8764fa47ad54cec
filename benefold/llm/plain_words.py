"""Vectorized fast path for byte-pair encoding (BPE) of short Latin-script words.

These words make up most of a Western-language corpus, and the tokenizers library spends far longer
tracking their offsets than applying merges. The fast path assumes a lowercasing, byte-level
tokenizer with an end-of-word suffix; callers must verify that it matches their tokenizer.
"""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from benefold.llm.batches import lengths_to_offsets, raw_bytes

# Exclude apostrophes, which can start a contraction, and "<", which can start a special token.
_PUNCTUATION = string.punctuation.replace("'", "").replace("<", "")
_ACCENTED = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
PLAIN_CHARACTERS = string.ascii_letters + _ACCENTED + string.digits + _PUNCTUATION
_PLAIN_WORD = (
    "^[" + "".join(f"\\x{ord(char):02x}" for char in PLAIN_CHARACTERS) + "]{1,32}$"
)

_LETTER, _DIGIT, _MARK = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.int8)
(
    _BYTE_CLASSES[list(string.digits.encode())],
    _BYTE_CLASSES[list(_PUNCTUATION.encode())],
) = (_DIGIT, _MARK)


def is_plain(words: pa.Array) -> pa.Array:
    """Return a boolean mask of the `words` that `PlainWordEncoder` supports."""
    return pc.match_substring_regex(words, _PLAIN_WORD)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, else one from U+0100 upward."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _drop_column_per_row(
    matrix: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Select `rows` from `matrix`, dropping the corresponding entry of `columns` from each."""
    width = matrix.shape[1]
    flat_indices = np.arange(len(rows)) * width + columns
    return np.delete(matrix.take(rows, axis=0), flat_indices).reshape(
        len(rows), width - 1
    )


class PlainWordEncoder:
    """BPE encoder that applies the merges from the `model` section of a tokenizer file."""

    def __init__(self, model: Mapping):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pa.array(
            vocab[left] << 32 | vocab[right] for left, right in merges
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._inner, self._final = (
            np.array(
                [vocab.get(char + ending, 0) for char in _bytes_to_unicode()], np.int32
            )
            for ending in ("", suffix)
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = pc.index_in((left.astype(np.int64) << 32 | right).ravel(), self._pairs)
        return ranks.fill_null(len(self._merged)).to_numpy().reshape(left.shape)

    def _merge(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Apply BPE merges to each segment of `symbols`, right-padding each result with -1.

        Segments of equal length form the rows of a matrix, padded with -1 on both sides. Each row
        merges its lowest-ranked pair and moves to the next shorter batch, until no merge applies.
        """
        result = np.full_like(symbols, -1)
        initial_ranks = self._ranks(symbols[:-1], symbols[1:])
        max_length = lengths.max(initial=1)
        offsets = starts[:0]
        pad_width = ((0, 0), (1, 1))
        segments, ranks = (
            np.empty((0, width), np.int32) for width in (max_length + 2, max_length + 1)
        )
        for length in range(max_length, 0, -1):
            indices = starts[lengths == length, None] + np.arange(length)
            offsets = np.concatenate([offsets, indices[:, 0]])
            segments = np.vstack(
                [segments, np.pad(symbols[indices], pad_width, constant_values=-1)]
            )
            new_ranks = np.pad(
                initial_ranks[indices[:, :-1]],
                pad_width,
                constant_values=len(self._merged),
            )
            ranks = np.vstack([ranks, new_ranks])

            best = ranks.argmin(axis=1)
            done = np.flatnonzero(best == 0)
            active = np.flatnonzero(best)
            result[offsets[done, None] + np.arange(length)] = segments[done, 1:-1]
            offsets = offsets[active]
            best = best[active]
            rows = np.arange(len(active))
            merged = self._merged[ranks[active, best]]
            segments = _drop_column_per_row(segments, active, best)
            ranks = _drop_column_per_row(ranks, active, best)
            segments[rows, best] = merged
            context = np.array(
                [segments[rows, best - 1], merged, segments[rows, best + 1]]
            )
            ranks[rows, best - 1], ranks[rows, best] = self._ranks(
                context[:-1], context[1:]
            )
        return result

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each plain word.

        Runs of letters, runs of punctuation and individual digits are encoded separately.
        """
        data, sizes = raw_bytes(pc.utf8_lower(words))
        word_offsets = lengths_to_offsets(sizes)
        byte_classes = _BYTE_CLASSES[data]
        is_final = (np.diff(byte_classes, append=np.int8(_LETTER)) != 0) | (
            byte_classes == _DIGIT
        )
        is_final[word_offsets[1:] - 1] = True
        ends = np.flatnonzero(is_final)
        symbols = self._inner[data]
        symbols[ends] = self._final[data[ends]]
        lengths = np.diff(ends, prepend=-1)
        merged = self._merge(symbols, ends + 1 - lengths, lengths)
        token_ids = merged[merged >= 0].astype(np.uint32)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(merged >= 0)[word_offsets], token_ids
        )
