"""Exact per-text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from benefold.llm.batches import DictionaryEncodedWords, map_texts

REPEAT_WIDTH = 5
SYMBOLS = "#*$%&|<>"
_CHARACTER_CLASSES = ("n_lower", "n_upper", "n_digits", "n_symbols", "n_punctuation")
STATISTICS = (
    "n_words",
    "word_chars",
    *_CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def _classify_character(character: str) -> int:
    """Return an index into `_CHARACTER_CLASSES`. Letters of caseless scripts count as lowercase."""
    if character.isalpha():
        return int(character.isupper())
    return 2 if character.isdigit() else 3 if character in SYMBOLS else 4


def _character_counts(words: DictionaryEncodedWords) -> dict[str, np.ndarray]:
    vocab_text = b" ".join(words.spellings()).decode(errors="replace")
    code_points = np.frombuffer(vocab_text.encode("utf-32-le"), np.uint32)
    classes = np.bincount(code_points)
    classes[classes > 0] = [
        _classify_character(chr(code)) for code in np.flatnonzero(classes)
    ]
    is_separator = code_points == ord(" ")
    n_classes = len(_CHARACTER_CLASSES)
    bins = (np.cumsum(is_separator) * n_classes + classes[code_points])[~is_separator]
    table = np.bincount(bins, minlength=len(words.vocabulary) * n_classes).reshape(
        -1, n_classes
    )
    counts = {
        name: words.totals(column)
        for name, column in zip(_CHARACTER_CLASSES, table.T.copy())
    }
    return {"word_chars": sum(counts.values()), **counts}


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = []
    for text in pc.cast(texts, pa.binary()).to_pylist():
        lines = list(filter(bytes.strip, text.split(b"\n")))
        counts.append((len(lines), len(lines) - len(set(lines))))
    return dict(zip(("n_lines", "n_dup_lines"), np.array(counts).T))


def _count_repeated_words(words: DictionaryEncodedWords) -> np.ndarray:
    codes, text_ids = words.shingle_codes(REPEAT_WIDTH)
    candidates = np.flatnonzero(np.bincount(codes)[codes] > 1)
    text_shingle_keys = text_ids[candidates] * len(codes) + codes[candidates]
    _, inverse, counts = np.unique(
        text_shingle_keys, return_inverse=True, return_counts=True
    )
    repeats = candidates[counts[inverse] > 1]
    # Offset each text by a full shingle width so that shingles never overlap across texts. Each
    # repeated shingle then contributes only the words before the start of the next one.
    starts = repeats + text_ids[repeats] * REPEAT_WIDTH
    word_counts = np.minimum(
        np.diff(starts, append=np.iinfo(np.int64).max), REPEAT_WIDTH
    )
    return np.bincount(text_ids[repeats], word_counts, len(words.counts)).astype(
        np.int64
    )


def count_statistics(texts: pa.Array) -> pa.Array:
    """Return a struct array with the `STATISTICS` of each text."""
    words = DictionaryEncodedWords(texts)
    counts = {"n_words": words.counts, "n_repeat_words": _count_repeated_words(words)}
    counts |= _character_counts(words) | _line_counts(texts)
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full `text`, splitting words on ASCII whitespace.

    `word_chars` counts the code points in words, and the next five fields break that down by
    character class. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an
    earlier line. `n_repeat_words` counts the words covered by any 5-gram repeated within the text.
    """
    return map_texts(
        text, count_statistics, ", ".join(f"{name} bigint" for name in STATISTICS)
    )
