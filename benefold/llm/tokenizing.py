"""Tokenize documents and split the token IDs into chunks that each fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from benefold.llm.batches import (
    BATCH_BYTES,
    WordCache,
    DictionaryEncodedWords,
    limit_batch_size,
    slices,
)
from benefold.llm.columns import text_or_empty
from benefold.llm.plain_words import PLAIN_CHARACTERS, PlainWordEncoder, is_plain

ID_BYTES = 4
_PIECE_FIELDS = "piece int, start bigint, length bigint, ids binary"
# Larger than the default, because bigger slices have a higher proportion of duplicate words.
_SLICE_BYTES = BATCH_BYTES * 5 // 4
_TEXTS_PER_CALL = 2048
_ID_LISTS = pa.list_(pa.uint32())


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path to `name` in `directory`, which defaults to $TOKENIZER_DIR."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class _Encoder:
    """Encodes texts using the cheapest strategy that matches the tokenizers library's output.

    If the tokenizer discards whitespace, each distinct word is encoded once, and plain words may
    also use a fast path. Both optimizations are first validated against probe strings, so the
    choice of strategy does not depend on the input texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = None
        self._shortcut = None
        space_probe = b" one\ttwo  3\r\n\x0b\x0cfour. "
        self._by_word = self._encode([space_probe]) == [
            sum(self._encode(space_probe.split()), [])
        ]
        if self._by_word and (model := json.loads(definition)["model"]).get(
            "end_of_word_suffix"
        ):
            probes = [f"{c}Th{c}e{c}{c}12{c}.," for c in PLAIN_CHARACTERS]
            fast_path = PlainWordEncoder(model)
            if fast_path(pa.array(probes)).to_pylist() == self._encode(
                [*map(str.encode, probes)]
            ):
                self._shortcut = fast_path
        # Each task lazily loads its own tokenizer.
        self._tokenizer, self._memo = None, WordCache(self._encode)

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        ids = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            if self._tokenizer is None:
                self._tokenizer = Tokenizer.from_str(self._definition)
                self._tokenizer.no_truncation()
                self._tokenizer.no_padding()
            batch = texts[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                [text.decode(errors="replace") for text in batch],
                add_special_tokens=False,
            )
            ids += [encoding.ids for encoding in encodings]
        return ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        plain_mask = is_plain(words) if self._shortcut else pa.repeat(False, len(words))
        fallback_words = (
            words.filter(pc.invert(plain_mask)).cast(pa.binary()).to_pylist()
        )
        parts = [pa.array(self._memo(fallback_words), _ID_LISTS)]
        if plain_mask.true_count:
            parts.append(self._shortcut(words.filter(plain_mask)))
        return pa.concat_arrays(parts).take(
            pc.rank(plain_mask, tiebreaker="first").to_numpy() - 1
        )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            encoded = (
                self._encode([text])[0] for text in texts.cast(pa.binary()).to_pylist()
            )
        else:
            words = DictionaryEncodedWords(texts)
            ids_by_word = self._encode_words(words.vocabulary).take(words.codes)
            split_offsets = ids_by_word.offsets.to_numpy()[words.offsets[1:-1]]
            encoded = np.split(ids_by_word.values.to_numpy(), split_offsets)
        return [np.asarray(ids, "<u4").tobytes() for ids in encoded]


def token_pieces(
    docs: DataFrame, tokenizer_file: Path | str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id` and split it into chunks of at most `max_tokens`.

    Each output row has `doc_id`, the chunk index `piece`, the chunk's `start` and `length` within
    the document, and its `ids` as little-endian uint32 values. Null or empty text yields only
    `eos_id`. Every row is encoded, even if its `doc_id` is null or duplicated; other columns are
    ignored. `tokenizer_file` only needs to exist on the driver.
    """
    encoder = _Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    eos_bytes = eos_id.to_bytes(ID_BYTES, "little")
    bytes_per_chunk = max_tokens * ID_BYTES

    def split_into_chunks(
        batch: pa.RecordBatch, encoded: list[bytes]
    ) -> pa.RecordBatch:
        row_indices, chunk_indices, chunks = zip(
            *(
                (
                    row_index,
                    start // bytes_per_chunk,
                    ids[start : start + bytes_per_chunk],
                )
                for row_index, ids in enumerate(
                    token_bytes + eos_bytes for token_bytes in encoded
                )
                for start in range(0, len(ids), bytes_per_chunk)
            )
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(list(row_indices)),
                "piece": pa.array(chunk_indices, pa.int32()),
                "start": [index * max_tokens for index in chunk_indices],
                "length": [len(chunk) // ID_BYTES for chunk in chunks],
                "ids": pa.array(chunks, pa.binary()),
            }
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for row_slice in slices(batch["text"], _SLICE_BYTES):
                yield split_into_chunks(
                    batch[row_slice], encoder(batch["text"][row_slice])
                )

    limit_batch_size(docs.sparkSession)
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(_PIECE_FIELDS)])
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        encode_batches, schema
    )
