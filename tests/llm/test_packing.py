import json
import random
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from benefold.llm.bins import best_fit_decreasing, lower_bound
from benefold.llm.packing import pack, packed_sequences
from benefold.llm.plain_words import PLAIN_CHARACTERS, PlainWordEncoder, is_plain
from benefold.llm.tokenizing import token_pieces, vocabulary_path
from benefold.sources.parquet_files import literal_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows, rows


@cache
def fewest_bins(sizes, capacity, room=0):
    if not sizes:
        return 0
    return min(
        (size > room)
        + fewest_bins(
            sizes[:i] + sizes[i + 1 :],
            capacity,
            (room if size <= room else capacity) - size,
        )
        for i, size in enumerate(sizes)
    )


def best_fit_loads(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


def count_gapless_sequences(placements, capacity):
    """Assert that sequences are contiguous and within capacity, and return their count.

    `placements` holds (`sequence_id`, `offset`, `length`) rows.
    """
    next_offset = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == next_offset[sequence_id] and offset + length <= capacity
        next_offset[sequence_id] += length
    return len(next_offset)


def test_lower_bound_is_valid_and_packing_matches_best_fit():
    rng, n_tight = random.Random(0), 0
    for _ in range(200):
        capacity = rng.randint(1, 30)
        sizes = np.array(
            sorted(rng.randint(1, capacity) for _ in range(rng.randint(1, 7)))
        )
        loads = np.bincount(best_fit_decreasing(sizes, capacity), sizes)
        assert sorted(loads) == best_fit_loads(sizes, capacity)
        assert lower_bound(sizes, capacity) <= fewest_bins(
            tuple(sizes.tolist()), capacity
        )
        n_tight += lower_bound(sizes, capacity) == len(loads)
    assert n_tight > 190


@pytest.mark.parametrize(
    "sizes, bound", [([34] * 10, 5), ([51] * 4, 4), ([80] * 3 + [21] * 2, 4)]
)
def test_lower_bound_is_tighter_than_total_size_bound(sizes, bound):
    assert lower_bound(np.array(sizes), 100) == bound > -(-sum(sizes) // 100)


def test_exchanges_reduce_sequence_count_and_preserve_rows(spark):
    rng = random.Random(1)
    input_rows = [(i, rng.randint(20, 55)) for i in range(900)] + [(None, 30)] * 100
    df = literal_table(spark, [*input_rows, (1, None), (2, 0)], "draw int, length int")
    counts = []
    for max_exchanges in (0, 2):
        packed = pack(
            df, 100, partition_size=100, max_exchanges=max_exchanges
        ).toArrow()
        assert_rows(packed.select(["draw", "length"]), input_rows)
        counts.append(
            count_gapless_sequences(
                rows(packed.select(["sequence_id", "offset", "length"])), 100
            )
        )
        partition_stats = set(
            rows(packed.select(["partition", "n_sequences", "lower_bound"]))
        )
        assert sum(n_sequences for _, n_sequences, _ in partition_stats) == counts[-1]
        assert all(bound <= n_sequences for _, n_sequences, bound in partition_stats)
    assert counts[1] < counts[0]
    assert_rows(
        pack(df.repartition(3), 100, partition_size=100, max_exchanges=2), packed
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_pieces_match_full_text_tokenization(spark, name):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    corpus = edge_case_rows() + [
        (1, "It's 2024:\xa0a<|endoftext|>b ́e 'll  x'\x1c"),
        (2, "a " * 63),
    ]
    expected = []
    for doc_id, text, *_ in corpus:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for i, piece in enumerate(np.split(ids, range(64, len(ids), 64))):
            expected.append((doc_id, i, 64 * i, len(piece), piece.tobytes()))
    df = with_clashing_columns(documents(spark, corpus))
    assert_rows(token_pieces(df, vocabulary_path(name), 64, 1), expected)


def test_plain_word_fast_path_matches_tokenizers_library():
    path = vocabulary_path("word_bpe_49k.json")
    rng = random.Random(0)
    model = json.loads(path.read_text(encoding="utf-8"))["model"]
    words = [
        token.removesuffix("</w>") + rng.choice(["", "s", "ING,"])
        for token in model["vocab"]
    ]
    for alphabet in (PLAIN_CHARACTERS, "a", "ab", "!?."):
        words += [
            "".join(rng.choices(alphabet, k=rng.randint(1, 32))) for _ in range(1000)
        ]
    plain_words = pa.array(words).filter(is_plain(pa.array(words)))
    expected = Tokenizer.from_file(str(path)).encode_batch(plain_words.to_pylist())
    assert len(plain_words) > 45_000
    assert PlainWordEncoder(model)(plain_words).to_pylist() == [
        encoding.ids for encoding in expected
    ]


def test_packed_sequences_round_trip_to_documents(spark):
    df = documents(spark, [(i, generate_prose(i % 40, i % 40 % 9)) for i in range(60)])
    eos_bytes = (49_407).to_bytes(4, "little")
    pieces_df = token_pieces(df, vocabulary_path("word_bpe_49k.json"), 64, 49_407)
    sequences = [ids for _, ids in rows(packed_sequences(pieces_df, 64))]
    assert max(map(len, sequences)) == 4 * 64
    unpacked = [
        (tokens + eos_bytes,)
        for ids in sequences
        for tokens in ids.split(eos_bytes)[:-1]
    ]
    assert_rows(unpacked, pieces_df.select("ids"))


def test_empty_table_and_oversized_piece(spark):
    assert pack(literal_table(spark, [], "length int"), 8).count() == 0
    with pytest.raises(ValueError, match="9 tokens"):
        pack(literal_table(spark, [(9,)], "length int"), 8)
