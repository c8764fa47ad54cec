import random
from itertools import zip_longest

import pytest
import xxhash
from pyspark.sql.functions import explode

from benefold.llm import simhash
from benefold.llm.simhash import fingerprint_documents, hamming_neighbours, table_masks
from benefold.sources.parquet_files import literal_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_prose,
    replace_words,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_rows


def signed(bits):
    return (bits + 2**63) % 2**64 - 2**63


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def voted_fingerprint(text):
    words = [word.encode() for word in split_words(text)]
    bit_sums = [0] * 64
    for word, next_word in zip_longest(words, words[1:], fillvalue=b""):
        term_hash = xxhash.xxh64_intdigest(word, 42)
        term_hash = (
            xxhash.xxh64_intdigest(next_word, term_hash) if next_word else term_hash
        )
        weight = min(len(word) + len(next_word), 16)
        for bit in range(64):
            bit_sums[bit] += weight if term_hash >> bit & 1 else -weight
    return signed(sum(1 << bit for bit in range(64) if bit_sums[bit] > 0))


def test_fingerprints_match_reference(spark):
    corpus = edge_case_rows() + [(i, generate_prose(i % 20, i)) for i in range(40)]
    result_df = fingerprint_documents(with_clashing_columns(documents(spark, corpus)))
    assert_rows(result_df, [(row[0], voted_fingerprint(row[1])) for row in corpus])


def test_small_edits_give_small_hamming_distance():
    text = generate_prose(1, 1000)
    assert (
        distance(voted_fingerprint(text), voted_fingerprint(replace_words(text, 2, 0)))
        <= 3
    )
    assert (
        distance(voted_fingerprint(text), voted_fingerprint(generate_prose(2, 1000)))
        > 20
    )


@pytest.mark.parametrize("radius, n_blocks", [(3, 6), (5, 7)])
def test_finds_each_hamming_neighbour_exactly_once(
    spark, monkeypatch, radius, n_blocks
):
    monkeypatch.setattr(simhash, "CHUNK_SIZE", 16)
    rng = random.Random(radius)
    fingerprints = [0, -1, 2**63 - 1, -(2**63)]
    for centre in [rng.getrandbits(64) for _ in range(5)] + [0]:
        for _ in range(60):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))
            )
            fingerprints.append(signed(centre ^ flip_mask))
    df = literal_table(
        spark, [(value,) for value in [*fingerprints, None]], "fingerprint bigint"
    )
    result_df = hamming_neighbours(df, radius, n_blocks)
    expected = [
        (a, b)
        for a in set(fingerprints)
        for b in set(fingerprints)
        if 0 < distance(a, b) <= radius
    ]
    assert_rows(result_df.select("fingerprint", explode("neighbours")), expected)


def test_empty_table_and_too_few_blocks(spark):
    assert hamming_neighbours(fingerprint_documents(documents(spark, []))).count() == 0
    with pytest.raises(ValueError):
        table_masks(3, 3)
