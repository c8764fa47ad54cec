from collections import Counter
from fractions import Fraction
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import inline

from benefold.llm import jaccard_blocks, jaccard_join, jaccard_tiles, minhash
from benefold.llm.batches import DictionaryEncodedWords, slices
from benefold.llm.jaccard_join import JaccardJoin
from tests.brute_force import components
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_prose,
    replace_words,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_rows, rows


def shingles(text):
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def numbered_words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def build_corpus():
    texts = [
        replace_words(generate_prose("crowd", 200), seed % 6, seed)
        for seed in range(50)
    ]
    texts += [numbered_words(start, start + 104) for start in range(0, 80, 10)]
    texts += [numbered_words(1000, end) for end in (1104, 1084)]
    texts += [numbered_words(2000, end) for end in (2104, 2083)]
    texts += [
        generate_prose("notice", 60) + " " + generate_prose(seed, 15)
        for seed in range(20)
    ]
    texts += [generate_prose("copied", 40)] * 100 + [
        "one  two",
        "one two",
        "one two three",
        "a " * 9,
        "a " * 7,
    ]
    texts += [replace_words(generate_prose("long", 40_000), 300, 0)]
    return edge_case_rows() + list(enumerate(texts))


@pytest.fixture
def remaining_tiles(monkeypatch):
    """Record (dense cluster members, remaining tiles) for each `tiles_outside_crowds` call."""
    calls = []
    original = jaccard_blocks.tiles_outside_crowds

    def spy(candidates, crowds):
        calls.append((crowds, original(candidates, crowds)))
        return calls[-1][1]

    monkeypatch.setattr(jaccard_blocks, "tiles_outside_crowds", spy)
    return calls


def test_matches_brute_force(spark, monkeypatch, remaining_tiles):
    monkeypatch.setattr(jaccard_blocks, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(jaccard_join, "CROWD_BLOCKS", 2)
    corpus = build_corpus()
    ids = [row[0] for row in corpus]
    texts = [row[1] or "" for row in corpus]
    shingle_sets = list(map(shingles, texts))
    links = {}
    for a, b in combinations(range(len(corpus)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (
            union_size := len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            links[a, b] = links[b, a] = overlap / union_size
    assert 0.8 in links.values()

    def min_id(members):
        return min(
            (ids[member] for member in members if ids[member] is not None), default=None
        )

    groups = components([*links, *((row, row) for row in range(len(corpus)))])
    n_links = Counter(a for a, _ in links)
    df = with_clashing_columns(documents(spark, corpus))
    join = JaccardJoin(df)
    expected = [
        (ids[row], min_id(group), n_links[row]) for group in groups for row in group
    ]
    assert_rows(join.classes(), expected)

    deduped_df = join.representatives()
    assert deduped_df.dtypes == df.dtypes
    assert_rows(
        deduped_df.select("doc_id", "key"),
        [(min_id(group), "extra") for group in groups],
    )
    assert [
        members.isEmpty() or tiles.isEmpty() for members, tiles in remaining_tiles
    ] == [False] * 2

    id_by_text = {
        text: min_id(i for i, other in enumerate(texts) if other == text)
        for text in texts
    }
    pairs = {
        (texts[a], texts[b]): score
        for (a, b), score in links.items()
        if texts[a] != texts[b]
    }
    actual = rows(join.links().select("doc_id", inline("links")))
    assert_rows(
        actual,
        [(id_by_text[a], id_by_text[b], score) for (a, b), score in pairs.items()],
    )


@pytest.mark.default_limits
def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch, remaining_tiles):
    monkeypatch.setattr(jaccard_blocks, "BLOCK_TEXTS", 32)
    corpus = [(i, f"{generate_prose('form', 200)} ticket{i % 400}") for i in range(450)]
    join = JaccardJoin(documents(spark, corpus))
    assert_rows(join.classes(), [(i, 0, 449) for i in range(450)])
    assert_rows(join.representatives().select("doc_id"), [(0,)])
    sizes = [(members.count(), tiles.count()) for members, tiles in remaining_tiles]
    assert sizes == [(400, 0)] * 2


@pytest.mark.parametrize("slice_bytes", [1, 1500, 10**6])
def test_tile_verification_is_independent_of_slice_size(monkeypatch, slice_bytes):
    monkeypatch.setattr(
        jaccard_tiles, "slices", lambda texts: slices(texts, slice_bytes)
    )
    texts = [numbered_words(start, start + 104) for start in range(0, 48, 3)]
    indices = np.arange(len(texts))
    candidate_masks = list(map(bytes, np.packbits(indices[:, None] < indices, axis=1)))
    tile = pa.table(
        {
            "seat": indices,
            "first_id": indices,
            "partners": candidate_masks,
            "text": texts,
        }
    )
    actual = jaccard_tiles.VerifiedTile(tile, 5, Fraction(4, 5)).links().to_pylist()
    assert {
        (row["doc_id"], link["other_id"]): link["jaccard"]
        for row in actual
        for link in row["links"]
    } == {
        (a, b): (100 - 3 * abs(a - b)) / (100 + 3 * abs(a - b))
        for a in indices
        for b in indices
        if 0 < abs(a - b) <= 3
    }


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    min_matches = minhash.min_matches_per_round(0.8, 1e-4)
    for n_shared, n_expected in [(80, 500), (45, 0)]:
        texts = [
            numbered_words(start, start + 4 + size)
            for start in range(0, 100_000, 200)
            for size in (100, n_shared)
        ]
        signatures = minhash.signatures(DictionaryEncodedWords(pa.array(texts)), 5)
        left = np.arange(0, 1000, 2)
        right = np.arange(1, 1000, 2)
        assert (signatures[left] == signatures[right]).mean() == pytest.approx(
            n_shared / 100, abs=0.01
        )
        assert (
            len(minhash.prune_candidate_pairs(signatures, left, right, min_matches)[0])
            == n_expected
        )


def test_higher_tolerance_prunes_earlier():
    strict, loose = (
        np.array(minhash.min_matches_per_round(0.8, tolerance))
        for tolerance in (1e-6, 0.05)
    )
    assert (strict < loose).all() and (loose < 0.8 * 32 * np.arange(1, 7)).all()


def test_empty_table(spark):
    assert JaccardJoin(documents(spark, [])).classes().count() == 0


@pytest.mark.default_limits
def test_shared_buckets_do_not_cause_tile_join_fan_out(spark, monkeypatch):
    monkeypatch.setattr(jaccard_blocks, "BLOCK_TEXTS", 100)
    corpus = [(i, replace_words(generate_prose("form", 200), 3, i)) for i in range(400)]
    candidates_df = JaccardJoin(documents(spark, corpus))._candidates
    block_rows = rows(
        jaccard_blocks.assign_blocks(candidates_df).select("key", "block", "buckets")
    )
    expected = {
        (min(block, other_block), max(block, other_block), block, key)
        for (key, block, buckets), (_, other_block, other_buckets) in permutations(
            block_rows, 2
        )
        if not set(buckets).isdisjoint(other_buckets)
    }
    join_results = []
    original = jaccard_blocks.lookup_join

    def spy(*args, **kwargs):
        join_results.append(original(*args, **kwargs))
        return join_results[-1]

    monkeypatch.setattr(jaccard_blocks, "lookup_join", spy)
    assert_rows(jaccard_blocks.all_tiles(candidates_df), list(expected))
    assert max(df.count() for df in join_results) <= sum(
        len(row[2]) for row in block_rows
    )
