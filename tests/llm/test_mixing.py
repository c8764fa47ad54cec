import random
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, lit, shiftrightunsigned, xxhash64

from benefold.llm import mixing
from benefold.llm.mixing import SourceMixture, assign_cyclic_weights
from benefold.sources.parquet_files import literal_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_rows, rows


def build_corpus():
    rng = random.Random(3)
    sources = rng.choices(["a", "b", "c", "d", None], [1, 60, 20, 8, 11], k=500)
    base_rows = [
        (n, "w " * rng.randint(0, 400), "en", source)
        for n, source in enumerate(sources)
    ]
    return base_rows + edge_case_rows() + [(9100, "", "en", "wordless")]


def reference_targets(sizes, budget):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets


def reference_copy_counts(size_by_hash, target):
    """Count copies by taking a source's documents in hash order up to `target` or three epochs."""
    copies, remaining = Counter(), round(target)
    for doc_hash, size in sorted(size_by_hash.items()) * 3:
        if size > remaining:
            copies[doc_hash] += 2 * remaining >= size
            break
        copies[doc_hash], remaining = copies[doc_hash] + (size > 0), remaining - size
    return copies


@pytest.mark.parametrize("bucket_bits", [4, 12])
def test_histogram_allocation_matches_sort_based_reference(
    spark, monkeypatch, bucket_bits
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
    df = documents(spark, build_corpus())
    budgets = (0.2, 1.0, 5.0)
    doc_hash = shiftrightunsigned(
        xxhash64(lit(0), "doc_id", coalesce("text", lit(""))), 4
    )
    hashed_rows = rows(df.select("doc_id", "source", "text", doc_hash))
    doc_stats = [
        (doc_id, source, len(split_words(text)), doc_hash)
        for doc_id, source, text, doc_hash in hashed_rows
    ]
    size_by_hash = {source: Counter() for _, source, _, _ in doc_stats}
    for _, source, size, doc_hash in doc_stats:
        size_by_hash[source][doc_hash] += size
    sizes = {source: counts.total() for source, counts in size_by_hash.items()}

    expected = []
    for budget in budgets:
        targets = reference_targets(sizes, budget)
        copies = {
            source: reference_copy_counts(size_by_hash[source], targets[source])
            for source in size_by_hash
        }
        expected += [
            (
                doc_id,
                source,
                size,
                budget,
                sizes[source],
                float(targets[source]),
                copies[source][doc_hash],
            )
            for doc_id, source, size, doc_hash in doc_stats
        ]
    assert any(row[5] == 3 * row[4] > 0 for row in expected if row[3] == 1.0)
    assert_rows(
        SourceMixture(df, assign_cyclic_weights(df, (5, 2, 1)), budgets).allocation(),
        expected,
    )


def test_budget_samples_are_nested_and_preserve_schema(spark):
    df = with_clashing_columns(documents(spark, build_corpus()))
    weights_df = literal_table(
        spark, [("b", 1.0), (None, 3.0)], "source string, weight double"
    )
    mix = SourceMixture(df, weights_df, budgets=(0.1, 0.4))
    small, large = (
        Counter(rows(mix.documents(budget).select("doc_id", "source")))
        for budget in (0.1, 0.4)
    )
    assert small < large and {source for _, source in large} == {"b", None}
    allocation = rows(
        mix.allocation().filter("budget = 0.4").select("doc_id", "source", "copies")
    )
    assert large == Counter(
        {(doc_id, source): copies for doc_id, source, copies in allocation}
    )
    assert mix.documents(0.1).dtypes == df.dtypes
    with pytest.raises(ValueError):
        mix.documents(0.2)


def test_empty_table(spark):
    df = documents(spark, [])
    mix = SourceMixture(df, assign_cyclic_weights(df, (5, 2, 1)))
    assert mix.allocation().count() == mix.documents().count() == 0
