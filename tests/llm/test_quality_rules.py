import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from benefold.llm.quality_rules import apply_quality_rules
from benefold.llm.robust_covariance import chi_square_quantile, fit_group_models
from benefold.llm.text_statistics import count_statistics
from benefold.operators import skew
from benefold.sources.parquet_files import literal_table
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_prose,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_rows, rows

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted_plainly(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_reference():
    rng = random.Random(0)
    parts = ["a ", "a ", "É# ", "\n", "a\n", "\t", "\x1c", "\xa0", "😀<", "\r\n", "7"]
    texts = [
        "".join(rng.choices(parts[: rng.randint(2, 11)], k=size % 60))
        for size in range(400)
    ]
    texts += [row[1] or "" for row in edge_case_rows()]
    for batch in (texts, [""], texts[7:8]):
        actual = count_statistics(pa.array(["before", *batch])[1:]).to_pylist()
        assert [tuple(map(row.get, BASE_METRICS)) for row in actual] == list(
            map(counted_plainly, batch)
        )


def test_covariance_estimate_is_robust_to_outlier_cluster(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 1000)
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 1.8], [1.8, 4.0]])
    clean = rng.multivariate_normal([3, -2], covariance, 6000)
    contaminated = np.vstack([clean[:3400], rng.normal([8, -10], 0.1, (600, 2))])
    points = [
        (group, point)
        for group, sample in enumerate([clean, contaminated])
        for point in sample
    ]
    df = literal_table(spark, points, "group bigint, point array<double>")
    models = sorted(rows(fit_group_models(df, [0.01, 0.01])))
    assert [model[:2] for model in models] == [(0, 6000), (1, 4000)]
    for (_, _, centre, whitener), tolerance in zip(models, [0.1, 0.5]):
        whitener = np.reshape(whitener, (2, 2))
        assert centre == pytest.approx([3, -2], abs=0.15)
        assert np.linalg.inv(whitener.T @ whitener) == pytest.approx(
            covariance, rel=tolerance
        )
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, rel=0.01)


def test_quality_is_evaluated_per_source(spark):
    corpus = [(n, generate_prose(n, 150), "en", "web") for n in range(150)]
    corpus += [
        (n, generate_prose(n, 150).upper(), "en", "telegrams") for n in range(200, 230)
    ]
    cases = {
        1000: (generate_prose("a", 150).upper(), "en", "web", False),
        1001: (generate_prose("b", 150).replace(" ", "### "), "en", "web", False),
        1002: (generate_prose("c", 150), "en", "telegrams", False),
        1003: (generate_prose("d", 150).upper(), "en", "small source", False),
        1004: (generate_prose("e", 150), "en", "small source", True),
        1005: (generate_prose("f", 150).upper(), "rare language", "web", True),
        1006: (generate_prose("g", 9), "rare language", "web", False),
        1007: (generate_prose("h", 10), "rare language", "web", True),
        1008: (
            f"a b c d e {generate_prose('i', 40)} a b c d e",
            "rare language",
            "web",
            True,
        ),
        1009: (
            f"a b c d e {generate_prose('i', 39)} a b c d e",
            "rare language",
            "web",
            False,
        ),
    }
    corpus += edge_case_rows() + [(doc_id, *row[:3]) for doc_id, row in cases.items()]
    result_df = apply_quality_rules(
        with_clashing_columns(documents(spark, corpus)), min_group=20
    )
    actual = rows(result_df.select("doc_id", *BASE_METRICS, "kept"))
    assert_rows(
        [row[:-1] for row in actual],
        [(row[0], *counted_plainly(row[1])) for row in corpus],
    )
    passed = {row[0]: row[-1] for row in actual}
    assert {doc_id: passed[doc_id] for doc_id in cases} == {
        k: v[3] for k, v in cases.items()
    }
    assert all(passed[row[0]] for row in corpus[:180]) and passed[9006]
    assert not any(passed[doc_id] for doc_id in (9001, 9002, 9003, 9007))


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
