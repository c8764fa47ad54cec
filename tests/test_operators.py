"""Tests for the generic operators against brute-force reference implementations."""

import itertools
import random
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, sort_array, when

from benefold.operators import clipping, skew
from benefold.operators.clustering import k_means
from benefold.operators.components import connected_components
from benefold.operators.distributions import exact_quantiles
from benefold.operators.intervals import (
    find_gaps,
    find_overlaps,
    build_effective_timeline,
    stitch,
)
from benefold.operators.rolling import compare_periods
from benefold.operators.scan import forward_fill, prefix_scan
from benefold.operators.skew import SALT_COLUMN, KeySalter, repeat_rows, salted_join
from benefold.operators.validation import WARN, Rule, ValidationResult
from benefold.sources.parquet_files import literal_table
from tests.brute_force import sigma_clip, components
from tests.support import assert_rows, day, rows

few_examples = settings(max_examples=3, deadline=None, database=None)
HORIZON = 80
TERM_SCHEMA = "key int, start_date date, end_date date, label string"


def random_terms(seed):
    rng = random.Random(seed)
    terms = []
    for _ in range(300):
        start = rng.randrange(40)
        length = rng.choice([-3, -1, 0, 0, 1, 2, 3, 5, 8, 13, 30, None])
        end = None if length is None else day(start + length)
        terms.append(
            (rng.choice([None, *range(50)]), day(start), end, rng.choice("abc"))
        )
    return terms


def covering_terms(terms):
    """Yield each key with its active terms for every day from 0 through `HORIZON`."""
    for key in {term[0] for term in terms}:
        days = map(day, range(HORIZON + 1))
        yield key, [
            [t for t in terms if t[0] == key and t[1] <= d <= (t[2] or d)] for d in days
        ]


def find_true_runs(flags):
    """Return the first and last index of each run of consecutive true flags."""
    groups = (
        list(g)
        for flag, g in itertools.groupby(range(len(flags)), flags.__getitem__)
        if flag
    )
    return [(group[0], group[-1]) for group in groups]


def end_day(offset):
    return None if offset == HORIZON else day(offset)


@few_examples
@given(st.integers())
def test_interval_operators_match_brute_force(spark, seed):
    terms = random_terms(seed)
    periods, gaps, overlaps, timeline = [], [], [], []
    for key, coverage in covering_terms(terms):
        covered_ranges = find_true_runs(list(map(bool, coverage)))
        periods += [(key, day(first), end_day(last)) for first, last in covered_ranges]
        for (_, prev_end), (start, _) in itertools.pairwise(covered_ranges):
            if start - prev_end > 2:
                gaps.append(
                    (key, day(prev_end + 1), day(start - 1), start - prev_end - 1)
                )
        label_counts = [
            len({term[3] for term in active_terms}) for active_terms in coverage
        ]
        for first, last in find_true_runs([n > 1 for n in label_counts]):
            overlaps.append(
                (key, day(first), end_day(last), max(label_counts[first : last + 1]))
            )
        labels = [
            min(c, key=lambda t: (-t[1].toordinal(), t[3]))[3] if c else None
            for c in coverage
        ]
        for offset, (prev_label, label) in enumerate(
            itertools.pairwise([None, *labels])
        ):
            if label != prev_label:
                timeline.append((key, day(offset), label is not None, label))

    df = literal_table(spark, terms, TERM_SCHEMA)
    assert_rows(stitch(df, ["key"]).drop("n_terms"), periods)
    assert_rows(find_gaps(df, ["key"], min_days=2), gaps)
    assert_rows(find_overlaps(df, ["key"], "label"), overlaps)
    assert_rows(build_effective_timeline(df, ["key"], "label"), timeline)


@few_examples
@given(st.dictionaries(st.integers(0, 90), st.none() | st.integers(-3, 3), min_size=25))
def test_trailing_sums(spark, values):
    def get_window(end):
        return [v for n, v in values.items() if end - 5 < n <= end and v is not None]

    daily_df = literal_table(
        spark, [(1, day(n), v) for n, v in values.items()], "k int, d date, v int"
    )
    result_df = compare_periods(daily_df, ["k"], "d", "v", days=5, offset=2).drop(
        "k", "v"
    )
    previous_sums = {
        n: sum(get_window(n - 2)) if get_window(n - 2) else None for n in values
    }
    assert_rows(
        result_df, [(day(n), sum(get_window(n)), previous_sums[n]) for n in values]
    )


def test_prefix_scan_propagates_totals_across_block_levels(spark):
    positions = sorted(random.Random(1).sample(range(-300, 300), 200))
    df = literal_table(
        spark, [(k, p, p) for k in (None, 1) for p in positions], "k int, p int, v int"
    )
    result_df = prefix_scan(df, ["k"], "p", F.sum, ["v"], block_bits=(2, 3))
    prefix_sums = [None, *itertools.accumulate(positions)]
    expected = [
        (p, prefix_sum, sum(positions)) for p, prefix_sum in zip(positions, prefix_sums)
    ]
    assert_rows(result_df.select("p", "v_before", "v_total"), expected * 2)


@pytest.mark.parametrize("partitions", [1, 7])
def test_forward_fill_crosses_empty_blocks(spark, partitions):
    values = {
        -(2**63): None,
        -5: "a",
        0: None,
        2**20: None,
        2**45: "",
        2**45 + 1: "b",
        2**62: None,
    }
    df = literal_table(spark, values.items(), "pos bigint, v string").repartition(
        partitions
    )
    filled_df = forward_fill(df, "v", "pos")
    assert_rows(filled_df, list(zip(values, [None, "a", "a", "a", "", "b", "b"])))


def test_salting_distributes_hot_key_and_join_preserves_all_rows(spark):
    facts_df = spark.range(3000).withColumn("key", when(col("id") >= 1000, col("id")))
    buckets_df = (
        KeySalter(facts_df, ["key"])
        .assign(facts_df, ["id"])
        .groupBy("key", SALT_COLUMN)
        .count()
    )
    assert buckets_df.agg(F.max("count")).first()[0] < 2 * skew.ROWS_PER_LANE

    lookup_df = literal_table(
        spark, [(None, "hot"), (1000, "cold")], "key bigint, name string"
    )
    counts_df = (
        salted_join(facts_df, lookup_df, ["key"], null_safe=True)
        .groupBy("name")
        .count()
    )
    assert_rows(counts_df, [("hot", 1000), ("cold", 1), (None, 1999)])


def test_salted_join_includes_keys_beyond_hot_key_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    facts_df = spark.range(1000).withColumn("key", floor(col("id") / 200))
    joined_df = salted_join(facts_df, spark.range(5).toDF("key"), ["key"], "inner")
    assert_rows(joined_df.groupBy("key").count(), [(key, 200) for key in range(5)])


def test_repeat_rows(spark):
    counts = [("one", 1), ("lane", skew.ROWS_PER_LANE), ("many", 1001)]
    df = literal_table(spark, [("none", 0), *counts], "name string, n bigint")
    assert_rows(repeat_rows(df, "n").groupBy("name").count(), counts)


def test_exact_quantiles_round_ranks_up(spark):
    values = [(n, v * 10**6 - 3) for n in range(1, 9) for v in range(n)]
    df = literal_table(spark, values, "n int, v bigint")
    quantiles_df = exact_quantiles(df, ["n"], "v", {"q": Fraction(3, 4)})
    assert_rows(
        quantiles_df, [(n, ((3 * n + 3) // 4 - 1) * 10**6 - 3) for n in range(1, 9)]
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(60)] + [(150, n) for n in range(100, 200)]
    edges += [(5, 5), (7, None)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    df = connected_components(literal_table(spark, edges, "a int, b int"))
    groups_df = (
        df.groupBy("component").agg(sort_array(collect_list("node"))).drop("component")
    )
    expected = components([edge for edge in edges if None not in edge])
    assert_rows(groups_df, [(sorted(group),) for group in expected if len(group) > 1])


def test_sigma_clipping_is_exact(spark):
    groups = {
        "single": [7],
        "on the upper limit": [1010] * 9 + [99_999_999_937],
        "on the lower limit": [3] + [1001] * 9,
        "past the limit": [1010] * 10 + [1011],
        "low outlier": [1] + [1000, 1001] * 20,
        "masked outliers": [1, 2] * 40 + [30**n for n in range(1, 7)],
        "too large for decimals": [10**18 - 1] * 150 + [10**17] * 150 + [1] * 3,
    }
    records = [(key, value) for key, values in groups.items() for value in values]
    clipped_df = clipping.sigma_clip(
        literal_table(spark, records, "key string, v bigint"),
        ["key"],
        "v",
        sigmas=3,
        max_rounds=3,
    )
    expected = []
    for key, values in groups.items():
        inliers, rounds = sigma_clip(values, max_rounds=3)
        expected.append(
            (key, len(values), len(inliers), rounds, sum(inliers), max(inliers))
        )
    assert_rows(clipped_df, expected)
    assert "Arrow" not in clipped_df._jdf.queryExecution().toString()


@pytest.mark.parametrize(
    "xs",
    [
        [],
        [0.3] * 3,
        [0.1, 0.1, 0.1, 0.7],
        [0.0, 1e-5, 2e-5, 1.0],
        [0.0, 1e-5, 2e-5, 9e-5, 1.0],
    ],
)
def test_k_means_produces_no_empty_clusters(spark, xs):
    points_df = literal_table(spark, [(x, 0.5) for x in xs], "x double, y double")
    assignments = rows(
        k_means(points_df, ["x", "y"], k=4).select("x", "cluster").distinct()
    )
    assert len(assignments) == len(set(xs))
    assert {cluster for _, cluster in assignments} == set(range(min(4, len(set(xs)))))


def test_validation_splits_rows_and_reports_all_violations(spark):
    df = literal_table(spark, [(None,), (-5,), (0,), (5,)], "n int")
    n = col("n")
    validation = ValidationResult(
        df, [Rule("n", "negative", n < 0), Rule("n", "small", n < 1, WARN)]
    )
    assert_rows(validation.accepted(), [(None,), (0,), (5,)])
    rejected_df = validation.rejected().select("n", "errors.error_reason")
    assert_rows(rejected_df, [(-5, ["negative", "small"])])
    errors_df = validation.errors().select("n", "action")
    assert_rows(errors_df, [(-5, "reject"), (-5, "warn"), (0, "warn")])
