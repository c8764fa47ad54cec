"""Tests for interval chaining and effective timelines against brute-force references."""

import random
from datetime import date, timedelta

from benefold.operators.intervals import build_effective_timeline
from benefold.operators.neighbours import chain
from benefold.sources.parquet_files import literal_table
from tests.support import assert_rows


def reference_chain_intervals(intervals):
    merged = []
    previous_key = None
    previous_end = None
    ordered = sorted(
        set(intervals), key=lambda row: (row[0], *(d or date.max for d in row[1:]))
    )
    for key, start, end in ordered:
        if (
            key == previous_key
            and start
            and previous_end
            and (start - previous_end).days <= 1
        ):
            merged[-1] = (*merged[-1][:2], max(merged[-1][2], end or date.min))
        else:
            merged.append((key, start, end))
        previous_key, previous_end = key, end
    return merged


def test_chain_handles_inverted_open_ended_and_duplicate_intervals(spark):
    rng = random.Random(5)
    days = [None, *(date(2024, 2, 20) + timedelta(n) for n in range(14))]
    intervals = [
        (key, *rng.choices(days, k=2)) for key in range(60) for _ in range(1 + 2 * key)
    ]
    df = literal_table(spark, intervals, "key int, start_date date, end_date date")
    assert_rows(chain(df, ["key"]), reference_chain_intervals(intervals))


def test_effective_timeline_matches_brute_force(spark):
    rng = random.Random(6)
    days = [date(2024, 2, 20) + timedelta(n) for n in range(20)]
    starts = days[:-1:3]
    ends = [None, *days[:-1]]
    labels = [None, *"abc"]
    intervals = [
        (key, rng.choice(starts), rng.choice(ends), rng.choice(labels))
        for key in [None, *range(60)]
        for _ in range(rng.randint(1, 25))
    ]
    expected = []
    for key in {row[0] for row in intervals}:
        previous_state = (False, None)
        for day in days:
            candidates = [
                (day - start, label is None, label)
                for interval_key, start, end, label in intervals
                if interval_key == key and start <= day <= (end or date.max)
            ]
            state = (True, min(candidates)[2]) if candidates else (False, None)
            if state != previous_state:
                expected.append((key, day, *state))
            previous_state = state
    df = literal_table(
        spark, intervals, "key int, start_date date, end_date date, label string"
    )
    assert_rows(build_effective_timeline(df, ["key"], "label"), expected)
