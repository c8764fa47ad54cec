import random

import pytest
from pyspark.sql.functions import asc_nulls_last, xxhash64

from benefold.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows, rows

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_removed"]


def is_within_edit_distance(a, b, max_edits):
    if abs(len(a) - len(b)) > max_edits:
        return False
    prefix_len = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    suffixes = [(a[1:], b), (a, b[1:]), (a[1:], b[1:])]
    return (
        a == b
        or max_edits > 0
        and any(is_within_edit_distance(*pair, max_edits - 1) for pair in suffixes)
    )


def brute_force_line_dedup(df, max_edits, min_chars=1):
    sorted_df = df.orderBy(asc_nulls_last("doc_id"), xxhash64("text"))
    input_rows = rows(sorted_df.select("doc_id", "text"))
    seen = set()
    results = {}
    for doc_id, text in dict.fromkeys(input_rows):
        lines = text.split("\n") if text else []
        output_lines = []
        for line in lines:
            stripped = line.strip(" \t\x0b\x0c\r")
            if len(stripped) < min_chars or not any(
                is_within_edit_distance(stripped, prev, max_edits) for prev in seen
            ):
                output_lines.append(line)
            if len(stripped) >= min_chars:
                seen.add(stripped)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(output_lines),
            len(lines),
            len(lines) - len(output_lines),
        )
    return [results[row] for row in input_rows]


def add_typos(rng, line):
    for _ in range(rng.choice([0, 1, 1, 2, 3])):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀", " "])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("max_edits, min_chars", [(0, 1), (1, 1), (2, 4)])
def test_matches_brute_force(spark, max_edits, min_chars):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abé😀xyz", k=rng.randint(0, 40))) for _ in range(150)
    ]
    base_lines += ["a" * 20, "abababab", ""]
    corpus = [
        (doc_id, "\n".join(add_typos(rng, rng.choice(base_lines)) for _ in range(8)))
        for doc_id in rng.sample(range(1000), 70)
    ]
    df = documents(spark, corpus)
    result_df = dedup_lines(df, max_edits, min_chars).select(RESULT_COLUMNS)
    assert_rows(result_df, brute_force_line_dedup(df, max_edits, min_chars))


def test_edge_cases_frequent_lines_and_long_lines(spark):
    long_line = generate_prose("line", 30_000)
    corpus = edge_case_rows() + [
        (1, f"first line\r\n\n  first line\nfirst lane\nfirst lanes\n\n{long_line}"),
        (2, long_line[:90_000] + long_line[90_001:]),
        (3, "?" + long_line + "?"),
        *((i, f"all rights reserved\npage {i}") for i in range(100, 250)),
    ]
    df = with_clashing_columns(documents(spark, corpus))
    result_df = dedup_lines(df)
    assert result_df.columns == [*df.columns, "n_lines", "n_removed"]
    actual = rows(result_df.select(*RESULT_COLUMNS, "lines"))
    assert_rows(actual, [(*row, "extra") for row in brute_force_line_dedup(df, 1)])
    texts = {row[0]: row[1] for row in actual}
    assert (texts[1], texts[2], len(texts[3])) == (
        f"first line\r\n\n\n{long_line}",
        "",
        len(long_line) + 2,
    )


@pytest.mark.default_limits
def test_deduplicates_large_document_and_drops_emptied_duplicate(spark):
    text = "\n\n".join(f"entry {i}" for i in range(30_000))
    result_df = dedup_lines(
        documents(spark, [(1, text), (2, text), (3, " ")]), drop_emptied=True
    )
    expected = [(1, "entry 0" + "\n" * 29_999, 59_999, 29_999), (3, " ", 1, 0)]
    assert_rows(result_df.select(RESULT_COLUMNS), expected)


def test_empty_table(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
