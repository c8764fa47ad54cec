import random

from pyspark.sql.functions import col

from benefold.functions.expressions import nulls_last_sort_key
from benefold.llm.ordering import SortedRanges, number_duplicates
from benefold.sources.parquet_files import literal_table
from tests.support import assert_rows


def test_with_next_crosses_ranges_and_wraps_around(spark):
    rng = random.Random(1)
    keys = [
        rng.choice([None, rng.randrange(40), rng.getrandbits(62)]) for _ in range(300)
    ]
    ordered = sorted(
        zip(keys, range(300)), key=lambda row: (row[0] is None, row[0] or 0, row[1])
    )
    df = literal_table(spark, zip(keys, range(300)), "key bigint, tie int")
    result_df = SortedRanges(df, nulls_last_sort_key("key", "tie")).with_next(
        df, col("tie")
    )
    assert_rows(
        result_df, [(*row, ordered[(i + 1) % 300][1]) for i, row in enumerate(ordered)]
    )


def test_ranks_use_code_point_order_with_nulls_last(spark):
    names = sorted({f"n{i}" for i in range(200)} | {"", 'a"\\\n', "￿", "😀"}) + [None]
    df = literal_table(spark, [(name,) for name in reversed(names)], "name string")
    ranked_df = SortedRanges(df, nulls_last_sort_key("name")).with_rank(df)
    assert_rows(ranked_df, list(zip(names, range(len(names)))))


def test_duplicate_rows_are_numbered(spark):
    df = literal_table(spark, [("a",)] * 100 + [(None,)] * 2 + [("b",)], "name string")
    expected = [("a", i) for i in range(100)] + [(None, 0), (None, 1), ("b", 0)]
    assert_rows(number_duplicates(df), expected)
