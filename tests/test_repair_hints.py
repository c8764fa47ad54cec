"""Tests for the repair suggestion jobs, using synthetic misspelt carriers and malformed dates."""

from datetime import datetime

from benefold.plans.coverage.carriers import carrier_alias_suggestions
from benefold.plans.quality.columns import recoverable_dates, strict_date_check
from tests.support import assert_rows, write_tables

TIMESTAMP = datetime(2024, 1, 1)


def test_suggests_closest_alias_for_misspelt_carriers(spark, tmp_path):
    names = [
        "Alder",
        "aldr",
        " ALDR ",
        "ladér",
        "adler",
        "alderxy",
        "alderxyz",
        "elde",
        "",
        None,
    ]
    input_dir = write_tables(
        tmp_path,
        plans_raw=[("A", "Dental", name, None, None, TIMESTAMP) for name in names],
        carrier_aliases=[("alder", "Alder Mutual"), ("elder", "Elder Life")],
    )
    expected = [
        ("aldr", 2, 1, "alder", "Alder Mutual"),
        ("adler", 1, 2, "alder", "Alder Mutual"),
        ("alderxy", 1, 2, "alder", "Alder Mutual"),
        ("elde", 1, 1, "elder", "Elder Life"),
        ("alderxyz", 1, None, None, None),
        ("ladér", 1, None, None, None),
    ]
    assert_rows(carrier_alias_suggestions(spark, input_dir), expected)


def test_groups_malformed_dates_by_format(spark, tmp_path):
    raw_dates = [
        "2023-03-07",
        "",
        None,
        "2023-3-7",
        "20230307",
        "03/07/2023",
        "3/8/2023",
        "25/3/2023",
    ]
    raw_dates += ["2023-02-29", "20231301", "TBD"]
    claims = [(1, "A", raw_date, None, None, TIMESTAMP) for raw_date in raw_dates]
    input_dir = write_tables(
        tmp_path, claims_raw=claims, plans_raw=[], employees_raw=[]
    )
    expected = [
        ("yyyy-M-d", 1, "2023-3-7"),
        ("yyyyMMdd", 1, "20230307"),
        ("M/d/yyyy", 2, "03/07/2023"),
        ("d/M/yyyy", 1, "25/3/2023"),
        (None, 3, "2023-02-29"),
    ]
    assert_rows(
        recoverable_dates(spark, input_dir).drop("feed", "column_name"), expected
    )


def test_format_counts_sum_to_malformed_date_count(spark, awkward_dir):
    totals_df = (
        recoverable_dates(spark, awkward_dir)
        .groupBy("feed", "column_name")
        .sum("n_rows")
    )
    malformed_df = strict_date_check(spark, awkward_dir).select(
        "feed", "column_name", "n_malformed"
    )
    assert_rows(totals_df, malformed_df)
