"""Example-based and property-based tests for column expressions. Email addresses are synthetic."""

import re
import sys
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from benefold.functions.dates import parse_day
from benefold.functions.deviation import pct_change, pct_diff, severity_band
from benefold.functions.eins import company_key, reformat_ein
from benefold.functions.emails import email_domain, is_valid_email
from benefold.functions.notes import format_key_values, parse_key_values
from benefold.functions.text import (
    WHITE_SPACE,
    is_blank,
    normalize_name,
    squeeze,
    strip,
)
from benefold.plans.employees.staging import normalize_names
from benefold.sources.parquet_files import literal_table
from tests.support import assert_rows, rows, run_sql


def evaluate(spark, column_fn, values):
    df = literal_table(spark, [(value,) for value in values], "text string")
    return [row[0] for row in rows(df.select(column_fn(col("text"))))]


def assert_cases(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


def test_text_functions_handle_unicode_whitespace(spark):
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")
    text = f"{WHITE_SPACE}à{WHITE_SPACE}…{WHITE_SPACE}"
    assert_cases(spark, strip, {text: f"à{WHITE_SPACE}…", WHITE_SPACE: "", None: None})
    assert_cases(spark, squeeze, {text: "à …", WHITE_SPACE: ""})
    assert_cases(
        spark, is_blank, {text: False, WHITE_SPACE: True, "": True, None: True}
    )


def test_email_validation_and_domain_extraction(spark):
    cases = {
        "kim@shop.example": (True, "shop.example"),
        "\tU@Shop.EXAMPLE ": (True, "shop.example"),
        "x@y.test@z": (True, "z"),
        "x@y@z.test": (False, "z.test"),
        "x@nodot": (False, "nodot"),
        "x@": (False, ""),
        "plain": (False, None),
        "": (False, None),
        None: (False, None),
    }
    assert_cases(
        spark, is_valid_email, {email: valid for email, (valid, _) in cases.items()}
    )
    assert_cases(
        spark, email_domain, {email: domain for email, (_, domain) in cases.items()}
    )


def test_parse_day_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2023",
        "2023-3-7",
        "2023-03-07\n",
        "２０２３-03-07",
        "",
        None,
    ]
    valid = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    assert_cases(spark, parse_day, dict.fromkeys(invalid) | valid)


def test_parse_day_accepts_additional_formats(spark):
    cases = {
        "03/07/2023": date(2023, 3, 7),
        "2023-03-08": date(2023, 3, 8),
        "7.3.2023": None,
    }
    assert_cases(spark, lambda text: parse_day(text, ["MM/dd/yyyy"]), cases)


def test_normalize_name(spark):
    cases = {"o'dal  vey-LORN": "O'Dal Vey-Lorn", "McTor 3rd": "Mctor 3Rd", "ǆa": "ǅa"}
    assert_cases(
        spark, normalize_name, cases | {"𐐨𐐀": "𐐀𐐨", " \t": "", "": None, None: None}
    )


def test_normalizes_names_in_employee_feed(spark, data_dir):
    names = rows(run_sql(data_dir, "SELECT row_pos, full_name FROM employees_raw"))
    expected = [
        (pos, " ".join(name.title().split()) if name else None) for pos, name in names
    ]
    assert_rows(normalize_names(spark, data_dir), expected)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text("abé:;|, \n", max_size=30), min_size=20, max_size=40))
def test_parse_key_values_keeps_last_value_per_key(spark, notes):
    def parse_pairs(note):
        matches = re.findall("([^;|,:]*):([^;|,]*)", note)
        return sorted({key.strip(): value.strip() for key, value in matches}.items())

    assert evaluate(spark, parse_key_values, notes) == list(map(parse_pairs, notes))


def test_format_key_values(spark):
    cases = {
        "b:x:y|junk,a:1; a:2": "a:2;b:x:y",
        "a-:1,a:": "a:;a-:1",
        None: "",
        "none": "",
    }
    assert_cases(spark, lambda notes: format_key_values(parse_key_values(notes)), cases)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (severity_band, {(100, 100): "Low", (81, 100): "Low", (80, 100): "Medium"}),
        (severity_band, {(51, 100): "Medium", (50, 100): "High", (0, 100): "High"}),
        (
            severity_band,
            {(200, 100): "High", (201, 100): "Critical", (5, 0): "Unknown"},
        ),
        (severity_band, {(0, 2**63 - 1): "High"}),
        (
            pct_diff,
            {(11, 45): 75.56, (33, 32): 3.13, (20201, 20000): 1.01, (5, 0): None},
        ),
        (pct_change, {(100, 325): 225.0, (0, 5): 999.0, (0, 0): 0.0, (None, 5): None}),
    ],
)
def test_deviation_functions(spark, function, cases):
    df = literal_table(spark, cases, "a bigint, b bigint")
    results = rows(df.select(function(col("a"), col("b"))))
    assert [row[0] for row in results] == list(cases.values())


def test_ein_formatting_and_company_key_uniqueness(spark):
    assert_cases(
        spark, reformat_ein, {" 123456789": "12-3456789", "12-345678": None, None: None}
    )
    keys = evaluate(
        spark, company_key, ["00-0000000", "12-3456789", "123456789", "12-3456789 ", ""]
    )
    assert len({*keys, 0}) == 6
