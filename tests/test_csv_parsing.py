"""Tests for parsing CSV records into fields."""

import pytest

from benefold.feeds import CLAIMS
from benefold.plans.claims.staging import get_dated_claims
from benefold.sources.csv_files import read_csv
from tests.support import assert_rows, day


def test_filter_does_not_reparse_records(spark, tmp_path, capsys):
    path = tmp_path / "claims.csv"
    path.write_text("claim_id,service_date\n1,2023-01-01\n2,never\n")
    dated_claims_df = get_dated_claims(read_csv(spark, str(path), CLAIMS.types))
    dated_claims_df.explain()
    assert capsys.readouterr().out.count("too many fields") == 1
    assert_rows(dated_claims_df, [(1, day(0))])


@pytest.mark.parametrize("delimiter", list("|.\\]d§"))
def test_delimiter_is_not_treated_as_regex(spark, tmp_path, delimiter):
    path = tmp_path / "pairs.csv"
    path.write_bytes('a,b\r\n1,x\ry\r\r\n,2\n"3",'.replace(",", delimiter).encode())
    df = read_csv(spark, str(path), {}, delimiter=delimiter)
    assert_rows(df, [("1", "x\ry\r"), (None, "2"), ("3", None)])
