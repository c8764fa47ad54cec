"""Test helpers for writing input tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

_TEXT = pa.string()
_ID = pa.int64()
_STAMP = pa.timestamp("us")


def _texts(names):
    return dict.fromkeys(names.split(), _TEXT)


_CLAIM_SCHEMA = {
    "claim_id": _ID,
    **_texts("company_ein service_date"),
    "amount": pa.decimal128(18, 2),
    "claim_type": _TEXT,
    "updated_at": _STAMP,
}
SCHEMAS = {
    "claims_raw": _CLAIM_SCHEMA,
    "claim_updates": _CLAIM_SCHEMA,
    "employees_raw": {
        "row_pos": _ID,
        "person_id": _ID,
        **_texts("full_name title email company_ein start_date notes"),
        "updated_at": _STAMP,
    },
    "plans_raw": {
        **_texts("company_ein plan_type carrier_name start_date end_date"),
        "updated_at": _STAMP,
    },
    "feed_files": {
        "file_id": _ID,
        "feed": _TEXT,
        "landed_at": _STAMP,
        "content": _TEXT,
    },
    "company_lookup": _texts("domain company_ein"),
    "expected_headcounts": {"company_name": _TEXT, "expected": _ID},
    "enrichment_cache": {
        "domain": _TEXT,
        "response": pa.struct(_texts("industry revenue headcount domain")),
    },
    "provider_replies": {
        "domain": _TEXT,
        "replies": pa.list_(pa.struct({"status": pa.int32(), "body": _TEXT})),
    },
    "enrichment_template": {
        "endpoint": _TEXT,
        "sample_response": pa.struct(_texts("industry revenue headcount")),
    },
    "load_marks": _texts("source last_ts"),
    "carrier_aliases": _texts("spelling carrier"),
}


def day(number):
    """Return the date `number` days after 2023-01-01."""
    return date(2023, 1, 1) + timedelta(days=number)


def write_tables(data_dir, **tables):
    """Write each list of row tuples to `<name>.parquet` and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, table_rows in tables.items():
        schema = pa.schema(SCHEMAS[name])
        records = [dict(zip(schema.names, row, strict=True)) for row in table_rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), Path(data_dir, f"{name}.parquet")
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def rows(table):
    """Collect a DataFrame or Arrow table as a list of tuples, preserving row order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row):
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(a, b):
    both_floats = isinstance(a, float) and isinstance(b, float)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) if both_floats else a == b


def assert_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(table if isinstance(table, list) else rows(table), key=_sort_key)
        for table in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir, sql):
    """Assert that `df` has the same column names, types and rows as the result of `sql`."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)


def csv_lines(path):
    """Return the header and data lines of a CSV file or directory of part files, in order."""
    files = sorted(Path(path).glob("part-*")) if Path(path).is_dir() else [Path(path)]
    parts = [file.read_text().splitlines() for file in files]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


@contextmanager
def session_settings(spark, settings):
    """Override Spark session settings for the duration of a `with` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at(owner, method):
    """Inject a failure into a method and assert that the `with` block raises it."""
    with mock.patch.object(owner, method, side_effect=OSError("planned stop")):
        with pytest.raises(Exception, match="planned stop"):
            yield
