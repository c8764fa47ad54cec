"""Tests for the upload jobs, using Python's CSV and JSON parsers as the reference."""

import csv
import io
import json
import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from benefold.feeds import CLAIMS, EMPLOYEES, FEEDS, PLANS
from benefold.functions.text import MISSING_TOKENS
from benefold.plans.uploads.inspection import infer_csv_types, schema_contract_check
from benefold.plans.uploads.loading import (
    load_claim_files,
    load_employee_files,
    load_lookup_files,
)
from benefold.streaming.coverage import PlanFilesStream, stream_plan_files
from tests.support import assert_rows, rows, run_sql, write_tables


def uploads(input_dir, *kinds):
    files = rows(
        run_sql(input_dir, "SELECT * FROM feed_files ORDER BY landed_at, file_id")
    )
    return [(file_id, content) for file_id, kind, _, content in files if kind in kinds]


def parse_uploads(input_dir, feed):
    for file_id, content in uploads(input_dir, feed.name):
        header, *records = list(
            filter(None, csv.reader(io.StringIO(content, newline="")))
        ) or [[]]
        yield file_id, [name.strip() for name in header], records


def parse_named_records(input_dir, feed, missing_tokens=("",)):
    """Yield (file ID, record number, fields, values by column, field count matches header)."""
    for file_id, header, records in parse_uploads(input_dir, feed):
        for record_no, fields in enumerate(records):
            padded = [None if text in missing_tokens else text for text in fields] + [
                None
            ] * len(header)
            values = {
                name: padded[header.index(name)]
                for name in feed.columns
                if name in header
            }
            yield file_id, record_no, fields, values, len(fields) == len(header)


def as_day(text):
    try:
        return date.fromisoformat(re.fullmatch(r"\d{4}-\d\d-\d\d", text)[0])
    except (TypeError, ValueError):
        return None


def as_id(text):
    return int(text) if re.fullmatch("[0-9]{1,18}", text or "") else None


def as_amount(text):
    is_amount = re.fullmatch(r"-?[0-9]{1,16}(\.[0-9]{1,2})?", text or "")
    return Decimal(text).quantize(Decimal("0.01")) if is_amount else None


def test_infer_csv_types(spark, data_dir):
    checks = {
        "bigint": re.compile("-?[0-9]{1,18}").fullmatch,
        "double": re.compile(r"-?[0-9]+(\.[0-9]+)?").fullmatch,
        "date": as_day,
    }
    expected = []
    for feed in FEEDS:
        for file_id, header, records in parse_uploads(data_dir, feed):
            for i, name in enumerate(header):
                values = [r[i] for r in records if len(r) == len(header) and r[i]]
                candidates = (
                    t
                    for t, check in checks.items()
                    if values and all(map(check, values))
                )
                expected.append(
                    (file_id, i + 1, name, next(candidates, "string"), len(values))
                )
    assert_rows(infer_csv_types(spark, data_dir), expected)


def test_schema_contract_check(spark, data_dir):
    expected = []
    for feed in FEEDS:
        for file_id, header, records in parse_uploads(data_dir, feed):
            missing, extra = set(feed.columns) - set(header), set(header) - set(
                feed.columns
            )
            duplicates = {name for name in header if header.count(name) > 1}
            n_ragged = sum(len(record) != len(header) for record in records)
            column_lists = (
                ",".join(sorted(names)) for names in (missing, extra, duplicates)
            )
            is_valid = not (missing or duplicates or n_ragged)
            expected.append((file_id, *column_lists, len(records), n_ragged, is_valid))
    assert_rows(schema_contract_check(spark, data_dir), expected)


def test_load_employee_files(spark, data_dir, tmp_path):
    valid, invalid = [], []
    for file_id, record_no, fields, values, matches_header in parse_named_records(
        data_dir, EMPLOYEES, MISSING_TOKENS
    ):
        row_id = as_id(values["person_id"]) if "person_id" in values else record_no
        values["start_date"] = as_day(values.get("start_date"))
        if matches_header:
            valid.append(
                (file_id, record_no, row_id, *map(values.get, EMPLOYEES.columns[1:]))
            )
        else:
            invalid.append((file_id, record_no, fields))
    assert_rows(load_employee_files(spark, data_dir, str(tmp_path)), valid)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantined_employee_records.parquet"), invalid
    )


def test_load_claim_files(spark, data_dir, tmp_path):
    parsers = [
        ("claim_id", as_id, "bad_id"),
        ("service_date", as_day, "bad_date"),
        ("amount", as_amount, "bad_amount"),
    ]
    valid, invalid = [], []
    for file_id, record_no, fields, values, matches_header in parse_named_records(
        data_dir, CLAIMS
    ):
        errors = ["missing_column"] * (len(values) < 5) + ["field_count"] * (
            not matches_header
        )
        for name, parse, error_code in parsers:
            text, values[name] = values.get(name), parse(values.get(name))
            errors += [error_code] * (text is not None and values[name] is None)
        if errors:
            invalid.append((file_id, record_no, errors[0], fields))
        else:
            valid.append((file_id, record_no, *map(values.get, CLAIMS.columns)))
    expected = [(*row, None) for row in valid] + [
        (*row[:2], *[None] * 5, row[2]) for row in invalid
    ]
    assert_rows(load_claim_files(spark, data_dir, str(tmp_path)), expected)
    assert_rows(spark.read.parquet(f"{tmp_path}/uploaded_claims.parquet"), valid)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantined_claim_records.parquet"), invalid
    )


def test_stream_plan_files(spark, awkward_dir):
    expected = []
    for file_id, record_no, _, values, matches_header in parse_named_records(
        awkward_dir, PLANS
    ):
        values |= {name: as_day(values.get(name)) for name in PLANS.date_columns}
        expected += [
            (file_id, record_no, *map(values.get, PLANS.columns))
        ] * matches_header
    assert_rows(stream_plan_files(spark, awkward_dir), expected)


def test_load_lookup_files(spark, data_dir, tmp_path):
    existing_rows = rows(run_sql(data_dir, "SELECT *, NULL FROM company_lookup"))
    entries = {row[0]: row for row in existing_rows}
    invalid_files = []
    for file_id, content in uploads(data_dir, "lookup"):
        try:
            pairs = json.loads(content, object_pairs_hook=tuple)
        except ValueError:
            pairs = None
        if isinstance(pairs, tuple):
            entries |= {k: (k, v, file_id) for k, v in pairs if isinstance(v, str)}
        else:
            invalid_files.append((file_id,))
    assert_rows(
        load_lookup_files(spark, data_dir, str(tmp_path)), list(entries.values())
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantined_lookup_files.parquet")
    assert_rows(quarantine_df.select("file_id"), invalid_files)


def land_file(base_dir, relative_path, text):
    (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
    (base_dir / relative_path).write_text(text)


def test_loads_uploads_from_directory(spark, tmp_path):
    land_file(
        tmp_path,
        "feed_files/employees/a.csv",
        '\N{BYTE ORDER MARK}person_id,notes\n7,5" pipe\n',
    )
    land_file(tmp_path, "feed_files/employees/b c.csv", "notes\nfirst\nsecond\n")
    land_file(tmp_path, "feed_files/claims/a.csv", "notes\nother feed\n")
    loaded_df = load_employee_files(spark, str(tmp_path))
    assert_rows(
        loaded_df.select("row_id", "notes"),
        [(7, '5" pipe'), (0, "first"), (1, "second")],
    )
    assert loaded_df.select("file_id").distinct().count() == 2


@pytest.mark.parametrize("as_table", [False, True])
def test_restarted_plan_stream_loads_only_new_files(spark, tmp_path, as_table):
    files = []
    for file_id, text in enumerate(["plan_type\nDental\nx,y\n", "plan_type\nVision\n"]):
        if as_table:
            files.append((file_id, "plans", datetime(2024, 1, 1), text))
            write_tables(tmp_path, feed_files=files)
        else:
            land_file(tmp_path, f"feed_files/plans/{file_id}.csv", text)
        loaded_df = stream_plan_files(spark, str(tmp_path), f"{tmp_path}/job")
    assert_rows(loaded_df.select("plan_type"), [("Dental",), ("Vision",)])
    quarantine_df = PlanFilesStream(spark, f"{tmp_path}/job").quarantine.read()
    assert_rows(quarantine_df.select("record_no", "fields"), [(1, ["x", "y"])])
