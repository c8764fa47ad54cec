"""Tests for jobs that process successive batches: employee history, claim ledger and warehouse."""

from datetime import datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql.functions import lit
from benefold.jobs import incremental_claims
from benefold.jobs.incremental_claims import ClaimLedger, ReconciliationError
from benefold.jobs.warehouse import BuildFailed, Model, Warehouse
from benefold.plans.claims.versions import TIMESTAMPED_CLAIM_SCHEMA
from benefold.plans.employees.history import EmployeeHistory
from benefold.plans.employees.loads import RAW_EMPLOYEE_SCHEMA
from benefold.sources.parquet_files import literal_table
from tests.support import assert_rows, day, rows, stopping_at


def test_late_arriving_row_splits_existing_version(spark):
    times = [
        datetime(2024, 1, 1),
        datetime(2024, 1, 2, 8),
        datetime(2024, 1, 2, 9),
        datetime(2024, 3, 1),
    ]

    def make_batch(*updates):
        records = [
            (row_pos, person_id, None, title, None, None, None, None, times[time_index])
            for row_pos, person_id, title, time_index in updates
        ]
        return literal_table(spark, records, RAW_EMPLOYEE_SCHEMA)

    history = EmployeeHistory(spark)
    history.apply(
        make_batch((1, 7, None, 0), (5, 7, None, 2), (6, 7, None, 3), (9, None, "X", 0))
    )
    history.apply(
        make_batch((2, 7, "Chief", 1), (3, 7, "Outranked", 2), (9, None, "X", 0))
    )
    versions_df = history.read().select("version_no", "title", "valid_from", "valid_to")
    expected = [
        (1, None, *times[:2]),
        (2, "Chief", *times[1:3]),
        (3, None, times[2], None),
    ]
    assert_rows(versions_df, expected)
    assert rows(history.quarantine.read().select("row_pos")) == [(9,)]


def claims(spark, *records):
    typed_rows = [
        (
            claim_id,
            ein,
            str(day(service_day)),
            Decimal(amount),
            "Dental",
            datetime(2024, 1, update_day),
        )
        for claim_id, ein, service_day, amount, update_day in records
    ]
    return literal_table(spark, typed_rows, TIMESTAMPED_CLAIM_SCHEMA)


@pytest.mark.default_limits
def test_ledger_apply_is_atomic_and_idempotent(spark):
    ledger = ClaimLedger(spark)
    ledger.apply(
        claims(spark, (1, "A", 0, 10, 1), (2, "B", 0, 20, 1), (3, "C", 0, 5, 1))
    )
    second_batch_df = claims(
        spark, (1, "B", 90, 11, 2), (2, "B", 0, 99, 1), (None, "B", 0, 1, 2)
    )

    original = incremental_claims.rebooked_days
    with mock.patch.object(incremental_claims, "rebooked_days") as patched:
        patched.side_effect = lambda *a, **k: original(*a, **k).filter(
            "service_date > '2023-01-01'"
        )
        with pytest.raises(ReconciliationError):
            ledger.apply(second_batch_df)
    with stopping_at(incremental_claims, "store_changed_days"):
        ledger.apply(second_batch_df)
    assert_rows(
        ledger.claims().select("claim_id", "company_ein"),
        [(1, "A"), (2, "B"), (3, "C")],
    )
    assert ledger.rejected().isEmpty()

    assert ledger.apply(second_batch_df) and not ledger.apply(
        second_batch_df.repartition(2)
    )
    assert_rows(
        ledger.accounts().filter("delivery = 2").drop("delivery"),
        [
            ("A", 0, 0, 0, 0, 10, 0, 0),
            ("B", 1, 1, 1, 11, 0, 31, 11),
            ("C", 0, 0, 0, 0, 0, 5, 5),
        ],
    )
    expected_costs = [
        ("B", day(0), 1, 20, 20),
        ("B", day(90), 1, 11, 11),
        ("C", day(0), 1, 5, 5),
    ]
    assert_rows(ledger.rolling_costs(), expected_costs)
    assert rows(ledger.rejected().select("delivery", "errors.field")) == [
        (2, ["claim_id"])
    ]


def test_failed_model_keeps_previous_version_and_skips_dependents(spark, tmp_path):
    def make_warehouse(*eins):
        def build_source():
            return literal_table(spark, zip(eins), "company_ein string")

        models = {
            "keyed": Model((), build_source, (("company_ein",),)),
            "dependent": Model(
                ("keyed",), lambda df: df.withColumn("n", lit(len(eins)))
            ),
            "other": Model((), build_source),
        }
        return Warehouse(spark, str(tmp_path), models)

    make_warehouse("A").build()
    with pytest.raises(BuildFailed, match="failed: keyed; skipped: dependent"):
        make_warehouse("B", "B").build()
    stored_rows = [
        rows(make_warehouse().read(name)) for name in ("keyed", "dependent", "other")
    ]
    assert stored_rows == [[("A",)], [("A", 1)], [("B",), ("B",)]]
