"""Tests for applying claims to the stored rolling costs without unnecessary shuffles."""

from datetime import datetime
from decimal import Decimal
from unittest import mock

from benefold.jobs.incremental_claims import ClaimLedger
from benefold.plans.claims.versions import TIMESTAMPED_CLAIM_SCHEMA
from benefold.sources.parquet_files import literal_table
from tests.support import assert_rows, day


def claims(spark, month, records):
    timestamped_rows = [
        (
            claim_id,
            ein,
            str(day(day_offset)),
            Decimal(amount),
            "Dental",
            datetime(2024, month, 1),
        )
        for claim_id, ein, day_offset, amount in records
    ]
    return literal_table(spark, timestamped_rows, TIMESTAMPED_CLAIM_SCHEMA)


def test_skewed_claims_are_stored_without_rebalance(spark):
    ledger = ClaimLedger(spark)
    df_class = type(spark.range(0))
    first_batch = [(n, "hot", n % 2, 1) for n in range(100)] + [(100, "small", 0, 7)]
    second_batch = [(n, "hot", 90, 2) for n in range(0, 100, 2)] + [
        (101, "small", 89, 1)
    ]
    with mock.patch.object(
        df_class, "hint", autospec=True, side_effect=df_class.hint
    ) as mock_hint:
        ledger.apply(claims(spark, 1, first_batch))
        ledger.apply(claims(spark, 2, second_batch))
    assert not [
        call for call in mock_hint.call_args_list if call.args[1] == "rebalance"
    ]
    expected = [("hot", 1, 50, 50, 50), ("hot", 90, 50, 100, 150)]
    expected += [("small", 0, 1, 7, 7), ("small", 89, 1, 1, 8)]
    assert_rows(
        ledger.rolling_costs(),
        [
            (ein, day(day_offset), n, *map(Decimal, costs))
            for ein, day_offset, n, *costs in expected
        ],
    )
