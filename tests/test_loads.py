"""Tests for jobs that write tables: stored output, failure recovery and idempotency."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from benefold.duckdb_sql import load_statement
from benefold.feeds import CLAIMS, PLANS
from benefold.plans.claims.layout import (
    publish_claim_facts,
    write_partitioned_claims,
)
from benefold.plans.claims.refresh import (
    RollingCostStore,
    backfill_claim_months,
    store_daily_costs,
)
from benefold.plans.claims.staging import validate_claims
from benefold.plans.claims.versions import ClaimStore, rollback_claim_loads
from benefold.plans.companies.dimension import check_unique_keys, company_dimension
from benefold.plans.coverage.terms import validate_plans
from benefold.plans.employees.loads import (
    NEW_HIRE_SCHEMA,
    EmployeeStore,
    load_employees_past_mark,
)
from benefold.plans.employees.marks import HighWaterMarkStore
from benefold.plans.employees.notes import notes_wide_table, pivot_notes
from benefold.plans.quality.volumes import claim_volume_gate
from benefold.plans.staging import staged
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.parquet_files import literal_table
from benefold.sources.stored import AppendTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    rows,
    run_sql,
    stopping_at,
    write_tables,
)


def claim(claim_id, service_date, stamp_day=0):
    updated_at = datetime(2025, 1, 1) + timedelta(days=stamp_day)
    return claim_id, "A", service_date, Decimal(10), "Dental", updated_at


def test_staging_tolerates_padded_column_names_and_missing_date_columns(spark):
    raw_df = literal_table(
        spark, [("A", "x"), ("A", "y")], "` company_ein` string, `end_date ` string"
    )
    assert rows(
        staged(raw_df, PLANS).select("company_ein", "start_date", "end_date")
    ) == [("A", None, None)]
    assert rows(staged(raw_df, CLAIMS).select("service_date")) == [(None,)] * 2


@pytest.mark.parametrize(
    ("job", "feed", "checked"),
    [
        (validate_claims, CLAIMS, "SELECT * FROM claims_raw"),
        (
            validate_plans,
            PLANS,
            "SELECT DISTINCT * EXCLUDE (updated_at) FROM plans_raw",
        ),
    ],
)
def test_every_row_is_valid_or_quarantined_once(
    spark, awkward_dir, tmp_path, job, feed, checked
):
    job(spark, awkward_dir, str(tmp_path))
    valid_df = spark.read.parquet(f"{tmp_path}/valid_{feed.name}.parquet")
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_{feed.name}.parquet")
    assert valid_df.count() + quarantined_df.count() == len(
        run_sql(awkward_dir, checked)
    )
    assert dict(valid_df.dtypes)[feed.date_columns[0]] == "date"
    assert valid_df.filter(col(feed.date_columns[0]).isNull()).isEmpty()


def test_rollback_matches_fresh_load_of_earlier_rows(spark, awkward_dir, tmp_path):
    rollback_claim_loads(spark, awkward_dir, str(tmp_path))
    prior_df = (
        Inputs(spark, awkward_dir)
        .claims()
        .filter("updated_at < TIMESTAMP_NTZ '2024-08-06'")
    )
    assert_rows(
        ClaimStore(spark, str(tmp_path)).read(),
        ClaimStore(spark).create(prior_df).read(),
    )


def test_incremental_rolling_costs_match_full_rebuild_after_failure(spark, awkward_dir):
    inputs = Inputs(spark, awkward_dir)
    claims_df = inputs.claims()
    updates_df = inputs.claim_updates()
    store = RollingCostStore(spark).create(claims_df)
    with stopping_at(store._costs, "upsert"):
        store.apply(updates_df)
    store.apply(updates_df)
    assert store.apply(updates_df).isEmpty()
    assert_rows(
        store.read(), RollingCostStore(spark).create(claims_df.union(updates_df)).read()
    )


def test_backfill_clears_emptied_partition_and_preserves_out_of_range_files(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in",
        claims_raw=[claim(1, "2024-07-05"), claim(2, "2024-06-05")],
        claim_updates=[
            claim(1, "2024-10-05", stamp_day=1),
            claim(2, "2024-08-05", stamp_day=1),
        ],
    )
    outputs = Outputs(spark, str(tmp_path / "out"))
    store_daily_costs(Inputs(spark, input_dir).claims(), outputs)
    june_glob = "out/daily_costs.parquet/service_month=2024-06-01/*"
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.glob(june_glob)}
    for _ in range(2):
        dates_df = backfill_claim_months(spark, input_dir, outputs.folder).select(
            "service_date"
        )
        assert_rows(dates_df, [(date(2024, 6, 5),), (date(2024, 8, 5),)])
    assert mtimes and mtimes == {
        path: path.stat().st_mtime_ns for path in tmp_path.glob(june_glob)
    }


def test_partitioned_claims_are_clustered_and_prunable(
    spark, awkward_dir, tmp_path, capsys
):
    write_partitioned_claims(spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/claims.parquet")
    march_df = stored_df.filter(col("service_month") == date(2024, 3, 1))
    march_df.explain()
    assert "PartitionFilters: [isnotnull(service_month" in capsys.readouterr().out
    for file in tmp_path.glob("claims.parquet/service_month=2024-03-01/*.parquet"):
        keys = rows(
            spark.read.parquet(str(file)).select("company_ein", "service_date").dropna()
        )
        assert keys and keys == sorted(keys)


def test_facts_are_not_published_on_join_fan_out(spark, tmp_path):
    staged_df = literal_table(spark, [("A",)], "company_ein string")
    keys_df = literal_table(
        spark, [("A", 1), ("A", 2)], "company_ein string, company_key bigint"
    )
    with pytest.raises(ValueError, match="2 facts were made from 1 staged"):
        publish_claim_facts(staged_df, keys_df, Outputs(spark, str(tmp_path)))
    assert not (tmp_path / "claim_facts.parquet").exists()


def test_company_dimension(spark, data_dir):
    companies_df = company_dimension(spark, data_dir)
    assert_matches_sql(
        companies_df.drop("company_key"),
        data_dir,
        load_statement("companies_without_keys"),
    )
    assert (
        companies_df.select("company_key").dropna().distinct().count()
        == companies_df.count()
    )


def test_duplicate_company_keys_are_rejected(spark):
    with pytest.raises(ValueError, match="several companies"):
        check_unique_keys(literal_table(spark, [(-5,), (-5,)], "company_key bigint"))


def test_high_water_mark_decreases_only_when_not_monotonic(spark):
    store = HighWaterMarkStore(spark, None)
    for day, monotonic, expected in [
        (5, True, 5),
        (None, False, 5),
        (3, True, 5),
        (3, False, 3),
    ]:
        store.record("feed", day and date(2024, 1, day), monotonic=monotonic)
        assert rows(store.read()) == [("feed", f"2024-01-0{expected} 00:00:00")]


def test_incremental_load_does_not_duplicate_rows_after_failure(
    spark, awkward_dir, tmp_path
):
    work_dir = str(tmp_path)
    with stopping_at(HighWaterMarkStore, "record"):
        load_employees_past_mark(spark, awkward_dir, work_dir, work_dir)
    assert load_employees_past_mark(spark, awkward_dir, work_dir, work_dir).isEmpty()
    loaded_df = AppendTable(spark, f"{work_dir}/new_starters", NEW_HIRE_SCHEMA).read()
    assert_matches_sql(
        loaded_df, awkward_dir, load_statement("load_employees_past_mark")
    )
    assert (
        HighWaterMarkStore(spark, work_dir).day("employees")
        == loaded_df.agg(F.max("start_date")).first()[0]
    )


def test_employee_upserts_are_order_independent_and_idempotent(spark, awkward_dir):
    employees_df = Inputs(spark, awkward_dir).employees()
    store = EmployeeStore(spark)
    for batch_filter in ("row_pos >= 0", "row_pos < 0", "row_pos < 0"):
        store.upsert(employees_df.filter(batch_filter))
    assert_matches_sql(store.read(), awkward_dir, load_statement("upsert_employees"))
    null_id_sql = "FROM employees_raw WHERE person_id IS NULL"
    assert_matches_sql(store.quarantine.read(), awkward_dir, null_id_sql)


@pytest.mark.parametrize(
    ("fail_fast", "published"), [(False, [9, 0, 3, 0]), (True, [9, 0, 0, 0])]
)
def test_volume_gate_quarantines_entire_days(spark, tmp_path, fail_fast, published):
    counts = [3] * 28 + [9, 10, 3, 1]
    claims = [
        claim(n, None, update_day)
        for update_day, count in enumerate(counts)
        for n in range(count)
    ]
    work_dir = write_tables(tmp_path, claims_raw=claims)
    results = sorted(
        rows(claim_volume_gate(spark, work_dir, work_dir, fail_fast=fail_fast))
    )[28:]
    assert [row[3] for row in results] == ["pass", "too_high", "pass", "too_low"]
    assert [row[4] for row in results] == published
    assert spark.read.parquet(f"{work_dir}/held_claims.parquet").count() == 23 - sum(
        published
    )


def test_pivot_notes_creates_one_column_per_key_and_enforces_limit(spark):
    notes = [(row, ";".join(f"k{row}_{n}:{n}" for n in range(700))) for row in range(3)]
    employees_df = literal_table(spark, notes, "row_pos bigint, notes string")
    assert len(pivot_notes(employees_df).columns) == 1 + 2100
    with pytest.raises(ValueError, match="more than 2099 keys"):
        pivot_notes(employees_df, max_columns=2099)


def test_wide_notes_match_long_format(spark, awkward_dir):
    wide_df = notes_wide_table(spark, awkward_dir)
    keys = {
        f.name: f.metadata["note_key"]
        for f in wide_df.schema
        if "note_key" in f.metadata
    }
    unpivoted_rows = []
    for row in wide_df.collect():
        notes = {key: row[name] for name, key in keys.items() if row[name] is not None}
        unpivoted_rows += [(row.row_pos, *pair) for pair in notes.items()]
    assert_rows(
        unpivoted_rows, run_sql(awkward_dir, load_statement("notes_attributes"))
    )
