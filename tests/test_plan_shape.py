"""Tests for the physical plans of the main transformations: pushdown, shuffles and joins."""

import re
from unittest import mock

import pytest

from benefold.jobs.cleaning import clean_employees
from benefold.operators import skew
from benefold.plans.claims.costs import rolling_costs
from benefold.plans.claims.spikes import find_top_claims_per_spike
from benefold.plans.coverage.exposure import (
    compute_cost_by_carrier,
    compute_lapse_exposure,
    uncovered_claims,
)
from benefold.plans.coverage.periods import lapses
from benefold.plans.employees.cleaning import clean_records
from benefold.plans.employees.notes import explode_notes
from benefold.plans.employees.staging import staged_employees
from benefold.plans.reports.gaps import coverage_gaps
from benefold.plans.reports.roster import roster_mismatch
from benefold.plans.reports.spikes import find_cost_spikes
from benefold.plans.uploads.inspection import check_file_schemas
from benefold.sources.inputs import Inputs
from tests.support import session_settings


@pytest.fixture
def inputs(spark, sample_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield Inputs(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_reports_prune_unused_columns(inputs, plan_of):
    spikes_plan = plan_of(find_cost_spikes(inputs.claims()), "formatted")
    assert (
        "struct<company_ein:string,service_date:string,amount:decimal(18,2)>"
        in spikes_plan
    )
    roster_plan = plan_of(roster_mismatch(inputs.employees(), {"A": 1}), "formatted")
    assert "struct<person_id:bigint,company_ein:string>" in roster_plan


def test_employer_filter_is_pushed_down_to_scan(inputs, plan_of):
    filtered_df = find_cost_spikes(inputs.claims()).where("company_name = 'A'")
    assert "EqualTo(company_ein,A)" in plan_of(filtered_df, "formatted")


def test_shuffle_counts(inputs, plan_of):
    cases = [
        (explode_notes(inputs.employees()), 0),
        (staged_employees(inputs.employees()), 1),
        # One shuffle repartitions the records of large files; the other aggregates counts per file.
        (check_file_schemas(inputs.uploads("plans")), 2),
        (find_cost_spikes(inputs.claims()), 2),
        (lapses(inputs.plans()), 2),
        (rolling_costs(inputs.claims()), 3),
    ]
    for df, expected_shuffles in cases:
        assert plan_of(df).count("Exchange ") == expected_shuffles


def test_only_heavily_duplicated_gaps_are_repartitioned(inputs):
    node = coverage_gaps(inputs.plans())._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Union":
        node = node.children().head()
    regular_plan = node.children().head().toString()
    skewed_plan = node.children().last().toString()
    assert "Repartition" not in regular_plan and "Repartition" in skewed_plan


@pytest.mark.parametrize("broadcast_rows", [0, 10**6])
def test_cleaning_materializes_feed_twice_and_salts_hot_domains(
    spark, sample_dir, inputs, plan_of, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    with mock.patch.object(
        type(spark.range(0)), "first", side_effect=AssertionError("extra pass")
    ):
        cleaned_df = clean_employees(spark, sample_dir)
    materialized = {
        file.split("/")[-2].rpartition("-")[0] for file in cleaned_df.inputFiles()
    }
    assert materialized == {"staged-employees", "filled", "domains"}
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*)\)", plan_of(cleaned_df))
    assert (
        not shuffle_keys
        if broadcast_rows
        else any("_lane" in keys for keys in shuffle_keys)
    )


def test_top_claims_limit_is_applied_before_shuffle(inputs, plan_of):
    plan = plan_of(find_top_claims_per_spike(inputs.claims()))
    assert re.search(r"WindowGroupLimit \[company_ein#\d+, service_date.*Partial", plan)


def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, sample_dir, inputs, plan_of
):
    staged_df = staged_employees(inputs.employees())
    for df in [
        coverage_gaps(inputs.plans()),
        clean_records(staged_df, inputs.company_lookup(), inputs.enrichment_cache()),
        uncovered_claims(spark, sample_dir),
        compute_lapse_exposure(inputs.claims(), inputs.plans()),
        compute_cost_by_carrier(inputs.claims(), inputs.plans()),
    ]:
        assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan_of(df))
