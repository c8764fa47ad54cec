"""Tests for computing rolling costs from staged claims."""

from datetime import date

from benefold.jobs.warehouse import warehouse_models
from benefold.operators import skew
from benefold.plans.claims.costs import rolling_costs
from benefold.sources.inputs import Inputs
from benefold.sources.scratch import materialize
from tests.support import assert_rows


def test_warehouse_does_not_restage_claims(spark, awkward_dir, monkeypatch, capsys):
    inputs = Inputs(spark, awkward_dir)
    models = warehouse_models(inputs, False, date(2022, 1, 1), date(2024, 12, 1))
    staged_df = materialize(models["stg_claims"].build(), "staged")
    for skew_threshold in (1, 10**6):
        monkeypatch.setattr(skew, "ROWS_PER_LANE", skew_threshold)
        costs_df = models["fct_claims_rolling_90d"].build(staged_df)
        costs_df.explain()
        assert "claim_id" not in capsys.readouterr().out
        assert costs_df.dtypes == rolling_costs(inputs.claims()).dtypes
        assert_rows(costs_df, rolling_costs(inputs.claims()))
