"""Boundary tests for the coverage gap and cost spike rules, with hand-computed results."""

from decimal import Decimal

from benefold.operators.intervals import stitch
from benefold.operators.neighbours import chain
from benefold.plans.coverage.periods import lapses
from benefold.plans.reports.gaps import coverage_gaps
from benefold.plans.reports.spikes import find_cost_spikes
from benefold.sources.parquet_files import literal_table
from tests.support import assert_rows, day

TERM_CASES = {
    "adjacent": [(0, 30), (31, 60)],
    "six days": [(0, 30), (37, 60)],
    "seven days": [(0, 30), (38, 60)],
    "eight days": [(0, 30), (39, 60)],
    "nested": [(0, 364), (31, 58), (151, 180)],
    "open end": [(0, None), (151, 180)],
}
# Each employer's claims as (days before the latest claim, amount).
CLAIM_CASES = {
    "same day twice": [(0, 60), (0, 40)],
    "exactly triple": [(1, 100), (0, 200)],
    "a cent over triple": [(1, 100), (0, "200.01")],
    "from zero": [(1, 0), (0, 50)],
    "from no amount": [(1, None), (0, 50)],
    "from a reversal": [(1, -10), (0, 500)],
    "89 days apart": [(89, 100), (0, 225)],
    "90 days apart": [(90, 100), (0, 325)],
    "91 days apart": [(91, 100), (0, 5)],
}


def plans(spark):
    terms = [
        (case, "Dental", "A", day(start), end and day(end))
        for case, intervals in TERM_CASES.items()
        for start, end in intervals
    ]
    schema = "company_ein string, plan_type string, carrier_name string"
    return literal_table(spark, terms, f"{schema}, start_date date, end_date date")


def test_gap_report_requires_seven_days_and_compares_only_consecutive_plans(spark):
    gaps_df = coverage_gaps(plans(spark)).select("company_name", "gap_length_days")
    assert_rows(gaps_df, [("seven days", -6), ("eight days", -7), ("nested", -91)])


def test_lapse_requires_eight_days_and_considers_all_plans(spark):
    assert_rows(
        lapses(plans(spark)).select("company_ein", "uncovered_days"),
        [("eight days", 8)],
    )


def test_stitch_merges_nested_and_open_ended_intervals_but_chain_does_not(spark):
    def find_single_period_companies(merge_fn):
        counts_df = (
            merge_fn(plans(spark), ["company_ein"]).groupBy("company_ein").count()
        )
        return counts_df.filter("count = 1").select("company_ein")

    assert_rows(find_single_period_companies(chain), [("adjacent",)])
    assert_rows(
        find_single_period_companies(stitch),
        [("adjacent",), ("nested",), ("open end",)],
    )


def test_cost_spike_boundaries(spark):
    claims = [
        (case, day(-days_before), None if amount is None else Decimal(amount))
        for case, history in CLAIM_CASES.items()
        for days_before, amount in history
    ]
    schema = "company_ein string, service_date date, amount decimal(18,2)"
    spikes_df = find_cost_spikes(literal_table(spark, claims, schema))
    expected = [
        ("same day twice", 0.0, 100.0, None),
        ("a cent over triple", 100.0, 300.01, 200.01),
        ("from zero", 0.0, 50.0, 999.0),
        ("from no amount", 0.0, 50.0, None),
        ("89 days apart", 100.0, 325.0, 225.0),
        ("90 days apart", 100.0, 325.0, 225.0),
        ("91 days apart", 0.0, 5.0, None),
    ]
    last_day_df = spikes_df.filter(spikes_df.window_end == day(0))
    assert_rows(last_day_df.drop("window_start", "window_end"), expected)
