"""Test jobs on small boundary-case datasets against hand-calculated expected results.

All employees, addresses, employers and carriers in these tests are fictional.
"""

from datetime import date, datetime, time
from decimal import Decimal

import pytest

from benefold.cli import find_jobs
from benefold.plans.models.review_yield import compute_yield_by_score
from benefold.plans.quality.keys import matched_rows
from benefold.sources.parquet_files import literal_table
from tests.support import SCHEMAS, assert_rows, day, rows, write_tables

pytestmark = pytest.mark.default_limits

JOBS = find_jobs()
JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)


def text(value):
    return str(day(value)) if isinstance(value, int) else value


def stamp(day_offset, hour=0):
    return datetime.combine(day(day_offset), time(hour))


def claim(service_day=0, amount=1, *, ein="A", id=1, kind="Dental", sent=0):
    return (
        id,
        ein,
        text(service_day),
        amount if amount is None else Decimal(amount),
        kind,
        stamp(sent),
    )


def plan(start=0, end=9, carrier="X", *, ein="A", kind="Dental", sent=0):
    return ein, kind, carrier, text(start), text(end), stamp(sent)


def make_employee_row(
    id=1, *, name="N", title=None, email="a@a.example", ein="A", start=0, sent=0
):
    return id, name, title, email, ein, text(start), None, stamp(sent)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, employees=(), plans=(), claims=(), **extra_tables):
        feeds = {
            "employees_raw": [
                (position, *row) for position, row in enumerate(employees)
            ],
            "plans_raw": plans,
            "claims_raw": claims,
        }
        return JOBS[job](
            spark,
            write_tables(tmp_path, **dict.fromkeys(SCHEMAS, ()) | feeds | extra_tables),
        )

    return run_job


def test_normalizes_carrier_names(run):
    plans = [
        plan(carrier=name) for name in (" ACME\t\xa0Care ", "Acmé Care", " ", None)
    ]
    result_df = run(
        "normalize_carriers", plans=plans, carrier_aliases=[("acme care", "Acme")]
    )
    expected = [("Acme", True), ("acmé care", False), (None, False), (None, False)]
    assert_rows(result_df.select("carrier", "listed"), expected)


def test_carrier_switch_counts_eight_day_gap_as_lapse(run):
    plans = [plan(0, 9, "X"), plan(0, 9, " x"), plan(17, 20, "Y"), plan(29, None, "Y")]
    plans += [
        plan(0, 9, "X", ein=""),
        plan(18, 20, "y", ein=""),
        plan(0, 1, ein=None),
        plan(5, 4),
    ]
    assert_rows(
        run("carrier_switches", plans=plans), [("x", "y", 2, 2, 1), ("y", "y", 1, 1, 1)]
    )


def test_employees_are_active_from_earliest_start_date(run):
    employees = [
        make_employee_row(1, start="2024-12-01"),
        make_employee_row(1, start="2024-11-30"),
        make_employee_row(None),
    ]
    employees += [
        make_employee_row(2, start="2025-01-01"),
        make_employee_row(3, ein="", start="2024-12-31"),
        make_employee_row(ein=None),
    ]
    november = date(2024, 11, 30)
    december = date(2024, 12, 31)
    expected = [("A", november, 1, 1), ("A", december, 1, 0), ("", december, 1, 1)]
    assert_rows(run("active_roster_by_month", employees), expected)


def test_forward_fills_titles_per_employee(run):
    employees = [
        make_employee_row(),
        make_employee_row(title=""),
        make_employee_row(name="n"),
        make_employee_row(),
    ]
    employees += [
        make_employee_row(ein=None, title="T"),
        make_employee_row(ein=None),
        make_employee_row(ein="", title="U"),
        make_employee_row(ein=""),
    ]
    titles = [
        (None, None),
        ("", None),
        (None, None),
        ("", 1),
        ("T", None),
        (None, None),
    ]
    expected = [
        (position, *row)
        for position, row in enumerate([*titles, ("U", None), ("U", 6)])
    ]
    assert_rows(run("fill_titles_by_person", employees), expected)


def test_title_fill_ignores_rejected_and_duplicate_rows(run):
    employees = [
        make_employee_row(9),
        make_employee_row(2, title="T"),
        make_employee_row(1, title="U", ein=None),
        make_employee_row(2, title="T"),
    ]
    employees += [
        make_employee_row(3, title="V", email="bad"),
        make_employee_row(1, ein=None),
    ]
    expected = [(0, None, None, False, False), (5, 2, "U", True, False)]
    assert_rows(run("borrowed_titles", employees), expected)


def test_domain_conflicts_include_whitespace_ein_but_not_empty_ein(run):
    employees = [make_employee_row(ein=ein) for ein in ("A", "", None, " ", "B", "B")]
    employees += [
        make_employee_row(None, ein="B", email="b@A.EXAMPLE "),
        make_employee_row(ein="B", email="a@b.example"),
    ]
    lookup = [("a.example", "A"), ("b.example", None)]
    expected = [(" ", "a.example", "A", 1, 1), ("B", "a.example", "A", 3, 1)]
    assert_rows(run("ein_domain_conflicts", employees, company_lookup=lookup), expected)


def test_unresolved_domains_break_ties_by_lowest_ein(run):
    employees = [make_employee_row(ein=ein) for ein in ("b", "B", "", "", None)]
    employees += [
        make_employee_row(ein=None, email="a@b.example"),
        make_employee_row(email="a@known.example"),
    ]
    result_df = run(
        "unresolved_domains", employees, company_lookup=[("known.example", None)]
    )
    assert_rows(result_df, [("a.example", 5, 3, "B", 1), ("b.example", 1, 1, None, 0)])


def test_compares_roster_headcounts_before_and_after_cleaning(run):
    employees = [
        make_employee_row(1),
        make_employee_row(2, ein=""),
        make_employee_row(3, ein=None),
        make_employee_row(4),
        make_employee_row(5, email="bad"),
    ]
    lookup_tables = {
        "company_lookup": [("a.example", "A")],
        "expected_headcounts": [("A", 5), ("B", 1)],
    }
    expected = [
        ("A", 5, 3, 4, "Medium"),
        ("B", 1, 0, 0, "High"),
        ("", 0, 1, 0, "Unknown"),
    ]
    assert_rows(run("roster_after_cleaning", employees, **lookup_tables), expected)


def test_start_date_equal_to_watermark_is_reported_as_missed(run):
    employees = [make_employee_row(start=5), make_employee_row(start=9, email="bad")]
    employees += [make_employee_row(start=start, sent=2) for start in (5, 6, None)]
    expected = [(day(0), None, 1, 0, 0), (day(2), day(5), 1, 1, 1)]
    assert_rows(run("rows_missed_by_mark", employees), expected)


def test_feeds_are_stale_one_day_past_freshness_threshold(run):
    employees = [make_employee_row(sent=-90), make_employee_row(ein="B", sent=-91)]
    plans = [plan(sent=-365), plan(ein="B", sent=-366)]
    claims = [
        claim(sent=-30),
        claim(ein="B", sent=-31),
        (*claim(ein=None)[:-1], stamp(0, 23)),
    ]
    result_df = run(
        "feed_freshness",
        employees,
        plans,
        claims,
        expected_headcounts=zip("ABC", [1] * 3),
    )
    expected = [
        (feed, *row)
        for feed, max_age_days in [("employees", 90), ("plans", 365), ("claims", 30)]
        for row in [
            ("A", max_age_days, "fresh"),
            ("B", max_age_days + 1, "stale"),
            ("C", None, "never"),
        ]
    ]
    assert_rows(result_df.drop("last_updated_at"), expected)


def test_row_count_deltas_include_days_without_rows(run):
    result_df = run(
        "row_count_deltas", claims=[claim(sent=sent) for sent in (0, 0, 3, 3, 4, 4, 4)]
    )
    daily_metrics = [
        (2, None, None),
        (0, -2, -100.0),
        (0, 0, 0.0),
        (2, 2, 999.0),
        (3, 1, 50.0),
    ]
    assert_rows(
        result_df,
        [
            ("claims", day(day_offset), *row)
            for day_offset, row in enumerate(daily_metrics)
        ],
    )


def test_amount_drift_requires_sufficient_sample_size(run):
    claims = [
        claim(0, -n, kind=kind)
        for kind, size in [(None, 6), ("", 5)]
        for n in range(size)
    ]
    claims += [
        claim(31, n + 1, kind=kind)
        for kind, size in [(None, 6), ("", 5)]
        for n in range(size)
    ]
    claims += [
        claim(0, 1),
        claim(0, 2),
        claim(31, 2),
        claim(31, 2, sent=1),
        claim(100, 1),
    ]
    expected = [
        (None, 6, 6, 1.0, True),
        ("", 5, 5, 1.0, False),
        ("Dental", 1, 2, 0.5, False),
    ]
    assert_rows(run("amount_drift", claims=claims).drop("service_month"), expected)


def test_join_fanout_matches_empty_ein_but_not_null_ein(run):
    eins = ["A", "A", "", None]
    plans = [plan(ein=ein) for ein in eins]
    claims = [claim(ein=ein) for ein in eins]
    expected = [
        ("claims_plans", "A", 2, 2, 4, 0.8, True),
        ("claims_plans", "", 1, 1, 1, 0.2, False),
    ]
    assert_rows(run("join_fanout_profile", plans=plans, claims=claims), expected)


def test_matched_rows_widens_or_raises_on_overflow(spark):
    schema = "company_ein string, left_rows bigint, right_rows bigint"
    counts_df = literal_table(spark, [("hot", 10**10, 10**9)], schema)
    assert rows(counts_df.select(matched_rows(wide=True))) == [(10**19,)]
    with pytest.raises(Exception, match="matches of hot exceed"):
        counts_df.select(matched_rows(wide=False)).collect()


def test_profiles_duplicate_claims_by_day(run):
    claims = [
        claim(),
        claim(amount=2),
        claim(id=None),
        claim(sent=1),
        claim(id=None, sent=1),
    ]
    claims += [claim(ein="", sent=1), claim(ein=None, sent=1), claim(id=2, sent=1)]
    expected = [(day(0), 3, 1, 1, 1, 0), (day(1), 5, 1, 2, 0, 2)]
    assert_rows(run("claim_duplicate_profile", claims=claims), expected)


def test_column_profile_distinguishes_null_from_blank(run):
    claims = [claim(ein=ein) for ein in (None, None, None, "", "\xa0", "😀😀", "😀😀")]
    profile = {row[:2]: row[2:] for row in rows(run("column_profile", claims=claims))}
    assert len(profile) == 17
    assert profile["claims", "company_ein"] == (7, 3, 3, 2, 2, 2)
    assert profile["claims", "amount"] == (7, 0, 1, 7, None, None)
    assert profile["plans", "end_date"] == (0, 0, 0, 0, 0, 0)


def test_orphan_eins_are_repaired_by_nine_digit_match(run):
    eins = ["12-3456789", " 123456789", "1234567890", "99-9999999", "", None, None]
    plans = [plan(ein=ein) for ein in eins]
    result_df = run(
        "orphan_eins", plans=plans, expected_headcounts=[("12-3456789", 1)]
    ).drop("feed")
    unrepaired = [(ein, 1, None) for ein in eins[2:5]]
    assert_rows(result_df, [(eins[1], 1, eins[0]), *unrepaired, (None, 2, None)])


def test_claims_one_day_outside_plan_dates_are_uncovered(run):
    claims = [claim(service_day) for service_day in (-1, 0, 9, 10, 11, 20, 21)] + [
        claim(5, ein=None)
    ]
    result_df = run(
        "uncovered_claims",
        plans=[plan(0, 9), plan(11, 20), plan(ein=None)],
        claims=claims,
    )
    expected = [(day(-1), "before_first", None), (day(10), "in_gap", day(9))]
    expected += [(day(21), "after_last", day(20)), (day(5), "no_plan", None)]
    assert_rows(
        result_df.select("service_date", "reason", "last_covered_day"), expected
    )


def test_exposure_counts_gaps_of_eight_days_but_not_seven(run):
    plans = [plan(0, 9), plan(17, 20), plan(29, 30), plan(50, None)]
    claims = [
        claim(12),
        claim(20),
        claim(21, 10),
        claim(21, 10),
        claim(28, -3),
        claim(29),
    ]
    expected = [
        ("A", "Dental", day(21), day(28), 2, 7),
        ("A", "Dental", day(31), day(49), 0, 0),
    ]
    assert_rows(run("gap_claim_exposure", plans=plans, claims=claims), expected)


def test_attributes_costs_by_latest_plan_start_then_lowest_carrier_name(run):
    plans = [plan(0, 20, "Z"), plan(5, 9, None), plan(5, 9, "b"), plan(5, 7, "B")]
    claims = [claim(service_day, service_day) for service_day in (4, 7, 8, 10, 21)]
    expected = [
        (True, "Z", 2, 14),
        (True, "B", 1, 7),
        (True, "b", 1, 8),
        (False, None, 1, 21),
    ]
    assert_rows(
        run("carrier_costs", plans=plans, claims=claims).drop("service_month"), expected
    )


def test_monthly_cost_is_divided_by_active_headcount(run):
    employees = [
        make_employee_row(1, start=31),
        make_employee_row(1, start=40),
        make_employee_row(2, start=58),
        make_employee_row(3, start=59),
    ]
    result_df = run(
        "cost_per_employee_month",
        employees,
        claims=[claim(30, 5), claim(31, 7), claim(ein=None)],
    )
    assert_rows(result_df, [("A", JANUARY, 5, 0, None), ("A", FEBRUARY, 7, 2, 3.5)])


def test_duplicate_claims_can_create_or_mask_spikes(run):
    claims = [claim(0, 10), claim(1, 20), claim(1, 20, sent=1)]
    claims += [claim(0, 10, ein=None), claim(0, 10, ein=None), claim(1, 21, ein=None)]
    expected = [("A", day(0), 10, 10, "both"), ("A", day(1), 50, 30, "raw_only")]
    expected += [(None, day(0), 20, 10, "both"), (None, day(1), 41, 31, "staged_only")]
    assert_rows(run("spikes_after_dedupe", claims=claims), expected)


def test_spike_drivers_break_ties_by_service_date_then_claim_id(run):
    claims = [
        claim(0, 1, id=1),
        claim(1, 10, id=2),
        claim(90, 10, id=None),
        claim(90, 10, id=4),
    ]
    result_df = run("spike_drivers", claims=[*claims, claim(90, 10, id=3)])
    last_window_df = result_df.filter(result_df.window_end == day(90)).select(
        "place", "claim_id", "share"
    )
    assert_rows(last_window_df, [(1, 3, 0.25), (2, 4, 0.25), (3, None, 0.25)])


def test_spike_episode_ends_when_cost_is_exactly_triple(run):
    amounts = {0: 10, 89: 30, 90: 1, 95: 0, 96: -1, 97: 5, 180: 0}
    result_df = run("spike_episodes", claims=[claim(*row) for row in amounts.items()])
    assert_rows(
        result_df,
        [
            ("A", day(90), day(95), 2, day(90), 31),
            ("A", *[day(97)] * 2, 1, day(97), 35),
        ],
    )


def test_scorecard_joins_do_not_fan_out(run):
    plans = [plan(0, 9), plan(17, 20), plan(29, 30)]
    claims = [claim(0, 1), claim(1, 5), claim(ein=""), claim(ein="B")]
    result_df = run(
        "company_scorecard",
        [make_employee_row()],
        plans,
        claims,
        expected_headcounts=[("A", 1)],
    )
    expected = [
        ("A", 2, 8, 2, day(1), 1, 1, "Low"),
        ("B", 0, None, 1, day(0), 0, 0, "Unknown"),
    ]
    assert_rows(result_df, expected)


def test_industry_costs_are_weighted_by_employer_headcount(run):
    lookup_tables = {
        "expected_headcounts": [("A", 1), ("B", 3), ("C", 2), ("D", 0)],
        "company_lookup": [("a0", "A"), ("a1", "A"), ("a2", "A"), ("b", "B")],
        "enrichment_cache": [
            (domain, {"industry": industry})
            for domain, industry in [
                ("a0", None),
                ("a1", "Retail"),
                ("a2", "Mining"),
                ("b", "Retail"),
            ]
        ],
    }
    result_df = run(
        "industry_costs",
        claims=[claim(0, 6, ein=ein) for ein in "ABCD"],
        **lookup_tables
    )
    expected = [
        ("A", "Retail", 6.0, 3.0),
        ("B", "Retail", 2.0, 3.0),
        ("C", "Unknown", 3.0, 3.0),
    ]
    assert_rows(result_df.drop("service_year", "cost"), expected)


def test_lag_triangle_includes_claims_with_null_id(run):
    claims = [
        claim(0, 5),
        claim(0, 10, sent=70),
        *(claim(0, 30, id=None, sent=n) for n in (31, 70)),
    ]
    expected = [
        ("Dental", JANUARY, 0, 1, 10, 10, 0.25),
        ("Dental", JANUARY, 1, 1, 30, 40, 1.0),
    ]
    assert_rows(run("claim_lag_triangle", claims=claims), expected)


def test_very_large_cost_is_not_forecast_as_zero(run):
    claims = [claim("2024-06-30", 10**16 - 1, id=claim_id) for claim_id in range(20)]
    assert run("company_cost_forecast", claims=claims).first().predicted_cost > 10**17


def test_review_yield_uses_latest_decided_review_and_highest_score(spark):
    scores = [(1, 2.0), (1, 9.9), (2, 9.0), (3, 2.5), (4, 2.5), (None, 30.0)]
    reviews = [
        (1, 1, "sound", 0),
        (2, 1, "wrong", 0),
        (3, 1, "undecided", 5),
        (4, 2, "sound", 1),
    ]
    reviews += [(5, 2, "wrong", 0), (6, 3, "wrong", 0), (7, None, "wrong", 0)]
    schema = "review_id int, claim_id int, verdict string, reviewed_at int"
    scores_df = literal_table(spark, scores, "claim_id int, score double")
    result_df = compute_yield_by_score(scores_df, literal_table(spark, reviews, schema))
    assert_rows(result_df, [(9, 2, 2, 1, 0.5, 0.5), (2, 4, 3, 2, 2 / 3, 1.0)])


@pytest.mark.parametrize(
    "job", ["clean_employees", "employee_history", "run_incremental_claims"]
)
def test_empty_feeds_produce_no_rows(run, job):
    assert rows(run(job, enrichment_template=[("/firms", {})])) == []
