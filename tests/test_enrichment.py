"""Tests for the response cache and fetch retries. All domains and responses are synthetic."""

import json
import time
from datetime import date, datetime

from benefold.duckdb_sql import resolve_query
from benefold.jobs.provider_cleaning import run_cleaning_with_provider
from benefold.operators.fetch import RetryPolicy, fetch_json
from benefold.plans.companies.enrichment import (
    ENRICHMENT_COLUMNS,
    ResponseCache,
    fetch_with_retry,
    service_fetcher,
)
from benefold.sources.inputs import Inputs
from benefold.sources.parquet_files import literal_table
from tests.support import assert_rows, rows, run_sql, write_tables

UNCACHED_WITH_REPLIES_SQL = resolve_query("""
-- uses: enrichment_cache_refresh
SELECT domain, replies
FROM enrichment_cache_refresh LEFT JOIN provider_replies USING (domain)
WHERE outcome = 'fetched'
""")


def outcome(responses):
    for attempt, response in enumerate((responses or [])[:3], start=1):
        try:
            body = json.loads(response["body"], parse_constant=int)
        except (TypeError, ValueError):
            continue
        if response["status"] == 200 and isinstance(body, dict):
            string_fields = {
                name: value for name, value in body.items() if isinstance(value, str)
            }
            return attempt, True, *map(string_fields.get, ENRICHMENT_COLUMNS)
    return 3, False, None, None, None


def test_fetch_replays_recorded_responses_and_caches_only_successes(
    spark, data_dir, tmp_path
):
    requests = rows(run_sql(data_dir, UNCACHED_WITH_REPLIES_SQL))
    expected = [(domain, *outcome(responses)) for domain, responses in requests]
    assert_rows(fetch_with_retry(spark, data_dir, str(tmp_path)), expected)
    failures = [row for row in expected if not row[2]]
    assert_rows(fetch_with_retry(spark, data_dir, str(tmp_path)), failures)


def test_retries_use_exponential_backoff(spark):
    call_times = []

    def provider(request, attempt):
        call_times.append(time.monotonic())
        return (200 if attempt == 3 else 503), json.dumps({"calls": call_times})

    df = literal_table(spark, [("a",)], "key string")
    ((_, attempts, body),) = rows(
        fetch_json(df, "key", provider, RetryPolicy(base_delay=0.2))
    )
    first, second, third = json.loads(body)["calls"]
    assert attempts == 3 and second - first >= 0.2 and third - second >= 0.4


def test_refresh_deduplicates_cache_misses_and_continues_after_failure(spark, tmp_path):
    call_log = tmp_path / "calls.txt"

    def provider(request, attempt):
        with call_log.open("a") as file:
            file.write(request["domain"] + "\n")
        if request["domain"] == "down.test":
            raise TimeoutError
        return 200, '{"industry": "Retail"}'

    requests_df = literal_table(
        spark, [("up.test",), ("down.test",)] * 5, "domain string"
    )
    cache = ResponseCache(spark, str(tmp_path))
    for _ in range(2):
        cache.refresh(requests_df, service_fetcher(provider, RetryPolicy(base_delay=0)))
    assert sorted(call_log.read_text().split()) == ["down.test"] * 6 + ["up.test"]
    assert rows(cache.read().select("response.*")) == [
        ("Retail", None, None, "up.test")
    ]


def test_response_cache_round_trip(spark, awkward_dir):
    entries_df = Inputs(spark, awkward_dir).enrichment_cache()
    cache = ResponseCache(spark, None)
    assert rows(cache.read()) == []
    cache.add(entries_df)
    assert_rows(cache.read(), entries_df)


def test_second_cleaning_run_retries_failed_fetches(spark, tmp_path):
    # The email addresses and provider responses are synthetic.
    failure = {"status": 500}
    success = {"status": 200, "body": '{"industry": "Mining"}'}
    responses = {"third": [failure] * 2 + [success], "fifth": [failure] * 4 + [success]}
    responses |= {"seventh": [failure] * 6 + [success]}
    start_dates = [
        ("cached", "3/7/2023"),
        ("cached", "20230307"),
        ("third", "2023-3-7"),
    ]
    start_dates += [
        ("fifth", "2/29/2023"),
        ("seventh", "2023-03-07 "),
        ("silent", "12/31/2023"),
    ]
    employees = [
        (
            row_pos,
            1,
            None,
            None,
            f"a@{name}.example",
            None,
            start_date,
            None,
            datetime(2024, 1, 1),
        )
        for row_pos, (name, start_date) in enumerate(start_dates)
    ]
    input_dir = write_tables(
        tmp_path,
        employees_raw=employees,
        company_lookup=[],
        enrichment_cache=[("cached.example", {"industry": "Retail"})],
        provider_replies=[
            (f"{name}.example", replies) for name, replies in responses.items()
        ],
    )
    cleaned_df = run_cleaning_with_provider(spark, input_dir)
    assert_rows(
        cleaned_df.select(
            "row_pos", "start_date", "industry", "enriched_from", "tries"
        ),
        [
            (0, date(2023, 3, 7), "Retail", "cache", 0),
            (2, date(2023, 3, 7), "Mining", "first_run", 3),
            (3, None, "Mining", "second_run", 5),
            (4, None, None, "failed", 6),
            (5, date(2023, 12, 31), None, "failed", 6),
        ],
    )
