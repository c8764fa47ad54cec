"""Fetch and cache company enrichment data by email domain."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, struct, to_json, try_element_at

from benefold.functions.documents import json_string_members
from benefold.operators.fetch import Provider, RetryPolicy, fetch_json
from benefold.plans.employees.staging import filter_valid_emails
from benefold.sources.inputs import RESPONSE_TYPE, Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.scratch import materialize
from benefold.sources.stored import KeyedTable

ENRICHMENT_COLUMNS = ("industry", "revenue", "headcount")

# Maps a DataFrame of `domain` to one of `domain` and `response`, omitting failed requests.
Fetcher = Callable[[DataFrame], DataFrame]


class ResponseCache:
    """Append-only cache of enrichment responses, persisted in a state directory.

    Entries never expire. A new cache starts with the entries in `seed`, or empty without one.
    Each batch is written atomically, so an interrupted run leaves the existing cache intact.
    `n_buckets` is passed to `KeyedTable`: use one for full-feed runs and more for small batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str | None,
        seed: DataFrame | None = None,
        n_buckets: int | None = 1,
    ):
        path = Outputs(spark, state_dir).path("enrichment_cache")
        schema = "domain string, response string, is_seed boolean"
        self._table = KeyedTable(spark, path, schema, ["domain"], n_buckets=n_buckets)
        self._seed = seed

    def _unstored_seed(self) -> DataFrame | None:
        return None if self._table.exists() else self._seed

    @staticmethod
    def _encode(entries: DataFrame, *, is_seed: bool) -> DataFrame:
        response = to_json("response", {"ignoreNullFields": "false"})
        return entries.select(
            "domain", response.alias("response"), lit(is_seed).alias("is_seed")
        )

    @staticmethod
    def _decode(encoded: DataFrame) -> DataFrame:
        return encoded.select(
            "domain", from_json("response", RESPONSE_TYPE).alias("response")
        )

    def read(self) -> DataFrame:
        """Return the `response` for each cached `domain`."""
        seed = self._unstored_seed()
        return self._decode(self._table.read()) if seed is None else seed

    def entries_for(self, requests: DataFrame) -> DataFrame:
        """Return the cached entries for `requests`. The result may include other domains."""
        seed = self._unstored_seed()
        return (
            self._decode(self._table.read_keys_of(requests)) if seed is None else seed
        )

    def misses(self, requests: DataFrame) -> DataFrame:
        """Return the distinct domains in `requests` that are not cached."""
        domains = requests.select("domain").distinct()
        return domains.join(self.entries_for(domains), "domain", "left_anti")

    def add(self, entries: DataFrame) -> DataFrame:
        """Store responses for uncached domains and return them as read back from the cache."""
        encoded = self._encode(entries, is_seed=False)
        if (seed := self._unstored_seed()) is not None:
            encoded = encoded.union(self._encode(seed, is_seed=True))
        return self._decode(self._table.upsert(encoded).filter(~col("is_seed")))

    def refresh(self, requests: DataFrame, fetcher: Fetcher) -> DataFrame:
        """Fetch and store responses for cache misses in `requests` and return the new entries."""
        return self.add(fetcher(self.misses(requests)))


def to_cache_entries(details: DataFrame) -> DataFrame:
    """Pack `ENRICHMENT_COLUMNS` and `domain` into a `response` struct, keyed by `domain`."""
    return details.select(
        "domain", struct(*ENRICHMENT_COLUMNS, "domain").alias("response")
    )


def template_fetcher(template: DataFrame) -> Fetcher:
    """Create a fetcher that returns a single-row template's `sample_response` for every domain."""
    sample_response = template.select("sample_response").scalar().alias("sample")

    def fetch(domains: DataFrame) -> DataFrame:
        return to_cache_entries(
            domains.select("domain", sample_response).select("domain", "sample.*")
        )

    return fetch


def fetch_details(
    requests: DataFrame, provider: Provider, policy: RetryPolicy
) -> DataFrame:
    """Fetch enrichment data for each `domain` from `provider`.

    Responses are materialized so that downstream actions do not repeat the requests.
    """

    def extract_field(name: str) -> Column:
        matches = F.filter("members", lambda member: member["key"] == name)
        return try_element_at(matches, lit(-1))["value"].alias(name)

    responses = materialize(fetch_json(requests, "domain", provider, policy), "answers")
    return responses.withColumn("members", json_string_members(col("body"))).select(
        "domain",
        "tries",
        col("body").isNotNull().alias("succeeded"),
        *map(extract_field, ENRICHMENT_COLUMNS),
    )


def service_fetcher(provider: Provider, policy: RetryPolicy = RetryPolicy()) -> Fetcher:
    """Create a fetcher that calls `provider`, leaving failed domains for the next run."""
    return lambda domains: to_cache_entries(
        fetch_details(domains, provider, policy).filter("succeeded")
    )


def recorded_provider() -> Provider:
    """Create a provider that replays the n-th entry of the request's `replies` on attempt n."""

    def replay_response(
        request: Mapping[str, Any], attempt: int
    ) -> tuple[int | None, str | None]:
        responses = request["replies"] or []
        response = responses[attempt - 1] if attempt <= len(responses) else None
        return (response["status"], response["body"]) if response else (None, None)

    return replay_response


def enrichment_cache_refresh(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Cache the feed's new domains and label each entry as `hit`, `fetched` or `unused`."""
    inputs = Inputs(spark, data_dir)
    cache = ResponseCache(spark, state_dir, inputs.enrichment_cache())
    domains = filter_valid_emails(inputs.employees()).select("domain").distinct()
    requested = materialize(domains, "domains")
    cached = cache.read().join(
        requested.withColumn("outcome", lit("hit")), "domain", "left"
    )
    fetched = cache.refresh(requested, template_fetcher(inputs.enrichment_template()))
    return (
        cached.fillna({"outcome": "unused"})
        .unionByName(fetched.withColumn("outcome", lit("fetched")))
        .select(
            "domain",
            "outcome",
            *(f"response.{name}" for name in ENRICHMENT_COLUMNS),
            col("response.domain").alias("response_domain"),
        )
    )


def fetch_with_retry(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    *,
    provider: Provider | None = None,
    base_delay: float = 0.0,
) -> DataFrame:
    """Fetch enrichment data for uncached domains with retries and cache successful responses.

    If no `provider` is given, recorded responses from the input directory are replayed.
    """
    inputs = Inputs(spark, data_dir)
    cache = ResponseCache(spark, state_dir, inputs.enrichment_cache())
    requests = cache.misses(filter_valid_emails(inputs.employees()))
    if provider is None:
        provider = recorded_provider()
        requests = requests.join(inputs.provider_replies(), "domain", "left")
    details = fetch_details(requests, provider, RetryPolicy(base_delay=base_delay))
    cache.add(to_cache_entries(details.filter("succeeded")))
    return details
