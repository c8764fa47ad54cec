"""Cleaning job with an unreliable enrichment provider. Failed lookups are retried on the next run."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from benefold.jobs.cleaning import CleaningJob
from benefold.operators.fetch import Provider, RetryPolicy
from benefold.operators.skew import lookup_join
from benefold.plans.companies.enrichment import (
    ENRICHMENT_COLUMNS,
    to_cache_entries,
    fetch_details,
    recorded_provider,
)
from benefold.sources.inputs import InputOptions, Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.scratch import materialize
from benefold.sources.stored import AppendTable

# Alternative start date formats commonly found in source feeds.
COMMON_DATE_FORMATS = ("M/d/yyyy", "yyyy-M-d", "yyyyMMdd")


class LoggedFetcher:
    """Fetcher that calls `provider` and logs its attempts in the state directory.

    Without a provider, it replays `replies`, resuming after each domain's previous attempts.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_dir: str,
        retry_policy: RetryPolicy,
        provider: Provider | None = None,
        replies: DataFrame | None = None,
    ):
        path = Outputs(spark, state_dir).path("provider_log")
        schema = "run bigint, domain string, tries bigint, succeeded boolean"
        self._log = AppendTable(spark, path, schema)
        self._policy = retry_policy
        self._provider = provider
        self._replies = replies

    def next_run(self) -> int:
        return self._log.next_number()

    def history(self) -> DataFrame:
        """Return the total `tries` and last successful run (`fetched_in`, or null) per `domain`."""
        fetched_in = F.max(when(col("succeeded"), col("run"))).alias("fetched_in")
        return (
            self._log.read()
            .groupBy("domain")
            .agg(F.sum("tries").alias("tries"), fetched_in)
        )

    def _with_unused_replies(self, domains: DataFrame) -> DataFrame:
        unused = F.slice(
            "replies", zeroifnull("tries").cast("int") + 1, self._policy.max_tries
        )
        joined = domains.join(self._replies, "domain", "left").join(
            self.history(), "domain", "left"
        )
        return joined.select("domain", unused.alias("replies"))

    def __call__(self, domains: DataFrame) -> DataFrame:
        requests = domains if self._provider else self._with_unused_replies(domains)
        details = fetch_details(
            requests, self._provider or recorded_provider(), self._policy
        )
        self._log.append(details.withColumn("run", lit(self.next_run())))
        return to_cache_entries(details.filter("succeeded"))


def run_cleaning_with_provider(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    provider: Provider | None = None,
    base_delay: float = 0.0,
    options: InputOptions = InputOptions(),
) -> DataFrame:
    """Run the cleaning job twice and return each employee record with its enrichment source.

    The second run retries the domains that failed in the first. Without a `provider`, the recorded
    responses in the input directory are replayed. Dates may use `COMMON_DATE_FORMATS`, unless
    `options` specifies other formats.
    """
    outputs = Outputs(spark, output_dir)
    state_dir = state_dir or outputs.path("state")
    options = replace(options, date_layouts=options.date_layouts or COMMON_DATE_FORMATS)
    replies = None if provider else Inputs(spark, data_dir).provider_replies()
    fetcher = LoggedFetcher(
        spark, state_dir, RetryPolicy(base_delay=base_delay), provider, replies
    )
    first_run = fetcher.next_run()
    for _ in range(2):
        job = CleaningJob(
            spark, data_dir, outputs.folder, state_dir, fetch=fetcher, options=options
        )
        job.run()

    run_offset = col("fetched_in") - first_run
    enrichment_source = (
        when(col("tries").isNull() | (run_offset < 0), "cache")
        .when(run_offset == 0, "first_run")
        .when(run_offset == 1, "second_run")
        .otherwise("failed")
    )
    history = materialize(fetcher.history(), "provider-history")
    return lookup_join(job.clean_rows, history, ["domain"], by=["row_pos"]).select(
        *(
            "row_pos",
            "employee_id",
            "title",
            "email",
            "company_ein",
            "start_date",
            *ENRICHMENT_COLUMNS,
        ),
        enrichment_source.alias("enriched_from"),
        zeroifnull("tries").alias("tries"),
    )
