"""Employee cleaning job: reads the raw feed and writes the clean data, error log and state."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_date, when

from benefold.feeds import EMPLOYEES
from benefold.functions.notes import format_key_values
from benefold.functions.text import MISSING_TOKENS
from benefold.plans.companies.enrichment import Fetcher, ResponseCache, template_fetcher
from benefold.plans.employees.cleaning import clean_records
from benefold.plans.employees.marks import HighWaterMarkStore
from benefold.plans.employees.staging import (
    build_error_log,
    publish_errors,
    staged_employees,
)
from benefold.sources.csv_files import read_csv
from benefold.sources.inputs import InputOptions, Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.parquet_files import literal_table, read_parquet
from benefold.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Write steps in order. The high-water mark is last so it never advances past the published data.
STEPS = ("cache", "errors", "clean_data", "mark")

_EPOCH = date(1970, 1, 1)


class CleaningJob:
    """A single cleaning run. Every step is idempotent, so an interrupted job can be rerun.

    Uncached domains are looked up with `fetch`, which by default uses the template in the input
    directory. `missing_tokens` are the strings read as null when the feed is CSV.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        state_dir: str | None = None,
        *,
        fetch: Fetcher | None = None,
        missing_tokens: Sequence[str] = MISSING_TOKENS,
        single_file: bool = False,
        options: InputOptions = InputOptions(),
    ):
        self._spark = spark
        self._inputs = Inputs(spark, data_dir, options)
        self._outputs = Outputs(spark, output_dir)
        self._fetch = fetch or template_fetcher(self._inputs.enrichment_template())
        self._missing_tokens = missing_tokens
        self._single_file = single_file
        self._while_staging = Observation()
        state_dir = state_dir or self._outputs.path("state")
        self.cache = ResponseCache(spark, state_dir, self._inputs.enrichment_cache())
        self.marks = HighWaterMarkStore(spark, state_dir, self._inputs.load_marks())

    @cached_property
    def _staged(self) -> DataFrame:
        raw_df = self._inputs.feed(
            EMPLOYEES, ordered=True, missing_tokens=self._missing_tokens
        )
        staged_df = staged_employees(raw_df).observe(
            self._while_staging,
            F.min("row_pos").alias("first"),
            F.max("row_pos").alias("last"),
            F.max(when(col("email_valid"), unix_date("start_date"))).alias(
                "latest_start"
            ),
        )
        return materialize(staged_df, "staged-employees")

    @cached_property
    def clean_rows(self) -> DataFrame:
        """The clean records, including `row_pos` and `domain`. Refresh the cache before access."""
        staged_df = self._staged
        metrics = self._while_staging.get
        lookup_df = self._inputs.company_lookup()
        row_range = (metrics["first"], metrics["last"])
        return clean_records(staged_df, lookup_df, self.cache.read(), row_range)

    def _write_cache(self) -> None:
        self.cache.refresh(self._staged.filter("email_valid"), self._fetch)

    def _write_errors(self) -> None:
        publish_errors(build_error_log(self._staged), self._outputs, self._single_file)

    def _write_clean_data(self) -> None:
        self._outputs.parquet("clean_data", self.clean_rows.drop("row_pos", "domain"))

    def _write_mark(self) -> None:
        epoch_days = self._while_staging.get["latest_start"]
        self.marks.record(
            EMPLOYEES.name,
            None if epoch_days is None else _EPOCH + timedelta(epoch_days),
        )

    def run(self, stop_after: str = STEPS[-1]) -> None:
        """Run the steps through `stop_after`. Stop at "errors" to review them before publishing."""
        writers = (
            self._write_cache,
            self._write_errors,
            self._write_clean_data,
            self._write_mark,
        )
        for step, write in zip(STEPS[: STEPS.index(stop_after) + 1], writers):
            write()
            logger.info("cleaning: wrote %s", step)

    def summary(self) -> DataFrame:
        """Log and return a single row of counts read back from the persisted outputs and state."""
        clean_df = read_parquet(
            self._spark, [self._outputs.path("clean_data.parquet")], "email string"
        )
        errors_df = read_csv(
            self._spark, self._outputs.path("validation_errors.csv"), {}
        )
        high_water_mark_df = self.marks.read().filter(col("source") == EMPLOYEES.name)
        counts_df = errors_df.agg(
            count_if(col("field") == "email").alias("rejected_rows"),
            count("*").alias("error_rows"),
        ).select(
            clean_df.agg(count("*")).scalar().alias("clean_rows"),
            "*",
            self.cache.read().agg(count("*")).scalar().alias("cache_entries"),
            high_water_mark_df.select("last_ts").scalar().alias("last_ts"),
        )
        row = counts_df.first()
        logger.info(
            "cleaning: %d clean rows, %d errors", row.clean_rows, row.error_rows
        )
        return literal_table(self._spark, [row], counts_df.schema)


def run_cleaning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    keep_missing_tokens: bool = False,
    single_file: bool = False,
    fetch: Fetcher | None = None,
    options: InputOptions = InputOptions(),
) -> DataFrame:
    """Clean the employee feed, update the cache and high-water mark, and return summary counts."""
    job = CleaningJob(
        *(spark, data_dir, output_dir, state_dir),
        fetch=fetch,
        missing_tokens=() if keep_missing_tokens else MISSING_TOKENS,
        single_file=single_file,
        options=options,
    )
    job.run()
    return job.summary()


def clean_employees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    fetch: Fetcher | None = None,
    options: InputOptions = InputOptions(),
) -> DataFrame:
    """Run the full cleaning job and return the clean records with their source row positions."""
    job = CleaningJob(
        spark, data_dir, output_dir, state_dir, fetch=fetch, options=options
    )
    job.run()
    formatted_notes = format_key_values(col("notes_parsed"))
    return job.clean_rows.drop("domain").withColumn("notes_parsed", formatted_notes)


def run_cleaning_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Simulate failure recovery: stop cleaning after writing the error log, then rerun in full."""
    output_dir = Outputs(spark, output_dir).folder
    CleaningJob(spark, data_dir, output_dir, state_dir).run(stop_after="errors")
    return run_cleaning(spark, data_dir, output_dir, state_dir)
