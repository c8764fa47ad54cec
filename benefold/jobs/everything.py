"""Full pipeline: generates the reports, cleans the employee feed, then writes a run log."""

import logging

from pyspark.sql import DataFrame, SparkSession

from benefold.functions.text import MISSING_TOKENS
from benefold.jobs.cleaning import CleaningJob
from benefold.jobs.reports import ReportsFailed, run_reports
from benefold.operators.fetch import Provider, RetryPolicy
from benefold.plans.companies.enrichment import service_fetcher
from benefold.plans.reports.roster import ExpectedHeadcounts
from benefold.sources.filesystem import FileSystem, unique_timestamp
from benefold.sources.inputs import InputOptions, Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.parquet_files import literal_table

logger = logging.getLogger(__name__)


def _write_log(
    spark: SparkSession, outputs: Outputs, row_counts: dict[str, int], status: str
) -> None:
    lines = [
        *(f"{name}: {n_rows} rows" for name, n_rows in row_counts.items()),
        f"status: {status}",
    ]
    logger.info("; ".join(lines))
    path = outputs.path("logs", f"run-{unique_timestamp()}.log")
    FileSystem(spark).write_text(path, "".join(f"{line}\n" for line in lines))


def _clean(job: CleaningJob) -> dict[str, int]:
    job.run()
    counts = job.summary().first()
    return {
        "clean_data": counts.clean_rows,
        "validation_errors": counts.error_rows,
        "enrichment_cache": counts.cache_entries,
        "load_marks": job.marks.read().count(),
    }


def run_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    expected: ExpectedHeadcounts | None = None,
    strict: bool = False,
    keep_missing_tokens: bool = False,
    single_file: bool = False,
    provider: Provider | None = None,
    base_delay: float = 1.0,
    options: InputOptions = InputOptions(),
) -> DataFrame:
    """Write the three reports, clean data and error log, and update the cache and high-water mark.

    Returns the row count read back from each output. If a feed cannot be loaded, the run aborts
    before cleaning. Any other report failure is re-raised after cleaning completes. A run log is
    always written. Uncached domains are looked up with `provider`, if given.
    """
    outputs = Outputs(spark, output_dir)
    tokens = () if keep_missing_tokens else MISSING_TOKENS
    job_args = (spark, data_dir, outputs.folder)
    job_kwargs = {"single_file": single_file, "options": options}
    fetch = provider and service_fetcher(provider, RetryPolicy(base_delay=base_delay))
    row_counts, report_failure = {}, None
    try:
        try:
            reports_df = run_reports(
                *job_args, expected=expected, strict=strict, **job_kwargs
            )
            row_counts |= {row.report: row.n_rows for row in reports_df.collect()}
        except ReportsFailed as failure:
            Inputs(spark, data_dir, options).check_feeds()
            report_failure = failure
        job = CleaningJob(
            *job_args, state_dir, fetch=fetch, missing_tokens=tokens, **job_kwargs
        )
        row_counts |= _clean(job)
        if report_failure:
            raise report_failure
    except Exception as error:
        _write_log(spark, outputs, row_counts, f"failed: {error}")
        raise
    _write_log(spark, outputs, row_counts, "succeeded")
    return literal_table(spark, row_counts.items(), "output_name string, n_rows bigint")
