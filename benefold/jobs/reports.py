"""Run the coverage gap, cost spike and roster mismatch reports on the raw feeds."""

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from benefold.operators.joins import stack
from benefold.plans.reports.gaps import GAPS_FILE, coverage_gaps_report
from benefold.plans.reports.roster import (
    ROSTER_FILE,
    ExpectedHeadcounts,
    roster_mismatch_report,
)
from benefold.plans.reports.spikes import SPIKES_FILE, cost_spikes_report
from benefold.sources.csv_files import read_csv
from benefold.sources.inputs import InputOptions
from benefold.sources.outputs import Outputs

logger = logging.getLogger(__name__)


class ReportsFailed(RuntimeError):
    """Raised when reports fail. Failed reports keep their previous output; the rest are written."""

    def __init__(self, failures: dict[str, Exception]):
        super().__init__(f"reports failed: {', '.join(failures)}")
        self.failures = failures


def _summarize_report(spark: SparkSession, outputs: Outputs, name: str) -> DataFrame:
    report_df = read_csv(spark, outputs.path(f"{name}.csv"), {})
    return report_df.select(
        lit(name).alias("report"),
        lit(",".join(report_df.columns)).alias("header"),
        count("*").alias("n_rows"),
    )


def run_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    expected: ExpectedHeadcounts | None = None,
    strict: bool = False,
    single_file: bool = False,
    options: InputOptions = InputOptions(),
) -> DataFrame:
    """Write the gap, spike and roster reports, and return each output's header and row count.

    Reports run concurrently. A failure does not stop the others and is listed in `ReportsFailed`.
    """
    outputs = Outputs(spark, output_dir)
    reports = {
        GAPS_FILE.name: partial(coverage_gaps_report, strict=strict),
        SPIKES_FILE.name: partial(cost_spikes_report, strict=strict),
        ROSTER_FILE.name: partial(roster_mismatch_report, expected=expected),
    }

    def run_report(name: str) -> DataFrame:
        reports[name](
            spark, data_dir, outputs.folder, single_file=single_file, options=options
        )
        return _summarize_report(spark, outputs, name)

    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_report), name)
            for name in reports
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    for name, error in failures.items():
        logger.error("report %s failed: %s", name, error)
    if failures:
        raise ReportsFailed(failures) from next(iter(failures.values()))
    return stack(future.result() for future in futures.values())
