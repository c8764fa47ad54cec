"""Streaming jobs for plan ingestion and coverage gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from benefold.feeds import PLANS
from benefold.operators.intervals import find_gaps, filter_valid_intervals, stitch
from benefold.plans.coverage.periods import MIN_LAPSE_DAYS
from benefold.plans.coverage.terms import COVERAGE_KEYS
from benefold.plans.staging import cast_feed
from benefold.plans.uploads.loading import parse_plan_records
from benefold.plans.uploads.records import (
    QUARANTINE_SCHEMA,
    parse_file_records,
    filter_ragged_records,
)
from benefold.sources.inputs import Inputs
from benefold.sources.stored import AppendTable, KeyedTable
from benefold.sources.uploads import read_uploads_stream
from benefold.streaming.base import StreamJob

_PLAN_SCHEMA = (
    "file_id bigint, record_no bigint, company_ein string, plan_type string, carrier_name string, "
    "start_date date, end_date date"
)
_PERIOD_SCHEMA = "company_ein string, plan_type string, start_date date, end_date date"
_GAP_SCHEMA = "company_ein string, plan_type string, gap_start date, gap_end date, uncovered_days bigint"


class PlanFilesStream(StreamJob):
    """Parses uploaded plan files, e.g. from `read_uploads_stream`, and appends typed records."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self._plans = AppendTable(spark, self._outputs.path("plans"), _PLAN_SCHEMA)
        self.quarantine = AppendTable(
            spark, self._outputs.path("quarantine"), QUARANTINE_SCHEMA
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("feed") == PLANS.name)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df = parse_file_records(batch_df, PLANS.columns)
        self.quarantine.append(filter_ragged_records(records_df), batch_id)
        self._plans.append(parse_plan_records(records_df), batch_id)

    def read(self) -> DataFrame:
        return self._plans.read()


class CoverageGapsStream(StreamJob):
    """Maintains coverage gaps, which a late-arriving plan may shorten, split or close.

    The merged periods are enough to recompute the gaps, so earlier plans are not kept as state.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        output_path = self._outputs.path
        self._periods = KeyedTable(
            spark, output_path("periods"), _PERIOD_SCHEMA, COVERAGE_KEYS
        )
        self._gaps = KeyedTable(spark, output_path("gaps"), _GAP_SCHEMA, COVERAGE_KEYS)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_intervals(cast_feed(stream_df, PLANS)).select(
            *COVERAGE_KEYS, "start_date", "end_date"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        prior_df = self._periods.read_keys_of(batch_df, before=batch_id)
        periods_df = self._periods.upsert(
            stitch(prior_df.union(batch_df), COVERAGE_KEYS), batch_id
        )
        gaps_df = find_gaps(periods_df, COVERAGE_KEYS, min_days=MIN_LAPSE_DAYS)
        self._gaps.upsert(gaps_df, batch_id, clear=periods_df)

    def read(self) -> DataFrame:
        return self._gaps.read()


def stream_plan_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the plan uploads into a typed table, loading each file exactly once."""
    inputs = Inputs(spark, data_dir)
    job = PlanFilesStream(spark, output_dir)
    if landing_dir := inputs.landing_folder():
        job.start(read_uploads_stream(spark, landing_dir)).awaitTermination()
        return job.read()
    return job.replay(inputs.uploads(PLANS.name), key="file_id")


def stream_coverage_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream plans into a table of coverage gaps that late-arriving plans can shrink or close."""
    return CoverageGapsStream(spark, output_dir).replay(Inputs(spark, data_dir).plans())
