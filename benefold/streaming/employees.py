"""Streaming jobs for employee cleaning and headcount reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
    zeroifnull,
)

from benefold.feeds import EMPLOYEES
from benefold.operators.joins import join_null_safe, stack
from benefold.plans.companies.enrichment import Fetcher, ResponseCache, template_fetcher
from benefold.plans.employees.cleaning import clean_records
from benefold.plans.employees.staging import build_error_log, with_email_parts
from benefold.plans.reports.roster import grade_headcounts
from benefold.plans.staging import cast_feed
from benefold.sources.inputs import Inputs
from benefold.sources.scratch import materialize
from benefold.sources.stored import AppendTable, KeyedTable
from benefold.streaming.base import StreamJob, first_sightings

_STAGED_SCHEMA = (
    "row_pos bigint, person_id bigint, full_name string, title string, email string, "
    "company_ein string, start_date date, notes string, email_valid boolean, domain string"
)
_CLEAN_SCHEMA = (
    "row_pos bigint, employee_id bigint, full_name string, title string, email string, "
    "domain string, company_ein string, start_date date, notes string, "
    "notes_parsed map<string,string>, industry string, revenue string, headcount string"
)
_ERROR_SCHEMA = "row_pos bigint, row_id bigint, field string, error_reason string"
_GRADE_SCHEMA = "company_name string, expected bigint, observed bigint, severity string"


class CleanEmployeesStream(StreamJob):
    """Cleans and enriches records arriving in `row_pos` order, treating all batches as one feed."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        lookup_df: DataFrame,
        fetch: Fetcher,
        cache_seed_df: DataFrame | None = None,
    ):
        super().__init__(spark, output_dir)
        output_path = self._outputs.path
        self._lookup = lookup_df
        self._fetch = fetch
        self._staged = AppendTable(spark, output_path("staged"), _STAGED_SCHEMA)
        self._clean = AppendTable(spark, output_path("clean_data"), _CLEAN_SCHEMA)
        self._last_titles = AppendTable(
            spark, output_path("last_titles"), "title string"
        )
        self.errors = AppendTable(
            spark, output_path("validation_errors"), _ERROR_SCHEMA
        )
        self.cache = ResponseCache(
            spark, self._outputs.folder, cache_seed_df, n_buckets=None
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Union all records with the positions of first occurrences, keying state by hash."""
        record = struct(*EMPLOYEES.columns).alias("record")
        records_df = cast_feed(stream_df, EMPLOYEES).select("row_pos", record)
        digests_df = records_df.select(
            "row_pos", unhex(sha2(to_json("record"), 256)).alias("digest")
        )
        first_seen_df = first_sightings(
            digests_df, ["digest"], F.min("row_pos").alias("row_pos")
        )
        return stack([records_df, first_seen_df])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_records_df = (
            batch_df.groupBy("row_pos")
            .agg(F.max("record").alias("record"), count("digest").alias("is_new"))
            .filter(col("is_new") > 0)
            .select("row_pos", "record.*")
        )
        staged_df = self._staged.append(with_email_parts(new_records_df), batch_id)
        self.errors.append(build_error_log(staged_df), batch_id)
        self.cache.refresh(staged_df.filter("email_valid"), self._fetch)

        prior_title = self._last_titles.read(batch_id - 1).scalar()
        lookup_df = self._lookup.join(
            staged_df.select("domain").distinct(), "domain", "left_semi"
        )
        clean_df = clean_records(
            staged_df, lookup_df, self.cache.entries_for(staged_df)
        )
        clean_df = self._clean.append(
            clean_df.withColumn("title", coalesce("title", prior_title)), batch_id
        )
        last_title_df = clean_df.agg(max_by("title", "row_pos").alias("title"))
        self._last_titles.append(
            last_title_df.withColumn("title", coalesce("title", prior_title)), batch_id
        )

    def read(self) -> DataFrame:
        return self._clean.read()


class RosterStream(StreamJob):
    """Maintains each employer's exact headcount and mismatch severity."""

    def __init__(
        self, spark: SparkSession, output_dir: str | None, expected: DataFrame
    ):
        super().__init__(spark, output_dir)
        self._expected = expected
        self._grades = KeyedTable(
            spark, self._outputs.path("roster"), _GRADE_SCHEMA, ["company_name"]
        )

    def _open_roster(self) -> None:
        """Seed table batch 0 with expected employers at zero headcount; updates start at 1."""
        if not self._grades.exists():
            self._grades.upsert(
                grade_headcounts(self._expected.withColumn("observed", lit(0)))
            )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        employees_df = stream_df.withColumnRenamed("company_ein", "company_name")
        return first_sightings(employees_df, ["company_name", "person_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._open_roster()
        deltas_df = batch_df.groupBy("company_name").agg(
            count("person_id").alias("newcomers")
        )
        deltas_df = materialize(deltas_df, "newcomers")
        prior_df = self._grades.read_keys_of(deltas_df, before=batch_id + 1)
        counts_df = join_null_safe(deltas_df, prior_df, ["company_name"], "left")
        observed = zeroifnull("observed") + col("newcomers")
        self._grades.upsert(
            grade_headcounts(counts_df.withColumn("observed", observed)), batch_id + 1
        )

    def read(self) -> DataFrame:
        self._open_roster()
        return self._grades.read()


def stream_clean_employees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the employee records as a stream, with the same result as the batch job."""
    inputs = Inputs(spark, data_dir)
    fetch = template_fetcher(inputs.enrichment_template())
    job = CleanEmployeesStream(
        spark, output_dir, inputs.company_lookup(), fetch, inputs.enrichment_cache()
    )
    clean_df = job.replay(
        inputs.employees(ordered=True), ordered_by="row_pos", key="row_pos"
    )
    return clean_df.drop("full_name", "notes", "notes_parsed", "revenue", "headcount")


def stream_roster_mismatch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the employee records into a headcount and mismatch severity per employer."""
    inputs = Inputs(spark, data_dir)
    return RosterStream(spark, output_dir, inputs.expected_headcounts()).replay(
        inputs.employees()
    )
