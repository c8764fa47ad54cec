"""Incremental append and upsert loads for the employee tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from benefold.feeds import EMPLOYEES
from benefold.operators.staging import deduplicate_with_counts
from benefold.plans.employees.marks import HighWaterMarkStore, latest_start
from benefold.plans.employees.staging import filter_valid_emails
from benefold.plans.staging import cast_feed
from benefold.sources.deliveries import split_into_deliveries
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.parquet_files import read_parquet
from benefold.sources.stored import AppendTable, KeyedTable

NEW_HIRE_SCHEMA = (
    "row_pos bigint, employee_id bigint, full_name string, email string, "
    "company_ein string, start_date date"
)
RAW_EMPLOYEE_SCHEMA = f"row_pos bigint, {EMPLOYEES.schema}, updated_at timestamp_ntz"
_CURRENT_SCHEMA = (
    "person_id bigint, full_name string, title string, email string, company_ein string, "
    "start_date date, notes string, updated_at timestamp_ntz, first_seen_at timestamp_ntz, "
    "row_pos bigint"
)


def load_incremental(
    employees: DataFrame, target: AppendTable, mark_store: HighWaterMarkStore
) -> DataFrame:
    """Append and return valid records that start after the high-water mark, and advance the mark.

    The target's latest start date also counts as loaded, so a failure between the append and the
    mark update does not cause duplicates on retry.
    """
    loaded_dates = [mark_store.day(EMPLOYEES.name), latest_start(target.read())]
    high_water_mark = max(filter(None, loaded_dates), default=None)
    start_date = col("start_date")
    is_new = (
        start_date.isNotNull()
        if high_water_mark is None
        else start_date > high_water_mark
    )
    records = (
        cast_feed(filter_valid_emails(employees), EMPLOYEES)
        .filter(is_new)
        .drop("updated_at")
    )
    appended = target.append(
        deduplicate_with_counts(records, "row_pos").withColumnRenamed(
            "person_id", "employee_id"
        )
    )
    mark_store.record(
        EMPLOYEES.name, latest_start(appended) or high_water_mark, monotonic=True
    )
    return appended


class EmployeeStore:
    """A table of each person's latest record, with a quarantine table for rows without an ID."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        outputs = Outputs(spark, output_dir)
        self._people = KeyedTable(
            spark, outputs.path("employees"), _CURRENT_SCHEMA, ["person_id"]
        )
        self.quarantine = KeyedTable(
            spark,
            outputs.path("employees_without_id"),
            RAW_EMPLOYEE_SCHEMA,
            ["row_pos"],
        )

    def read(self) -> DataFrame:
        return self._people.read().drop("row_pos")

    def upsert(self, delivery: DataFrame) -> None:
        """Upsert a delivery, keeping each person's latest row by `updated_at`, then `row_pos`.

        The latest row and `first_seen_at` are a max and a min over all of a person's rows, so the
        upsert is idempotent and independent of delivery order.
        """
        has_id = col("person_id").isNotNull()
        self.quarantine.upsert(delivery.filter(~has_id))
        incoming = cast_feed(delivery.filter(has_id), EMPLOYEES).withColumn(
            "first_seen_at", col("updated_at")
        )
        existing = self._people.read_keys_of(incoming)
        value_columns = [name for name in EMPLOYEES.columns if name != "person_id"]
        self._people.upsert(
            existing.union(incoming.select(existing.columns))
            .groupBy("person_id")
            .agg(
                F.max(struct("updated_at", "row_pos", *value_columns)).alias("latest"),
                F.min("first_seen_at").alias("first_seen_at"),
            )
            .select("person_id", "latest.*", "first_seen_at")
        )


def load_employees_past_mark(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Incrementally append new hires and advance the high-water mark."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    target = AppendTable(spark, outputs.path("new_starters"), NEW_HIRE_SCHEMA)
    mark_store = HighWaterMarkStore(
        spark, state_dir or outputs.path("state"), inputs.load_marks()
    )
    return load_incremental(inputs.employees(ordered=True), target, mark_store)


def upsert_employees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Upsert each delivery of the feed into a table of the latest record per person."""
    employees = Inputs(spark, data_dir).employees(ordered=True)
    store = EmployeeStore(spark, output_dir)
    for delivery_dir in split_into_deliveries(employees, deliveries, Outputs(spark)):
        store.upsert(read_parquet(spark, [delivery_dir], employees.schema))
    return store.read()
