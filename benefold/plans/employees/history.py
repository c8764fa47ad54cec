"""SCD Type 2 history of each person's employer, title and email."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    lag,
    last,
    lead,
    row_number,
    struct,
    when,
)

from benefold.plans.employees.loads import RAW_EMPLOYEE_SCHEMA
from benefold.sources.deliveries import split_into_deliveries
from benefold.sources.inputs import Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.parquet_files import read_parquet
from benefold.sources.stored import KeyedTable

TRACKED_COLUMNS = ("company_ein", "title", "email")

_TRACKED_SCHEMA = "company_ein string, title string, email string"
_OBSERVATION_SCHEMA = (
    f"person_id bigint, updated_at timestamp_ntz, row_pos bigint, {_TRACKED_SCHEMA}"
)
_VERSION_SCHEMA = (
    f"person_id bigint, version_no bigint, {_TRACKED_SCHEMA}, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz"
)


def _cross_day_window(is_day_start: Column) -> Window:
    """Return a window across a person's days, with each day represented by its first row.

    Other rows are partitioned by day, so a partition holds at most one day's rows or a row per day.
    """
    return Window.partitionBy("person_id", when(~is_day_start, col("day"))).orderBy(
        "updated_at"
    )


def build_scd2_versions(observations: DataFrame) -> DataFrame:
    """Build one version per run of consecutive rows with equal `TRACKED_COLUMNS` values.

    Expects one observation per person and timestamp.
    """
    day_partition = Window.partitionBy("person_id", "day")
    day_window = day_partition.orderBy("updated_at")
    full_day_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = struct(*TRACKED_COLUMNS)
    previous_day_values = lag("closing").over(
        _cross_day_window(col("previous").isNull())
    )
    changes = (
        observations.withColumn("day", col("updated_at").cast("date"))
        .withColumns(
            {
                "previous": lag(values).over(day_window),
                "closing": last(values).over(full_day_window),
            }
        )
        .withColumn("previous", coalesce("previous", previous_day_values))
        .filter(~values.eqNullSafe(col("previous")))
    )
    cross_day_window = _cross_day_window(col("place") == 1)
    return (
        changes.withColumns(
            {
                "place": row_number().over(day_window),
                "n_today": count("*").over(full_day_window),
            }
        )
        .withColumns(
            {
                "n_before": F.sum("n_today").over(cross_day_window) - col("n_today"),
                "next_day": lead("updated_at").over(cross_day_window),
            }
        )
        .select(
            "person_id",
            (first("n_before").over(day_window) + col("place")).alias("version_no"),
            *TRACKED_COLUMNS,
            col("updated_at").alias("valid_from"),
            coalesce(
                lead("updated_at").over(day_window), first("next_day").over(day_window)
            ).alias("valid_to"),
        )
    )


class EmployeeHistory:
    """An SCD Type 2 employee table, with a quarantine table for rows without an ID.

    A late-arriving row can split a version in two, turning a previously unchanged row into the
    start of a new version. All observations are therefore retained, and versions are rebuilt for
    each affected person.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        path = Outputs(spark, output_dir).path
        key_columns = ["person_id", "updated_at"]
        self._sightings = KeyedTable(
            spark, path("sightings"), _OBSERVATION_SCHEMA, key_columns
        )
        self._versions = KeyedTable(
            spark, path("employee_history"), _VERSION_SCHEMA, ["person_id"]
        )
        self.quarantine = KeyedTable(
            spark,
            path("employees_without_id"),
            RAW_EMPLOYEE_SCHEMA,
            ["row_pos"],
            n_buckets=1,
        )

    def read(self) -> DataFrame:
        return self._versions.read()

    def apply(self, delivery: DataFrame) -> None:
        """Merge a delivery into the history. Idempotent and independent of delivery order.

        Writing the versions commits the delivery; a run that fails earlier is superseded by the next.
        """
        commit_number = self._versions.next_number()
        has_id = col("person_id").isNotNull()
        self.quarantine.upsert(delivery.filter(~has_id), commit_number)
        incoming = delivery.filter(has_id).select(
            "person_id", "updated_at", "row_pos", *TRACKED_COLUMNS
        )
        upserted = self._sightings.upsert(
            incoming.union(self._sightings.read_keys_of(incoming, before=commit_number))
            .groupBy("person_id", "updated_at")
            .agg(F.max(struct("row_pos", *TRACKED_COLUMNS)).alias("last"))
            .select("person_id", "updated_at", "last.*"),
            commit_number,
        )
        affected_observations = self._sightings.read_keys_of(
            upserted.select("person_id")
        )
        self._versions.upsert(build_scd2_versions(affected_observations), commit_number)


def employee_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    deliveries: int = 3,
) -> DataFrame:
    """Load each delivery of the feed into the SCD Type 2 history, including late-arriving rows."""
    employees = Inputs(spark, data_dir).employees(ordered=True)
    history = EmployeeHistory(spark, output_dir)
    for delivery_dir in split_into_deliveries(employees, deliveries, Outputs(spark)):
        history.apply(read_parquet(spark, [delivery_dir], employees.schema))
    return history.read()
