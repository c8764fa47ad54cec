"""High-water marks: the latest business date loaded from each source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, lit, when

from benefold.feeds import EMPLOYEES
from benefold.functions.dates import format_midnight_timestamp, parse_day
from benefold.plans.employees.staging import filter_valid_emails
from benefold.plans.staging import cast_feed
from benefold.sources.inputs import AUXILIARY_SCHEMAS, Inputs
from benefold.sources.outputs import Outputs
from benefold.sources.parquet_files import literal_table
from benefold.sources.stored import KeyedTable


class HighWaterMarkStore:
    """High-water marks stored in a state directory. Falls back to `seed` until the first write."""

    def __init__(
        self, spark: SparkSession, state_dir: str | None, seed: DataFrame | None = None
    ):
        self._spark = spark
        path = Outputs(spark, state_dir).path("load_marks")
        self._table = KeyedTable(
            spark, path, AUXILIARY_SCHEMAS["load_marks"], ["source"], n_buckets=1
        )
        self._seed = seed

    def read(self) -> DataFrame:
        """Return the `last_ts` of each `source` as a string."""
        return (
            self._table.read()
            if self._seed is None or self._table.exists()
            else self._seed
        )

    def day(self, source: str) -> date | None:
        """Return the date of a source's high-water mark, or None if missing or unparseable."""
        marks = self.read().filter(col("source") == source)
        return marks.agg(F.max(parse_day(left("last_ts", lit(10))))).first()[0]

    def record(self, source: str, day: date | None, *, monotonic: bool = False) -> None:
        """Set a source's high-water mark to `day`. With `monotonic`, the mark can only advance.

        If `day` is None, the marks are unchanged, but the table is still created if missing.
        """
        marks = self.read()
        if day is not None and not (
            monotonic and day <= (self.day(source) or date.min)
        ):
            new_mark = literal_table(
                self._spark, [(source, day)], "source string, day date"
            )
            marks = marks.filter(col("source") != source).unionByName(
                new_mark.select(
                    "source", format_midnight_timestamp(col("day")).alias("last_ts")
                )
            )
        self._table.upsert(marks)


def latest_start(employees: DataFrame) -> date | None:
    """Return the maximum of the date-typed `start_date` column, or None if it has no values."""
    return employees.agg(F.max("start_date")).first()[0]


def simulate_daily_incremental_loads(employees: DataFrame) -> DataFrame:
    """Count the rows a high-water mark load would ingest and skip on each `updated_at` date.

    The only unpartitioned window processes just one row per calendar day.
    """
    prior_loads_window = Window.orderBy("load_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start_date_counts = (
        cast_feed(filter_valid_emails(employees), EMPLOYEES)
        .groupBy(col("updated_at").cast("date").alias("load_day"), "start_date")
        .count()
    )
    marks = (
        start_date_counts.groupBy("load_day")
        .agg(F.max("start_date").alias("latest"))
        .select(
            "load_day", F.max("latest").over(prior_loads_window).alias("mark_before")
        )
    )
    load_status = (
        when(col("start_date").isNull(), "undated")
        .when(col("start_date") <= col("mark_before"), "missed")
        .otherwise("loaded")
    )
    counts = [
        F.sum(when(load_status == status, col("count")).otherwise(0)).alias(
            f"n_{status}"
        )
        for status in ("loaded", "missed", "undated")
    ]
    return (
        start_date_counts.join(marks, "load_day")
        .groupBy("load_day", "mark_before")
        .agg(*counts)
    )


def high_water_mark_upsert(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Store the latest start date of valid employee records as the next run's high-water mark."""
    inputs = Inputs(spark, data_dir)
    mark_store = HighWaterMarkStore(spark, state_dir, inputs.load_marks())
    valid_employees = cast_feed(filter_valid_emails(inputs.employees()), EMPLOYEES)
    mark_store.record(EMPLOYEES.name, latest_start(valid_employees))
    return mark_store.read()


def rows_missed_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the feed day by day to count the rows a high-water mark on start date would miss."""
    return simulate_daily_incremental_loads(Inputs(spark, data_dir).employees())
