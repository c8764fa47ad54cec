"""Publish tables to a job's output folder."""

import posixpath
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from benefold.sources.csv_files import write_csv
from benefold.sources.filesystem import FileSystem, escape_glob, unique_timestamp
from benefold.sources.parquet_files import read_parquet
from benefold.sources.scratch import scratch_folder


class Outputs:
    """Publishes tables under fixed names in `folder`, which defaults to a new scratch folder.

    Each table is written to `_staging/` and replaces the previous version only after the write
    completes, so a failed job leaves existing output intact. Nothing is deleted: the previous
    version is archived in `_replaced/`, where the deployment's retention policy can expire it.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self._spark = spark
        self._files = FileSystem(spark)
        self.folder = folder or scratch_folder(spark, "outputs")

    def path(self, *parts: str) -> str:
        return posixpath.join(self.folder, *parts)

    def has_table(self, table: str) -> bool:
        """Complete any interrupted publish, then return whether `<table>.parquet` exists."""
        self._publish_ready(table)
        return self._files.exists(self.path(f"{table}.parquet"))

    def _publish_ready(self, table: str) -> None:
        markers = self._files.glob(
            self.path("_staging"), f"*/_ready_{escape_glob(table)}"
        )
        for marker in sorted(markers):
            self._publish(posixpath.dirname(marker), f"{table}.parquet")

    def _set_aside(self, relative_path: str) -> None:
        if self._files.exists(self.path(relative_path)):
            self._files.move(
                self.path(relative_path),
                self.path("_replaced", unique_timestamp(), relative_path),
            )

    def _publish(self, staging_path: str, relative_path: str) -> None:
        self._set_aside(relative_path)
        self._files.move(staging_path, self.path(relative_path))

    def parquet(
        self,
        table: str,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        audit: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Publish `<table>.parquet` and return a DataFrame that reads it.

        `audit` runs on the staged data and can raise to abort the publish. Data that passes gets
        a ready marker, so the table is recoverable if the job fails between the two renames.
        """
        staging_path = self.path("_staging", unique_timestamp())
        df.write.partitionBy(*partition_by).parquet(staging_path)
        if audit:
            audit(read_parquet(self._spark, [staging_path], df.schema))
        self._files.write_text(posixpath.join(staging_path, f"_ready_{table}"), "")
        self._publish_ready(table)
        return self._scan(table, df)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_column: str,
        partition_values: Iterable[object],
    ) -> DataFrame:
        """Overwrite the given partitions and return a DataFrame that reads the table.

        A listed partition with no rows in `df` is cleared. Other partitions are left untouched.
        Partitions are swapped one at a time; if interrupted, rerun to complete the overwrite.
        """
        staging_path = self.path("_staging", unique_timestamp())
        df.write.partitionBy(partition_column).parquet(staging_path)
        for value in partition_values:
            partition = f"{partition_column}={value}"
            relative_path = posixpath.join(f"{table}.parquet", partition)
            if self._files.exists(posixpath.join(staging_path, partition)):
                self._publish(posixpath.join(staging_path, partition), relative_path)
            else:
                self._set_aside(relative_path)
        return self._scan(table, df)

    def _scan(self, table: str, reference_df: DataFrame) -> DataFrame:
        df = read_parquet(
            self._spark, [self.path(f"{table}.parquet")], reference_df.schema
        )
        return (
            df.select(reference_df.columns)
            if df.columns != reference_df.columns
            else df
        )

    def csv(self, table: str, df: DataFrame, *, single_file: bool = False) -> str:
        """Publish `<table>.csv` and return its path.

        The output is a folder of part files that preserve the row order of `df` when read in name
        order. `single_file` produces one plain file instead, which limits the write to one task.
        """
        staging_path = self.path("_staging", unique_timestamp())
        write_csv(df.coalesce(1) if single_file else df, staging_path)
        if single_file:
            (staging_path,) = self._files.glob(staging_path, "part-*")
        self._publish(staging_path, f"{table}.csv")
        return self.path(f"{table}.csv")
