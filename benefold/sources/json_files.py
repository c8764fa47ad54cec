"""Read auxiliary JSON inputs, where each file is one document that may span multiple lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    max_by,
    posexplode,
    raise_error,
    struct,
)

from benefold.functions.documents import json_string_members
from benefold.sources.filesystem import escape_glob


def read_json_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object, or a folder of them, as one (key, value) row per string member.

    Duplicate keys keep the last value, in file name order. A malformed file fails the job.
    """
    file_path = col("_metadata.file_path")
    members = coalesce(
        json_string_members(col("value")),
        raise_error(concat(lit("not a JSON object: "), file_path)),
    )
    return (
        spark.read.text(escape_glob(path), wholetext=True)
        .select(
            file_path.alias("file"), posexplode(members).alias("position", "member")
        )
        .groupBy(col("member.key").alias("key"))
        .agg(max_by("member.value", struct("file", "position")).alias("value"))
    )


def read_json_document(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read each JSON file as one row with the given `schema`. A malformed file fails the job."""
    return spark.read.json(escape_glob(path), schema, multiLine=True, mode="FAILFAST")
