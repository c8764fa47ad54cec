"""Schema inference and validation for uploaded CSV files before loading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    every,
    get,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from benefold.feeds import FEEDS
from benefold.functions.dates import parse_day
from benefold.plans.uploads.records import parse_file_fields
from benefold.sources.inputs import Inputs


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values for each file and column.

    Ragged records are excluded because their fields may be misaligned with the header.
    """
    value = nullif(col("value"), lit(""))
    type_checks = {
        "bigint": value.rlike(r"\A-?[0-9]{1,18}\z"),
        "double": value.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"),
        "date": when(value.isNotNull(), parse_day(value).isNotNull()),
    }
    inferred_type = coalesce(
        *(when(every(check), name) for name, check in type_checks.items()),
        lit("string")
    )
    has_valid_field_count = size("fields") == size("header")
    return (
        parse_file_fields(files, "header")
        .withColumn("fields", when(has_valid_field_count, col("fields")))
        .select("file_id", "fields", posexplode("header").alias("index", "column_name"))
        .withColumn("value", get("fields", "index"))
        .groupBy(
            "file_id",
            (col("index") + 1).cast("bigint").alias("column_no"),
            "column_name",
        )
        .agg(inferred_type.alias("inferred_type"), count(value).alias("n_values"))
    )


def _format_name_list(names: Column) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")


def check_file_schemas(files: DataFrame) -> DataFrame:
    """Validate each file's header and records against its feed's declared columns.

    Extra and reordered columns are allowed. Missing columns, duplicate column names and ragged
    records fail the check.
    """
    required = coalesce(*(when(col("feed") == f.name, lit(f.columns)) for f in FEEDS))
    header = col("header")
    missing = array_except(required, header)
    duplicates = F.filter(header, lambda name, i: array_position(header, name) <= i)
    findings = struct(
        _format_name_list(missing).alias("missing"),
        _format_name_list(array_except(header, required)).alias("unexpected"),
        _format_name_list(duplicates).alias("repeated"),
    ).alias("findings")
    header_passes = (size(missing) + size(duplicates) == 0).alias("header_passes")
    return (
        parse_file_fields(files, findings, header_passes, size(header).alias("width"))
        .groupBy("file_id", "findings", "header_passes")
        .agg(
            count("record_no").alias("n_records"),
            count_if(array_size("fields") != col("width")).alias("n_ragged"),
        )
        .withColumn("passes", col("header_passes") & (col("n_ragged") == 0))
        .select("file_id", "findings.*", "n_records", "n_ragged", "passes")
    )


def _read_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).uploads(*(feed.name for feed in FEEDS))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's column types from its values, for files sent without a schema."""
    return infer_column_types(_read_csv_uploads(spark, data_dir))


def schema_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header mismatches and the number of ragged records for each upload."""
    return check_file_schemas(_read_csv_uploads(spark, data_dir))
