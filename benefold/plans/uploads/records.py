"""Parse uploaded CSV files into records.

Spark's CSV reader applies one schema to all files and does not expose a record's field count.
Uploads need per-file schemas and field counts, so they are parsed with column expressions instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    get,
    octet_length,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from benefold.functions.csv_text import parse_csv_fields, split_csv_records
from benefold.functions.documents import strip_byte_order_mark
from benefold.functions.text import strip, nullify_missing_tokens

QUARANTINE_SCHEMA = "file_id bigint, record_no bigint, fields array<string>"
# Records from files above this size are repartitioned across tasks; smaller files skip the shuffle.
LARGE_FILE_BYTES = 2 * 1024 * 1024


def _explode_lines(files: DataFrame, file_columns: Sequence[Column | str]) -> DataFrame:
    lines = col("lines")
    header = coalesce(transform(parse_csv_fields(get(lines, 0)), strip), array())
    return (
        files.withColumn(
            "lines", split_csv_records(strip_byte_order_mark(col("content")))
        )
        .withColumn("header", header)
        .select("file_id", *file_columns, F.slice(lines, 2, size(lines)).alias("lines"))
        .select("*", posexplode_outer(lines).alias("record_no", "line"))
        .drop("lines")
    )


def parse_file_fields(files: DataFrame, *file_columns: Column | str) -> DataFrame:
    """Return one row per data record with its `record_no` and `fields`.

    A file with no data records yields one row where both are null. `file_columns` are evaluated
    once per file and may reference `header`, the array of trimmed column names.
    """
    is_large = octet_length("content") > LARGE_FILE_BYTES
    small_file_lines = _explode_lines(files.filter(~is_large), file_columns)
    large_file_lines = _explode_lines(files.filter(is_large), file_columns).repartition(
        "file_id", "record_no"
    )
    parsed_columns = {
        "record_no": col("record_no").cast("bigint"),
        "fields": parse_csv_fields(col("line")),
    }
    return (
        small_file_lines.union(large_file_lines)
        .withColumns(parsed_columns)
        .drop("line")
    )


def parse_file_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per data record with its `record_no`, `fields` and `is_ragged` flag.

    `places` holds the 1-based header position of each of `columns`, or 0 if the column is missing.
    """
    positions = struct(
        *(array_position("header", name).alias(name) for name in columns)
    )
    return (
        parse_file_fields(
            files, positions.alias("places"), size("header").alias("width")
        )
        .filter(col("record_no").isNotNull())
        .withColumn("is_ragged", size("fields") != col("width"))
    )


def has_column(name: str) -> Column:
    """Check whether the record's source file has the column `name`."""
    return col("places")[name] > 0


def field(name: str, missing_tokens: Sequence[str] = ("",)) -> Column:
    """Return the raw value of column `name`, or null if it is absent or in `missing_tokens`."""
    text = get("fields", (col("places")[name] - 1).cast("int"))
    return nullify_missing_tokens(text, missing_tokens)


def parse_id(text: Column) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint, returning null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def filter_ragged_records(records: DataFrame) -> DataFrame:
    """Return the records to quarantine because their field count differs from the header's."""
    return records.filter("is_ragged").select("file_id", "record_no", "fields")
