"""Read and write CSV files with a header, using the grammar in `functions.csv_text`.

An unquoted empty field is null and a quoted empty field is an empty string, so tables round-trip
unchanged.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    every,
    explode_outer,
    get,
    left,
    lit,
    nullif,
    raise_error,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from benefold.functions.csv_text import unquote, split_raw_fields
from benefold.functions.expressions import quoted
from benefold.functions.text import strip, nullify_missing_tokens
from benefold.sources.splitting import CsvRecords

_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Candidate types for schema inference, narrowest first, with the regex their values must match.
_TYPE_INFERENCE_PATTERNS = {
    "bigint": r"[+-]?\d+",
    "double": r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?",
    "boolean": r"(?i)true|false",
}


def _column_names() -> Column:
    fields = split_raw_fields(col("record"), col("delimiter"))
    return transform(fields, lambda field: strip(unquote(field)))


def _raise_record_error(reason: str) -> Column:
    return raise_error(
        concat("file", lit(f" has {reason}: "), left("record", lit(200)))
    )


def _read_as_text(
    spark: SparkSession,
    path: str,
    delimiter: str | None,
    position: str | None,
    origin: str | None,
) -> DataFrame:
    reader = CsvRecords(spark, path, delimiter)
    header_row = reader.some_header().select(_column_names()).first()
    if header_row is None:
        raise ValueError(f"{path} has no header")
    header = header_row[0]
    column_names = [name or f"_{index}" for index, name in enumerate(header)]
    add_position = position is not None and position not in column_names

    is_data_row = (
        when(~col("is_header"), True)
        .when(_column_names() == lit(header), False)
        .otherwise(_raise_record_error("another header"))
    )
    has_extra_fields = size("fields") > len(header)
    validated_fields = when(
        has_extra_fields, _raise_record_error("a record with too many fields")
    ).otherwise(col("fields"))

    def extract_field(name: str) -> Column:
        field = get("fields", column_names.index(name))
        return when(field != "", unquote(field)).alias(name)

    # Predicate pushdown inlines an expression into every filter on its result, but stops at a
    # generator. Without the explode, a filter would re-split the record for each column reference.
    return (
        reader.read(add_position)
        .filter(is_data_row)
        .withColumn("fields", split_raw_fields(col("record"), col("delimiter")))
        .withColumn("fields", explode_outer(array(validated_fields)))
        .select(
            *([col("position").alias(position)] if add_position else []),
            *map(extract_field, dict.fromkeys(column_names)),
            *([struct("file", "delimiter", "entry").alias(origin)] if origin else []),
        )
    )


def _cast_field(name: str, data_type: str, missing_tokens: Sequence[str]) -> Column:
    if data_type == "string":
        return nullify_missing_tokens(quoted(name), missing_tokens)
    field = nullify_missing_tokens(quoted(name))
    cast_error = raise_error(concat(lit(f"column {name} is not {data_type}: "), field))
    return when(field.isNotNull(), coalesce(field.try_cast(data_type), cast_error))


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    *,
    delimiter: str | None = ",",
    missing_tokens: Sequence[str] = (),
    position: str | None = None,
    origin: str | None = None,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, and cast columns to `types`.

    Columns are matched by trimmed name, in any order; undeclared columns remain strings. Records
    with too few fields are padded with nulls. Extra fields or values that cannot be cast fail the
    job. `missing_tokens` are read as null in string columns; other columns always use the default
    tokens. If `delimiter` is None, it is detected from each file's header.

    `position` names an optional column for each record's index in the input, added only if the
    files do not already contain it. `origin` names an optional struct column with the source
    `file`, its `delimiter` and the top-level folder `entry` that contains it.
    """
    raw_df = _read_as_text(spark, path, delimiter, position, origin)
    return raw_df.withColumns(
        {
            name: _cast_field(name, types.get(name, "string"), missing_tokens)
            for name, source_type in raw_df.dtypes
            if source_type == "string"
        }
    )


def read_csv_inferred(
    spark: SparkSession, path: str, delimiter: str | None = None
) -> DataFrame:
    """Read CSV with schema inference, which requires an extra pass over the data.

    Each column gets the narrowest type that fits all its values. All empty fields are read as null.
    """
    raw_df = _read_as_text(spark, path, delimiter, None, None)
    columns = {name: nullif(quoted(name), lit("")) for name in raw_df.columns}

    def infer_type(column: Column) -> Column:
        def type_if_castable(data_type: str, pattern: str) -> Column:
            is_castable = (
                column.rlike(rf"\A(?:{pattern})\z")
                & column.try_cast(data_type).isNotNull()
            )
            return when(every(when(column.isNotNull(), is_castable)), data_type)

        return coalesce(
            *(
                type_if_castable(*candidate)
                for candidate in _TYPE_INFERENCE_PATTERNS.items()
            ),
            lit("string"),
        )

    types = raw_df.agg(array(*map(infer_type, columns.values()))).first()[0]
    return raw_df.select(
        [
            columns[name].cast(data_type).alias(name)
            for name, data_type in zip(columns, types)
        ]
    )


def _without_exponent(column: Column) -> Column:
    """Format a double without scientific notation, unless that would lose precision."""
    decimal_value = column.try_cast("decimal(38,20)")
    decimal_string = regexp_replace(decimal_value.cast("string"), r"(\.\d+?)0+\z", "$1")
    should_reformat = column.cast("string").contains("E") & (
        decimal_value.cast("double") == column
    )
    return when(should_reformat, decimal_string).otherwise(column.cast("string"))


def write_csv(
    df: DataFrame, path: str, *, delimiter: str = ",", partition_by: Sequence[str] = ()
) -> None:
    """Write a new folder of CSV files, each with a header.

    Unpartitioned output contains a file even if `df` is empty.
    """
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    formatted_df = df.withColumns(
        {name: _without_exponent(quoted(name)) for name in double_columns}
    )
    formatted_df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).csv(
        path, sep=delimiter
    )
