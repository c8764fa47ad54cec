"""Read Parquet with an explicit schema and create DataFrames from literal rows."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from benefold.sources.filesystem import escape_glob


def to_struct_type(schema: StructType | str) -> StructType:
    """Return `schema` as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid Python workers."""
    struct_type = to_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read all `paths` with the given `schema`. Return an empty DataFrame if `paths` is empty."""
    if not paths:
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*map(escape_glob, paths))
