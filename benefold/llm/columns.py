"""Shared column expressions for document text, tokenization, hashing and row packing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    sha2,
    split,
    struct,
    substring,
    unhex,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Return column `col_name` as a string, with nulls replaced by the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def words(text: Column) -> Column:
    """Split `text` on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, r"[\x20\x09-\x0D]"), "")


def digest(text: Column) -> Column:
    """Return a 16-byte hash of `text`. Eight bytes would collide across billions of documents."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name clashes with temporary columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns packed by `pack_row`, adding or overwriting those in `result_cols`."""
    row = col("row")
    for name, value in result_cols.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
