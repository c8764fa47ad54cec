"""Staging steps for raw feeds: date parsing, deduplication and latest-version selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from benefold.functions.dates import parse_day, parse_day_strict
from benefold.functions.expressions import quoted


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip whitespace around column names, keeping the first column if names then collide."""
    names = [name.strip() for name in df.columns]
    if names == df.columns and len(set(names)) == len(names):
        return df
    indexed_df = df.toDF(*(f"_{i}" for i in range(len(names))))
    return indexed_df.select(
        [col(f"_{names.index(name)}").alias(name) for name in dict.fromkeys(names)]
    )


def coerce_dates(
    df: DataFrame,
    columns: Sequence[str],
    *,
    strict: bool = False,
    other_formats: Sequence[str] = (),
) -> DataFrame:
    """Convert `columns` to dates, adding any missing column as null dates.

    Strings that cannot be parsed as yyyy-MM-dd or one of `other_formats` become null. With
    `strict`, they fail the job instead, with an error naming the column and the value.
    """
    dtypes = dict(df.dtypes)

    def to_date(name: str) -> Column:
        if name not in dtypes:
            return lit(None).cast("date")
        if dtypes[name] == "date" or dtypes[name].startswith("timestamp"):
            return col(name).cast("date")
        text = col(name).cast("string")
        if strict:
            return parse_day_strict(text, name, other_formats)
        return parse_day(text, other_formats)

    return df.withColumns({name: to_date(name) for name in columns})


def deduplicate_with_counts(df: DataFrame, position_col: str) -> DataFrame:
    """Deduplicate rows ignoring `position_col`, keeping the first and adding a `copies` count."""
    data_cols = [quoted(name) for name in df.columns if name != position_col]
    return (
        df.groupBy(data_cols)
        .agg(F.min(position_col).alias(position_col), count("*").alias("copies"))
        .select(position_col, *data_cols, "copies")
    )


def get_latest_records(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest record for each non-null `key`, as ordered by `order_cols`.

    Nulls sort lowest. Using an aggregate reduces duplicates map-side, before the shuffle.
    """
    other_cols = [name for name in df.columns if name != key and name not in order_cols]
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(struct(*order_cols, *other_cols)).alias("_version"))
        .select(key, "_version.*")
        .select(df.columns)
    )
