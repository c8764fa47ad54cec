"""Column profiling and date validation for the raw feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    try_to_date,
    when,
    zeroifnull,
)

from benefold.feeds import FEEDS, Feed
from benefold.functions.dates import parse_day
from benefold.functions.text import is_blank, is_empty
from benefold.operators.joins import stack
from benefold.sources.inputs import Inputs
from benefold.sources.parquet_files import literal_table

# Date formats that senders use instead of yyyy-MM-dd, most likely first, with a regex for each.
FALLBACK_DATE_FORMATS = {
    "yyyy-M-d": r"\d{4}-\d\d?-\d\d?",
    "yyyyMMdd": r"\d{8}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d/M/yyyy": r"\d\d?/\d\d?/\d{4}",
}


def check_dates(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count the valid, missing and malformed values in each date column of a feed."""

    def summarize_column(name: str) -> Column:
        text = col(name)
        is_valid = parse_day(text).isNotNull()
        malformed = when(~is_valid & ~is_empty(text), text)
        return struct(
            lit(feed.name).alias("feed"),
            lit(name).alias("column_name"),
            count_if(is_valid).alias("n_valid"),
            count_if(is_empty(text)).alias("n_missing"),
            F.count(malformed).alias("n_malformed"),
            F.min(malformed).alias("least_malformed"),
            (F.count(malformed) == 0).alias("passes"),
        )

    summaries = raw_df.agg(
        array(*map(summarize_column, feed.date_columns)).alias("columns")
    )
    return summaries.select(inline("columns"))


def classify_malformed_dates(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count malformed dates by their first match in `FALLBACK_DATE_FORMATS` (null if none)."""
    text = col("text")
    matched_format = coalesce(
        *(
            when(
                text.rlike(rf"\A{pattern}\z") & try_to_date(text, fmt).isNotNull(), fmt
            )
            for fmt, pattern in FALLBACK_DATE_FORMATS.items()
        )
    )
    return (
        raw_df.unpivot([], list(feed.date_columns), "column_name", "text")
        .filter(~is_empty(text) & parse_day(text).isNull())
        .groupBy(
            lit(feed.name).alias("feed"), "column_name", matched_format.alias("layout")
        )
        .agg(F.count("*").alias("n_rows"), F.min(text).alias("example"))
    )


def profile_columns(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Compute the exact completeness and cardinality of each feed column in a single scan.

    All metrics are derived from per-column value counts. A placeholder row with a null value and
    a zero count is added for each column so that an empty feed still produces a profile.
    """
    string_columns = [col(name).cast("string") for name in feed.columns]
    counts = raw_df.select(string_columns).unpivot(
        [], feed.columns, "column_name", "value"
    )
    counts = counts.groupBy("column_name", "value").count()
    zero_counts = literal_table(
        raw_df.sparkSession,
        [(name, None, 0) for name in feed.columns],
        counts.schema.toNullable(),
    )
    value, count = col("value"), col("count")
    is_string = col("column_name").isin(
        [n for n, t in feed.types.items() if t == "string"]
    )
    max_length = zeroifnull(F.max(length(value))).cast("bigint")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return (
        counts.union(zero_counts)
        .groupBy(lit(feed.name).alias("feed"), "column_name")
        .agg(
            F.sum(count).alias("n_rows"),
            count_where(value.isNull()).alias("n_null"),
            F.count(value).alias("n_distinct"),
            F.max(when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
            when(is_string, count_where(value.isNotNull() & is_blank(value))).alias(
                "n_blank"
            ),
            when(is_string, max_length).alias("max_length"),
        )
    )


def strict_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates that would fail under `--strict`, with an example from each column."""
    inputs = Inputs(spark, data_dir)
    return stack(check_dates(inputs.feed(feed), feed) for feed in FEEDS)


def recoverable_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed dates that can and cannot be parsed with a fallback format."""
    inputs = Inputs(spark, data_dir)
    return stack(classify_malformed_dates(inputs.feed(feed), feed) for feed in FEEDS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of every feed column."""
    inputs = Inputs(spark, data_dir)
    return stack(profile_columns(inputs.feed(feed), feed) for feed in FEEDS)
