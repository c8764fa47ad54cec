"""Raw-to-staging transformations shared by all feeds."""

from pyspark.sql import DataFrame

from benefold.feeds import DELIVERY_TYPES, Feed
from benefold.operators.staging import coerce_dates, trim_headers


def cast_feed(raw_df: DataFrame, feed: Feed, *, strict: bool = False) -> DataFrame:
    """Trim a feed's column names and cast its date columns, keeping all rows."""
    return coerce_dates(trim_headers(raw_df), feed.date_columns, strict=strict)


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Drop the delivery metadata columns and deduplicate on the remaining columns."""
    return df.drop(*DELIVERY_TYPES).distinct()


def staged(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast and deduplicate a feed. Casting runs first, so all unparseable dates compare equal."""
    return deduplicate_records(cast_feed(raw_df, feed))
