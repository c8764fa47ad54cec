"""Date parsing and date arithmetic."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    datediff,
    floor,
    lit,
    raise_error,
    regexp_replace,
    substring,
    trunc,
    try_to_date,
    unix_date,
    weekday,
    when,
)

from benefold.functions.text import is_empty

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Regex for each field of a numeric date format. A failed cast incurs the cost of an exception, so
# out-of-range months and days are rejected before casting.
_DATE_FORMAT_FIELDS = {
    "yyyy": "(?<y>(?!0000)[0-9]{4})",
    "MM": "(?<M>0[1-9]|1[0-2])",
    "M": "(?<M>[0-9]{1,2})",
    "dd": "(?<d>0[1-9]|[12][0-9]|3[01])",
    "d": "(?<d>[0-9]{1,2})",
}
_FIXED_WIDTH_FIELDS = ("yyyy", "MM", "dd")


def parse_day_with_format(text: Column, fmt: str) -> Column:
    """Parse a date that exactly matches a Spark date pattern such as M/d/yyyy; null if invalid."""
    fields = re.findall("y+|M+|d+|[A-Za-z']", fmt)
    if sorted(field[0] for field in fields) != ["M", "d", "y"] or set(fields) - set(
        _DATE_FORMAT_FIELDS
    ):
        return try_to_date(text, fmt)
    tokens = re.findall("y+|M+|d+|.", fmt)
    regex = (
        r"\A"
        + "".join(_DATE_FORMAT_FIELDS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )
    if set(fields) == set(_FIXED_WIDTH_FIELDS):
        date_parts = (
            substring(text, fmt.index(name) + 1, len(name))
            for name in _FIXED_WIDTH_FIELDS
        )
        normalized = concat_ws("-", *date_parts)
    else:
        normalized = regexp_replace(text, regex, "${y}-${M}-${d}")
    return when(text.rlike(regex), normalized.try_cast("date"))


def parse_day(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a date that exactly matches yyyy-MM-dd or one of `other_formats`; null if invalid.

    The regex is needed because a cast alone also accepts "2023", padding and trailing text.
    """
    iso_date = when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))
    return coalesce(
        iso_date, *(parse_day_with_format(text, fmt) for fmt in other_formats)
    )


def parse_day_strict(
    text: Column, column_name: str, other_formats: Sequence[str] = ()
) -> Column:
    """Parse a date like `parse_day`, but fail the job on malformed non-empty values."""
    error_message = concat(lit(f"malformed date in column {column_name}: "), text)
    return coalesce(
        parse_day(text, other_formats),
        when(~is_empty(text), raise_error(error_message)),
    )


def month_start(date_col: Column) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def days_between(start_date: Column, end_date: Column) -> Column:
    """Return the signed number of days from `start_date` to `end_date`."""
    return datediff(end_date, start_date).cast("bigint")


def date_bucket(date_col: Column, bucket_days: int) -> Column:
    """Return a date's bucket index, using `bucket_days`-day buckets from the Unix epoch."""
    return floor(unix_date(date_col) / bucket_days)


def is_weekend(date_col: Column) -> Column:
    """Check whether a date falls on a Saturday or Sunday."""
    return weekday(date_col) >= 5


def format_midnight_timestamp(date_col: Column) -> Column:
    """Format a date as yyyy-MM-dd 00:00:00, regardless of the session time zone."""
    return concat(date_col.cast("string"), lit(" 00:00:00"))
