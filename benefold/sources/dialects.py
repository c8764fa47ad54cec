"""Read CSV feeds whose delimiter and date format vary by sender.

Each top-level file or subfolder in a feed's folder is one delivery, with a single delimiter and
date format.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    lit,
    when,
)

from benefold.feeds import DELIVERY_TYPES, Feed
from benefold.functions.dates import parse_day_with_format
from benefold.functions.expressions import quoted
from benefold.operators.skew import lookup_join
from benefold.sources.csv_files import read_csv
from benefold.sources.scratch import materialize

# Candidate date formats for detection, in tie-break order.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy")
DIALECT_COLUMNS = ("delivery", "delimiter", "date_layout")


def _select_by_index(values: Sequence[Column], index: Column) -> Column:
    """Return the value at `index`. Unlike an array lookup, this does not evaluate the others."""
    return coalesce(*(when(index == i, value) for i, value in enumerate(values)))


def read_deliveries(
    spark: SparkSession,
    path: str,
    feed: Feed,
    date_formats: Sequence[str] = DATE_FORMATS,
    **csv_options
) -> DataFrame:
    """Read a feed, parse its date columns and add `DIALECT_COLUMNS`.

    Each delivery uses the format in `date_formats` that parses the most of its dates. Dates that
    do not match become null, so an ambiguous value like 03/04/2023 is parsed consistently within
    a delivery.
    """
    records_df = read_csv(
        spark, path, {**feed.types, **DELIVERY_TYPES}, origin="_from", **csv_options
    )
    dialect_columns = {
        "delivery": col("_from.entry"),
        "delimiter": col("_from.delimiter"),
    }
    missing_columns = [
        name for name in feed.date_columns if name not in records_df.columns
    ]
    records_df = materialize(
        records_df.withColumns(
            dict.fromkeys(missing_columns, lit("")) | dialect_columns
        ).drop("_from"),
        feed.table,
    )

    parsed_dates = {
        name: [
            parse_day_with_format(col(name), date_format)
            for date_format in date_formats
        ]
        for name in feed.date_columns
    }
    parsed_counts = array(
        *(sum(map(count, dates)) for dates in zip(*parsed_dates.values()))
    )
    best_format_index = (
        array_position(parsed_counts, array_max(parsed_counts)) - 1
    ).cast("int")
    best_formats_df = materialize(
        records_df.groupBy("delivery").agg(best_format_index.alias("_best")), "layouts"
    )
    candidates = parsed_dates | {"date_layout": list(map(lit, date_formats))}
    return (
        lookup_join(records_df, best_formats_df, ["delivery"])
        .withColumns(
            {
                name: _select_by_index(values, col("_best"))
                for name, values in candidates.items()
            }
        )
        .select(*map(quoted, records_df.columns), "date_layout")
    )
