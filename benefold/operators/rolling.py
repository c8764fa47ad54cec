"""Trailing calendar windows over tables with one row per key and day.

Pre-aggregating to daily grain bounds each key's row count by the number of calendar days,
regardless of how many fact rows it has.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, unix_date, when

from benefold.operators.joins import stack
from benefold.operators.skew import SALT_COUNT_COLUMN, KeySalter


def aggregate_daily(
    facts: DataFrame,
    keys: Sequence[str],
    date_col: str,
    metrics: Mapping[str, tuple[Callable[[Column], Column], Column]],
    key_source_df: DataFrame | None = None,
    daily_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Aggregate `facts` by key and day, partitioned so that `daily_window` needs no shuffle.

    `metrics` maps output names to (aggregate function, input expression) pairs. Each function must
    be able to merge its own partial results, as sum and max do. Hot keys, detected from
    `key_source_df` if given, are pre-aggregated by day; all other rows are shuffled only once. The
    trade-off is that `facts` is scanned up to three times. `daily_dfs` are additional inputs that
    already have one row per key and day, and are scanned once.
    """
    df = KeySalter(facts if key_source_df is None else key_source_df, keys).count(facts)
    is_hot = col(SALT_COUNT_COLUMN) > 1
    partial_result = col("_reduced")
    partial_aggs = struct(
        *(agg_fn(expr).alias(name) for name, (agg_fn, expr) in metrics.items())
    )
    hot_daily_df = (
        df.filter(is_hot).groupBy(*keys, date_col).agg(partial_aggs.alias("_reduced"))
    )
    final_aggs = [
        agg_fn(
            when(partial_result.isNull(), expr).otherwise(partial_result[name])
        ).alias(name)
        for name, (agg_fn, expr) in metrics.items()
    ]
    combined_df = stack([df.filter(~is_hot), hot_daily_df, *daily_dfs]).repartition(
        *keys
    )
    return combined_df.groupBy(*keys, date_col).agg(*final_aggs)


def daily_window(keys: Sequence[str], date_col: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by date, for range frames in days."""
    return Window.partitionBy(*keys).orderBy(unix_date(date_col))


def trailing_sum(
    value: Column | str, window: WindowSpec, days: int, offset: int = 0
) -> Column:
    """Sum `value` over the `days` days ending `offset` days before the current row; 0 if empty.

    Spark recomputes a sliding frame for every row. Subtracting two running totals has the same
    cost for any frame length, and is exact for integers and decimals.
    """

    def running_total(days_back: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, -days_back)
        return coalesce(F.sum(value).over(frame), lit(0))

    return running_total(offset) - running_total(offset + days)


def compare_periods(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    *,
    days: int,
    offset: int
) -> DataFrame:
    """Add trailing sums of `value_col` to a daily table: `current`, and `previous` for comparison.

    `previous` covers the period ending `offset` days earlier. It is null if that period has no
    non-null values, which distinguishes missing data from values that sum to zero.
    """
    window = daily_window(keys, date_col)
    previous_count = trailing_sum(
        col(value_col).isNotNull().cast("int"), window, days, offset
    )
    return df.withColumns(
        {
            "current": trailing_sum(value_col, window, days),
            "previous": when(
                previous_count > 0, trailing_sum(value_col, window, days, offset)
            ),
        }
    )
