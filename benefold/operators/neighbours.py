"""Compare each date interval with its immediate predecessor.

A key's intervals are ordered by `start_date`, `end_date` and label, nulls last. Unlike in the
`intervals` module, a long interval does not mask gaps between shorter intervals nested inside it.

Sorting all of a key's rows in one task does not scale to hot keys, so intervals with the same start
date are pre-aggregated wherever that does not change the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    every,
    inline,
    lag,
    lit,
    posexplode_outer,
    size,
    some,
    sort_array,
    struct,
    transform,
    when,
)

from benefold.functions.dates import days_between
from benefold.functions.expressions import nulls_last_sort_key
from benefold.operators.skew import repeat_rows


def _days_uncovered(previous_end: Column) -> Column:
    return days_between(previous_end, col("start_date")) - 1


def _with_previous(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the key's `previous` interval to each block of intervals spanning `first` to `last`.

    The predecessor is looked up among blocks with the same start date, except for each date's first
    block. Only those first blocks, one per calendar day, are sorted across the whole key.
    """
    day_window = Window.partitionBy(*keys, "start_date")
    is_first_of_day = col("previous").isNull()
    key_window = Window.partitionBy(*keys, when(~is_first_of_day, struct("start_date")))
    prev_day_last = lag("last_of_day").over(
        key_window.orderBy(asc_nulls_last("start_date"))
    )
    return (
        blocks.withColumns(
            {
                "previous": lag("last").over(day_window.orderBy("first")),
                "last_of_day": F.max("last").over(day_window),
            }
        )
        .withColumn("previous", coalesce("previous", prev_day_last))
        .drop("last_of_day")
    )


def find_adjacent_pairs(
    intervals: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Return both labels and `days_between` for each pair of consecutive distinct intervals."""
    distinct_intervals = (
        intervals.select(*keys, "start_date", "end_date", label)
        .distinct()
        .withColumns(
            dict.fromkeys(["first", "last"], nulls_last_sort_key("end_date", label))
        )
    )
    return (
        _with_previous(distinct_intervals, keys)
        .filter(col("previous").isNotNull())
        .select(
            *keys,
            col("previous")[label].alias("previous_label"),
            col(label).alias("next_label"),
            _days_uncovered(col("previous.end_date")).alias("days_between"),
        )
    )


def find_adjacent_gaps(
    intervals: DataFrame, keys: Sequence[str], label: str, *, min_days: int
) -> DataFrame:
    """Return one row per interval with a gap of at least `min_days` days after its predecessor.

    Among intervals with the same start, only an inverted one (ending well before it starts) can
    leave such a gap, including before its own duplicate. Those intervals are grouped separately
    and counted; all others collapse into one block.
    """
    sort_key = nulls_last_sort_key("end_date", label)
    inverted = when(_days_uncovered(col("end_date")) >= min_days, sort_key)
    blocks = intervals.groupBy(*keys, "start_date", inverted).agg(
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        count(inverted).alias("copies"),
    )
    predecessors = array(
        struct(col("previous").alias("before"), lit(1).alias("times")),
        struct(col("last").alias("before"), (col("copies") - 1).alias("times")),
    )
    gaps = (
        _with_previous(blocks, keys)
        .select(*keys, "start_date", "first", inline(predecessors))
        .filter(_days_uncovered(col("before.end_date")) >= min_days)
        .select(
            *keys,
            date_add("before.end_date", 1).alias("gap_start"),
            date_sub("start_date", 1).alias("gap_end"),
            col("before")[label].alias("previous_label"),
            col("first")[label].alias("next_label"),
            "times",
        )
    )
    return repeat_rows(gaps, "times")


def chain(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge distinct intervals into runs in which each adjoins or overlaps its predecessor.

    A run spans its earliest start to its latest end. A null start or end breaks the run. Intervals
    with the same start always merge unless they end before it, so only those get separate blocks.
    Only a day's first and last blocks can merge with others, so each window partition has at most
    two rows per calendar day.
    """
    start = col("start_date")
    end = col("end_date")
    separate_end = when(start.isNull() | (_days_uncovered(end) > 0), end)
    merged_end = F.max(when(separate_end.isNull(), end))

    def make_block(end_date: Column, last_end: Column) -> Column:
        return struct(end_date.alias("end_date"), last_end.alias("last_end"))

    separate = transform(
        sort_array(collect_set(separate_end)), lambda day: make_block(day, day)
    )
    merged = make_block(merged_end, when(every(end.isNotNull()), merged_end))
    blocks = when(
        some(separate_end.isNull()), array_append(separate, merged)
    ).otherwise(separate)
    is_isolated = start.isNull() | col("place").between(1, col("n_blocks") - 2)
    window = Window.partitionBy(*keys, "alone").orderBy(start, "place")
    continues_run = _days_uncovered(lag("block.last_end").over(window)) <= 0
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        intervals.groupBy(*keys, start)
        .agg(blocks.alias("blocks"), size(blocks).alias("n_blocks"))
        .select(
            *keys, start, "n_blocks", posexplode_outer("blocks").alias("place", "block")
        )
        .withColumn("alone", when(is_isolated, struct(start, "place")))
        .withColumn("opens", ~coalesce(continues_run, lit(False)))
        .withColumn("run", count_if("opens").over(cumulative_window))
        .groupBy(*keys, "alone", "run")
        .agg(
            F.min(start).alias("start_date"), F.max("block.end_date").alias("end_date")
        )
        .drop("alone", "run")
    )
