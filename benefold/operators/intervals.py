"""Date interval operators: merged periods, gaps, overlaps and effective timelines.

An interval runs from `start_date` to `end_date` inclusive, and is open-ended if the end is null.
Intervals with a null start or an end before the start are ignored. Null is treated as a regular key
value. Every operator pre-aggregates each key to a few rows per day before sorting, so the task size
for a hot key is bounded by the number of calendar days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    date_from_unix_date,
    date_sub,
    get,
    greatest,
    inline,
    inline_outer,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from benefold.functions.expressions import nulls_last_sort_key
from benefold.operators.joins import join_null_safe

# Sentinel epoch day for open-ended intervals: beyond any real date, with headroom for adding days.
_OPEN_END_DAY = 2**30


def _last_day() -> Column:
    return coalesce(unix_date("end_date"), lit(_OPEN_END_DAY))


def _as_end_date(last_day: Column) -> Column:
    return when(last_day < _OPEN_END_DAY, date_from_unix_date(last_day))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0)


def filter_valid_intervals(intervals: DataFrame) -> DataFrame:
    """Return the intervals that cover at least one day."""
    return intervals.filter(unix_date("start_date") <= _last_day())


def stitch(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or contiguous intervals into one row per key and continuous period.

    `n_terms` counts the distinct intervals in each period.
    """
    window = Window.partitionBy(*keys).orderBy("start_date")
    covered_until = F.max("last_day").over(_preceding_frame(window))
    starts_period = coalesce(unix_date("start_date") > covered_until + 1, lit(True))
    period_start = F.max(when(col("opens"), col("start_date"))).over(
        _cumulative_frame(window)
    )
    return (
        filter_valid_intervals(intervals)
        .groupBy(*keys, "start_date")
        .agg(
            F.max(_last_day()).alias("last_day"),
            count_distinct(_last_day()).alias("n_terms"),
        )
        .withColumn("opens", starts_period)
        .withColumn("start_date", period_start)
        .groupBy(*keys, "start_date")
        .agg(
            _as_end_date(F.max("last_day")).alias("end_date"),
            F.sum("n_terms").alias("n_terms"),
        )
    )


def find_gaps(
    intervals: DataFrame,
    keys: Sequence[str],
    *,
    min_days: int,
    label: str | None = None
) -> DataFrame:
    """Return one row per gap of at least `min_days` days between covered periods.

    If `label` is given, `previous_label` is the maximum label among the intervals ending just
    before the gap, and `next_label` is the label of the shortest interval starting just after it.
    """
    window = Window.partitionBy(*keys).orderBy("start_date")
    valid_intervals = filter_valid_intervals(intervals).withColumn(
        "last_day", _last_day()
    )
    aggregates = [F.max("last_day").alias("last_day")]
    window_cols = {"covered_until": F.max("last_day").over(_preceding_frame(window))}
    if label:
        aggregates.append(F.max(struct("last_day", label)).alias("longest"))
        aggregates.append(
            F.min(nulls_last_sort_key("last_day", label))[label].alias("next_label")
        )
        window_cols["previous_label"] = F.max("longest").over(_preceding_frame(window))[
            label
        ]
    gap_days = unix_date("start_date") - col("covered_until") - 1
    return (
        valid_intervals.groupBy(*keys, "start_date")
        .agg(*aggregates)
        .withColumns(window_cols)
        .filter(gap_days >= min_days)
        .select(
            *keys,
            date_from_unix_date(col("covered_until") + 1).alias("gap_start"),
            date_sub("start_date", 1).alias("gap_end"),
            gap_days.cast("bigint").alias("uncovered_days"),
            *(["previous_label", "next_label"] if label else []),
        )
    )


def find_overlaps(intervals: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Return one row per period where two or more labels overlap; `max_labels` is the peak count."""
    events = array(
        struct(unix_date("start_date").alias("day"), lit(1).alias("step")),
        struct((_last_day() + 1).alias("day"), lit(-1).alias("step")),
    )
    window = Window.partitionBy(*keys).orderBy("day")
    starts_overlap = col("labels") - col("step") < 2
    return (
        stitch(intervals, [*keys, label])
        .select(*keys, inline(events))
        .groupBy(*keys, "day")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "labels": F.sum("step").over(_cumulative_frame(window)),
                "last_day": lead("day").over(window) - 1,
            }
        )
        .filter(col("labels") >= 2)
        .withColumn(
            "first_day",
            F.max(when(starts_overlap, col("day"))).over(_cumulative_frame(window)),
        )
        .groupBy(*keys, date_from_unix_date("first_day").alias("overlap_start"))
        .agg(
            _as_end_date(F.max("last_day")).alias("overlap_end"),
            F.max("labels").alias("max_labels"),
        )
    )


def _latest_start_spans(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return spans [`day`, `until`) with the latest `first_day` of any covering interval, or null.

    Each key's array has one entry per start day and is searched only for the day after an end date.
    """
    bounds = struct("first_day", "last_day")
    end_boundaries = array_except(
        collect_set(col("last_day") + 1), collect_set("first_day")
    )

    def start_event(bounds: Column) -> Column:
        return struct(
            bounds["first_day"].alias("day"), bounds["first_day"].alias("first_day")
        )

    def end_event(day: Column) -> Column:
        covering = F.filter("reaches", lambda x: day.between(x.first_day, x.last_day))
        return struct(
            day.alias("day"), get(covering, 0)["first_day"].alias("first_day")
        )

    events = concat(
        transform("reaches", start_event), transform("other_turns", end_event)
    )
    return (
        intervals.groupBy(*keys, "first_day")
        .agg(F.max("last_day").alias("last_day"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(bounds), asc=False).alias("reaches"),
            end_boundaries.alias("other_turns"),
        )
        .select(*keys, inline(events))
        .filter(col("day") < _OPEN_END_DAY)
        .withColumn(
            "until",
            lead("day", 1, _OPEN_END_DAY).over(
                Window.partitionBy(*keys).orderBy("day")
            ),
        )
    )


def build_effective_timeline(
    intervals: DataFrame, keys: Sequence[str], label: str
) -> DataFrame:
    """Build each key's timeline, with one row per `day` on which `covered` or `label` changes.

    The effective interval for a day is the covering interval with the latest start, with ties
    broken by the smallest label, nulls last. The start is resolved per key and the label separately
    per start day, so each step's group size is bounded by the number of calendar days.
    """
    valid_intervals = (
        filter_valid_intervals(intervals)
        .groupBy(*keys, unix_date("start_date").alias("first_day"), label)
        .agg(F.max(_last_day()).alias("last_day"))
    )
    start_day_window = Window.partitionBy(*keys, "first_day").orderBy(
        asc_nulls_last(label)
    )
    effective_from = F.max("last_day").over(_preceding_frame(start_day_window)) + 1
    label_range = struct("since", "last_day", nulls_last_sort_key(label).alias("who"))
    label_ranges = (
        valid_intervals.withColumn("since", coalesce(effective_from, "first_day"))
        .filter(col("since") <= col("last_day"))
        .groupBy(*keys, "first_day")
        .agg(collect_list(label_range).alias("leads"))
    )

    def overlaps_span(label_range: Column) -> Column:
        return (label_range["since"] < col("until")) & (
            label_range["last_day"] >= col("day")
        )

    window = Window.partitionBy(*keys).orderBy("day")
    return (
        join_null_safe(
            _latest_start_spans(valid_intervals, keys),
            label_ranges,
            [*keys, "first_day"],
            "left",
        )
        .select(*keys, "day", inline_outer(F.filter("leads", overlaps_span)))
        .withColumn("day", greatest("day", "since"))
        .withColumn("is_change", ~col("who").eqNullSafe(lag("who").over(window)))
        .filter("is_change")
        .select(
            *keys,
            date_from_unix_date("day").alias("day"),
            col("who").isNotNull().alias("covered"),
            col("who")[label].alias(label),
        )
    )
