"""Global rank, lead and duplicate numbering without a single-partition window over all rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    broadcast,
    col,
    collect_list,
    count,
    from_json,
    get,
    inline,
    lead,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from benefold.operators.skew import repeat_rows, shuffle_partitions
from benefold.sources.scratch import materialize

RANGES_PER_TASK = 32
# Caps the number of range boundaries embedded in the query plan. Affects load balancing only.
MAX_RANGES = 1 << 18


class SortedRanges:
    """Range-partition `df` by `key` into task-sized ranges, using hash-sampled boundaries.

    `key` must not be null, but may be a struct of nullable columns.
    """

    def __init__(self, df: DataFrame, key: Column):
        keys = df.select(key.alias("key"))
        n_rows, min_key_json = keys.agg(
            count("*"), to_json(array(F.min("key")))
        ).first()
        n_splits = min(RANGES_PER_TASK * shuffle_partitions(df), MAX_RANGES)
        splits = keys.filter(
            pmod(xxhash64("key"), lit(n_rows // n_splits + 2)) == 0
        ).distinct()
        bounds_type = ArrayType(keys.schema["key"].dataType)
        bounds = array_union(
            collect_list("key"), from_json(lit(min_key_json), bounds_type)
        )
        bounds_json, self._count = (
            splits.orderBy(xxhash64("key"))
            .limit(n_splits)
            .agg(to_json(sort_array(bounds)), size(bounds))
            .first()
        )
        self._key = key
        self._starts = from_json(lit(bounds_json), bounds_type)

    def _located(self, df: DataFrame) -> DataFrame:
        """Add `_key` and its `_range`, found by binary search."""
        steps = array(
            *(lit(1 << bit) for bit in reversed(range(self._count.bit_length())))
        )

        def advance(index: Column, step: Column) -> Column:
            can_advance = get(self._starts, index + step) <= col("_key")
            return when(can_advance, index + step).otherwise(index)

        keyed = df.withColumn("_key", self._key)
        return keyed.withColumn("_range", aggregate(steps, lit(0), advance))

    def with_rank(self, df: DataFrame) -> DataFrame:
        """Add a zero-based global `rank`. Keys must be distinct."""
        with_ranges = self._located(df)
        # This unpartitioned window sees one row per range, so at most MAX_RANGES + 1 rows.
        offset = F.sum("count").over(Window.orderBy("_range")) - col("count")
        offsets = (
            with_ranges.groupBy("_range")
            .count()
            .select("_range", offset.alias("_before"))
        )
        local_rank = row_number().over(Window.partitionBy("_range").orderBy("_key")) - 1
        return with_ranges.join(broadcast(offsets), "_range").select(
            *df.columns, (col("_before") + local_rank).alias("rank")
        )

    def with_next(self, df: DataFrame, value: Column) -> DataFrame:
        """Add `next`, the `value` of the following row, wrapping from the last row to the first.

        Rows with equal keys must be identical. Rows on a range's lower boundary are replicated to
        the end of the previous range so that `lead` works across ranges.
        """

        def assign_range(index: Column, is_replica: bool) -> Column:
            return struct(index.alias("_seat"), lit(is_replica).alias("_lent"))

        primary = assign_range(col("_range"), False)
        replica = assign_range(pmod(col("_range") - 1, lit(self._count)), True)
        is_range_start = col("_key") == get(self._starts, col("_range"))
        assignments = when(is_range_start, array(primary, replica)).otherwise(
            array(primary)
        )
        window = Window.partitionBy("_seat").orderBy("_lent", "_key")
        return (
            self._located(df)
            .select("*", inline(assignments))
            .withColumn("next", lead(value).over(window))
            .filter(~col("_lent"))
            .select(*df.columns, "next")
        )


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a zero-based `copy` index to identical rows so they can be spread across tasks."""
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return repeat_rows(materialize(counts, "copies"), "_copies", number="copy")
