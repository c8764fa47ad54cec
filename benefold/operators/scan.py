"""Running aggregates over sequences that are too long for one window partition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, first, shiftright, struct

from benefold.operators.joins import stack
from benefold.operators.skew import SALT_COUNT_COLUMN, KeySalter
from benefold.sources.scratch import materialize

# Bits of a 64-bit position covered by each block level. Positions are unique, so for any table a
# block has at most 2**12 rows and each higher-level window has at most 2**18 block aggregates.
BLOCK_BITS = (12, 17, 17)

# Lower and upper bounds of a table's positions; both are None if it is empty.
Span = tuple[int | None, int | None]


def prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    agg_fn: Callable[[str], Column],
    columns: Sequence[str],
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Add per-key aggregates over preceding rows (`<col>_before`) and all rows (`<col>_total`).

    `position_col` must be a non-null integer that is unique within a key, and `agg_fn` must be
    associative, such as `sum` or `max`. The sequence is split into blocks, the block aggregates
    are scanned recursively, and each result is prepended to its block as a seed row.
    """
    block = [f"_block{len(block_bits)}"] if block_bits else []
    if block:
        df = df.withColumn(*block, shiftright(position_col, block_bits[0]))
        block_aggs = df.groupBy(*keys, *block).agg(
            *(agg_fn(name).alias(name) for name in columns)
        )
        seeds = prefix_scan(
            block_aggs, keys, *block, agg_fn, columns, block_bits[1:]
        ).select(
            *keys,
            *block,
            *(col(f"{name}_before").alias(name) for name in columns),
            *(f"{name}_total" for name in columns),
        )
        df = stack([df, seeds])

    window = Window.partitionBy(*keys, *block).orderBy(asc_nulls_first(position_col))
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    results = {}
    for name in columns:
        total = f"{name}_total"
        results[f"{name}_before"] = agg_fn(name).over(preceding)
        results[total] = (
            first(total).over(preceding) if block else agg_fn(name).over(unbounded)
        )
    return df.withColumns(results).filter(col(position_col).isNotNull()).drop(*block)


def _select_block_bits(
    min_position: int | None, max_position: int | None
) -> Sequence[int]:
    """Return the shortest prefix of `BLOCK_BITS` that keeps the top-level window small."""
    span_bits = (
        0 if min_position is None else (max_position - min_position).bit_length()
    )
    top_bits = 64 - sum(BLOCK_BITS)
    prefixes = (BLOCK_BITS[:n] for n in range(1, len(BLOCK_BITS) + 1))
    return next(levels for levels in prefixes if sum(levels) + top_bits >= span_bits)


def find_fill_sources(
    df: DataFrame,
    column: str,
    position_col: str,
    *,
    keys: Sequence[str] = (),
    details: Sequence[str] = (),
    span: Span | None = None,
) -> DataFrame:
    """Return rows where `column` is null, each with its key's last preceding non-null row.

    The source row is added as `donor`, a struct of `position_col`, `column` and `details`; its
    other non-key columns are not shuffled. Without `keys`, the whole table is one sequence. With
    `keys`, only hot keys are split into blocks and the rest use a single window. Pass the position
    bounds as `span` to avoid an extra scan.
    """
    is_missing = col(column).isNull()
    source = struct(position_col, column, *details).alias("_offer")
    merged = stack(
        [
            df.filter(is_missing),
            df.filter(~is_missing).select(*keys, position_col, source),
        ]
    )

    def add_latest_source(subset_df: DataFrame, block_bits: Sequence[int]) -> DataFrame:
        return prefix_scan(subset_df, keys, position_col, F.max, ["_offer"], block_bits)

    levels = _select_block_bits(
        *span or df.agg(F.min(position_col), F.max(position_col)).first()
    )
    if keys:
        merged = KeySalter(df, keys).count(merged)
        is_hot = col(SALT_COUNT_COLUMN) > 1
        hot_df = merged.filter(is_hot)
        non_hot_df = merged.filter(~is_hot)
        scanned_df = stack(
            [add_latest_source(hot_df, levels), add_latest_source(non_hot_df, ())]
        )
    else:
        scanned_df = add_latest_source(merged, levels)
    return (
        scanned_df.filter(col("_offer").isNull())
        .withColumnRenamed("_offer_before", "donor")
        .drop("_offer", "_offer_total", SALT_COUNT_COLUMN)
    )


def forward_fill(
    df: DataFrame,
    column: str,
    position_col: str,
    *,
    keys: Sequence[str] = (),
    span: Span | None = None,
) -> DataFrame:
    """Replace each null in `column` with the last preceding non-null value for the same key.

    The filled rows are materialized, so rereading the result needs no shuffle.
    """
    gaps = find_fill_sources(df, column, position_col, keys=keys, span=span)
    filled = materialize(
        gaps.withColumn(column, col("donor")[column]).drop("donor"), "filled"
    )
    return df.filter(col(column).isNotNull()).unionByName(filled)
