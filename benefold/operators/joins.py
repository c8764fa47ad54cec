"""Join and union helpers that Spark does not provide as built-ins."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lit, struct


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null.

    A union followed by a group-by on the join key joins any number of tables in one shuffle, with
    map-side partial aggregation and null-safe key matching.
    """
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def stack_named(
    dfs: Mapping[str, DataFrame], source_col: str, columns: Sequence[str]
) -> DataFrame:
    """Union the `columns` of all `dfs`, recording each row's source name in `source_col`."""
    return stack(
        df.select(lit(name).alias(source_col), *columns) for name, df in dfs.items()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_as_of(
    facts: DataFrame, changes: DataFrame, keys: Sequence[str], day_col: str
) -> DataFrame:
    """As-of join each fact to the latest change for its key on or before its `day_col`.

    Both sides must be aggregated to one row per key and day. They are then unioned and sorted, so
    the number of calendar days bounds each window partition. Key matching is null-safe.
    """
    value_cols = [name for name in changes.columns if name not in (*keys, day_col)]
    merged = stack(
        [facts, changes.select(*keys, day_col, struct(*value_cols).alias("_change"))]
    )
    is_fact = col("_change").isNull()
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(day_col, is_fact)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        merged.withColumn(
            "_latest", last("_change", ignorenulls=True).over(cumulative_window)
        )
        .filter(is_fact)
        .select(*facts.columns, "_latest.*")
    )
