"""Data skew mitigation by salting hot keys across tasks.

A key with more than `ROWS_PER_LANE` rows is split into salt buckets of about that size. The choice
of keys to salt affects only load balancing, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from benefold.operators.joins import join_null_safe

ROWS_PER_LANE = 50_000
# Caps the broadcast list of hot keys. Any key beyond the cap has under 0.01% of the rows and is
# left unsalted.
MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 50_000
MAX_BROADCAST_ROWS = 200_000

SALT_COLUMN = "_lane"
SALT_COUNT_COLUMN = "_lanes"


class KeySalter:
    """Assigns salt buckets to keys based on their row counts in `census`.

    If `census` is pre-aggregated, `weight` names the column that holds the original row counts.
    """

    def __init__(
        self, census: DataFrame, keys: Sequence[str], weight: str | None = None
    ):
        self._key_hash = xxhash64(*keys)
        salt_count = least(ceil(col("count") / ROWS_PER_LANE), lit(MAX_SALT_BUCKETS))
        self._hot = broadcast(
            census.groupBy(self._key_hash.alias("_key_hash"))
            .agg(F.sum(weight or lit(1)).alias("count"))
            .filter(col("count") > ROWS_PER_LANE)
            .orderBy(desc("count"), "_key_hash")
            .limit(MAX_HOT_KEYS)
            .select("_key_hash", salt_count.alias(SALT_COUNT_COLUMN))
        )

    def count(self, df: DataFrame) -> DataFrame:
        """Add `SALT_COUNT_COLUMN`, the number of salt buckets per key: 1 unless the key is hot."""
        return (
            df.withColumn("_key_hash", self._key_hash)
            .join(self._hot, "_key_hash", "left")
            .withColumn(SALT_COUNT_COLUMN, coalesce(SALT_COUNT_COLUMN, lit(1)))
            .drop("_key_hash")
        )

    def assign(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Add `SALT_COLUMN`, hashed from the `by` columns so task retries are deterministic."""
        salt_count = col(SALT_COUNT_COLUMN)
        salt = when(salt_count > 1, pmod(xxhash64(*by), salt_count)).otherwise(0)
        return self.count(df).withColumn(SALT_COLUMN, salt).drop(SALT_COUNT_COLUMN)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every `SALT_COLUMN` value of its key."""
        salts = explode(sequence(lit(0), col(SALT_COUNT_COLUMN) - 1))
        return self.count(df).withColumn(SALT_COLUMN, salts).drop(SALT_COUNT_COLUMN)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    return (
        join_null_safe(left, right, keys, how)
        if null_safe
        else left.join(right, [*keys], how)
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    census: DataFrame | None = None,
    weight: str | None = None,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Join `facts` to a `dimension` of any size, salting hot keys to spread them across tasks.

    Hot keys are detected from `census`, which may be a cheaper table with the same keys as `facts`.
    `by` names the columns that distinguish fact rows within a key; it defaults to all columns.
    """
    salter = KeySalter(facts if census is None else census, keys, weight)
    left = salter.assign(facts, by or ["*"])
    right = salter.replicate(dimension)
    return _join(left, right, [*keys, SALT_COLUMN], how, null_safe).drop(SALT_COLUMN)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    census: DataFrame | None = None,
    weight: str | None = None,
    by: Sequence[str] | None = None,
    has_copies: bool = False,
) -> DataFrame:
    """Join `facts` to `lookup` with a broadcast join if it is small, otherwise with `salted_join`.

    `lookup` should be cheap to count. Duplicate fact rows would hash to the same salt bucket; set
    `has_copies` to deduplicate them before a salted join and restore them afterwards.
    """
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return _join(facts, broadcast(lookup), keys, how, null_safe)
    if has_copies:
        facts = facts.groupBy(facts.columns).agg(F.count("*").alias("_copies"))
    joined = salted_join(
        facts,
        lookup,
        keys,
        how,
        null_safe=null_safe,
        census=census,
        weight=weight,
        by=by,
    )
    return repeat_rows(joined, "_copies") if has_copies else joined


def broadcast_if_small(df: DataFrame, n_source_rows: int) -> DataFrame:
    """Add a broadcast hint if `df` was built from at most `MAX_BROADCAST_ROWS` source rows."""
    return broadcast(df) if n_source_rows <= MAX_BROADCAST_ROWS else df


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repeat_rows(df: DataFrame, count_col: str, number: str | None = None) -> DataFrame:
    """Repeat each row `count_col` times; `number` optionally names a zero-based copy index column.

    Rows with small counts are exploded in place. Only large counts are chunked and shuffled, with
    an explicit partition count because Spark would size partitions from the unexploded rows.
    """
    count = col(count_col).cast("bigint")
    small_df = df.filter(count.between(1, ROWS_PER_LANE)).withColumn("_offset", lit(0))
    offsets = sequence(lit(0), count - 1, lit(ROWS_PER_LANE))
    large_df = df.filter(count > ROWS_PER_LANE).withColumn("_offset", explode(offsets))
    chunks_df = large_df.repartition(
        shuffle_partitions(df), to_json(struct(*large_df.columns))
    )
    last_index = least(count, col("_offset") + ROWS_PER_LANE) - 1
    return (
        small_df.unionByName(chunks_df)
        .withColumn(number or "_copy", explode(sequence("_offset", last_index)))
        .drop(count_col, "_offset", "_copy")
    )


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by a unique `key` ahead of costly work if cores outnumber its files."""
    cores = _default_parallelism(df)
    return df.repartition(cores, key) if len(df.inputFiles()) < cores else df
