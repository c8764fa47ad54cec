"""Sharding by jump consistent hashing.

The shard depends only on the key and the shard count, so there is no hash ring or lookup table to
maintain. Adding a shard moves only the keys assigned to the new shard. See Lamping and Veach, "A
fast, minimal memory, consistent hash algorithm" (2014).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    pmod,
    row_number,
    to_json,
    xxhash64,
)

from benefold.llm.columns import unpack_row, pack_row
from benefold.llm.ordering import number_duplicates
from benefold.operators.skew import lookup_join
from benefold.sources.scratch import materialize

# The multiplier of the linear congruential generator in the published algorithm.
_MULTIPLIER = np.uint64(2862933555777941757)
# Maximum parallelism for numbering the rows of one shard. Changing it changes slot assignments.
BUCKETS_PER_SHARD = 1024


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Compute the shard for each 64-bit key in about ln(n_shards) iterations."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while active_indices.size:
        state = state * _MULTIPLIER + 1
        next_shards = (shards[active_indices] + 1) * (2**31 / ((state >> 33) + 1))
        in_range = next_shards < n_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the zero-based shard for a stable key of any type. Null is a valid key."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), n_shards))

    return jump_hash_udf(xxhash64(key))


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and its position within that shard (`slot`).

    Slots are consecutive from 0, in a deterministic pseudo-random order. Rows with the same key,
    including null, share a shard; duplicate rows get distinct slots. Existing `shard` and `slot`
    columns are replaced, and all others pass through regardless of type. Empty input produces
    empty output.
    """
    numbered_df = number_duplicates(
        df.select(pack_row(), shard_for_key(key, n_shards).alias("shard"))
    )
    bucketed_df = numbered_df.withColumn(
        "draw", xxhash64(to_json("row"), "copy")
    ).withColumn("lane", pmod("draw", lit(BUCKETS_PER_SHARD)))
    bucket_sizes_df = materialize(bucketed_df.groupBy("shard", "lane").count(), "lanes")
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("lane")) - col(
        "count"
    )
    offsets_df = bucket_sizes_df.select("shard", "lane", offset.alias("start"))
    bucket_window = Window.partitionBy("shard", "lane").orderBy("draw")
    slot = col("start") + row_number().over(bucket_window) - 1
    joined_df = lookup_join(
        bucketed_df,
        offsets_df,
        ["shard", "lane"],
        census=bucket_sizes_df,
        weight="count",
        by=["draw"],
    )
    return unpack_row(
        joined_df.withColumn("slot", slot), shard=col("shard"), slot=col("slot")
    )


def find_rows_to_reshard(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when `n_shards` grows to `new_n_shards`, with their new `shard`."""
    return df.withColumn("shard", shard_for_key(key, new_n_shards)).filter(
        col("shard") >= n_shards
    )


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write `df` as Parquet partitioned by shard. Large shards are split across multiple tasks."""
    sharded_df = df.withColumn("shard", shard_for_key(key, n_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
