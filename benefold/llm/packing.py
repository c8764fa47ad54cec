"""Bin packing of document chunks into training sequences, with a per-partition optimality check.

Packing uses only lengths, so token data is not shuffled. A partition whose sequence count equals
its lower bound is optimal and final. The remaining partitions are paired and repacked together.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from benefold.llm.bins import (
    best_fit_decreasing,
    lower_bound,
    offsets_in_bins,
    repack_bins,
)
from benefold.llm.columns import digest, unpack_row, pack_row
from benefold.llm.ordering import number_duplicates
from benefold.operators.joins import stack
from benefold.operators.skew import lookup_join, salted_join
from benefold.sources.scratch import materialize

_RESULT_COLUMNS = ("sequence_id", "offset", "partition", "n_sequences", "lower_bound")
# Partitions are paired within groups of this size to avoid a global window.
_PAIRING_GROUP = 4096


def _build_placement_table(
    chunks: pa.Table, bins: np.ndarray, partition: int, capacity: int
) -> pa.Table:
    sizes = chunks["length"].to_numpy()
    used_bins, bins = np.unique(bins, return_inverse=True)
    partition_stats = partition, len(used_bins), lower_bound(sizes, capacity)
    result_arrays = [
        (partition << 32) + bins,
        offsets_in_bins(sizes, bins),
        *(np.full(len(sizes), value) for value in partition_stats),
    ]
    passthrough_columns = {name: chunks[name] for name in ("row", "length", "draw")}
    return pa.table(
        passthrough_columns | dict(zip(_RESULT_COLUMNS, result_arrays, strict=True))
    )


def _pack_partition(chunks: pa.Table, capacity: int) -> pa.Table:
    chunks = chunks.sort_by("draw")
    bins = best_fit_decreasing(chunks["length"].to_numpy(), capacity)
    return _build_placement_table(
        chunks, bins, chunks["partition"][0].as_py(), capacity
    )


def _repack_partition_pair(chunks: pa.Table, capacity: int) -> pa.Table:
    """Repack two partitions, assigning the fullest sequences to one and the rest to the other.

    The first is then likely to reach its lower bound, and the unused capacity carries over to the
    next exchange round.
    """
    partitions = sorted(chunks["partition"].unique().to_pylist())
    chunks = chunks.sort_by("draw")
    sizes = chunks["length"].to_numpy()
    previous_bins = np.unique(chunks["sequence_id"].to_numpy(), return_inverse=True)[1]
    bins = repack_bins(sizes, previous_bins, capacity)
    fullest_first = np.argsort(-np.bincount(bins, sizes), kind="stable")
    counts = np.bincount(bins)[fullest_first]
    bin_to_partition = np.empty_like(counts)
    bin_to_partition[fullest_first] = (
        (np.cumsum(counts) - counts) * len(partitions) // len(sizes)
    )
    masks = {
        partition: bin_to_partition[bins] == i for i, partition in enumerate(partitions)
    }
    return pa.concat_tables(
        _build_placement_table(chunks.filter(mask), bins[mask], partition, capacity)
        for partition, mask in masks.items()
        if mask.any()
    )


def pack(
    chunks_df: DataFrame,
    capacity: int,
    partition_size: int = 16_384,
    max_exchanges: int = 3,
) -> DataFrame:
    """Assign each row of `length` tokens an `offset` in a sequence of at most `capacity` tokens.

    Also adds or replaces `sequence_id`, `partition`, and that partition's `n_sequences` and
    `lower_bound`. Other columns pass through and should be narrow. Duplicate rows are packed
    separately, and ties are broken by row hash, so the result is deterministic. Rows with a null
    or zero length are dropped; a length above `capacity` raises ValueError. Empty input produces
    empty output.
    """
    length = col("length").cast("bigint")
    numbered_df = number_duplicates(
        chunks_df.filter(length > 0).select(pack_row(), length)
    )
    n_chunks, max_length = numbered_df.agg(count("*"), F.max("length")).first()
    if n_chunks and max_length > capacity:
        raise ValueError(
            f"a piece of {max_length} tokens does not fit a sequence of {capacity}"
        )
    n_partitions = max(1, math.ceil(n_chunks / partition_size))
    hashed_df = numbered_df.select(
        "row", "length", xxhash64(to_json("row"), "copy").alias("draw")
    )
    result_schema = StructType.fromDDL(
        ", ".join(f"`{name}` bigint" for name in _RESULT_COLUMNS)
    )
    schema = StructType([*hashed_df.schema, *result_schema])
    packed_df = (
        hashed_df.withColumn("partition", pmod("draw", lit(n_partitions)))
        .groupBy("partition")
        .applyInArrow(lambda table: _pack_partition(table, capacity), schema)
    )

    optimal_dfs = []
    exceeds_bound = col("n_sequences") > col("lower_bound")
    for round_index in range(max_exchanges):
        packed_df = materialize(packed_df, "packing")
        pending_partitions_df = (
            packed_df.filter(exceeds_bound).select("partition").distinct()
        )
        if pending_partitions_df.count() < 2:
            break
        group_id = floor(col("partition") / _PAIRING_GROUP)
        window = Window.partitionBy(group_id).orderBy(
            xxhash64("partition", lit(round_index))
        )
        pair_id = group_id * _PAIRING_GROUP + floor((row_number().over(window) - 1) / 2)
        pairs_df = pending_partitions_df.withColumn("pair", pair_id)
        optimal_dfs.append(packed_df.filter(~exceeds_bound))
        packed_df = (
            lookup_join(packed_df, pairs_df, ["partition"], "inner", by=["draw"])
            .groupBy("pair")
            .applyInArrow(lambda table: _repack_partition_pair(table, capacity), schema)
        )

    return unpack_row(
        stack([*optimal_dfs, packed_df]),
        **{name: col(name) for name in _RESULT_COLUMNS},
    )


def packed_sequences(chunks_df: DataFrame, capacity: int) -> DataFrame:
    """Build training sequences (`sequence_id`, `ids`) from the output of `token_pieces`."""
    keyed_df = materialize(
        chunks_df.select(digest(col("ids")).alias("key"), "length", "ids"), "pieces"
    )
    packed_df = pack(keyed_df.select("key", "length"), capacity).select(
        "key", "sequence_id", "offset"
    )
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        sorted_chunks, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        salted_join(
            packed_df, keyed_df.select("key", "ids").distinct(), ["key"], "inner"
        )
        .groupBy("sequence_id")
        .agg(concatenated_ids.alias("ids"))
    )
