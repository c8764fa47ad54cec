from collections import defaultdict

import numpy as np
import pytest

from benefold.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import documents, edge_case_rows, with_clashing_columns
from tests.support import assert_rows, rows


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


KEYS = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000)


@pytest.mark.parametrize("n_shards", [1, 2, 24, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(n_shards):
    expected = [
        reference_jump_hash(key % 2**64, n_shards) for key in KEYS[:500].tolist()
    ]
    assert jump_hash(KEYS[:500], n_shards).tolist() == expected


def test_adding_shard_stays_balanced_and_moves_keys_only_to_new_shard():
    before = jump_hash(KEYS, 24)
    after = jump_hash(KEYS, 25)
    assert set(after[before != after]) == {24}
    assert np.bincount(after) == pytest.approx(len(KEYS) / 25, rel=0.15)


def test_slots_are_contiguous_with_edge_cases_and_hot_key(spark):
    df = documents(
        spark, edge_case_rows() + [(7, "hot")] * 200 + [(n, "a") for n in range(400)]
    )
    result_df = assign_shards(with_clashing_columns(df), 5)
    slots = defaultdict(list)
    shards = defaultdict(set)
    for doc_id, shard, slot, extra in rows(
        result_df.select("doc_id", "shard", "slot", "lane")
    ):
        slots[shard].append(slot)
        shards[doc_id].add(shard)
        assert extra == "extra"
    assert sum(map(len, slots.values())) == df.count()
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert set(slots) == set(range(5)) and all(
        len(doc_shards) == 1 for doc_shards in shards.values()
    )


def test_slots_are_independent_of_partitioning(spark):
    df = documents(spark, [(i % 50, str(i)) for i in range(200)])
    assert_rows(assign_shards(df.repartition(5), 3), assign_shards(df, 3))


def test_writes_shards_and_finds_rows_to_reshard(spark, tmp_path):
    df = documents(spark, [(i, "text") for i in range(300)])
    write_shards(df, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df, df.withColumn("shard", shard_for_key("doc_id", 4)))
    reassigned_df = df.filter(shard_for_key("doc_id", 4) != shard_for_key("doc_id", 6))
    assert_rows(find_rows_to_reshard(df, 4, 6).drop("shard"), reassigned_df)


def test_empty_table_and_zero_shards(spark):
    assert assign_shards(documents(spark, []), 3).count() == 0
    with pytest.raises(ValueError):
        shard_for_key("doc_id", 0)
