"""Test jump consistent hashing and row numbering within shards."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from innkeep.llm.sharding import (
    assign_shards,
    jump_hash,
    find_resharded_rows,
    write_shards,
)
from tests.llm.corpus import ODD_TEXTS, make_df, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows

ROWS = [(n * 24, f"text {n}") for n in range(1500)]
ROWS += [(7, f"hot {n % 400}") for n in range(800)] + [
    (None, text) for text in ODD_TEXTS
]


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(1, 2**31 - 1))
def test_jump_hash_matches_reference(keys, num_shards):
    expected = [reference_jump_hash(key % 2**64, num_shards) for key in keys]
    assert list(jump_hash(np.array(keys, np.int64), num_shards)) == expected


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    keys_df = spark.range(50_000).toDF("doc_id")
    moved_counts = dict(
        find_resharded_rows(keys_df, 23, 25).groupBy("to_shard").count().collect()
    )
    assert moved_counts == {
        23: pytest.approx(2000, rel=0.1),
        24: pytest.approx(2000, rel=0.1),
    }


@pytest.mark.usefixtures("either_scale")
def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    sharded_dfs = (assign_shards(make_df(spark, ROWS, partitions=n), 5) for n in (1, 7))
    first, second = (
        collect_rows(df, "doc_id", "text", "shard", "slot") for df in sharded_dfs
    )
    assert_same_rows(first, second)
    assert_same_rows((row[:2] for row in first), ROWS)
    assert len({(key, shard) for key, _, shard, _ in first}) == len(
        {key for key, _ in ROWS}
    )
    slots_by_shard = defaultdict(list)
    for *_, shard, slot in first:
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(5))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_writes_one_partition_directory_per_shard(spark, target):
    docs = with_conflicting_columns(
        make_df(spark, ROWS), "Shard", "slot", "draw", "number", "given_0"
    )
    written_df = write_shards(docs.selectExpr("*", "map(1, 2) AS extra"), target, 3)
    assert sorted(path.name for path in target.glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    expected = [(*row, "clash", "clash") for row in ROWS]
    assert_same_rows(
        collect_rows(written_df, "doc_id", "text", "draw", "number"), expected
    )
