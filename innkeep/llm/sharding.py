"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards. Growing from `n` to `n + 1` shards
moves about `1 / (n + 1)` of the rows, all of them to the new shard.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.llm.rows import column
from innkeep.operators.ordered import running_row_number, with_running_aggregates

# Multiplier of the linear congruential generator used by jump consistent hashing.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key: its last pseudo-random jump below `num_shards`."""
    states = keys.view(np.uint64)
    active_indices = np.arange(len(keys))
    shard_ids = np.zeros(len(keys), np.int32)
    while len(active_indices):
        states = states * _LCG_MULTIPLIER + np.uint64(1)
        next_shards = (shard_ids[active_indices] + 1) * (2.0**31 / ((states >> 33) + 1))
        in_range = next_shards < num_shards
        states = states[in_range]
        active_indices = active_indices[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def compute_shard_id(key: Column, num_shards: int) -> Column:
    """Return a key's 0-based shard id. Keys are hashed as strings, so type widening moves no rows."""
    if not 0 < num_shards < 2**31:
        raise ValueError("shards must be a positive 32-bit integer")

    @F.arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(np.asarray(hashes), num_shards))

    return jump_hash_udf(F.xxhash64(key.cast("string")))


def assign_shards(
    df: DataFrame, num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous 0-based index within the shard.

    Slots follow a deterministic pseudo-random order, and no rows are dropped. Rows with the same
    key, including null, share a shard and get adjacent slots, ordered by a content hash. Existing
    `shard` and `slot` columns are replaced, and other columns of any type pass through. Numbering
    a large shard is distributed across multiple tasks.
    """
    fields = [
        (name, dtype)
        for name, dtype in df.dtypes
        if name.lower() not in ("shard", "slot")
    ]
    hashable_cols = [
        column(name)
        for name, dtype in fields
        if "map<" not in dtype and "variant" not in dtype
    ]
    sharded_df = df.select(
        *(column(name).alias(f"given_{i}") for i, (name, _) in enumerate(fields)),
        compute_shard_id(column(key_column), num_shards).alias("shard"),
        F.xxhash64(F.lit("slot"), column(key_column).cast("string")).alias("draw"),
        F.xxhash64(F.lit("tie"), *hashable_cols).alias("tie"),
    )
    numbered_df = with_running_aggregates(
        sharded_df, ["shard"], ["draw", "tie"], number=running_row_number()
    )
    passthrough_cols = (
        F.col(f"given_{i}").alias(name) for i, (name, _) in enumerate(fields)
    )
    return numbered_df.select(
        *passthrough_cols, "shard", (F.col("number") - 1).alias("slot")
    )


def write_shards(
    df: DataFrame, path: str | os.PathLike, num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Write the `assign_shards` output to a new path, partitioned by `shard`, and read it back."""
    sharded_df = assign_shards(df, num_shards, key_column)
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.parquet(os.fspath(path), partitionBy="shard")
    return df.sparkSession.read.schema(sharded_df.schema).parquet(os.fspath(path))


def find_resharded_rows(
    df: DataFrame, old_num_shards: int, new_num_shards: int, key_column: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes, with `from_shard` and `to_shard`."""
    key = column(key_column)
    shard_cols = {
        "from_shard": compute_shard_id(key, old_num_shards),
        "to_shard": compute_shard_id(key, new_num_shards),
    }
    return df.withColumns(shard_cols).filter("from_shard != to_shard")
