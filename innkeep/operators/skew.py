"""Input size estimation and hot key detection for handling data skew."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.sources.scratch import materialize

SAMPLES_PER_PARTITION = 16
MIN_SAMPLES = 256
MAX_SAMPLES = 32_768
# A key sampled this many times fills about half of an average shuffle partition on its own.
HOT_KEY_MIN_SAMPLES = 8

HotKeys = dict[int, list[list[int]]]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution coalesces them."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(df: DataFrame, share: float = 1.0) -> bool:
    """Return whether the combined inputs of `df` fit within `share` of the broadcast threshold.

    This sums actual file sizes, whereas Spark's own estimate multiplies them at every join. Returns
    False if an input's size is unknown or broadcast joins are disabled.
    """
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    remaining_bytes = share * sql_conf.autoBroadcastJoinThreshold()
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves().iterator()
    while remaining_bytes >= 0 and leaf_nodes.hasNext():
        remaining_bytes -= leaf_nodes.next().computeStats().sizeInBytes()
    return remaining_bytes >= 0


def is_tiny(df: DataFrame) -> bool:
    """Return whether `df` is so small that a pass to profile it would cost more than it saves."""
    return is_small(df, share=0.1)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Prepare `df` for reuse: materialize it if large, otherwise let each consumer recompute it."""
    return df if is_small(df) else materialize(df)


def array_literal(values: list, data_type: str) -> Column:
    """Build a single array literal from a list. `F.lit` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> HotKeys:
    """Sample `df` and map each hot key's `key_hash` to its sampled `order_by` values.

    One row is sampled from each of a fixed number of random buckets, which takes a single pass
    and needs no row count. The sample only affects how work is partitioned, never the results.
    """
    return _select_hot_keys(_sample_rows(df, [key_hash(keys), *order_by]))


def find_hot_keys_by_column(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, HotKeys]:
    """Find the hot keys of each column, as `find_hot_keys` does, in a single pass over `df`."""
    sample = _sample_rows(df, [key_hash([column]) for column in columns])
    return {
        column: _select_hot_keys([row[i]] for row in sample)
        for i, column in enumerate(columns)
    }


def _sample_rows(df: DataFrame, columns: Sequence[Column]) -> list[Sequence[int]]:
    target_size = SAMPLES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    num_buckets = min(max(target_size, MIN_SAMPLES), MAX_SAMPLES)
    value_cols = {f"value_{i}": col for i, col in enumerate(columns)}
    randomized_df = df.select(
        F.rand(seed=0).alias("draw"),
        *(col.alias(name) for name, col in value_cols.items()),
    )
    sample_df = randomized_df.groupBy(F.floor(F.col("draw") * num_buckets)).agg(
        *(F.min_by(name, "draw") for name in value_cols)
    )
    return [row[1:] for row in sample_df.collect()]


def _select_hot_keys(sample: Iterable[Sequence[int]]) -> HotKeys:
    positions_by_key = defaultdict(list)
    for key, *position in sample:
        positions_by_key[key].append(position)
    return {
        key: positions
        for key, positions in positions_by_key.items()
        if len(positions) >= HOT_KEY_MIN_SAMPLES
    }
