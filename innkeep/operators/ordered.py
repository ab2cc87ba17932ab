"""Skew-tolerant running aggregates and as-of joins that spread a hot key across many tasks.

A regular window sorts all rows of a key in a single task. Here, a hot key is split into chunks at
sampled boundaries. Each chunk is its own window partition, and its results are merged with the
aggregate of all preceding chunks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.operators.frames import union_all
from innkeep.operators.skew import (
    array_literal,
    find_hot_keys,
    is_tiny,
    key_hash,
    materialize_if_large,
)

SAMPLES_PER_CHUNK = 4


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over a key's rows, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    own_row: bool = True


def total(value: Column) -> RunningAggregate:
    """Return the running sum of `value`, including the current row."""
    return RunningAggregate(value, F.sum, lambda a, b: F.coalesce(a + b, a, b))


def running_row_number() -> RunningAggregate:
    """Return the 1-based row number within each key."""
    return total(F.lit(1))


def running_max(value: Column, own_row: bool = True) -> RunningAggregate:
    """Return the running maximum of `value`.

    For a struct whose first field is the sort key, this is the latest value.
    """
    return RunningAggregate(value, F.max, F.greatest, own_row)


def lowest(value: Column, own_row: bool = True) -> RunningAggregate:
    """Return the running minimum of `value`."""
    return RunningAggregate(value, F.min, F.least, own_row)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    like: DataFrame | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate, partitioned by `keys` in ascending `order_by` order.

    The `order_by` columns must be non-null integers and should rarely tie within a key. A large
    input is scanned three times, so materialize it first if it is expensive to compute.
    Alternatively, pass as `like` a cheap subset that contains all hot keys: the full input is then
    materialized only if hot keys are found in that subset.
    """
    order_by = [
        (F.col(col) if isinstance(col, str) else col).cast("bigint") for col in order_by
    ]
    sample_source = rows if like is None else like
    hot_keys = (
        {} if is_tiny(sample_source) else find_hot_keys(sample_source, keys, order_by)
    )
    if not hot_keys:
        return rows.withColumns(_build_window_columns(keys, order_by, aggregates))

    rows = rows if like is None else materialize_if_large(rows)
    is_hot = key_hash(keys).isin(list(hot_keys))
    chunk_id = _piece(hot_keys, F.array(key_hash(keys), *order_by))
    rows = rows.withColumn("_piece", F.when(is_hot, chunk_id).otherwise(0))
    # Joining on a struct of the keys makes the join null-safe. `prefixes` is safe to broadcast: it
    # has one row per chunk, and there are fewer chunks than sampled rows.
    key_struct = F.struct(*keys).alias("_key")
    prefixes = _compute_chunk_prefixes(rows.filter(is_hot), keys, aggregates)
    prefixes = prefixes.select(key_struct, "_piece", "_carried")
    merged_cols = {
        name: agg.merge(F.col(name), F.col("_carried")[name])
        for name, agg in aggregates.items()
    }
    return (
        rows.withColumns(_build_window_columns([*keys, "_piece"], order_by, aggregates))
        .select("*", key_struct)
        .join(F.broadcast(prefixes), ["_key", "_piece"], "left")
        .withColumns(merged_cols)
        .drop("_key", "_piece", "_carried")
    )


def as_of_join(
    entries: DataFrame, events: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add to each entry the latest event with the same key and a lower `entry_id`.

    The event is stored as the struct `output_col`. Both sides are unioned and sorted rather than
    joined, which avoids producing every entry-event pair.
    """
    payload_cols = [
        column for column in events.columns if column not in (*keys, "entry_id")
    ]
    event_structs = events.dropna(subset=list(keys)).select(
        *keys, "entry_id", F.struct("entry_id", *payload_cols).alias("_event")
    )
    is_event = F.col("_event").isNotNull()
    combined_df = with_running_aggregates(
        union_all([entries, event_structs]),
        keys,
        ["entry_id", is_event],
        **{output_col: running_max(F.col("_event"))},
    )
    return combined_df.filter(~is_event).drop("_event")


def _build_window_columns(
    keys: Sequence[str],
    order_by: Sequence[Column],
    aggregates: dict[str, RunningAggregate],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return {
        name: agg.aggregate(agg.value).over(
            window.rowsBetween(Window.unboundedPreceding, 0 if agg.own_row else -1)
        )
        for name, agg in aggregates.items()
    }


def _compute_chunk_prefixes(
    rows: DataFrame, keys: Sequence[str], aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """For each chunk, aggregate all preceding chunks of the same key into the struct `_carried`."""
    chunk_aggregates = rows.groupBy("_piece", *keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    prior_chunks = (
        Window.partitionBy(*keys)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_cols = (
        agg.aggregate(F.col(name)).over(prior_chunks).alias(name)
        for name, agg in aggregates.items()
    )
    return chunk_aggregates.withColumn("_carried", F.struct(*prefix_cols))


def _piece(hot_keys: dict[int, list[list[int]]], sort_key: Column) -> Column:
    """Return the chunk id: the number of boundaries at or before `sort_key`, by binary search.

    `sort_key` is an array of the key hash followed by the ordering values.
    """
    samples = sorted(
        [key, *position]
        for key, positions in hot_keys.items()
        for position in positions
    )
    boundaries = samples[::SAMPLES_PER_CHUNK]
    boundary_array = array_literal(boundaries, "array<array<bigint>>")
    strides = [1 << bit for bit in reversed(range(len(boundaries).bit_length()))]

    def bisect_step(offset: Column, stride: Column) -> Column:
        can_advance = F.get(boundary_array, offset + stride - 1) <= sort_key
        return F.when(can_advance, offset + stride).otherwise(offset)

    return F.aggregate(array_literal(strides, "array<int>"), F.lit(0), bisect_step)
