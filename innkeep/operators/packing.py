"""Interval partitioning: pack periods into the fewest slots without loading a pool into one task.

Rank a pool's periods by start date, and separately by end date. With `k` slots, the first `k`
periods each open a slot, and period `k + j` reuses the slot of the `j`-th period to end, which is
free by then because at most `k` periods overlap. Periods with the same dates are interchangeable,
so both rankings can be derived from a table of counts whose size is bounded by the number of date
ranges. Given that table, each task can compute any range of slots independently.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.operators.ordered import running_row_number, with_running_aggregates
from innkeep.operators.skew import materialize_if_large, get_shuffle_partitions

SLOTS_PER_TASK = 8192


def assign_slots(
    periods: DataFrame, pool_col: str, slots_per_task: int = SLOTS_PER_TASK
) -> DataFrame:
    """Add `slots`, the minimum number of slots the pool needs, and each period's 1-based `slot`.

    Periods run from `first_day` to `last_day` inclusive. All other columns, including `pool_col`,
    must be integers that together identify the period.
    """
    periods = materialize_if_large(periods)
    group_cols = [pool_col, "first_day", "last_day"]
    id_cols = [column for column in periods.columns if column not in group_cols]
    counts = materialize_if_large(
        periods.groupBy(*group_cols).agg(F.count("*").alias("periods"))
    )

    deltas = counts.selectExpr(
        pool_col,
        "stack(2, first_day, periods, date_add(last_day, 1), -periods) AS (day, step)",
    )
    occupancy = F.sum("step").over(Window.partitionBy(pool_col).orderBy("day"))
    peak_occupancy = (
        deltas.groupBy(pool_col, "day")
        .agg(F.sum("step").alias("step"))
        .withColumn("load", occupancy)
        .groupBy(pool_col)
        .agg(F.max("load").alias("slots"))
    )

    # Both stages below fan out rows, so fix the partition count to stop AQE from coalescing them.
    num_partitions = get_shuffle_partitions(periods.sparkSession)
    range_starts = F.sequence(F.lit(0), F.col("slots") - 1, F.lit(slots_per_task))
    assignments = (
        counts.join(peak_occupancy, pool_col)
        .repartition(num_partitions, *group_cols)
        .withColumn("from_slot", F.explode(range_starts))
        .withColumn("to_slot", F.least(F.col("from_slot") + slots_per_task, "slots"))
        .repartition(num_partitions, pool_col, "from_slot")
        .groupBy(pool_col, "from_slot")
        .applyInArrow(
            _trace_slots,
            f"{pool_col} bigint, first_day date, last_day date, slots bigint, turn bigint, slot bigint",
        )
    )
    numbered = with_running_aggregates(
        periods, group_cols, id_cols, turn=running_row_number()
    )
    return numbered.join(assignments, [*group_cols, "turn"]).drop("turn")


def _trace_slots(counts: pa.Table) -> pa.Table:
    """Compute the periods assigned to a range of slots in one pool.

    Each period is identified by its dates and `turn`, its row number among periods with those dates.
    """
    counts = counts.sort_by([("first_day", "ascending"), ("last_day", "ascending")])
    group_sizes = counts["periods"].to_numpy()
    start_offsets = group_sizes.cumsum() - group_sizes
    end_order = np.argsort(counts["last_day"].to_numpy(), kind="stable")
    end_offsets = np.empty_like(group_sizes)
    end_offsets[end_order] = group_sizes[end_order].cumsum() - group_sizes[end_order]

    num_slots = counts["slots"][0].as_py()
    num_periods = group_sizes.sum()
    slot_idx = np.arange(counts["from_slot"][0].as_py(), counts["to_slot"][0].as_py())
    period_idx, assignments = slot_idx, []
    while slot_idx.size:
        group_idx = np.searchsorted(start_offsets, period_idx, side="right") - 1
        rank_in_group = period_idx - start_offsets[group_idx]
        assignments.append((group_idx, rank_in_group + 1, slot_idx + 1))
        period_idx = end_offsets[group_idx] + rank_in_group + num_slots
        slot_idx = slot_idx[period_idx < num_periods]
        period_idx = period_idx[period_idx < num_periods]

    group_indices, ranks, slots = (
        pa.array(np.concatenate(arrays)) for arrays in zip(*assignments)
    )
    assigned_periods = counts.drop_columns(["periods", "from_slot", "to_slot"]).take(
        group_indices
    )
    return assigned_periods.append_column("turn", ranks).append_column("slot", slots)
