"""Operators on date periods, defined by the inclusive bounds `first_day` and `last_day`.

Each operator aggregates by day before sorting, so a window partition has at most one row per
calendar day, no matter how many periods share a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.functions.money import coalesce_zero
from innkeep.functions.periods import BLOCK_BITS, date_to_bins, date_range_to_bins
from innkeep.operators.joins import salted_join
from innkeep.operators.skew import is_small, get_shuffle_partitions


def get_date_bounds(
    df: DataFrame, start_column: str = "arrival", end_column: str = "departure"
) -> tuple[Column, Column]:
    """Return the min and max date across two columns, as literals to allow predicate pushdown."""
    epoch_days = df.agg(
        F.unix_date(F.min(F.least(start_column, end_column))),
        F.unix_date(F.max(F.greatest(start_column, end_column))),
    ).first()
    min_date, max_date = (
        F.date_from_unix_date(F.lit(day).cast("int")) for day in epoch_days
    )
    return min_date, max_date


def with_running_max_end(
    periods: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key and `first_day`, assigned to its island of overlapping periods.

    `last_day` is the latest end of the periods starting that day, `reach` is the latest end of all
    earlier periods, and `chain_start` is the first day of the island. `aggregates` are computed
    over the periods starting that day.
    """
    by_day = periods.groupBy(*keys, "first_day").agg(
        F.max("last_day").alias("last_day"), *aggregates
    )
    window = Window.partitionBy(*keys).orderBy("first_day")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    is_island_start = F.col("reach").isNull() | (F.col("first_day") > F.col("reach"))
    return by_day.withColumn(
        "reach", F.max("last_day").over(preceding_window)
    ).withColumn(
        "chain_start",
        F.max(F.when(is_island_start, F.col("first_day"))).over(running_window),
    )


def make_periods_disjoint(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return non-overlapping periods that cover the same days for each key."""
    first_new_day = F.greatest("first_day", F.date_add("reach", 1)).alias("first_day")
    trimmed = with_running_max_end(periods, keys).select(
        *keys, first_new_day, "last_day"
    )
    return trimmed.filter(F.col("first_day") <= F.col("last_day"))


def find_free_periods(
    periods: DataFrame, date_ranges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the maximal gaps not covered by any period within each key's date range.

    `date_ranges` has one row per key. Every period must have a key in `date_ranges` and overlap
    that key's range.
    """
    boundary_days = F.array(F.date_sub("first_day", 1), F.date_add("last_day", 1))
    sentinels = date_ranges.select(*keys, F.explode(boundary_days).alias("first_day"))
    with_sentinels = periods.select(*keys, "first_day", "last_day").unionByName(
        sentinels.withColumn("last_day", F.col("first_day"))
    )
    return (
        with_running_max_end(with_sentinels, keys)
        .filter(F.datediff("first_day", "reach") > 1)
        .select(
            *keys,
            F.date_add("reach", 1).alias("free_from"),
            F.date_sub("first_day", 1).alias("free_to"),
        )
    )


def compute_daily_totals(
    periods: DataFrame, date_ranges: DataFrame, keys: Sequence[str], **weights: Column
) -> DataFrame:
    """For each key and `day` in its date range, sum the weights of the periods covering that day.

    Periods emit a delta at their start and end instead of being exploded into one row per day.
    The running sum restarts in each calendar block, so blocks can be processed in parallel.
    """
    start_day = F.unix_date("first_day")
    end_exclusive = F.unix_date("last_day") + 1
    blocks = F.sequence(
        F.shiftright(start_day, BLOCK_BITS), F.shiftright(end_exclusive, BLOCK_BITS)
    )
    start_in_block = F.greatest(start_day, F.shiftleft("block", BLOCK_BITS))
    end_in_block = F.when(
        F.shiftright(end_exclusive, BLOCK_BITS) == F.col("block"), end_exclusive
    )
    deltas = (
        periods.withColumn("block", F.explode(blocks))
        .select(
            "*",
            F.stack(F.lit(2), start_in_block, F.lit(1), end_in_block, F.lit(-1)).alias(
                "day", "sign"
            ),
        )
        .groupBy(*keys, "day")
        .agg(
            *(
                F.sum(weight.cast("bigint") * F.col("sign")).alias(name)
                for name, weight in weights.items()
            )
        )
    )
    block_start = F.shiftleft(F.shiftright(start_day, BLOCK_BITS), BLOCK_BITS)
    date_spine = date_ranges.withColumn(
        "day", F.explode(F.sequence(block_start, end_exclusive - 1))
    )
    block_window = Window.partitionBy(*keys, F.shiftright("day", BLOCK_BITS)).orderBy(
        "day"
    )
    return (
        date_spine.join(deltas, [*keys, "day"], "left")
        .withColumns(
            {name: coalesce_zero(F.sum(name).over(block_window)) for name in weights}
        )
        .filter(F.col("day") >= start_day)
        .withColumn("day", F.date_from_unix_date("day"))
        .drop("first_day", "last_day")
    )


def range_join(points: DataFrame, periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join each point to the periods with the same key that contain its `day`.

    This is an equi-join on key and date bin, so it produces only matching pairs.
    """
    bins = F.explode(date_range_to_bins(F.col("first_day"), F.col("last_day")))
    binned_periods = periods.withColumn("_cell", bins).drop("first_day", "last_day")
    points = points.withColumn("_cell", F.explode(F.array(*date_to_bins(F.col("day")))))
    if is_small(points):
        # A small input can still fan out heavily, so spread it over more than one or two tasks.
        points = points.repartition(
            get_shuffle_partitions(points.sparkSession), *points.columns
        )
    return salted_join(points, binned_periods, [*keys, "_cell"]).drop("_cell")
