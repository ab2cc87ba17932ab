"""Reports on stored reservations that violate the booking rules, which direct entries bypass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.money import coalesce_zero, stay_price
from innkeep.functions.periods import (
    has_nights,
    has_valid_date_range,
    last_night,
    nights,
)
from innkeep.operators.calendar import range_join, with_running_max_end
from innkeep.operators.components import connected_components
from innkeep.operators.joins import lookup_join
from innkeep.operators.skew import materialize_if_large
from innkeep.plans.views import get_room_stays
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Source, Tables, open_tables


def _find_overlap_candidates(
    tables: Tables, condition: Column, last_day: Column
) -> DataFrame:
    """Return the distinct stays that may overlap another in their room, usually a small subset.

    `chain` is the lowest reservation id in the stay's chain of overlaps within the room. A stay
    with a duplicate room link appears to overlap itself, so it is also included.
    """
    stays = get_room_stays(tables, condition).select(
        F.col("room_number").alias("room_id"),
        "reservation_id",
        F.col("arrival").alias("first_day"),
        last_day.alias("last_day"),
    )
    stays = materialize_if_large(stays)
    chain_window = Window.partitionBy("room_id", "chain_start")
    arrival_days = with_running_max_end(
        stays,
        ["room_id"],
        F.count("*").alias("stays"),
        F.min("reservation_id").alias("lowest"),
    )
    overlapping = arrival_days.withColumns(
        {
            "chain": F.min("lowest").over(chain_window),
            "size": F.sum("stays").over(chain_window),
        }
    ).filter("size > 1")
    join_keys = ["room_id", "first_day"]
    candidates = lookup_join(
        stays,
        overlapping.select(*join_keys, "chain"),
        join_keys,
        "inner",
        drop_copies=True,
    )
    return materialize(candidates.distinct())


def double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pairs of reservations that hold the same room on the same day, with their overlap.

    `shared_nights` is 0 when one party arrives on the day the other leaves. Two stays overlap if
    and only if one contains the other's arrival date, so a range join on that date finds every
    pair without generating non-overlapping ones.
    """
    stays = _find_overlap_candidates(
        open_tables(spark, source), has_valid_date_range(), F.col("departure")
    )
    stay_struct = F.struct("first_day", "reservation_id", "last_day")
    arrivals = stays.withColumns({"day": F.col("first_day"), "later": stay_struct})
    arrivals = arrivals.select("room_id", "reservation_id", "day", "later")
    periods = stays.select(
        "room_id", "first_day", "last_day", stay_struct.alias("earlier")
    )
    pairs = range_join(arrivals, periods, ["room_id"]).filter(
        F.col("earlier") < F.col("later")
    )
    id_columns = ("earlier.reservation_id", "later.reservation_id")
    overlap_end = F.least("earlier.last_day", "later.last_day")
    return pairs.select(
        "room_id",
        F.least(*id_columns).alias("first_id"),
        F.greatest(*id_columns).alias("second_id"),
        F.col("day").alias("overlap_start"),
        overlap_end.alias("overlap_end"),
        F.datediff(overlap_end, "day").alias("shared_nights"),
    )


def overbooking_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster the reservations that share a night in a room, directly or transitively.

    A multi-room reservation connects conflicts across rooms, so the front desk has to resolve each
    cluster as a whole. Returns each conflicting reservation with its cluster's lowest id, size and
    date range. The conflicting pairs themselves are never enumerated.
    """
    stays = _find_overlap_candidates(
        open_tables(spark, source), has_nights(), last_night()
    )
    members = connected_components(
        stays.selectExpr("reservation_id AS a", "chain AS b")
    )
    members = members.withColumnRenamed("node", "reservation_id")
    dates = stays.select("reservation_id", "first_day", "last_day").distinct()
    clusters = (
        members.join(dates, "reservation_id")
        .groupBy("component")
        .agg(
            F.min("reservation_id").alias("cluster_id"),
            F.count("*").alias("cluster_size"),
            F.min("first_day").alias("first_arrival"),
            F.date_add(F.max("last_day"), 1).alias("last_departure"),
        )
    )
    return lookup_join(members, clusters, "component", "inner").drop("component")


def reservation_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return reservations with no stored room, more people than beds, or a list price mismatch.

    `beds` is null if any room has no capacity, and `list_total` is null if any room has no cost.
    Null values are not flagged as violations.
    """
    tables = open_tables(spark, source)
    room_types = tables["room_type"].selectExpr("type_id AS room_type_id", "capacity")
    rooms = lookup_join(tables["room"], room_types, "room_type_id")
    rooms = rooms.selectExpr("room_number AS room_id", "capacity", "cost")

    def sum_if_no_nulls(column: str) -> Column:
        return F.when(F.count(column) == F.count("*"), F.sum(column))

    links = tables["reservation_room"]
    room_totals = (
        lookup_join(links.distinct(), rooms, "room_id", "inner", like=links)
        .groupBy("reservation_id")
        .agg(
            F.count("*").alias("rooms"),
            sum_if_no_nulls("capacity").alias("beds"),
            sum_if_no_nulls("cost").alias("nightly"),
        )
    )
    list_total = stay_price(nights(), F.col("nightly"))
    return (
        tables["reservation"]
        .join(room_totals, "reservation_id", "left")
        .select(
            "reservation_id",
            coalesce_zero("rooms").alias("rooms"),
            "people_amount",
            "beds",
            "total",
            list_total.alias("list_total"),
            (F.col("people_amount") > F.col("beds"))
            .eqNullSafe(True)
            .alias("over_capacity"),
            (F.col("total") != list_total).eqNullSafe(True).alias("off_price"),
        )
        .filter("rooms = 0 OR over_capacity OR off_price")
    )
