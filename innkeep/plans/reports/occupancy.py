"""Occupancy reports: nightly occupancy, vacancies, arrivals and departures, and room revenue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.money import coalesce_zero
from innkeep.functions.periods import has_nights, has_valid_date_range, last_night
from innkeep.operators.calendar import (
    compute_daily_totals,
    get_date_bounds,
    make_periods_disjoint,
    find_free_periods,
)
from innkeep.operators.joins import lookup_join
from innkeep.operators.packing import assign_slots
from innkeep.operators.skew import materialize_if_large
from innkeep.plans.views import get_booked_rooms, get_room_stays
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Source, Tables, open_tables

_PERIOD_COLUMN_MAPPING = {"arrival": "first_day", "departure": "last_day"}


def get_rooms_with_type(tables: Tables) -> DataFrame:
    """Return `room_number` and `type_id` for rooms whose type exists in `room_type`."""
    rooms = tables["room"].select("room_number", F.col("room_type_id").alias("type_id"))
    return lookup_join(
        rooms, tables["room_type"].select("type_id"), "type_id", "left_semi"
    )


def get_occupied_periods(tables: Tables) -> DataFrame:
    """Count occupied `rooms` per room type and range of nights (`first_day` to `last_day`).

    Each room's stays are made disjoint first, so a double-booked night counts once.
    """
    stays = get_room_stays(tables, has_nights()).select(
        "room_number",
        F.col("arrival").alias("first_day"),
        last_night().alias("last_day"),
    )
    occupied = make_periods_disjoint(stays, ["room_number"]).join(
        get_rooms_with_type(tables), "room_number"
    )
    return occupied.groupBy("type_id", "first_day", "last_day").agg(
        F.count("*").alias("rooms")
    )


def get_occupancy_by_night(
    tables: Tables, occupied_periods: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Return `rooms` and `occupied_rooms` per `night` in the range, for each type with rooms."""
    room_counts = (
        get_rooms_with_type(tables).groupBy("type_id").agg(F.count("*").alias("rooms"))
    )
    date_ranges = room_counts.withColumns(
        {"first_day": start_date, "last_day": end_date}
    )
    nightly = compute_daily_totals(
        occupied_periods, date_ranges, ["type_id"], occupied_rooms=F.col("rooms")
    )
    return nightly.select(
        F.col("day").alias("night"), "type_id", "rooms", "occupied_rooms"
    )


def nightly_occupancy(spark: SparkSession, source: Source) -> DataFrame:
    """Compute occupied rooms and occupancy rate per type, from the first to last occupied night."""
    tables = open_tables(spark, source)
    occupied = materialize(get_occupied_periods(tables))
    nightly = get_occupancy_by_night(
        tables, occupied, *get_date_bounds(occupied, "first_day", "last_day")
    )
    return nightly.withColumn("occupancy", F.col("occupied_rooms") / F.col("rooms"))


def vacancy_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return each room's ranges of consecutive free days within the date range of all stays.

    As in the booking rules, a stay also occupies its room on the departure date.
    """
    tables = open_tables(spark, source)
    rooms = tables["room"].select("room_number")
    stays = get_room_stays(tables, has_valid_date_range()).withColumnsRenamed(
        _PERIOD_COLUMN_MAPPING
    )
    longest_stays = stays.groupBy("room_number", "first_day").agg(
        F.max("last_day").alias("last_day")
    )
    occupied = materialize(longest_stays.join(rooms, "room_number"))
    start_date, end_date = get_date_bounds(occupied, "first_day", "last_day")
    date_ranges = rooms.withColumns({"first_day": start_date, "last_day": end_date})
    gaps = find_free_periods(occupied, date_ranges, ["room_number"])
    return gaps.withColumn("free_days", F.datediff("free_to", "free_from") + 1)


def desk_movements(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily arrivals, departures, and the parties and guests staying overnight."""
    reservations = open_tables(spark, source)["reservation"].filter(
        has_valid_date_range()
    )
    stays = materialize_if_large(
        reservations.groupBy("arrival", "departure").agg(
            F.count("*").alias("parties"), F.sum("people_amount").alias("guests")
        )
    )
    periods = stays.selectExpr("""stack(3, arrival, arrival, parties, 0L, 0L, 0L,
                    departure, departure, 0L, parties, 0L, 0L,
                    arrival, date_sub(departure, 1), 0L, 0L, parties, guests
           ) AS (first_day, last_day, arrivals, departures, staying, guests_staying)""")
    date_range = stays.agg(
        F.min("arrival").alias("first_day"), F.max("departure").alias("last_day")
    )
    metrics = {name: F.col(name) for name in periods.columns[2:]}
    return compute_daily_totals(periods, date_range, [], **metrics).withColumnRenamed(
        "day", "calendar_day"
    )


def monthly_room_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue, room nights and the average nightly rate per month and room type.

    A reservation's total is allocated evenly across its nights and its rooms that exist in `room`,
    so revenue reconciles with the totals of reservations with at least one night and one such room.
    """
    tables = open_tables(spark, source)
    links = tables["reservation_room"]
    rooms = tables["room"].select(F.col("room_number").alias("room_id"), "room_type_id")
    # Pre-aggregate rooms by type, so even a large reservation produces only a few rows.
    total_rooms = F.sum("rooms").over(Window.partitionBy("reservation_id"))
    rooms_by_type = (
        lookup_join(links.distinct(), rooms, "room_id", "inner", like=links)
        .groupBy("reservation_id", "room_type_id")
        .agg(F.count("*").alias("rooms"))
        .withColumn("share", F.col("rooms") / total_rooms)
    )
    priced_stays = tables["reservation"].filter(
        has_nights() & F.col("total").isNotNull()
    )
    nightly_revenue = (
        F.col("share") * F.col("total") / F.datediff("departure", "arrival")
    )
    # Stays with the same dates split identically, so aggregate them before exploding into months.
    totals_by_dates = (
        rooms_by_type.join(priced_stays, "reservation_id")
        .groupBy("room_type_id", "arrival", "departure")
        .agg(F.sum("rooms").alias("rooms"), F.sum(nightly_revenue).alias("nightly"))
    )
    # Use integer month offsets, since a sequence of dates would depend on the session time zone.
    first_month, last_month = (
        F.year(day) * 12 + F.month(day) for day in (F.col("arrival"), last_night())
    )
    nights_in_month = F.datediff(
        F.least("departure", F.add_months("month_start", 1)),
        F.greatest("arrival", "month_start"),
    )
    return (
        totals_by_dates.withColumn(
            "months", F.explode(F.sequence(F.lit(0), last_month - first_month))
        )
        .withColumn(
            "month_start", F.add_months(F.trunc("arrival", "month"), F.col("months"))
        )
        .groupBy("month_start", "room_type_id")
        .agg(
            F.sum(nights_in_month * F.col("rooms")).alias("room_nights"),
            F.sum(nights_in_month * F.col("nightly")).alias("revenue"),
        )
        .withColumn("average_rate", F.col("revenue") / F.col("room_nights"))
    )


def stale_room_flags(
    spark: SparkSession, source: Source, day: date = date(2024, 1, 1)
) -> DataFrame:
    """Find rooms whose `is_reserved` flag does not match whether a stay ends on or after `day`.

    The flag is never reset, so it drifts out of sync with the reservations over time.
    """
    tables = open_tables(spark, source)
    last_stays = get_room_stays(tables, has_valid_date_range()).groupBy("room_number")
    last_stays = last_stays.agg(F.max("departure").alias("last_departure"))
    expected_flag = coalesce_zero((F.col("last_departure") >= day).cast("int"))
    return (
        tables["room"]
        .join(last_stays, "room_number", "left")
        .filter(~F.col("is_reserved").eqNullSafe(expected_flag))
        .select(
            "room_number",
            "is_reserved",
            expected_flag.alias("expected_flag"),
            "last_departure",
        )
    )


def repack_rooms(
    spark: SparkSession, source: Source, day: date = date(2024, 1, 1)
) -> DataFrame:
    """Reassign stays arriving on or after `day` to the minimum number of rooms of their type.

    Each booked room is assigned one `slot`, from 1 to the type's `rooms_needed`, for its whole
    stay. Stays in the same slot never overlap, so the remaining rooms could be closed or resold.
    """
    tables = open_tables(spark, source)
    rooms = (
        tables["room"]
        .select(F.col("room_number").alias("room_id"), "room_type_id")
        .dropna()
    )
    upcoming = get_booked_rooms(
        tables, has_valid_date_range() & (F.col("arrival") >= day)
    )
    upcoming = materialize_if_large(
        upcoming.select("reservation_id", "room_id", "arrival", "departure")
    )
    periods = lookup_join(upcoming, rooms, "room_id", "inner").withColumnsRenamed(
        _PERIOD_COLUMN_MAPPING
    )
    return assign_slots(periods, "room_type_id").select(
        "reservation_id",
        "room_id",
        "room_type_id",
        F.col("first_day").alias("arrival"),
        F.col("last_day").alias("departure"),
        F.col("slots").alias("rooms_needed"),
        "slot",
    )
