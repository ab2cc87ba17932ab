"""Read-only reports on booking requests: quotes, conflicts and alternative rooms.

Each request is evaluated against the stored tables only, regardless of earlier requests' outcomes.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions import payload
from innkeep.functions.money import coalesce_zero, stay_price
from innkeep.functions.periods import has_valid_date_range, nights, overlaps_date_range
from innkeep.operators.calendar import get_date_bounds, find_free_periods, range_join
from innkeep.operators.frames import union_all
from innkeep.operators.joins import lookup_join
from innkeep.operators.ordered import as_of_join
from innkeep.operators.skew import materialize_if_large
from innkeep.plans.views import get_booked_rooms, get_room_stays
from innkeep.schema import MONEY, MIN_ENTRY_ID
from innkeep.sources.log import BOOKING_COLUMNS, entries, is_entry
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Source, Tables, open_tables

_DATE_COLUMNS = ["arrival", "departure"]


def _get_booking_requests(tables: Tables, *columns: str) -> DataFrame:
    return materialize_if_large(
        entries(tables["desk_log"], is_entry("book"), columns or BOOKING_COLUMNS)
    )


def _get_room_type_capacities(tables: Tables) -> DataFrame:
    room_types = tables["room_type"]
    return room_types.selectExpr(
        "type_id AS room_type_id", "name AS type_name", "capacity"
    )


def booking_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the stay price for each request and whether the party `fits` the room's capacity."""
    tables = open_tables(spark, source)
    rooms = lookup_join(
        tables["room"], _get_room_type_capacities(tables), "room_type_id"
    )
    requests = _get_booking_requests(
        tables, "room_number", *_DATE_COLUMNS, "people_amount"
    )
    return lookup_join(
        requests, rooms.select("room_number", "capacity", "cost"), "room_number"
    ).select(
        "entry_id",
        "capacity",
        (F.col("people_amount") <= F.col("capacity")).alias("fits"),
        nights().alias("nights"),
        stay_price(nights(), F.col("cost")).alias("total"),
    )


def booking_price_as_of(spark: SparkSession, source: Source) -> DataFrame:
    """Price each request for an existing room using the room's cost as of that log entry.

    Uses the latest preceding cost update (`price_entry_id`), falling back to the stored cost.
    """
    tables = open_tables(spark, source)
    updates = entries(
        tables["desk_log"], is_entry("update", "room"), ["room_number", "payload"]
    )
    new_cost = payload.parse_value(payload.get_field_text("cost"), MONEY).alias("cost")
    cost_changes = (
        payload.with_parsed_payload(updates)
        .select("entry_id", "room_number", new_cost)
        .dropna()
    )
    base_costs = tables["room"].select(
        F.lit(MIN_ENTRY_ID).alias("entry_id"), "room_number", "cost"
    )
    cost_changes = lookup_join(
        materialize(cost_changes),
        base_costs.select("room_number"),
        "room_number",
        "left_semi",
    )
    requests = _get_booking_requests(tables, "room_number", *_DATE_COLUMNS)
    priced = as_of_join(
        requests,
        materialize_if_large(base_costs.unionByName(cost_changes)),
        ["room_number"],
        "price",
    )
    return priced.filter(F.col("price").isNotNull()).select(
        "entry_id",
        "room_number",
        F.nullif("price.entry_id", F.lit(MIN_ENTRY_ID)).alias("price_entry_id"),
        "price.cost",
        stay_price(nights(), F.col("price.cost")).alias("total"),
    )


def booking_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find the existing stays that conflict with each request under the booking rules.

    A stay conflicts if it occupies the room on the requested arrival or departure date. Arriving
    on another guest's departure date is therefore a conflict, but fully enclosing a stay is not.
    """
    tables = open_tables(spark, source)
    requests = _get_booking_requests(tables, "room_number", *_DATE_COLUMNS)
    start_date, end_date = get_date_bounds(requests)
    stays = get_booked_rooms(tables, overlaps_date_range(start_date, end_date)).select(
        F.col("room_id").alias("room_number"),
        "reservation_id",
        F.struct(*_DATE_COLUMNS).alias("stay"),
        F.greatest("arrival", start_date).alias("first_day"),
        F.least("departure", end_date).alias("last_day"),
    )
    request_dates = requests.withColumn(
        "day", F.explode(F.array_distinct(F.array(*_DATE_COLUMNS)))
    )
    overlap_flags = {
        f"{date_column}_inside": F.col(date_column)
        .between(F.col("stay.arrival"), F.col("stay.departure"))
        .eqNullSafe(True)
        for date_column in _DATE_COLUMNS
    }
    # A stay that covers both dates matches twice; deduplicate by keeping the arrival date match.
    return (
        range_join(request_dates, stays, ["room_number"])
        .withColumns(overlap_flags)
        .filter(~F.col("arrival_inside") | (F.col("day") == F.col("arrival")))
        .select("entry_id", "reservation_id", "room_number", *overlap_flags)
    )


def exact_one_lookup(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each request's existing reservation by customer and dates.

    `outcome` is none, one or many. `reservation_id` is null unless there is exactly one match.
    """
    tables = open_tables(spark, source)
    requests = _get_booking_requests(tables, "person_id", *_DATE_COLUMNS)
    matches = (
        tables["reservation"]
        .filter(F.col("arrival").between(*get_date_bounds(requests)))
        .groupBy(F.col("customer_id").alias("person_id"), *_DATE_COLUMNS)
        .agg(F.count("*").alias("matches"), F.min("reservation_id").alias("lowest"))
    )
    match_count = coalesce_zero("matches")
    return lookup_join(requests, matches, ["person_id", *_DATE_COLUMNS]).select(
        "entry_id",
        match_count.alias("match_count"),
        F.when(match_count == 0, "none")
        .when(match_count == 1, "one")
        .otherwise("many")
        .alias("outcome"),
        F.when(match_count == 1, F.col("lowest")).alias("reservation_id"),
    )


def available_rooms(
    spark: SparkSession,
    source: Source,
    arrival: date = date(2024, 2, 9),
    departure: date = date(2024, 2, 12),
    people: int = 2,
) -> DataFrame:
    """Return rooms with capacity for `people` and no stay overlapping the inclusive date range."""
    if arrival > departure:
        raise ValueError(f"arrival {arrival} is after departure {departure}")
    tables = open_tables(spark, source)
    overlapping = tables["reservation"].filter(
        overlaps_date_range(F.lit(arrival), F.lit(departure))
    )
    overlapping = materialize_if_large(overlapping.select("reservation_id"))
    links = tables["reservation_room"].withColumnRenamed("room_id", "room_number")
    occupied = lookup_join(
        links, overlapping, "reservation_id", "left_semi", drop_copies=True
    )
    eligible_types = _get_room_type_capacities(tables).filter(
        F.col("capacity") >= people
    )
    total = stay_price(F.lit((departure - arrival).days), F.col("cost"))
    return (
        lookup_join(tables["room"], eligible_types, "room_type_id", "inner")
        .join(occupied.select("room_number").distinct(), "room_number", "left_anti")
        .select(
            "room_number",
            "type_name",
            "capacity",
            "floor",
            "cost",
            total.alias("total"),
        )
    )


def alternative_rooms(spark: SparkSession, source: Source) -> DataFrame:
    """Offer the cheapest free room of the same type when a request's room is occupied on any day.

    Ties are broken by lowest room number, and the offer is null if no priced room is free. Offers
    do not reserve the room, so several requests may be offered the same one.
    """
    tables = open_tables(spark, source)
    rooms = tables["room"].select("room_number", "room_type_id", "cost")
    requests = _get_booking_requests(tables, "room_number", *_DATE_COLUMNS).filter(
        has_valid_date_range()
    )
    start_date, end_date = get_date_bounds(requests)
    stays = get_room_stays(tables, overlaps_date_range(start_date, end_date))
    stays = stays.withColumnsRenamed({"arrival": "first_day", "departure": "last_day"})
    date_ranges = rooms.select(
        "room_number", start_date.alias("first_day"), end_date.alias("last_day")
    )
    gaps = materialize(find_free_periods(stays, date_ranges, ["room_number"]))

    # A room's gaps are disjoint, so the collected list is bounded by the number of days in range.
    gap_list = F.collect_list(F.struct("free_from", "free_to")).alias("gaps")
    availability = rooms.join(
        gaps.groupBy("room_number").agg(gap_list), "room_number", "left"
    )
    arrival = F.col("arrival")
    departure = F.col("departure")
    is_free = F.exists(
        "gaps", lambda gap: (gap.free_from <= arrival) & (gap.free_to >= departure)
    )
    conflicting_requests = materialize(
        lookup_join(requests, availability, "room_number", "inner")
        .filter(~is_free.eqNullSafe(True))
        .select("entry_id", "room_number", "room_type_id", *_DATE_COLUMNS)
    )
    requested_periods = (
        conflicting_requests.select("room_type_id", *_DATE_COLUMNS).dropna().distinct()
    )
    offers = _find_cheapest_offers(
        requested_periods, gaps.join(rooms.dropna(), "room_number")
    )
    return lookup_join(
        conflicting_requests, offers, ["room_type_id", *_DATE_COLUMNS]
    ).select(
        "entry_id",
        "room_number",
        F.col("offer.room_number").alias("offered_room"),
        F.col("offer.cost").alias("offered_cost"),
    )


def _find_cheapest_offers(requested_periods: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return the cheapest `offer` among the gaps containing each requested period, by room type.

    Avoids joining requests to individual rooms. Gaps are reduced to the cheapest per type and date
    range, then pruned if a longer gap with the same start date has a better offer, so subsequent
    row counts depend on the number of dates rather than rooms. For each arrival date, a running
    minimum in descending end date order resolves all departure dates in one pass.
    """
    longest_first_window = Window.partitionBy("room_type_id", "free_from").orderBy(
        F.desc("free_to")
    )
    best_gaps = (
        gaps.groupBy("room_type_id", "free_from", "free_to")
        .agg(F.min(F.struct("cost", "room_number")).alias("offer"))
        .withColumn("best", F.min("offer").over(longest_first_window))
        .filter(F.col("offer") == F.col("best"))
    )
    arrivals = requested_periods.groupBy("room_type_id").agg(
        F.collect_set("arrival").alias("arrivals")
    )
    arrivals_in_gap = F.filter(
        "arrivals", lambda day: day.between(F.col("free_from"), F.col("free_to"))
    )
    candidate_offers = best_gaps.join(arrivals, "room_type_id").select(
        "room_type_id",
        F.explode(arrivals_in_gap).alias("arrival"),
        F.col("free_to").alias("departure"),
        "offer",
    )
    departure_window = Window.partitionBy("room_type_id", "arrival").orderBy(
        F.desc("departure")
    )
    return (
        union_all(
            [candidate_offers, requested_periods.withColumn("is_wanted", F.lit(True))]
        )
        .withColumn("offer", F.min("offer").over(departure_window))
        .filter("is_wanted")
        .drop("is_wanted")
    )
