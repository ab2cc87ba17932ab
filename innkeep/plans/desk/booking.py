"""Validate, price and assign ids to booking requests as if they were processed sequentially.

Each request is assigned the first matching outcome:

unknown_room: the room or its room type does not exist.
over_capacity: the party size exceeds the room type's capacity.
ignored: the room's reserved flag is not set. Only rooms already in service can be booked.
conflict: the arrival or departure date falls within a stay in that room, bounds inclusive. Only
    these two dates are checked, so a request that fully encloses a stay passes.
invalid_row: a value is missing, the dates are inverted, or the customer is unknown.
duplicate_stay: the customer already has a reservation with the same dates, in any room.
accepted: a reservation is created, priced as the number of nights times the room's cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import stay_price
from innkeep.functions.periods import has_valid_date_range, nights
from innkeep.functions.rules import listing
from innkeep.operators import outcomes
from innkeep.operators.admission import ROOM, TWIN, Holds, find_blocked_requests
from innkeep.operators.frames import union_all
from innkeep.operators.joins import lookup_join, prefilter_by_keys, with_exists_flag
from innkeep.plans.desk.flags import is_room_reserved
from innkeep.plans.desk.steps import Step, apply_steps, run_steps
from innkeep.plans.views import get_room_stays
from innkeep.schema import MAX_ENTRY_ID, MIN_ENTRY_ID, TABLES
from innkeep.sources.log import BOOKING_COLUMNS
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Change, Source, Store, Tables, Target

_RESERVATION_TABLE = TABLES["reservation"]


def validate_requests(
    requests: DataFrame, holds: Holds, known: DataFrame | None = None
) -> DataFrame:
    """Validate materialized requests, adding `outcome`, `reason` and `total`.

    In addition to the columns required by `find_blocked_requests`, `requests` must include the
    room's state (`has_room`, `capacity`, `is_reserved`, `cost`) and the `has_customer` flag.
    """
    exceeds_capacity = F.col("people_amount") > F.col("capacity")
    df = outcomes.init_outcomes(requests)
    df = outcomes.reject(
        df, "unknown_room", F.when(~F.col("has_room"), "no such room or type")
    )
    df = outcomes.reject(
        df, "over_capacity", F.when(exceeds_capacity, "the party does not fit")
    )
    df = outcomes.reject(
        df, "ignored", F.when(~is_room_reserved(), "the room's flag is not set")
    )

    candidates = df.filter(outcomes.is_undecided()).withColumn(
        "valid", _describe_request_errors().isNull()
    )
    df = df.join(find_blocked_requests(candidates, holds, known), "entry_id", "left")
    blocked_by = F.col("blocked_by")
    df = outcomes.reject(
        df, "conflict", F.when(blocked_by == ROOM, "the room is taken")
    )
    df = outcomes.reject(df, "invalid_row", _describe_request_errors())
    duplicate_reason = F.when(
        blocked_by == TWIN, "the customer has a stay with these dates"
    )
    df = outcomes.accept_remaining(
        outcomes.reject(df, "duplicate_stay", duplicate_reason)
    )

    total = F.when(outcomes.is_accepted(), stay_price(nights(), F.col("cost")))
    return df.drop("blocked_by").withColumn("total", total)


def _describe_request_errors() -> Column:
    return listing(
        [
            ("dates: missing or swapped", nights().isNull()),
            ("people_amount: required", F.col("people_amount").isNull()),
            ("cost: the room has none", F.col("cost").isNull()),
            ("customer_id: not in hotel_customer", ~F.col("has_customer")),
        ]
    )


def get_max_reservation_id(tables: Tables) -> int:
    """The highest reservation id, even of an orphaned link, whose room no new stay may inherit."""
    reservation_ids = union_all([tables["reservation"], tables["reservation_room"]])
    return outcomes.get_max_key(reservation_ids, _RESERVATION_TABLE)


def decide_bookings(
    tables: Tables,
    entries: DataFrame,
    last_id: int | None = None,
    links: DataFrame | None = None,
) -> tuple[DataFrame, Change]:
    """Validate a batch of requests, returning the decisions and the reservations and links to append.

    `entries` has `entry_id`, `person_id`, `room_number`, `arrival`, `departure` and
    `people_amount`. New ids start after `last_id`, which defaults to the max stored id. `links` are
    room links created between requests: starting at entry `since`, each occupies its `room_number`
    from `arrival` to `departure`, and sets the room's reserved flag if `flags` is true.
    """
    raw_requests = entries.withColumnRenamed("person_id", "customer_id")
    room_types = tables["room_type"].selectExpr("type_id AS room_type_id", "capacity")
    rooms = lookup_join(tables["room"], room_types, "room_type_id", "inner")
    rooms = rooms.selectExpr(
        "room_number", "capacity", "is_reserved", "cost", "true AS has_room"
    )
    if links is not None:
        flagged_rooms = (
            links.filter("flags")
            .groupBy("room_number")
            .agg(F.min("since").alias("flagged"))
        )
        rooms = rooms.join(flagged_rooms, "room_number", "left")
    customers = tables["hotel_customer"].select("customer_id")
    requests = with_exists_flag(
        lookup_join(raw_requests, rooms, "room_number"),
        customers,
        "has_customer",
        raw_requests,
    )
    if links is not None:
        reserved_flag = F.when(F.col("flagged") < F.col("entry_id"), 1).otherwise(
            F.col("is_reserved")
        )
        requests = requests.withColumn("is_reserved", reserved_flag)
    requests = requests.withColumns(
        {
            "has_room": F.col("has_room").isNotNull(),
            "room_until": F.lit(MAX_ENTRY_ID),
            "stay_until": F.lit(MAX_ENTRY_ID),
        }
    )
    requests = materialize(requests)
    validated_df = validate_requests(
        requests, _get_existing_holds(tables, requests, links)
    )
    validated_df = materialize(
        validated_df.select(*raw_requests.columns, "outcome", "reason", "total")
    )
    if last_id is None:
        last_id = outcomes.get_max_key(tables["reservation"], _RESERVATION_TABLE)
    decisions = materialize(
        outcomes.assign_identity_keys(validated_df, "reservation_id", last_id)
    )

    accepted_df = decisions.filter(outcomes.is_accepted())
    room_links = accepted_df.select(
        "reservation_id", F.col("room_number").alias("room_id")
    )
    new_reservations = accepted_df.select(*_RESERVATION_TABLE.columns)
    return decisions, Change(
        append={"reservation": new_reservations, "reservation_room": room_links}
    )


def _get_existing_holds(
    tables: Tables, requests: DataFrame, new_links: DataFrame | None
) -> Holds:
    reservations = tables["reservation"]
    links = prefilter_by_keys(
        tables["reservation_room"], requests.selectExpr("room_number AS room_id")
    )
    room_stays = get_room_stays(
        {"reservation": reservations, "reservation_room": links}, has_valid_date_range()
    )
    room_stays = room_stays.withColumn("since", F.lit(MIN_ENTRY_ID))
    room_stays = room_stays if new_links is None else union_all([room_stays, new_links])
    customer_stays = prefilter_by_keys(
        reservations, requests.select("customer_id", "arrival", "departure")
    )
    customer_stays = customer_stays.withColumn("since", F.lit(MIN_ENTRY_ID))
    return Holds(
        *(
            df.withColumn("until", F.lit(MAX_ENTRY_ID))
            for df in (room_stays, customer_stays)
        )
    )


BOOKING_STEP = Step("book", [("book", None)], BOOKING_COLUMNS, decide_bookings)


def book_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Book a batch of requests (see `decide_bookings`) from outside the desk log.

    Returns their decisions. Idempotent: an already processed `entry_id` is not booked again.
    """
    apply_steps(store, requests.withColumn("verb", F.lit("book")), BOOKING_STEP)
    return store[BOOKING_STEP.decisions].join(
        requests.select("entry_id").distinct(), "entry_id"
    )


def create_reservations(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Validate, price and assign ids to the log's booking requests, in entry order.

    Accepted reservations and their room links are published atomically. Returns each request's
    outcome and, if accepted, its new `reservation_id` and `total`. The published `reservation`
    table stores totals with 38 digits of precision to avoid overflow.
    """
    decisions = run_steps(spark, source, target, BOOKING_STEP)[BOOKING_STEP.decisions]
    return decisions.select("entry_id", "outcome", "reservation_id", "total")
