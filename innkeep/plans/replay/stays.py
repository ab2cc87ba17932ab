"""Replay reservations: direct inserts, bookings, cancellations, room links and moves.

A log entry may reference a reservation created in the same segment. Which stay receives that id
depends on all earlier bookings, which may in turn depend on such entries. The cycle is resolved by
fixed-point iteration: the set of referenced new stays is *assumed*, initially to be empty, and the
segment is replayed until the result matches the assumption. A log that references only stored
reservations converges in one iteration.

Stored reservations do not depend on the assumption, so their history is built once, up front.
Entries only affect later entries, so an iteration is correct up to its first mismatch. That prefix
is kept, and the next iteration evaluates only the requests after it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.operators import outcomes
from innkeep.operators.admission import Holds, find_blocked_by_holds
from innkeep.operators.frames import empty_dataframe, union_all
from innkeep.operators.joins import lookup_join, split, with_exists_flag
from innkeep.operators.moves import build_link_history
from innkeep.operators.ordered import (
    RunningAggregate,
    as_of_join,
    running_max,
    running_row_number,
    with_running_aggregates,
)
from innkeep.operators.skew import is_small, materialize_if_large
from innkeep.plans.desk.booking import validate_requests
from innkeep.plans.desk.relinking import decide_moves
from innkeep.plans.replay.timelines import (
    LIFETIME_ID_TYPE,
    LifespanTable,
    Segment,
    VersionedTable,
    alive,
    build_lifetime_id,
    get_referenced_keys,
    require_parents,
    until,
    with_parent_delete_entry,
)
from innkeep.schema import MAX_ENTRY_ID, MIN_ENTRY_ID, TABLES
from innkeep.session import run_concurrently
from innkeep.sources.log import BOOKING_COLUMNS
from innkeep.sources.scratch import materialize

_RESERVATION = TABLES["reservation"]
_LINK = TABLES["reservation_room"]
_NEW_STAY = [*_RESERVATION.columns, "entry_id", "customer_until", "booked_room"]


@dataclass(frozen=True)
class _StayHistory:
    """The result of applying log entries to a set of stays, either stored or assumed.

    `spans` has the interval during which each link held its room, and `links` has the links that
    remain at the end of the segment. `deletes` and `link_steps` include their outcomes.
    """

    stays: LifespanTable
    spans: DataFrame
    links: DataFrame
    deletes: DataFrame
    link_steps: DataFrame

    def holds(self) -> Holds:
        return Holds(self.spans, self.stays.rows.withColumnRenamed("born", "since"))

    def flaggings(self) -> DataFrame:
        """Return the entries that set `is_reserved` on a `room_number` by linking it."""
        return self.link_steps.filter("applied").selectExpr(
            "new_item.id AS room_number", "entry_id"
        )


def replay_stays(
    segment: Segment,
    customers: VersionedTable,
    rooms: VersionedTable,
    room_types: LifespanTable,
) -> DataFrame:
    """Replay `reservation`, `reservation_room` and the room flags; return the `stays` postings."""
    last_id = segment.last_keys["reservation"]
    deletes = segment.deletes("reservation")
    is_new = (F.col("reservation_id") > last_id).eqNullSafe(True)

    def build_stored_history() -> tuple[_StayHistory, DataFrame]:
        rows, links, steps = run_concurrently(
            segment.spark,
            lambda: with_parent_delete_entry(
                segment.tables["reservation"], customers, "customer_id", "until"
            ),
            lambda: _get_stored_links(segment, rooms),
            lambda: _build_link_events(segment, rooms),
        )
        rows = rows.withColumn("born", F.lit(MIN_ENTRY_ID))
        return (
            _follow(rows, links, deletes.filter(~is_new), steps.filter(~is_new)),
            steps,
        )

    by_new_stay = segment.log.filter(is_new).groupBy("reservation_id")
    (stored_history, link_steps), inserts, requests, first_references = (
        run_concurrently(
            segment.spark,
            build_stored_history,
            lambda: _prepare_inserts(segment, customers),
            lambda: _prepare_booking_requests(segment, customers, rooms, room_types),
            lambda: materialize(by_new_stay.agg(F.min("entry_id").alias("entry_id"))),
        )
    )
    known_conflicts = materialize(
        find_blocked_by_holds(requests, stored_history.holds())
    )

    inserts_without_ids = inserts.withColumn(
        "reservation_id", F.lit(None).cast("bigint")
    )
    assumed = empty_dataframe(
        segment.spark, inserts_without_ids.select(*_NEW_STAY).schema.toDDL()
    )
    finalized = inserts
    verified_through = MIN_ENTRY_ID
    for iteration in count(1):
        new_history = _build_new_stay_history(
            assumed, deletes.filter(is_new), link_steps.filter(is_new)
        )
        flag_events = stored_history.flaggings().union(new_history.flaggings())
        pending = _with_room_flags(
            requests.filter(F.col("entry_id") > verified_through), flag_events
        )
        decisions = segment.issue_keys(
            "reservation",
            _admit_requests(pending, finalized, assumed, new_history, known_conflicts),
        )
        new_stays = decisions.filter(outcomes.is_accepted()).select(*_NEW_STAY)
        referenced = new_stays.join(first_references, "reservation_id", "left_semi")
        verified_through = _find_first_mismatch(assumed, referenced)
        if verified_through is None:
            break
        finalized = decisions.filter(
            (F.col("entry_id") <= verified_through) | F.col("is_direct")
        )
        # A wrong prediction costs an iteration, so back off exponentially (iterations 1, 2, 4, ...).
        if iteration.bit_count() == 1:
            referenced = _predict_referenced_stays(
                decisions, referenced, first_references, verified_through, last_id
            )
        assumed = materialize(referenced)

    for history in (stored_history, new_history):
        segment.record(history.deletes, "delete", "reservation")
        segment.record_steps(history.link_steps, "reservation_room")
    verb = F.when(F.col("is_direct"), "insert").otherwise("book")
    segment.record(decisions, verb, F.when(F.col("is_direct"), "reservation"))
    unreferenced = new_stays.join(assumed.select("entry_id"), "entry_id", "left_anti")
    return _finalize_stays(segment, rooms, [stored_history, new_history], unreferenced)


def _get_stored_links(segment: Segment, rooms: VersionedTable) -> DataFrame:
    links = with_parent_delete_entry(
        segment.tables["reservation_room"], rooms, "room_id", "until"
    )
    links = links.select("reservation_id", build_lifetime_id("room_id", F.col("until")))
    return links.toDF("owner", "item")


def _prepare_inserts(segment: Segment, customers: VersionedTable) -> DataFrame:
    rows = customers.at(segment.inserts("reservation"), "customer_id")
    return require_parents(rows, _RESERVATION.foreign_keys).withColumns(
        {
            "customer_until": until("hotel_customer"),
            "booked_room": F.lit(None).cast(LIFETIME_ID_TYPE),
            "is_direct": F.lit(True),
        }
    )


def _prepare_booking_requests(
    segment: Segment,
    customers: VersionedTable,
    rooms: VersionedTable,
    room_types: LifespanTable,
) -> DataFrame:
    rows = segment.entries("book").select("entry_id", *BOOKING_COLUMNS)
    rows = customers.at(
        rows.withColumnRenamed("person_id", "customer_id"), "customer_id"
    )
    rows = rooms.at(
        rows, "room_number", "room_type_id", "cost", "is_reserved", "new_is_reserved"
    )
    rows = room_types.at(
        rows.withColumn("type_id", F.col("room.room_type_id")), "type_id", "capacity"
    )
    return rows.withColumns(
        {
            "has_room": alive("room") & alive("room_type"),
            "has_customer": alive("hotel_customer"),
            "capacity": F.col("room_type.capacity"),
            "customer_until": until("hotel_customer"),
            "booked_room": build_lifetime_id("room_number", until("room")),
            **{
                name: F.col("room")[name]
                for name in ("cost", "is_reserved", "new_is_reserved")
            },
        }
    ).drop("hotel_customer", "room", "room_type", "type_id")


def _build_link_events(segment: Segment, rooms: VersionedTable) -> DataFrame:
    moves = segment.entries("update", "reservation_room")
    moves = moves.select("entry_id", "reservation_id", "room_number", "new_room_number")
    moves = rooms.at(moves, "room_number").select(
        "entry_id",
        "reservation_id",
        build_lifetime_id("room_number", until("room")).alias("item"),
        F.col("new_room_number").alias("room_id"),
        F.lit(False).alias("adds"),
    )
    inserts = segment.inserts("reservation_room").withColumn("adds", F.lit(True))
    rows = require_parents(
        rooms.at(union_all([inserts, moves]), "room_id"), [_LINK["room_id"]]
    )
    rows = rows.withColumns(
        {
            "new_item": build_lifetime_id("room_id", until("room")),
            "is_entry": F.lit(True),
        }
    )
    return rows.drop("room", "room_id")


def _build_lifespans(new_stays: DataFrame) -> DataFrame:
    lifespan_exprs = ["entry_id AS born", "customer_until AS until"]
    return new_stays.selectExpr(*_RESERVATION.columns, *lifespan_exprs)


def _build_new_stay_history(
    assumed: DataFrame, deletes: DataFrame, link_steps: DataFrame
) -> _StayHistory:
    """Build the history of the assumed stays. They start without links; each booking adds one."""
    bookings = assumed.dropna(subset=["booked_room"]).selectExpr(
        "entry_id", "reservation_id", "booked_room AS new_item", "true AS adds"
    )
    empty_links = (
        bookings.select("reservation_id", "new_item").toDF("owner", "item").limit(0)
    )
    return _follow(
        _build_lifespans(assumed),
        empty_links,
        deletes,
        union_all([link_steps, bookings]),
    )


def _follow(
    rows: DataFrame, links: DataFrame, deletes: DataFrame, steps: DataFrame
) -> _StayHistory:
    """Build the history of the given stays and their `links`, which may contain duplicates.

    In a large table, most stays are not referenced by any entry. Those stays and their links can
    only be removed by a cascading customer or room delete, so they skip the full replay.
    """
    if is_small(rows) and is_small(links):
        return _build_stay_history(rows, links, deletes, steps)
    referenced_keys = get_referenced_keys("reservation_id", [deletes, steps])
    (rows, unreferenced), (links, unreferenced_links) = run_concurrently(
        rows.sparkSession,
        lambda: split(rows, referenced_keys),
        lambda: split(links, referenced_keys.toDF("owner")),
    )
    history, deleted_keys = run_concurrently(
        rows.sparkSession,
        lambda: _build_stay_history(rows, links, deletes, steps),
        lambda: materialize(
            LifespanTable(_RESERVATION, unreferenced).ends().drop("until")
        ),
    )
    unreferenced_links = unreferenced_links.select(
        F.col("owner").alias("reservation_id"),
        F.col("item.id").alias("room_number"),
        F.lit(MIN_ENTRY_ID).alias("since"),
        until("item").alias("room_until"),
    )
    spans = lookup_join(unreferenced_links, unreferenced, "reservation_id", "inner")
    spans = spans.withColumn("until", F.least("room_until", "until")).select(
        *history.spans.columns
    )
    active_links = unreferenced_links.filter(
        F.col("room_until") == MAX_ENTRY_ID
    ).select(*history.links.columns)
    active_links = lookup_join(
        active_links, deleted_keys, "reservation_id", "left_anti", drop_copies=True
    )
    return replace(
        history,
        stays=LifespanTable(
            _RESERVATION, union_all([history.stays.rows, unreferenced])
        ),
        spans=union_all([history.spans, spans]),
        links=union_all([history.links, active_links.distinct()]),
    )


def _build_stay_history(
    rows: DataFrame, links: DataFrame, deletes: DataFrame, steps: DataFrame
) -> _StayHistory:
    stays = LifespanTable(_RESERVATION, rows)
    links = materialize_if_large(links.distinct())
    deletes = stays.assess_deletes(deletes)
    deletes = outcomes.reject_duplicates(
        deletes, _RESERVATION.key, outcomes.refuse_absent
    )
    deletes = materialize(outcomes.accept_remaining(deletes, outcomes.DELETED))
    stays = LifespanTable(_RESERVATION, materialize(stays.ended_by(deletes).rows))

    steps = stays.at(steps, "reservation_id")
    requires_stay = F.col("adds") & F.col("is_entry")
    missing_stay_reason = F.when(
        requires_stay & ~alive("reservation"), "reservation_id: not in reservation"
    )
    # A deleted reservation has no links left to move.
    owner = F.when(F.col("entry_id") < until("reservation"), F.col("reservation_id"))
    steps = outcomes.reject(steps, "missing_parent", missing_stay_reason).withColumn(
        "owner", owner
    )
    decisions = decide_moves(links, steps.drop("reservation", "reservation_id"))

    links = build_link_history(links, decisions).withColumnRenamed(
        "owner", "reservation_id"
    )
    spans = lookup_join(
        materialize_if_large(links), stays.rows, "reservation_id"
    ).select(
        "reservation_id",
        F.col("item.id").alias("room_number"),
        "arrival",
        "departure",
        "since",
        F.least("ended", "item.until", "until").alias("until"),
    )
    spans = materialize(spans)
    active_links = spans.filter(F.col("until") == MAX_ENTRY_ID).select(
        "reservation_id", "room_number"
    )
    return _StayHistory(
        stays, spans, active_links, deletes, decisions.filter("is_entry")
    )


def _resolve_room_flag(last_link_entry: Column) -> Column:
    """Return 1 if the room was linked after `is_reserved` was last set, else the value set."""
    last_set_entry = F.coalesce("new_is_reserved.entry_id", F.lit(MIN_ENTRY_ID))
    return F.when(last_link_entry > last_set_entry, 1).otherwise(F.col("is_reserved"))


def _with_room_flags(requests: DataFrame, flag_events: DataFrame) -> DataFrame:
    """Resolve `is_reserved` as of each request. Links cannot change a flag that is already 1."""
    is_set = F.col("is_reserved").eqNullSafe(1)
    joined = as_of_join(requests.filter(~is_set), flag_events, ["room_number"], "link")
    resolved = joined.withColumn(
        "is_reserved", _resolve_room_flag(F.col("link.entry_id"))
    ).drop("link")
    return union_all([requests.filter(is_set), materialize(resolved)]).drop(
        "new_is_reserved"
    )


def _admit_requests(
    requests: DataFrame,
    finalized: DataFrame,
    assumed: DataFrame,
    new_history: _StayHistory,
    known_conflicts: DataFrame,
) -> DataFrame:
    """Validate the requests and union them with the `finalized` inserts and earlier bookings."""
    assumed = assumed.select("entry_id")
    # The holds of an assumed stay are already in its history, with their actual end entries, so
    # its request gets a zero-length hold.
    immediate_end = F.when(F.col("is_assumed"), F.col("entry_id"))
    requests = with_exists_flag(requests, assumed, "is_assumed").withColumns(
        {
            "room_until": F.least(immediate_end, "customer_until", "booked_room.until"),
            "stay_until": F.least(immediate_end, "customer_until"),
        }
    )
    accepted = finalized.filter(~outcomes.is_rejected()).join(
        assumed, "entry_id", "left_anti"
    )
    period_exprs = ["arrival", "departure", "entry_id AS since"]
    room_exprs = [
        "booked_room.id AS room_number",
        "least(customer_until, booked_room.until) AS until",
    ]
    room_holds = accepted.selectExpr(*room_exprs, *period_exprs)
    customer_holds = accepted.selectExpr(
        "customer_id", *period_exprs, "customer_until AS until"
    )
    holds = new_history.holds()
    holds = Holds(
        union_all([holds.rooms, room_holds]),
        union_all([holds.customers, customer_holds]),
    )
    validated = validate_requests(
        requests if is_small(assumed) else materialize(requests), holds, known_conflicts
    )
    combined = union_all(
        [validated.withColumn("booked_total", F.col("total")), finalized]
    )
    decision_columns = ["is_direct", "booked_total", "outcome", "reason"]
    return materialize(combined.select(*_NEW_STAY[1:], *decision_columns))


def _find_first_mismatch(assumed: DataFrame, actual: DataFrame) -> int | None:
    """Return the first entry whose assumed stay or id differs from the actual one, if any."""
    pair_counts = (
        assumed.unionByName(actual).groupBy("entry_id", "reservation_id").count()
    )
    return pair_counts.filter("count = 1").agg(F.min("entry_id")).first()[0]


def _predict_referenced_stays(
    decisions: DataFrame,
    referenced: DataFrame,
    first_references: DataFrame,
    verified_through: int,
    last_id: int,
) -> DataFrame:
    """Predict the referenced stays, assuming that the log references valid reservation ids.

    When a room is repeatedly booked and cancelled, each iteration discovers only one cancellation.
    The next cancellation references the id that the preceding rejected request would have received,
    and the offset grows by one with each later cancellation. Treating those requests as accepted
    resolves the whole chain in one iteration.
    """

    def with_global_aggregates(
        rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        single_group = materialize_if_large(rows.withColumn("log", F.lit(0)))
        return with_running_aggregates(
            single_group, ["log"], ["entry_id"], **aggregates
        )

    rows = with_global_aggregates(
        decisions, issued=running_max(F.coalesce("reservation_id", F.lit(last_id)))
    )
    rows = rows.filter(F.col("outcome").isin("conflict", "duplicate_stay"))
    blocked = materialize(rows.filter(F.col("entry_id") > verified_through))
    rows = with_exists_flag(
        blocked, referenced.select("booked_room").distinct(), "in_named_room"
    )
    rows = with_exists_flag(
        rows, referenced.select("customer_id").distinct(), "of_named_guest", blocked
    )
    candidates = rows.filter("in_named_room OR of_named_guest").select(
        "log", "entry_id", "issued"
    )

    matches = as_of_join(
        first_references.withColumn("log", F.lit(0)), candidates, ["log"], "hope"
    ).dropna()
    matches = matches.withColumn("off", F.col("reservation_id") - F.col("hope.issued"))
    matches = with_global_aggregates(
        matches, before=running_max(F.struct("entry_id", "off"), own_row=False)
    )
    predicted = matches.filter("off = 1 OR off > 1 AND off - 1 = before.off").select(
        "hope.entry_id"
    )
    stays = decisions.filter(outcomes.is_accepted())
    stays = with_global_aggregates(
        union_all([stays, decisions.join(predicted, "entry_id", "semi")]),
        n=running_row_number(),
    )
    stays = stays.withColumn("reservation_id", F.col("n") + last_id).select(*_NEW_STAY)
    return stays.join(first_references, "reservation_id", "left_semi")


def _finalize_stays(
    segment: Segment,
    rooms: VersionedTable,
    histories: list[_StayHistory],
    unreferenced: DataFrame,
) -> DataFrame:
    replayed_stays = [history.stays.rows for history in histories]
    stays = LifespanTable(
        _RESERVATION, union_all([*replayed_stays, _build_lifespans(unreferenced)])
    )
    segment.final["reservation"] = stays.survivors()

    booked_links = unreferenced.filter(
        F.least("customer_until", "booked_room.until") == MAX_ENTRY_ID
    )
    booked_links = booked_links.select("reservation_id", "booked_room.id").dropna()
    replayed_links = union_all(history.links for history in histories)
    segment.final["reservation_room"] = replayed_links.union(booked_links).toDF(
        *_LINK.columns
    )

    flag_events = union_all(history.flaggings() for history in histories)
    last_links = flag_events.groupBy("room_number").agg(
        F.max("entry_id").alias("linked")
    )
    final_rooms = rooms.survivors("new_is_reserved").join(
        last_links, "room_number", "left"
    )
    segment.final["room"] = final_rooms.withColumn(
        "is_reserved", _resolve_room_flag(F.col("linked"))
    )
    return stays.rows.selectExpr(
        "customer_id", "born AS since", "until", "1 AS stays", "total AS stay_total"
    )
