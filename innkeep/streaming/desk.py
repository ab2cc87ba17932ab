"""Streaming jobs that consume the desk log.

Each `stream_*` function processes the files that arrived since its last run on `target`, at most
`files_per_batch` per micro-batch, and returns the resulting table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions import payload
from innkeep.operators import outcomes
from innkeep.operators.frames import union_all
from innkeep.operators.joins import lookup_join, filter_unseen_entries
from innkeep.operators.skew import materialize_if_large
from innkeep.plans.desk.booking import (
    BOOKING_STEP,
    decide_bookings,
    get_max_reservation_id,
)
from innkeep.plans.desk.flags import build_reserved_flag_change
from innkeep.plans.desk.front_desk import FRONT_DESK_STEP
from innkeep.schema import PAYMENT_STATUSES, TABLES
from innkeep.sources.log import BOOKING_COLUMNS, is_entry, get_log_key_columns
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Change, Source, Store, Tables, Target, Upsert
from innkeep.streaming.job import StreamJob

_ORDERS_TABLE = TABLES["service_customer"]
_INTAKE_GROUP_COLUMNS = ["entry_day", "verb", "entity"]
_INTAKE_COUNT_COLUMNS = ["entries", "resent", "quarantined"]


def _make_entry_selector(
    verb: str, entity: str | None, *columns: str
) -> Callable[[DataFrame], DataFrame]:
    return lambda log_df: log_df.filter(is_entry(verb, entity)).select(
        "entry_id", *columns
    )


def _filter_unseen_entries(store: Store, entries: DataFrame, *tables: str) -> DataFrame:
    """Drop entries already in the given published tables, which act as deduplication state."""
    return filter_unseen_entries(
        entries, [store[name] for name in tables if name in store.published]
    )


def _check_orders(store: Store, batch: DataFrame) -> Change:
    orders_df = batch.select("entry_id", *get_log_key_columns(_ORDERS_TABLE)).distinct()
    orders_df = materialize_if_large(
        _filter_unseen_entries(store, orders_df, "order_checks")
    )
    checked_df = outcomes.check_foreign_keys(
        outcomes.init_outcomes(orders_df), _ORDERS_TABLE, store
    )
    return Change(
        append={"order_checks": outcomes.accept_remaining(checked_df, "eligible")}
    )


def _flag_linked_rooms(store: Store, batch: DataFrame) -> Change:
    reservations_df = store["reservation"].select("reservation_id")
    links_df = lookup_join(
        batch.dropna().distinct(), reservations_df, "reservation_id", "left_semi"
    )
    links_df = materialize_if_large(links_df.select("room_number", "entry_id"))
    if "room_first_link" in store.published:
        existing_df = store["room_first_link"].withColumnRenamed(
            "first_entry_id", "entry_id"
        )
        rooms_df = links_df.select("room_number").distinct()
        links_df = links_df.unionByName(
            lookup_join(existing_df, rooms_df, "room_number", "left_semi")
        )
    first_links_df = links_df.groupBy("room_number").agg(
        F.min("entry_id").alias("first_entry_id")
    )
    link_change = Change(
        upsert={"room_first_link": Upsert(first_links_df, ["room_number"])}
    )
    return link_change | build_reserved_flag_change(store["room"], first_links_df)


def _book_with_unused_ids(
    tables: Tables, entries: DataFrame
) -> tuple[DataFrame, Change]:
    """Skip the ids of orphaned links, which a later batch would take for rooms of the new stay."""
    return decide_bookings(tables, entries, get_max_reservation_id(tables))


def _ingest_entries(store: Store, batch: DataFrame) -> Change:
    incoming_df = batch.withColumn("entry_day", F.col("entered_at").cast("date"))
    payload_tables = [name for name, table in TABLES.items() if not table.is_link]
    needs_payload = F.col("verb").isin("insert", "update") & F.col("entity").isin(
        payload_tables
    )
    is_malformed = (needs_payload & ~payload.is_valid_payload()).eqNullSafe(True)
    new_df = _filter_unseen_entries(
        store, incoming_df.distinct(), "landed_entries", "broken_entries"
    )
    new_df = materialize(new_df.withColumn("is_broken", is_malformed))
    valid_df = (
        new_df.filter("NOT is_broken").drop("is_broken").hint("rebalance", "entry_day")
    )
    malformed_df = new_df.filter("is_broken").drop("is_broken")

    # resent = incoming rows - new entries, so add 1 per incoming row and -1 per new entry.
    count_dfs = [
        incoming_df.selectExpr(
            *_INTAKE_GROUP_COLUMNS, "0 AS entries", "1 AS resent", "0 AS quarantined"
        ),
        new_df.selectExpr(*_INTAKE_GROUP_COLUMNS, "1 AS entries", "-1 AS resent"),
        malformed_df.selectExpr(*_INTAKE_GROUP_COLUMNS, "1 AS quarantined"),
    ]
    if "intake_counts" in store.published:
        count_dfs.append(store["intake_counts"])
    sums = [F.sum(name).alias(name) for name in _INTAKE_COUNT_COLUMNS]
    return Change(
        replace={
            "intake_counts": union_all(count_dfs)
            .groupBy(*_INTAKE_GROUP_COLUMNS)
            .agg(*sums)
        },
        append={"landed_entries": valid_df, "broken_entries": malformed_df},
        filed_by={"landed_entries": "entry_day"},
    )


def _upsert_payment_status(store: Store, batch: DataFrame) -> Change:
    latest_df = materialize(
        payload.with_parsed_payload(batch)
        .withColumn("status", payload.get_field_text("status"))
        .filter(F.col("status").isin(*PAYMENT_STATUSES))
        .groupBy("payment_id")
        .agg(
            F.max_by("status", "entry_id").alias("status"),
            F.max("entry_id").alias("last_entry_id"),
        )
    )
    payments_df = store["payment"].select(
        "payment_id", F.col("status").alias("stored_status")
    )
    updates_df = lookup_join(latest_df, payments_df, "payment_id", "inner")
    if "payment_status" in store.published:
        existing_df = store["payment_status"].selectExpr(
            "payment_id", "last_entry_id AS known_entry_id"
        )
        updates_df = lookup_join(updates_df, existing_df, "payment_id", like=latest_df)
        updates_df = updates_df.filter(
            "known_entry_id IS NULL OR known_entry_id < last_entry_id"
        )
    updates_df = updates_df.select(
        "payment_id", "stored_status", "status", "last_entry_id"
    )
    return Change(upsert={"payment_status": Upsert(updates_df, ["payment_id"])})


ORDER_CHECKS = StreamJob(
    "order_checks",
    "desk_log",
    _make_entry_selector("insert", "service_customer", "service_id", "person_id"),
    _check_orders,
)
ROOM_FLAGS = StreamJob(
    "room_flags",
    "desk_log",
    _make_entry_selector("insert", "reservation_room", "reservation_id", "room_number"),
    _flag_linked_rooms,
)
BOOKINGS = StreamJob(
    "bookings",
    "desk_log",
    _make_entry_selector("book", None, "verb", *BOOKING_COLUMNS),
    replace(BOOKING_STEP, decide=_book_with_unused_ids).prepare,
)
RECEPTION = StreamJob(
    "reception", "desk_log", FRONT_DESK_STEP.own_entries, FRONT_DESK_STEP.prepare
)
INTAKE = StreamJob("intake", "desk_log", lambda log_df: log_df, _ingest_entries)
SETTLEMENTS = StreamJob(
    "settlements",
    "desk_log",
    _make_entry_selector("update", "payment", "payment_id", "payload"),
    _upsert_payment_status,
)


def stream_service_eligibility(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming service orders and append the results to `order_checks`.

    The outcome is `missing_parent`, `status_mismatch` or `eligible`. Checking for duplicate orders
    is left to the job that inserts them.
    """
    store = ORDER_CHECKS.catch_up(spark, source, target, files_per_batch)
    return store["order_checks"].drop("reason")


def stream_room_flags(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update `room.is_reserved` as rooms are linked to existing reservations.

    Returns each room's flag and the lowest entry ID that linked it, regardless of arrival order.
    """
    store = ROOM_FLAGS.catch_up(spark, source, target, files_per_batch)
    flags_df = store["room"].select("room_number", "is_reserved")
    return flags_df.join(store["room_first_link"], "room_number", "left")


def stream_create_reservations(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process incoming booking requests using the same rules as `create_reservations`.

    Accepted reservations are published and visible to later batches. If requests arrive in entry
    order, the outcomes match a single batch run. Reservations that were already accepted take
    precedence over late-arriving requests.
    """
    store = BOOKINGS.catch_up(spark, source, target, files_per_batch)
    return store[BOOKING_STEP.decisions].select("entry_id", "outcome", "total")


def stream_front_desk(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process a mixed stream of bookings, orders, room links, payments and balance queries.

    Each batch updates `reservation`, `reservation_room`, `room`, `service_customer` and `payment`
    atomically. Returns each entry's outcome, the `new_id` of an accepted booking or payment, a
    booking's `booked_total`, and the `statement` for a balance query.
    """
    store = RECEPTION.catch_up(spark, source, target, files_per_batch)
    return store[FRONT_DESK_STEP.decisions].drop("reason")


def stream_log_intake(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate log entries and ingest them into `landed_entries`, partitioned by day.

    Entries whose required payload is missing or malformed are quarantined in `broken_entries`.
    Returns the counts of entries, resent duplicates and quarantined entries by day, verb and entity.
    """
    return INTAKE.catch_up(spark, source, target, files_per_batch)["intake_counts"]


def stream_payment_status(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the latest logged status of each existing payment into `payment_status`.

    Updates are ordered by entry ID, so a late-arriving older entry never overwrites a newer one.
    """
    return SETTLEMENTS.catch_up(spark, source, target, files_per_batch)[
        "payment_status"
    ]
