"""Process bookings, service orders, room links, payments and balance enquiries in a single step.

Each entry sees the effects of all earlier accepted entries, regardless of type. Orders and payments
are independent of the other types. A link flags its room as reserved and can block later bookings
of that room. An enquiry includes the bookings, orders and payments up to its own entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.operators import outcomes
from innkeep.operators.frames import empty_dataframe, has_same_keys, union_all
from innkeep.operators.joins import lookup_join, prefilter_by_keys
from innkeep.plans.billing.balances import compute_balances_as_of, statement_lines
from innkeep.plans.desk.booking import decide_bookings
from innkeep.plans.desk.flags import build_reserved_flag_change
from innkeep.plans.desk.inserts import decide_inserts
from innkeep.plans.desk.screening import screen_inserts
from innkeep.plans.desk.steps import Step
from innkeep.schema import MAX_ENTRY_ID, MIN_ENTRY_ID, TABLES
from innkeep.session import run_concurrently
from innkeep.sources.log import BOOKING_COLUMNS, is_entry
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Change, Tables

_LINK_TABLE = TABLES["reservation_room"]
_NEW_STAY_SCHEMA = (
    "reservation_id bigint, room_id bigint, arrival date, departure date, born bigint"
)


def decide_front_desk(tables: Tables, entries: DataFrame) -> tuple[DataFrame, Change]:
    """Validate a mixed batch of entries and return the decisions and changes to the five tables."""
    entries = materialize(entries)

    def filter_inserts(table_name: str) -> DataFrame:
        return entries.filter(is_entry("insert", table_name))

    (
        (bookings, links, stay_change),
        (orders, order_change),
        (payments, payment_change),
    ) = run_concurrently(
        entries.sparkSession,
        lambda: _decide_stays(
            tables, entries.filter(is_entry("book")), filter_inserts(_LINK_TABLE.name)
        ),
        lambda: decide_inserts(
            TABLES["service_customer"], tables, filter_inserts("service_customer")
        ),
        lambda: decide_inserts(TABLES["payment"], tables, filter_inserts("payment")),
    )
    decisions_by_table = {
        "reservation": bookings,
        "service_customer": orders,
        "payment": payments,
    }
    enquiries = _answer_balance_enquiries(
        tables, entries.filter(is_entry("balance")), decisions_by_table
    )
    common_columns = ["entry_id", "outcome", "reason"]
    decisions = [
        bookings.selectExpr(
            *common_columns, "reservation_id AS new_id", "total AS booked_total"
        ),
        payments.selectExpr(*common_columns, "payment_id AS new_id"),
        links.select(*common_columns),
        orders.select(*common_columns),
        enquiries.select(*common_columns, "statement"),
    ]
    return (
        materialize(union_all(decisions)),
        stay_change | order_change | payment_change,
    )


def _decide_stays(
    tables: Tables, booking_requests: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame, Change]:
    """Return the booking decisions, the room link decisions and their combined change set.

    A link may reference a reservation booked in the same batch. This is resolved by fixed-point
    iteration: assume no such stays at first, then recompute until the bookings match the
    assumption. Each iteration resolves a longer prefix of the entries.
    """
    max_reservation_id = outcomes.get_max_key(
        tables["reservation"], TABLES["reservation"]
    )
    is_new = F.col("reservation_id") > max_reservation_id
    booking_requests = booking_requests.select("entry_id", *BOOKING_COLUMNS)
    orphan_links = materialize(tables[_LINK_TABLE.name].filter(is_new).distinct())
    referenced_ids = (
        union_all([orphan_links, entries.filter(is_new)])
        .select("reservation_id")
        .distinct()
    )
    existing_stays = tables["reservation"].select(
        "reservation_id", "arrival", "departure"
    )

    assumed_stays = empty_dataframe(entries.sparkSession, _NEW_STAY_SCHEMA)
    while True:
        link_decisions = _validate_links(
            tables, entries, union_all([existing_stays, assumed_stays]), assumed_stays
        )
        accepted_links = link_decisions.filter(outcomes.is_accepted())
        # An existing link to an unassigned reservation id takes effect once that id is assigned.
        resolved_links = orphan_links.join(
            assumed_stays.drop("room_id"), "reservation_id"
        )
        stay_columns = ["room_id AS room_number", "arrival", "departure"]
        links = accepted_links.selectExpr(
            *stay_columns, "entry_id AS since", "true AS flags"
        )
        links = links.union(resolved_links.selectExpr(*stay_columns, "born", "false"))
        booking_decisions, change = decide_bookings(
            tables, booking_requests, max_reservation_id, links
        )
        booked_stays = booking_decisions.join(
            referenced_ids, "reservation_id", "left_semi"
        ).selectExpr(
            "reservation_id",
            "room_number AS room_id",
            "arrival",
            "departure",
            "entry_id AS born",
        )
        if has_same_keys(assumed_stays, booked_stays, ["reservation_id", "born"]):
            break
        assumed_stays = materialize(booked_stays)

    all_links = change.append[_LINK_TABLE.name].unionByName(
        accepted_links.select(*_LINK_TABLE.columns)
    )
    flag_change = build_reserved_flag_change(tables["room"], links.filter("flags"))
    return (
        booking_decisions,
        link_decisions,
        Change(append={**change.append, _LINK_TABLE.name: all_links}) | flag_change,
    )


def _validate_links(
    tables: Tables, entries: DataFrame, stays: DataFrame, assumed_stays: DataFrame
) -> DataFrame:
    """Validate room link entries and return each decision with the dates of its stay."""
    stays = stays.drop("room_id").withColumn(
        "born", F.coalesce("born", F.lit(MIN_ENTRY_ID))
    )
    screened = screen_inserts(entries, _LINK_TABLE)
    rows = lookup_join(screened, stays, "reservation_id")
    not_booked_reason = F.when(
        F.col("born") > F.col("entry_id"), "reservation_id: not yet booked"
    )
    rows = outcomes.reject(rows, "missing_parent", not_booked_reason)
    parent_tables = {"reservation": stays, "room": tables["room"]}
    rows = materialize(
        outcomes.check_foreign_keys(rows, _LINK_TABLE, parent_tables, like=screened)
    )
    existing_links = tables[_LINK_TABLE.name].unionByName(
        assumed_stays.select(*_LINK_TABLE.columns)
    )
    checked = outcomes.reject_duplicates(
        rows, _LINK_TABLE.key, outcomes.refuse_taken, existing_links
    )
    return materialize(outcomes.accept_remaining(checked))


def _answer_balance_enquiries(
    tables: Tables, entries: DataFrame, decisions_by_table: dict[str, DataFrame]
) -> DataFrame:
    """Return a decision for each balance enquiry, including its `statement`."""
    persons = tables["person"].selectExpr(
        "person_id", "name", "surname", "true AS is_known"
    )
    enquiries = lookup_join(
        entries.select("entry_id", "person_id"), persons, "person_id"
    )
    enquiries = enquiries.withColumnRenamed("person_id", "customer_id").fillna(
        {"is_known": False}
    )
    enquiries = materialize(enquiries)

    def build_history(table_name: str) -> DataFrame:
        existing_rows = prefilter_by_keys(
            tables[table_name], enquiries.select("customer_id")
        )
        new_rows = (
            decisions_by_table[table_name]
            .filter(outcomes.is_accepted())
            .withColumnRenamed("entry_id", "since")
        )
        existing_rows = existing_rows.withColumn("since", F.lit(MIN_ENTRY_ID))
        return existing_rows.unionByName(new_rows.select(*existing_rows.columns))

    prices = tables["hotel_service"].select("service_id", "price")
    orders = lookup_join(
        build_history("service_customer").distinct(), prices, "service_id"
    )
    customer_key = "customer_id"
    postings = [
        build_history("reservation").selectExpr(
            customer_key, "since", "1 AS stays", "total AS stay_total"
        ),
        orders.selectExpr(customer_key, "since", "1 AS orders", "price AS order_total"),
        build_history("payment").selectExpr(customer_key, "since", "amount AS paid"),
    ]
    balances = compute_balances_as_of(
        enquiries, union_all(postings).withColumn("until", F.lit(MAX_ENTRY_ID))
    )
    statement = F.when(F.col("is_known"), F.array_join(statement_lines(), "\n"))
    return balances.withColumn("statement", statement)


FRONT_DESK_STEP = Step(
    "front_desk",
    [
        ("book", None),
        ("balance", None),
        ("insert", "service_customer"),
        ("insert", "reservation_room"),
        ("insert", "payment"),
    ],
    [
        "verb",
        "entity",
        *BOOKING_COLUMNS,
        "service_id",
        "reservation_id",
        "entered_at",
        "payload",
    ],
    decide_front_desk,
)
