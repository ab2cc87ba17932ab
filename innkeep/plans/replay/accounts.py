"""Replay payments, service orders and staff assignments, and answer balance enquiries.

Anything that affects a balance is returned as *postings*: amounts that apply to a `customer_id`
over the interval between the `since` and `until` entry ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.operators import outcomes
from innkeep.operators.frames import union_all
from innkeep.operators.joins import lookup_join, split
from innkeep.operators.moves import build_link_history
from innkeep.operators.ordered import running_max, with_running_aggregates
from innkeep.operators.skew import materialize_if_large
from innkeep.plans.billing.balances import compute_balances_as_of
from innkeep.plans.desk import screening
from innkeep.plans.desk.relinking import decide_moves
from innkeep.plans.replay.timelines import (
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
from innkeep.sources.scratch import materialize


def replay_payments(segment: Segment, customers: VersionedTable) -> DataFrame:
    """Replay `payment`, and return the postings of `paid` amounts."""
    table = TABLES["payment"]
    inserts = customers.at(segment.inserts("payment"), "customer_id")
    inserts = require_parents(inserts, table.foreign_keys)
    inserted = segment.issue_keys(
        "payment", inserts.withColumn("until", until("hotel_customer"))
    )
    stored = with_parent_delete_entry(
        segment.tables["payment"], customers, "customer_id", "until"
    )
    new_rows = inserted.filter(outcomes.is_accepted()).selectExpr(
        *stored.columns, "entry_id AS born"
    )
    all_rows = stored.withColumn("born", F.lit(MIN_ENTRY_ID)).unionByName(new_rows)

    updates = segment.updates("payment")
    parts = split(all_rows, get_referenced_keys("payment_id", [updates]))
    referenced, unreferenced = (LifespanTable(table, part) for part in parts)
    updates = referenced.at(updates, "payment_id", "customer_id", "amount")
    updates = materialize(
        outcomes.accept_remaining(outcomes.refuse_absent(updates, ~alive("payment")))
    )
    accepted = updates.filter(outcomes.is_accepted())
    updated = lookup_join(
        referenced.survivors(),
        screening.get_latest_updates(accepted, table),
        "payment_id",
    )
    segment.record(inserted, "insert", "payment")
    segment.record(updates, "update", "payment")
    updated = screening.apply_column_updates(updated, table)
    segment.final["payment"] = updated.unionByName(unreferenced.survivors())

    previous = running_max(
        screening.build_update_struct(table["amount"]), own_row=False
    )
    corrections = with_running_aggregates(
        accepted.filter("sets_amount"), table.key, ["entry_id"], previous=previous
    )
    return union_all(
        [
            all_rows.selectExpr(
                "customer_id", "born AS since", "until", "amount AS paid"
            ),
            corrections.selectExpr(
                "payment.customer_id",
                "entry_id AS since",
                "payment.until",
                "amount - coalesce(previous.value, payment.amount, 0) AS paid",
            ),
        ]
    )


def _build_order_events(
    segment: Segment, customers: VersionedTable, services: LifespanTable
) -> DataFrame:
    """Convert service order inserts and updates to link events keyed by customer lifetime id."""
    is_insert = F.col("verb") == "insert"
    entries = union_all(
        segment.entries(verb, "service_customer") for verb in ("insert", "update")
    )
    events = entries.select(
        "entry_id",
        is_insert.alias("adds"),
        F.col("person_id").alias("customer_id"),
        F.when(~is_insert, F.col("service_id")).alias("item"),
        F.when(is_insert, F.col("service_id"))
        .otherwise(F.col("new_service_id"))
        .alias("new_item"),
    )
    events = customers.at(outcomes.init_outcomes(events), "customer_id", "status")
    events = services.at(events, "new_item", "required_status")
    events = require_parents(events, TABLES["service_customer"].foreign_keys)
    events = events.select(
        "*", "hotel_customer.status", "hotel_service.required_status"
    )
    return with_parent_delete_entry(
        outcomes.reject_ineligible(events), services, "item", "item_until"
    ).select(
        "entry_id",
        build_lifetime_id("customer_id", until("hotel_customer")).alias("owner"),
        F.when(F.col("entry_id") < F.col("item_until"), F.col("item")).alias("item"),
        "new_item",
        "adds",
        "outcome",
        "reason",
    )


def replay_orders(
    segment: Segment, customers: VersionedTable, services: LifespanTable
) -> DataFrame:
    """Replay `service_customer`, and return the postings of `orders` and their `order_total`."""
    stored = segment.tables["service_customer"].distinct()
    stored = with_parent_delete_entry(stored, customers, "customer_id", "until")
    stored = stored.select(
        build_lifetime_id("customer_id", F.col("until")), "service_id"
    )
    stored = materialize_if_large(stored.toDF("owner", "item"))
    decisions = decide_moves(stored, _build_order_events(segment, customers, services))

    service_prices = services.rows.selectExpr(
        "service_id AS item", "price", "born", "until"
    )
    orders = materialize(
        lookup_join(
            build_link_history(stored, decisions), service_prices, "item"
        ).select(
            F.col("item").alias("service_id"),
            F.col("owner.id").alias("customer_id"),
            "since",
            F.least("ended", "owner.until", "until").alias("until"),
            "price",
            "born",
        )
    )
    segment.record_steps(decisions, "service_customer")
    segment.final["service_customer"] = orders.filter(F.col("until") == MAX_ENTRY_ID)
    return union_all(
        [
            orders.selectExpr("customer_id", "since", "until", "1 AS orders"),
            orders.selectExpr(
                "customer_id",
                "greatest(since, born) AS since",
                "until",
                "price AS order_total",
            ),
        ]
    )


def replay_assignments(
    segment: Segment, staff: VersionedTable, services: LifespanTable
) -> None:
    """Replay `service_personnel`. Staff who are deleted and reinserted can be assigned again."""
    table = TABLES["service_personnel"]
    inserts = services.at(
        staff.at(segment.inserts(table.name), "personnel_id"), "service_id"
    )
    inserts = require_parents(inserts, table.foreign_keys).withColumn(
        "leaves", until("personnel")
    )
    stored = with_parent_delete_entry(
        segment.tables[table.name].distinct(), staff, "personnel_id", "leaves"
    )
    dedup_key = [*table.key, "leaves"]
    decisions = outcomes.reject_duplicates(
        inserts, dedup_key, outcomes.refuse_taken, taken=stored
    )
    decisions = materialize(outcomes.accept_remaining(decisions))
    links = stored.unionByName(
        decisions.filter(outcomes.is_accepted()).select(*dedup_key)
    )
    links = with_parent_delete_entry(links, services, "service_id", "closes")
    segment.record(decisions, "insert", table.name)
    segment.final[table.name] = links.filter(
        F.least("leaves", "closes") == MAX_ENTRY_ID
    )


def answer_balance_enquiries(
    segment: Segment, persons: LifespanTable, postings: DataFrame
) -> None:
    """Answer each balance enquiry from the postings in effect as of its entry id."""
    enquiries = segment.entries("balance").selectExpr(
        "entry_id", "person_id AS customer_id"
    )
    enquiries = persons.at(enquiries, "customer_id")
    enquiries = enquiries.select(
        "entry_id", "customer_id", alive("person").alias("is_known")
    )
    segment.record(
        materialize(compute_balances_as_of(enquiries, postings)), "balance", None
    )
