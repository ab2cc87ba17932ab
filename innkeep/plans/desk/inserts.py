"""Validate insert entries against each table's constraints and append the accepted rows.

Each entry gets the first outcome that applies:

unreadable: the payload, or a value in it, cannot be parsed as the expected type.
invalid: a value is missing, too long, not an allowed value, out of range or malformed.
missing_parent: a foreign key references a row that does not exist.
status_mismatch: the customer's status is not eligible for the ordered service.
duplicate: the key already exists in the table or was inserted by an earlier entry.
accepted: the row is appended. Generated keys continue from the current maximum, in entry order.

Each job returns one row per entry, with typed values populated only for accepted entries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators import outcomes
from innkeep.operators.joins import with_exists_flag
from innkeep.operators.skew import materialize_if_large
from innkeep.plans.desk.flags import build_reserved_flag_change, is_room_reserved
from innkeep.plans.desk.screening import log_columns, screen_inserts
from innkeep.plans.desk.steps import Step, run_steps
from innkeep.schema import TABLES, Table
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Change, Source, Tables, Target


def validate_inserts(table: Table, tables: Tables, entries: DataFrame) -> DataFrame:
    """Return one decision per insert entry for a table, including the row to be inserted."""
    existing_rows = tables[table.name]
    rows = materialize(
        outcomes.check_foreign_keys(screen_inserts(entries, table), table, tables)
    )
    if table.identity:
        max_key = outcomes.get_max_key(existing_rows, table)
        return materialize_if_large(
            outcomes.assign_identity_keys(
                outcomes.accept_remaining(rows), table.id, max_key
            )
        )
    checked = outcomes.reject_duplicates(
        rows, table.key, outcomes.refuse_taken, taken=existing_rows
    )
    return materialize_if_large(outcomes.accept_remaining(checked))


def decide_inserts(
    table: Table, tables: Tables, entries: DataFrame
) -> tuple[DataFrame, Change]:
    """Return the decisions and change set for inserts. Room links also flag rooms as reserved."""
    decisions = validate_inserts(table, tables, entries)
    accepted = decisions.filter(outcomes.is_accepted())
    change = Change(append={table.name: accepted.select(*table.columns)})
    if table.name != "reservation_room":
        return decisions, change

    first_links = accepted.groupBy(F.col("room_id").alias("room_number")).agg(
        F.min("entry_id").alias("entry_id")
    )
    newly_flagged = first_links.join(
        tables["room"].filter(~is_room_reserved()), "room_number", "left_semi"
    )
    decisions = with_exists_flag(
        decisions, newly_flagged.select("entry_id"), "newly_flagged"
    )
    return decisions, change | build_reserved_flag_change(tables["room"], first_links)


def build_insert_step(table_name: str) -> Step:
    """Build the step that applies insert entries to the given table."""
    table = TABLES[table_name]
    kinds = [("insert", table_name)]
    return Step(
        f"insert_{table_name}",
        kinds,
        log_columns(table),
        partial(decide_inserts, table),
    )


def _run_insert_step(
    spark: SparkSession,
    source: Source,
    target: Target,
    table_name: str,
    *id_columns: str,
) -> DataFrame:
    """Run the step and return its decisions. Rejected entries keep only their `id_columns` values."""
    step = build_insert_step(table_name)
    decisions = run_steps(spark, source, target, step)[step.decisions]
    value_columns = [
        F.when(outcomes.is_accepted(), F.col(column)).alias(column)
        for column in TABLES[table_name].columns
        if column not in id_columns
    ]
    return decisions.select("entry_id", *id_columns, "outcome", *value_columns)


def register_persons(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Validate new persons, assign ids to the valid ones and append them to `person`.

    Duplicate names and phone numbers are allowed, and age is not checked against date of birth.
    """
    return _run_insert_step(spark, source, target, "person")


def register_customers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Register existing persons as customers. Status defaults to Basic."""
    return _run_insert_step(spark, source, target, "hotel_customer", "customer_id")


def register_personnel(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Register existing persons as staff. Access level defaults to LOW."""
    return _run_insert_step(spark, source, target, "personnel", "personnel_id")


def add_room_types(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Add new room types. Pets and smoking are disallowed by default."""
    return _run_insert_step(spark, source, target, "room_type")


def add_rooms(spark: SparkSession, source: Source, target: Target = None) -> DataFrame:
    """Add new rooms of an existing type, with the nightly cost rounded to a whole number."""
    return _run_insert_step(spark, source, target, "room", "room_number")


def add_services(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Add services to the catalogue. The required customer status defaults to Basic."""
    return _run_insert_step(spark, source, target, "hotel_service")


def record_payments(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Validate new payments and assign ids. The payment time defaults to the entry timestamp."""
    return _run_insert_step(spark, source, target, "payment", "customer_id")


def insert_reservations(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Add reservations that were entered directly, such as negotiated ones.

    They bypass the booking rules: only data types, date order and the customer are checked.
    """
    return _run_insert_step(spark, source, target, "reservation", "customer_id")


def service_eligibility(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Insert service orders where the customer's status exactly matches the required status."""
    return _run_insert_step(
        spark, source, target, "service_customer", "service_id", "customer_id"
    )


def assign_staff_services(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Assign staff members to the services they provide, regardless of job title."""
    return _run_insert_step(
        spark, source, target, "service_personnel", "service_id", "personnel_id"
    )


def link_rooms(spark: SparkSession, source: Source, target: Target = None) -> DataFrame:
    """Link rooms to existing reservations and flag them as reserved, in a single change set.

    Dates and capacity are not checked. `newly_flagged` marks the entry that set a room's flag.
    """
    step = build_insert_step("reservation_room")
    return run_steps(spark, source, target, step)[step.decisions].select(
        "entry_id",
        "reservation_id",
        F.col("room_id").alias("room_number"),
        "outcome",
        "newly_flagged",
    )
