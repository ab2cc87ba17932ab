"""Update existing rows by key.

Each entry is either applied in full or rejected as unreadable, invalid, or not_found if no row has
its key. Only the values it sets are validated, so an invalid existing row can be corrected one
column at a time. Updates are last-write-wins per column, among the accepted entries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import coalesce_zero
from innkeep.operators import outcomes
from innkeep.operators.frames import union_all
from innkeep.operators.joins import lookup_join
from innkeep.operators.skew import materialize_if_large
from innkeep.plans.desk import screening
from innkeep.plans.desk.inserts import validate_inserts
from innkeep.plans.desk.steps import Step, run_steps
from innkeep.schema import MIN_ENTRY_ID, TABLES, Table
from innkeep.sources.log import is_entry
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Change, Source, Tables, Target, Upsert

_CUSTOMER_TABLE = TABLES["hotel_customer"]


def decide_updates(
    table: Table, tables: Tables, entries: DataFrame
) -> tuple[DataFrame, Change]:
    """Validate a table's update entries and return the decisions and the rows to upsert."""
    rows = screening.validate_updates(entries, table)
    rows = outcomes.reject_missing_keys(rows, tables[table.name].select(table.id))
    decisions = materialize(outcomes.accept_remaining(rows))
    return decisions, _build_upsert_change(table, tables, decisions)


def decide_customer_changes(
    tables: Tables, entries: DataFrame
) -> tuple[DataFrame, Change]:
    """Validate customer inserts and updates and return the decisions and the rows to upsert."""
    inserts = validate_inserts(
        _CUSTOMER_TABLE, tables, entries.filter(is_entry("insert"))
    ).withColumns(
        {f"sets_{field.name}": F.lit(True) for field in _CUSTOMER_TABLE.payload_fields}
    )
    existing_customers = tables["hotel_customer"].select(
        "customer_id", F.lit(MIN_ENTRY_ID).alias("since")
    )
    new_customers = inserts.filter(outcomes.is_accepted()).select(
        "customer_id", "entry_id"
    )
    updates = screening.validate_updates(
        entries.filter(is_entry("update")), _CUSTOMER_TABLE
    )
    updates = lookup_join(
        updates, existing_customers.union(new_customers), "customer_id"
    )
    is_customer_missing = F.col("since").isNull() | (F.col("since") > F.col("entry_id"))
    updates = outcomes.accept_remaining(
        outcomes.refuse_absent(updates, is_customer_missing)
    ).drop("since")
    decisions = materialize(union_all([inserts, updates]))
    return decisions, _build_upsert_change(_CUSTOMER_TABLE, tables, decisions)


def _build_upsert_change(table: Table, tables: Tables, decisions: DataFrame) -> Change:
    latest_updates = screening.get_latest_updates(
        decisions.filter(outcomes.is_accepted()), table
    )
    updated_rows = screening.apply_column_updates(
        lookup_join(latest_updates, tables[table.name], table.id), table
    )
    return Change(
        upsert={table.name: Upsert(materialize_if_large(updated_rows), table.key)}
    )


def build_update_step(table_name: str) -> Step:
    """Build the step that applies update entries to the given table."""
    table = TABLES[table_name]
    kinds = [("update", table_name)]
    columns = screening.log_columns(table)
    return Step(f"update_{table_name}", kinds, columns, partial(decide_updates, table))


MERGE_CUSTOMERS = Step(
    "merge_hotel_customer",
    [("insert", "hotel_customer"), ("update", "hotel_customer")],
    ["verb", *screening.log_columns(_CUSTOMER_TABLE)],
    decide_customer_changes,
)


def _run_update_job(
    spark: SparkSession, source: Source, target: Target, table_name: str
) -> DataFrame:
    step = build_update_step(table_name)
    key = TABLES[table_name].id
    store = run_steps(spark, source, target, step)
    accepted = store[step.decisions].filter(outcomes.is_accepted())
    update_counts = accepted.groupBy(key).agg(F.count("*").alias("updates"))
    return (
        store[table_name]
        .join(update_counts, key, "left")
        .withColumn("updates", coalesce_zero("updates"))
    )


def keyed_update(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Apply settlements and corrections from the desk log to `payment`.

    Returns all published payments, each with its count of accepted entries as `updates`.
    """
    return _run_update_job(spark, source, target, "payment")


def update_rooms(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Apply new prices, descriptions and other corrections to `room`.

    Returns all published rooms, each with its count of accepted entries as `updates`.
    """
    return _run_update_job(spark, source, target, "room")


def merge_customers(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Merge customer inserts and updates into `hotel_customer`, in entry order.

    An update applies only if its customer already exists or was inserted by an earlier entry.
    Returns all published customers, each with its last applied entry as `last_entry_id`.
    """
    store = run_steps(spark, source, target, MERGE_CUSTOMERS)
    accepted = store[MERGE_CUSTOMERS.decisions].filter(outcomes.is_accepted())
    last_entry_ids = accepted.groupBy("customer_id").agg(
        F.max("entry_id").alias("last_entry_id")
    )
    return store["hotel_customer"].join(last_entry_ids, "customer_id", "left")
