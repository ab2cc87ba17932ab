"""Build the customer status history (SCD Type 2), since the customer table is updated in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions import payload
from innkeep.functions.text import empty_as_null
from innkeep.operators.frames import union_all
from innkeep.operators.joins import lookup_join, with_exists_flag
from innkeep.operators.ordered import (
    running_max,
    lowest,
    running_row_number,
    with_running_aggregates,
)
from innkeep.operators.skew import materialize_if_large
from innkeep.schema import CUSTOMER_STATUSES, MIN_ENTRY_ID
from innkeep.sources.log import entries, is_entry
from innkeep.sources.scratch import materialize, scratch_scope
from innkeep.sources.tables import Change, Source, Target, open_store, open_tables

_KEY_COLUMNS = ["customer_id"]


def customer_status_history(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write `customer_status_history`, with the entry id range in which each status was valid.

    Version 1 is the status in the source. Each update that changes it to another allowed value or
    to null starts a new version. Versions are ordered by entry id, since desk clocks may be wrong.
    """
    tables = open_tables(spark, source)
    store = open_store(spark, tables, target)
    customers = tables["hotel_customer"].select(
        *_KEY_COLUMNS, "status", F.lit(MIN_ENTRY_ID).alias("entry_id")
    )
    with scratch_scope(spark):
        changes = materialize(_extract_status_changes(tables["desk_log"]))
        customers = with_exists_flag(
            customers, changes.select(*_KEY_COLUMNS).distinct(), "has_changes"
        )
        initial_statuses = materialize(
            customers.filter("has_changes").drop("has_changes")
        )
        changes = lookup_join(changes, initial_statuses, _KEY_COLUMNS, "left_semi")
        unchanged = customers.filter("NOT has_changes").withColumn("version", F.lit(1))
        history = union_all(
            [_build_status_versions(union_all([initial_statuses, changes])), unchanged]
        ).select(
            "customer_id",
            F.col("version").cast("int"),
            "status",
            F.nullif("entry_id", F.lit(MIN_ENTRY_ID)).alias("from_entry_id"),
            "to_entry_id",
            F.col("entered_at").alias("changed_at"),
        )
        store.publish(Change(replace={"customer_status_history": history}))
    return store["customer_status_history"]


def _extract_status_changes(log: DataFrame) -> DataFrame:
    columns = [F.col("person_id").alias("customer_id"), "entered_at", "payload"]
    updates = entries(log, is_entry("update", "hotel_customer"), columns)
    return (
        payload.with_parsed_payload(updates)
        .filter(payload.names("status"))
        .withColumn("status", empty_as_null(payload.get_field_text("status")))
        .filter(F.col("status").isNull() | F.col("status").isin(*CUSTOMER_STATUSES))
        .drop("payload", "members")
    )


def _build_status_versions(events: DataFrame) -> DataFrame:
    """Keep the events that change a status, and add `version` and the superseding `to_entry_id`."""
    previous_event = running_max(F.struct("entry_id", "status"), own_row=False)
    events = with_running_aggregates(
        materialize_if_large(events), _KEY_COLUMNS, ["entry_id"], before=previous_event
    )
    is_changed = F.col("before").isNull() | ~F.col("status").eqNullSafe(
        F.col("before.status")
    )
    transitions = materialize_if_large(events.filter(is_changed).drop("before"))
    versions = materialize_if_large(
        with_running_aggregates(
            transitions, _KEY_COLUMNS, ["entry_id"], version=running_row_number()
        )
    )
    next_entry_id = lowest(F.col("entry_id"), own_row=False)
    return with_running_aggregates(
        versions, _KEY_COLUMNS, [F.bitwise_not("entry_id")], to_entry_id=next_entry_id
    )
