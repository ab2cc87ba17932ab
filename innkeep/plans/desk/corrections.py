"""Apply scripted updates to stored rows and deletes of individual payments and links.

Each entry is assigned the first matching outcome:

unreadable: an update's payload, or a value in it, cannot be parsed as the expected type.
not_found: the row does not exist or was deleted by an earlier entry.
invalid: an updated value violates a constraint or puts a stay's arrival after its departure.
accepted: the row is updated or deleted. No other checks run and prices are not recalculated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.operators import outcomes
from innkeep.operators.frames import union_all
from innkeep.operators.joins import lookup_join, with_exists_flag
from innkeep.operators.ordered import running_max, with_running_aggregates
from innkeep.operators.redating import find_inverted_date_changes
from innkeep.operators.skew import materialize_if_large
from innkeep.plans.desk import screening
from innkeep.plans.desk.steps import SCRIPT_PREFIX, Step, run_steps
from innkeep.schema import TABLES, Table
from innkeep.sources.log import get_log_key_columns
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Change, Source, Tables, Target, Upsert

UPDATABLE_TABLES = ("person", "personnel", "room_type", "hotel_service", "reservation")
DELETABLE_TABLES = (
    "payment",
    "service_customer",
    "service_personnel",
    "reservation_room",
)


def decide_corrections(
    table: Table, tables: Tables, entries: DataFrame
) -> tuple[DataFrame, Change]:
    """Validate updates to one table. Each accepted decision includes the post-update `row`."""
    existing_df = tables[table.name].select(
        table.id, F.struct(*table.columns).alias("stored")
    )
    df = lookup_join(screening.parse_updates(entries, table), existing_df, table.id)
    df = outcomes.refuse_absent(df, F.col("stored").isNull())
    df = materialize(screening.validate_update_values(df, table))
    if table.name == "reservation":
        df = _reject_inverted_dates(df)

    latest_updates = {
        f"new_{field.name}": running_max(
            F.when(outcomes.is_undecided(), screening.build_update_struct(field))
        )
        for field in table.payload_fields
    }
    df = with_running_aggregates(df, table.key, ["entry_id"], **latest_updates)
    df = df.select("entry_id", "outcome", "reason", "stored.*", *latest_updates)
    df = outcomes.accept_remaining(
        df.withColumns(screening.resolve_updated_columns(table))
    )
    updated_row = F.when(outcomes.is_accepted(), F.struct(*table.columns))
    decisions = materialize(
        df.select("entry_id", "outcome", "reason", updated_row.alias("row"))
    )

    by_key = decisions.filter(outcomes.is_accepted()).groupBy(F.col("row")[table.id])
    latest_df = by_key.agg(F.max_by("row", "entry_id").alias("row")).select("row.*")
    return decisions, Change(upsert={table.name: Upsert(latest_df, table.key)})


def decide_revocations(
    table: Table, tables: Tables, entries: DataFrame
) -> tuple[DataFrame, Change]:
    """Validate deletes of rows with no dependents. Deleting a link also removes its duplicates."""
    requests = outcomes.init_outcomes(
        entries.select("entry_id", *get_log_key_columns(table))
    )
    delete_keys = materialize_if_large(requests.select(*table.key).distinct())
    existing_df = tables[table.name]
    matched_keys = lookup_join(
        existing_df.select(*table.key),
        delete_keys,
        table.key,
        "left_semi",
        drop_copies=True,
    )
    df = materialize(outcomes.reject_missing_keys(requests, matched_keys.distinct()))
    decisions = outcomes.accept_remaining(
        outcomes.reject_duplicates(df, table.key, outcomes.refuse_absent)
    )
    remaining_df = lookup_join(existing_df, delete_keys, table.key, "left_anti")
    return materialize_if_large(decisions), Change(replace={table.name: remaining_df})


def _reject_inverted_dates(df: DataFrame) -> DataFrame:
    date_changes = df.filter(
        outcomes.is_undecided() & (F.col("sets_arrival") | F.col("sets_departure"))
    )
    stored_dates = date_changes.select(
        "reservation_id", "stored.arrival", "stored.departure"
    ).distinct()
    df = with_exists_flag(
        df, find_inverted_date_changes(stored_dates, date_changes), "swaps"
    )
    reason = F.when(F.col("swaps"), "departure: range")
    return materialize_if_large(outcomes.reject(df, "invalid", reason).drop("swaps"))


def _step(operation: str, table_name: str) -> Step:
    table = TABLES[table_name]
    columns = [table[key_col].log_column for key_col in table.key] + ["payload"] * (
        operation == "update"
    )
    decide_fn = decide_corrections if operation == "update" else decide_revocations
    return Step(
        f"{SCRIPT_PREFIX}{operation}_{table_name}",
        [(operation, table_name)],
        columns,
        partial(decide_fn, table),
    )


def apply_corrections(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Apply a script's updates, and its deletes of individual payments and links, in entry order.

    Persons, staff, room types, services and reservations can be updated. All nine tables are
    published atomically. Returns each entry's outcome and, for an accepted update, the row's
    values immediately after that update as the string array `row_after`.
    """
    update_steps = {name: _step("update", name) for name in UPDATABLE_TABLES}
    delete_steps = [_step("delete", name) for name in DELETABLE_TABLES]
    store = run_steps(spark, source, target, *update_steps.values(), *delete_steps)
    decisions = [
        store[step.decisions].select("entry_id", "outcome") for step in delete_steps
    ]
    for name, step in update_steps.items():
        string_values = F.array(
            *(F.col("row")[column].cast("string") for column in TABLES[name].columns)
        )
        row_after = F.when(outcomes.is_accepted(), string_values).alias("row_after")
        decisions.append(store[step.decisions].select("entry_id", "outcome", row_after))
    return union_all(decisions)
