"""Delete rows while preserving referential integrity, by cascading or blocking each delete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import coalesce_zero
from innkeep.operators import outcomes
from innkeep.operators.frames import empty_dataframe, union_all
from innkeep.operators.joins import lookup_join, lookup_join_many, with_exists_flag
from innkeep.operators.skew import materialize_if_large
from innkeep.plans.desk.steps import Step, run_steps, get_unprocessed_entries
from innkeep.plans.views import get_key_columns
from innkeep.schema import DEPENDENCY_LEVELS, MAX_ENTRY_ID, TABLES, Table
from innkeep.session import map_concurrently
from innkeep.sources.log import is_entry, get_log_key_columns
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Change, Source, StagedWrite, Store, Tables, Target

# Roles that block deleting a person, mapped to the resulting outcome.
BLOCKED_OUTCOME_BY_ROLE = {
    "hotel_customer": "blocked_customer",
    "personnel": "blocked_personnel",
}

_CASCADES = [
    (key.parent, table.name)
    for table in TABLES.values()
    for key in table.fields
    if key.cascades
]
_CASCADING_PARENTS = sorted({parent for parent, _ in _CASCADES})
_REMOVED_ROWS_SCHEMA = "table_name string, key1 bigint, key2 bigint, requested boolean"


def decide_cascade(store: Store, entries: DataFrame) -> tuple[DataFrame, Change]:
    """Split each table affected by a delete into retained and deleted rows, parent tables first."""
    retained_writes: dict[str, StagedWrite] = {}
    deleted_dfs: dict[str, DataFrame] = {}
    requested_tables = {
        row.entity for row in entries.select("entity").distinct().collect()
    }

    def get_delete_requests(name: str) -> DataFrame:
        return entries.filter(F.col("entity") == name).select(
            "entry_id", *get_log_key_columns(TABLES[name])
        )

    def stage_deletes(name: str) -> None:
        table, existing_df = TABLES[name], store[name]
        df = existing_df.withColumn("requested", F.lit(False))
        if name in requested_tables:
            df = with_exists_flag(
                existing_df,
                get_delete_requests(name).select(table.id).distinct(),
                "requested",
            )
        deleted_parents = {
            field.name: deleted_dfs[field.parent].selectExpr(
                f"{TABLES[field.parent].id} AS {field.name}",
                f"true AS lost_{field.name}",
            )
            for field in table.fields
            if field.cascades and field.parent in deleted_dfs
        }
        if deleted_parents or name in requested_tables:
            should_delete = F.coalesce(
                *(f"lost_{foreign_key}" for foreign_key in deleted_parents), "requested"
            )
            retained, deleted = store.stage(
                name,
                lookup_join_many(df, deleted_parents, existing_df),
                keep=~should_delete,
            )
            if deleted.rows.inputFiles():
                retained_writes[name], deleted_dfs[name] = retained, deleted.rows

    for level in DEPENDENCY_LEVELS:
        map_concurrently(store.spark, stage_deletes, level)

    deleted_key_dfs = (
        df.select(*get_key_columns(TABLES[name]), "requested")
        for name, df in deleted_dfs.items()
    )
    deleted_keys = union_all(
        [empty_dataframe(store.spark, _REMOVED_ROWS_SCHEMA), *deleted_key_dfs]
    ).distinct()
    requests = union_all(
        get_delete_requests(name).select("entry_id", *get_key_columns(TABLES[name]))
        for name in _CASCADING_PARENTS
    )
    matched_keys = deleted_keys.filter("requested").select("table_name", "key1")
    requests = outcomes.reject_missing_keys(
        outcomes.init_outcomes(requests.drop("key2")), matched_keys
    )
    decisions = outcomes.accept_remaining(requests, outcomes.DELETED)
    return decisions, Change(
        replace=retained_writes, append={"removed_rows": deleted_keys}
    )


def decide_person_deletes(
    tables: Store, entries: DataFrame
) -> tuple[DataFrame, Change]:
    """Validate requests to delete persons. A role is active until the first entry that deletes it."""
    df = outcomes.reject_missing_keys(
        outcomes.init_outcomes(entries), tables["person"].select("person_id")
    )
    for role, outcome in BLOCKED_OUTCOME_BY_ROLE.items():
        role_deletes = (
            tables["desk_log"]
            .filter(is_entry("delete", role))
            .select("entry_id", "person_id")
        )
        role_deletes = get_unprocessed_entries(tables, role_deletes).groupBy(
            "person_id"
        )
        role_deletes = role_deletes.agg(F.min("entry_id").alias("ends"))
        role_members = tables[role].select(F.col(TABLES[role].id).alias("person_id"))
        role_members = role_members.join(role_deletes, "person_id", "left")
        role_members = role_members.select(
            "person_id", F.coalesce("ends", F.lit(MAX_ENTRY_ID)).alias("ends")
        )
        df = lookup_join(df, role_members, "person_id", like=entries)
        blocked_reason = F.when(
            F.col("ends") > F.col("entry_id"), f"the person is still in {role}"
        )
        df = outcomes.reject(df, outcome, blocked_reason).drop("ends")
    return _delete_once(tables, TABLES["person"], df)


def decide_type_deletes(tables: Tables, entries: DataFrame) -> tuple[DataFrame, Change]:
    """Validate requests to delete room types."""
    room_counts = tables["room"].groupBy(F.col("room_type_id").alias("type_id")).count()
    df = outcomes.reject_missing_keys(
        outcomes.init_outcomes(entries), tables["room_type"].select("type_id")
    )
    df = lookup_join(df, room_counts, "type_id", like=entries)
    df = df.withColumn("rooms_using", coalesce_zero("count")).drop("count")
    blocked_reason = F.when(F.col("rooms_using") > 0, "rooms of this type exist")
    return _delete_once(
        tables, TABLES["room_type"], outcomes.reject(df, "blocked", blocked_reason)
    )


def _delete_once(
    tables: Tables, table: Table, requests: DataFrame
) -> tuple[DataFrame, Change]:
    requests = outcomes.reject_duplicates(
        materialize(requests), table.key, outcomes.refuse_absent
    )
    decisions = materialize_if_large(
        outcomes.accept_remaining(requests, outcomes.DELETED)
    )
    deleted_keys = decisions.filter(F.col("outcome") == outcomes.DELETED).select(
        table.id
    )
    remaining_df = tables[table.name].join(deleted_keys, table.id, "left_anti")
    return decisions, Change(replace={table.name: remaining_df})


CASCADE_DELETE_STEP = Step(
    "cascade_delete",
    [("delete", name) for name in _CASCADING_PARENTS],
    ["entity", "person_id", "service_id", "room_number", "reservation_id"],
    decide_cascade,
)
DELETE_PERSONS_STEP = Step(
    "delete_person", [("delete", "person")], ["person_id"], decide_person_deletes
)
DELETE_ROOM_TYPES_STEP = Step(
    "delete_room_type", [("delete", "room_type")], ["type_id"], decide_type_deletes
)


def cascade_delete(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Delete customers, staff, services, rooms and reservations, cascading to dependent rows.

    Deleting a customer cascades to payments, orders and reservations, and from reservations to
    room links. Deleting an unknown id is a no-op. The affected tables are published atomically.
    Returns each distinct deleted row by table and key, with `requested` false if it was deleted
    only by cascade.
    """
    return run_steps(spark, source, target, CASCADE_DELETE_STEP)["removed_rows"]


def delete_persons(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Delete the requested persons, unless they are still a customer or staff as of that entry.

    A role ends at the entry that deletes it; its rows are removed by `cascade_delete`.
    Returns each entry's outcome: not_found, blocked_customer, blocked_personnel or deleted.
    """
    store = run_steps(spark, source, target, DELETE_PERSONS_STEP)
    return store[DELETE_PERSONS_STEP.decisions].select(
        "entry_id", "person_id", "outcome"
    )


def delete_room_types(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Delete the requested room types, unless a room references them.

    Deleting a type would set its rooms' foreign key to null, but that column is required, so a type
    in use is `blocked`. Returns each entry's outcome and the number of rooms with that type.
    """
    store = run_steps(spark, source, target, DELETE_ROOM_TYPES_STEP)
    return store[DELETE_ROOM_TYPES_STEP.decisions].select(
        "entry_id", "type_id", "rooms_using", "outcome"
    )
