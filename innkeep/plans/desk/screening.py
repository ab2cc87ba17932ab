"""Parse insert and update entries into typed rows and run row-level validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions import payload
from innkeep.functions.rules import describe_violations, listing
from innkeep.operators.outcomes import init_outcomes, reject
from innkeep.schema import TEXT, Field, Table


def log_columns(table: Table) -> list[str]:
    """Return the log columns used by a table's inserts and updates."""
    id_columns = [field.log_column for field in table.fields if field.log_column]
    return id_columns if table.is_link else [*id_columns, "entered_at", "payload"]


def sets(field: Field) -> Column:
    """Return the boolean column indicating whether a parsed entry sets `field`."""
    return F.col(f"sets_{field.name}")


def screen_inserts(entries: DataFrame, table: Table) -> DataFrame:
    """Parse inserts into rows with defaults applied, marking bad ones `unreadable` or `invalid`."""
    fields = table.fields[1:] if table.identity else table.fields
    id_columns = [
        F.col(field.log_column).alias(field.name)
        for field in fields
        if field.log_column
    ]
    if table.is_link:
        rows = init_outcomes(entries.select("entry_id", *id_columns))
    else:
        value_columns = [
            F.when(sets(field), F.col(field.name))
            .otherwise(payload.get_default_value(field))
            .alias(field.name)
            for field in table.payload_fields
        ]
        rows = _parse_payload_values(entries, table).select(
            "entry_id", *id_columns, *value_columns, "outcome", "reason"
        )
    if table.name == "service_customer":
        # The eligibility rule looks up both parents first, so a null id is a `missing_parent`.
        return rows
    return reject(rows, "invalid", describe_violations(fields))


def validate_updates(entries: DataFrame, table: Table) -> DataFrame:
    """Parse and validate the values each update sets, marking failures `unreadable` or `invalid`."""
    return validate_update_values(parse_updates(entries, table), table)


def parse_updates(entries: DataFrame, table: Table) -> DataFrame:
    """Extract each update's key and typed values, marking parse failures `unreadable`."""
    return _parse_payload_values(entries, table).select(
        "entry_id",
        F.col(table[table.id].log_column).alias(table.id),
        *(field.name for field in table.payload_fields),
        *(sets(field) for field in table.payload_fields),
        "outcome",
        "reason",
    )


def validate_update_values(rows: DataFrame, table: Table) -> DataFrame:
    """Reject updates as `invalid` if a value they set violates a constraint."""
    return reject(
        rows, "invalid", describe_violations(table.payload_fields, applies=sets)
    )


def get_latest_updates(updates: DataFrame, table: Table) -> DataFrame:
    """Return one row per key, with each column's latest `value` in a `new_<column>` struct."""
    return updates.groupBy(table.id).agg(
        *(
            F.max(build_update_struct(field)).alias(f"new_{field.name}")
            for field in table.payload_fields
        )
    )


def build_update_struct(field: Field) -> Column:
    """Build an (`entry_id`, `value`) struct that sorts by entry, or null if `field` is not set."""
    return F.when(sets(field), F.struct("entry_id", F.col(field.name).alias("value")))


def apply_column_updates(rows: DataFrame, table: Table) -> DataFrame:
    """Apply updates to existing rows joined with `get_latest_updates`; select the table's columns."""
    return rows.withColumns(resolve_updated_columns(table)).select(*table.columns)


def resolve_updated_columns(table: Table) -> dict[str, Column]:
    """Map each column to its `new_<column>` value, or its current value if that struct is null."""
    updated_columns = {}
    for field in table.payload_fields:
        update = F.col(f"new_{field.name}")
        updated_columns[field.name] = F.when(
            update.isNull(), F.col(field.name)
        ).otherwise(update["value"])
    return updated_columns


def _parse_payload_values(entries: DataFrame, table: Table) -> DataFrame:
    fields = table.payload_fields
    raw_rows = payload.with_parsed_payload(entries).withColumns(
        {f"text_{field.name}": payload.get_field_text(field.name) for field in fields}
        | {f"sets_{field.name}": payload.names(field.name) for field in fields}
    )
    typed_rows = raw_rows.withColumns(
        {
            field.name: payload.parse_value(F.col(f"text_{field.name}"), field.type)
            for field in fields
        }
    )
    parse_errors = [
        ("payload: not a JSON object of strings", F.col("members").isNull())
    ]
    parse_errors += [
        (
            f"{field.name}: not readable as {field.type.simpleString()}",
            (F.col(f"text_{field.name}") != "") & F.col(field.name).isNull(),
        )
        for field in fields
        if field.type != TEXT
    ]
    return reject(init_outcomes(typed_rows), "unreadable", listing(parse_errors))
