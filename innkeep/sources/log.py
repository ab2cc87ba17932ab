"""Helpers for selecting entries from the desk log and desk scripts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.schema import SCRIPT_REFERENCES, Table

BOOKING_COLUMNS = ("person_id", "room_number", "arrival", "departure", "people_amount")


def is_entry(verb: str, entity: str | None = None) -> Column:
    """Match entries by verb and entity. Procedure calls (`book`, `balance`) have no entity."""
    verb_matches = F.col("verb") == verb
    return verb_matches & (F.col("entity") == entity) if entity else verb_matches


def entries(
    log_df: DataFrame, condition: Column, columns: Sequence[str | Column]
) -> DataFrame:
    """Return `entry_id` and `columns` for the entries matching `condition`, deduplicated.

    Resent entries are exact duplicates, so only the selected columns need to be shuffled.
    Duplicates within the same file are dropped before the shuffle.
    """
    return log_df.filter(condition).select("entry_id", *columns).distinct()


def nullify_generated_ids(script_df: DataFrame) -> DataFrame:
    """Set IDs to null where the script references the entry that would generate them.

    For jobs that don't apply the script's inserts, where such references resolve to no row.
    """
    id_columns = {
        column: F.when(F.col(reference).isNull(), F.col(column))
        for column, reference in SCRIPT_REFERENCES.items()
    }
    return script_df.withColumns(id_columns)


def get_log_key_columns(table: Table) -> list[Column]:
    """Return the log columns that hold the table's primary key, aliased to its column names."""
    return [F.col(table[name].log_column).alias(name) for name in table.key]
