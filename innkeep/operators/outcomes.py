"""Bulk row validation. Where a database would raise an error, the row gets an outcome instead.

Rows being validated have `outcome` and `reason` columns, both null until a check fails. Checks are
applied in sequence, and the first rejection takes precedence.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innkeep.functions.rules import listing, status_mismatch
from innkeep.operators.frames import union_all
from innkeep.operators.joins import lookup_join, lookup_join_many, with_exists_flag
from innkeep.operators.ordered import running_row_number, with_running_aggregates
from innkeep.schema import MIN_ENTRY_ID, TABLES, Table
from innkeep.sources.tables import Tables

ACCEPTED = "accepted"
DELETED = "deleted"

# Columns that the eligibility rule needs from the two parent tables of a service order.
_ELIGIBILITY_COLUMNS = {"hotel_customer": "status", "hotel_service": "required_status"}


def is_undecided() -> Column:
    return F.col("outcome").isNull()


def is_accepted() -> Column:
    return F.col("outcome") == ACCEPTED


def is_rejected() -> Column:
    return F.col("reason").isNotNull()


def init_outcomes(rows: DataFrame) -> DataFrame:
    """Add null `outcome` and `reason` columns to start validation."""
    return rows.withColumns(
        dict.fromkeys(("outcome", "reason"), F.lit(None).cast("string"))
    )


def reject(rows: DataFrame, outcome: str, reason: Column) -> DataFrame:
    """Set `outcome` on the undecided rows for which `reason` is not null."""
    with_reason_df = rows.withColumn("reason", F.coalesce("reason", reason))
    return with_reason_df.withColumn(
        "outcome", F.coalesce("outcome", F.when(is_rejected(), outcome))
    )


def refuse_absent(rows: DataFrame, absent: Column) -> DataFrame:
    """Reject entries as not_found where `absent` is true, i.e. the target row does not exist."""
    return reject(rows, "not_found", F.when(absent, "no row has this key"))


def refuse_taken(rows: DataFrame, taken: Column) -> DataFrame:
    """Reject entries as duplicate where `taken` is true, i.e. the key already exists."""
    return reject(rows, "duplicate", F.when(taken, "the key is already taken"))


def reject_missing_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Reject entries whose key does not exist in `keys_df`, which must be distinct."""
    return refuse_absent(
        with_exists_flag(rows, keys_df, "_stored"), ~F.col("_stored")
    ).drop("_stored")


def accept_remaining(rows: DataFrame, outcome: str = ACCEPTED) -> DataFrame:
    """Finish validation by setting `outcome` on all rows that are still undecided."""
    return rows.withColumn("outcome", F.coalesce("outcome", F.lit(outcome)))


def reject_ineligible(orders: DataFrame) -> DataFrame:
    """Reject service orders whose `status` does not match the `required_status`."""
    reason = F.format_string(
        "a %s customer cannot order a %s service", *_ELIGIBILITY_COLUMNS.values()
    )
    return reject(orders, "status_mismatch", F.when(status_mismatch(), reason))


def check_foreign_keys(
    rows: DataFrame, table: Table, parent_tables: Tables, like: DataFrame | None = None
) -> DataFrame:
    """Reject rows that violate a foreign key of `table`, as well as ineligible service orders."""
    if not table.foreign_keys:
        return rows
    is_service_order = table.name == "service_customer"
    parent_lookups = {
        fk.name: parent_tables[fk.parent].select(
            F.col(TABLES[fk.parent].id).alias(fk.name),
            F.lit(True).alias(f"has_{fk.parent}"),
            *([_ELIGIBILITY_COLUMNS[fk.parent]] if is_service_order else []),
        )
        for fk in table.foreign_keys
    }
    joined_df = lookup_join_many(rows, parent_lookups, like)
    reason = listing(
        (f"{fk.name}: not in {fk.parent}", F.col(f"has_{fk.parent}").isNull())
        for fk in table.foreign_keys
    )
    validated_df = reject(joined_df, "missing_parent", reason)
    return (
        reject_ineligible(validated_df) if is_service_order else validated_df
    ).select(*rows.columns)


def reject_duplicates(
    rows: DataFrame,
    key_cols: Sequence[str],
    reject_fn: Callable[[DataFrame, Column], DataFrame],
    taken: DataFrame | None = None,
) -> DataFrame:
    """Reject all but the earliest undecided row per key, or all of them if the key is in `taken`."""
    first_entry_id = F.min("entry_id").alias("entry_id")
    first_entries = rows.filter(is_undecided()).groupBy(*key_cols).agg(first_entry_id)
    if taken is not None:
        conflicting_keys = lookup_join(
            taken.select(*key_cols),
            first_entries,
            key_cols,
            "left_semi",
            drop_copies=True,
        )
        first_entries = union_all(
            [
                first_entries,
                conflicting_keys.withColumn("entry_id", F.lit(MIN_ENTRY_ID)),
            ]
        )
        first_entries = first_entries.groupBy(*key_cols).agg(first_entry_id)
    joined_df = lookup_join(
        rows, first_entries.withColumnRenamed("entry_id", "_winner"), key_cols
    )
    return reject_fn(joined_df, F.col("_winner") < F.col("entry_id")).select(
        *rows.columns
    )


def get_max_key(rows: DataFrame, table: Table) -> int:
    """Return the highest identity key, or 0 if there are no rows. New keys start after it."""
    return rows.agg(F.max(table.id)).first()[0] or 0


def assign_identity_keys(decisions: DataFrame, key_col: str, max_key: int) -> DataFrame:
    """Assign consecutive keys to accepted rows in `entry_id` order, regardless of partitioning."""
    numbered_df = with_running_aggregates(
        decisions, ["outcome"], ["entry_id"], _position=running_row_number()
    )
    new_key = F.when(is_accepted(), F.col("_position") + max_key)
    return numbered_df.withColumn(key_col, new_key).drop("_position")
