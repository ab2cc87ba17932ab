"""Load the raw tables, validating them against all declared constraints.

Each row is assigned the first matching outcome:

unreadable: the input DataFrame has different types and a value cannot be cast to the declared one.
invalid: a value is missing, too long, not an allowed value, out of range or malformed.
missing_parent: a referenced row is missing or was rejected, so rejections cascade to child rows.
status_mismatch: the row is an order for a service that the customer's status does not allow.
duplicate: the row duplicates an accepted link table row.
accepted: the row is written, with empty strings converted to null. Overlapping stays,
    over-capacity rooms and negative amounts are allowed.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import DECIMAL_SCALE_1, coalesce_zero
from innkeep.functions.rules import describe_violations, normalize_field
from innkeep.operators import outcomes
from innkeep.operators.frames import union_all
from innkeep.plans.database.summary import SUMMARY_TABLE, build_order_summary
from innkeep.plans.desk.flags import with_reserved_flags
from innkeep.plans.reports import standing
from innkeep.schema import DEPENDENCY_LEVELS, TABLES, Table
from innkeep.session import map_concurrently
from innkeep.sources.tables import (
    Change,
    Source,
    Store,
    Tables,
    Target,
    cast_to_schema,
    open_store,
    uncastable_values,
)

# Reports published with each load, mapped to the column summed for their control total.
MATERIALIZED_REPORTS = {
    standing.room_types: None,
    standing.staff_jobs: None,
    standing.customer_reservations: "total",
    standing.payments_by_name: "sum_of_pays",
    standing.reservation_stats: "reservations_amount",
    standing.completed_card_payments: "amount",
    standing.payments_of_usd_payers: "amount",
    standing.payments_in_usd: "total_payment_in_usd",
}


def validate_rows(table: Table, raw_df: DataFrame, parent_tables: Tables) -> DataFrame:
    """Validate rows, adding `outcome`, `reason` and `copies` (the number of input rows represented)."""
    cast_errors = uncastable_values(table.name, raw_df)
    raw_df = cast_to_schema(
        table.name,
        outcomes.reject(outcomes.init_outcomes(raw_df), "unreadable", cast_errors),
    )
    if table.is_link:
        df = raw_df.groupBy(*table.key, "outcome", "reason").agg(
            F.count("*").alias("copies")
        )
    else:
        normalized_columns = {
            field.name: normalize_field(field) for field in table.fields
        }
        df = raw_df.withColumns(
            normalized_columns | {"copies": F.lit(1).cast("bigint")}
        )
    df = outcomes.reject(df, "invalid", describe_violations(table.fields))
    df = outcomes.check_foreign_keys(df, table, parent_tables, like=raw_df)
    if table.is_link:
        # Split a valid but duplicated link into two rows: the first occurrence and its duplicates.
        copies = F.col("copies")
        split_counts = F.when(
            outcomes.is_undecided() & (copies > 1), F.array(F.lit(1), copies - 1)
        )
        split_counts = F.posexplode(split_counts.otherwise(F.array(copies))).alias(
            "is_extra", "copies"
        )
        df = df.select(*table.columns, "outcome", "reason", split_counts)
        df = outcomes.refuse_taken(df, F.col("is_extra") == 1).drop("is_extra")
    return outcomes.accept_remaining(df)


def stage_load(source: Source, store: Store) -> tuple[Tables, Change]:
    """Validate and stage all tables, writing each row once. Returns the accepted tables and change set."""
    raw_tables = (
        source if isinstance(source, Mapping | Store) else Store(store.spark, source)
    )
    accepted_tables, staged = {}, {}

    def load_table(name: str) -> None:
        validated_df = validate_rows(TABLES[name], raw_tables[name], accepted_tables)
        accepted_write, rejected_write = store.stage(
            name, validated_df, keep=outcomes.is_accepted()
        )
        accepted_tables[name] = accepted_write.rows
        staged.update({name: accepted_write, f"{name}_refused": rejected_write})

    for level in DEPENDENCY_LEVELS:
        map_concurrently(store.spark, load_table, level)
    linked_rooms = accepted_tables["reservation_room"].select(
        F.col("room_id").alias("room_number")
    )
    accepted_tables["room"] = staged["room"] = with_reserved_flags(
        accepted_tables["room"], linked_rooms
    )
    return accepted_tables, Change(replace=staged)


def rebuild_database(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Overwrite everything published in `target` with a validated load of the source tables.

    Linked rooms are flagged as reserved, and rejected rows are written to `<table>_refused` with
    the rejection reason. Returns the number of input rows per table and outcome.
    """
    store = open_store(spark, source, target)
    _, change_set = stage_load(source, store)
    store.publish(change_set, drop_others=True)
    outcome_dfs = []
    for name in TABLES:
        table_name = F.lit(name).alias("table_name")
        accepted_columns = [
            F.lit(outcomes.ACCEPTED).alias("outcome"),
            F.lit(1).alias("copies"),
        ]
        outcome_dfs.append(store[name].select(table_name, *accepted_columns))
        outcome_dfs.append(
            store[f"{name}_refused"].select(table_name, "outcome", "copies")
        )
    by_outcome = union_all(outcome_dfs).groupBy("table_name", "outcome")
    return by_outcome.agg(F.sum("copies").alias("row_count"))


def load_and_report(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Run the same load as `rebuild_database`, also publishing the standard reports and summary.

    Tables and reports are published atomically, so the reports are always consistent with the load.
    Returns each report's `row_count` and `control_total`, read back from the published output.
    """
    store = open_store(spark, source, target)
    accepted_tables, change_set = stage_load(source, store)
    reports = {
        report.__name__: report(spark, accepted_tables)
        for report in MATERIALIZED_REPORTS
    }
    reports[SUMMARY_TABLE] = build_order_summary(accepted_tables)
    store.publish(change_set | Change(replace=reports), drop_others=True)

    control_columns = {
        report.__name__: column for report, column in MATERIALIZED_REPORTS.items()
    }
    control_columns[SUMMARY_TABLE] = "service_orders_count"
    return union_all(
        store[name].agg(
            F.lit(name).alias("report_name"),
            F.count("*").alias("row_count"),
            (coalesce_zero(F.sum(column)) if column else F.lit(None))
            .cast(DECIMAL_SCALE_1)
            .alias("control_total"),
        )
        for name, column in control_columns.items()
    )
