"""Constraint checks on the record tables, one per rule type. Valid tables produce no rows.

A violation identifies its row by `table_name` and `row_id`, the row's primary key. Null and empty
strings violate only the not-null constraint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.rules import build_violation_predicates, excess
from innkeep.operators.frames import union_all
from innkeep.plans.views import get_key_columns
from innkeep.schema import TABLES, Field
from innkeep.sources.log import entries, is_entry, get_log_key_columns
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Source, Tables, open_tables


def _find_violations(
    tables: Tables, rule: str, describe: Callable[[Field], dict[str, Column]]
) -> DataFrame:
    """Return one row per value that violates the given rule type, scanning each table once."""
    violations = []
    for table in TABLES.values():
        checks = [
            (field, build_violation_predicates(field).get(rule))
            for field in table.fields
        ]
        checks = [
            (field, is_violated)
            for field, is_violated in checks
            if is_violated is not None
        ]
        if table.is_link or not checks:
            continue
        check_results, any_violated = [], F.lit(False)
        for field, is_violated in checks:
            details = [value.alias(name) for name, value in describe(field).items()]
            check_results.append(F.struct(is_violated.alias("broken"), *details))
            any_violated |= is_violated
        id_cols = [
            F.lit(table.name).alias("table_name"),
            F.col(table.id).alias("row_id"),
        ]
        invalid_rows = tables[table.name].filter(any_violated)
        violations.append(
            invalid_rows.select(*id_cols, F.inline(F.array(*check_results)))
        )
    return union_all(violations).filter("broken").drop("broken")


def _describe_column(field: Field) -> dict[str, Column]:
    return {"column_name": F.lit(field.name)}


def _describe_column_and_value(field: Field) -> dict[str, Column]:
    return _describe_column(field) | {"bad_value": F.col(field.name).cast("string")}


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Find required values that are null or empty."""
    return _find_violations(open_tables(spark, source), "required", _describe_column)


def check_text_length(spark: SparkSession, source: Source) -> DataFrame:
    """Find strings that exceed their column's maximum length, measured in code points."""

    def describe(field: Field) -> dict[str, Column]:
        lengths = {
            "text_length": F.length(field.name),
            "max_length": F.lit(field.max_length),
        }
        return _describe_column(field) | lengths

    return _find_violations(open_tables(spark, source), "length", describe)


def check_domain(spark: SparkSession, source: Source) -> DataFrame:
    """Find values outside their column's allowed set. Matching is case- and whitespace-sensitive."""
    return _find_violations(
        open_tables(spark, source), "domain", _describe_column_and_value
    )


def check_format(spark: SparkSession, source: Source) -> DataFrame:
    """Find malformed phone numbers, passports, countries, room numbers and currencies."""
    return _find_violations(
        open_tables(spark, source), "format", _describe_column_and_value
    )


def check_range(spark: SparkSession, source: Source) -> DataFrame:
    """Find underage persons, invalid floors and reversed stay dates, with the amount out of range."""

    def describe(field: Field) -> dict[str, Column]:
        return {"rule_name": F.lit(field.bounds.name), "excess": excess(field)}

    return _find_violations(open_tables(spark, source), "range", describe)


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate primary keys within and across stored rows and insert entries.

    Tables with generated keys are skipped, since the desks cannot supply those keys.
    """
    tables = open_tables(spark, source)
    checked_tables = [table for table in TABLES.values() if not table.identity]
    stored_keys = union_all(
        tables[table.name].select(*get_key_columns(table)) for table in checked_tables
    )

    inserts = entries(
        tables["desk_log"],
        is_entry("insert")
        & F.col("entity").isin([table.name for table in checked_tables]),
        ["entity", "person_id", "room_number", "service_id", "reservation_id"],
    )
    inserts = materialize(inserts)
    insert_keys = union_all(
        inserts.filter(F.col("entity") == table.name)
        .select("entry_id", *get_log_key_columns(table))
        .dropna()
        .select("entry_id", *get_key_columns(table))
        for table in checked_tables
    )
    return (
        union_all([stored_keys, insert_keys])
        .groupBy("table_name", "key1", "key2")
        .agg(
            F.count_if(F.col("entry_id").isNull()).alias("stored_rows"),
            F.count("entry_id").alias("log_entries"),
            F.min("entry_id").alias("first_entry_id"),
        )
        .filter("stored_rows + log_entries > 1")
    )


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """Find foreign key values missing from their parent table, with orphaned row counts."""
    tables = open_tables(spark, source)

    def find_orphans(name: str, key: Field) -> DataFrame:
        referenced_ids = (
            tables[name].select(F.col(key.name).alias("missing_id")).dropna()
        )
        parent_ids = tables[key.parent].select(
            F.col(TABLES[key.parent].id).alias("missing_id")
        )
        return (
            referenced_ids.groupBy("missing_id")
            .agg(F.count("*").alias("row_count"))
            .join(parent_ids, "missing_id", "left_anti")
            .select(
                F.lit(name).alias("table_name"),
                F.lit(key.name).alias("column_name"),
                "missing_id",
                "row_count",
            )
        )

    return union_all(
        find_orphans(name, key) for name in TABLES for key in TABLES[name].foreign_keys
    )
