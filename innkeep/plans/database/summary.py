"""Compute, materialize and refresh the service order summary by first name and status.

The summary counts every pair of a guest's reservations and distinct orders. To avoid join
fan-out, it multiplies the two counts per guest instead of generating the pairs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import coalesce_zero
from innkeep.operators.frames import union_all
from innkeep.plans.views import guests
from innkeep.schema import TABLES
from innkeep.sources.log import is_entry, get_log_key_columns
from innkeep.sources.tables import (
    Change,
    Source,
    Tables,
    Target,
    open_store,
    open_tables,
)

SUMMARY_TABLE = "materialized_summary"

_INPUT_TABLES = ("person", "hotel_customer", "reservation", "service_customer")
_GROUP_KEYS = ["customer_name", "customer_status"]


def build_order_summary(tables: Tables) -> DataFrame:
    """Compute `service_orders_count` by name and status for guests with both stays and orders."""
    stay_counts = (
        tables["reservation"].groupBy("customer_id").agg(F.count("*").alias("stays"))
    )
    order_counts = tables["service_customer"].distinct().groupBy("customer_id")
    order_counts = order_counts.agg(F.count("*").alias("orders"))
    return (
        stay_counts.join(order_counts, "customer_id")
        .join(guests(tables), "customer_id")
        .groupBy(
            F.col("name").alias("customer_name"),
            F.col("status").alias("customer_status"),
        )
        .agg(F.sum(F.col("stays") * F.col("orders")).alias("service_orders_count"))
    )


def service_orders_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the summary from the current tables without materializing it."""
    return build_order_summary(open_tables(spark, source))


def service_orders_filtered(
    spark: SparkSession,
    source: Source,
    after: date = date(2023, 7, 1),
    prefix: str = "+420",
) -> DataFrame:
    """Summarize arrivals later than `after` for phone numbers starting with `prefix`, sorted by name."""
    tables = open_tables(spark, source)
    filtered_tables = {name: tables[name] for name in _INPUT_TABLES}
    filtered_tables["reservation"] = filtered_tables["reservation"].filter(
        F.col("arrival") > after
    )
    filtered_tables["person"] = filtered_tables["person"].filter(
        F.col("contact_number").startswith(prefix)
    )
    return build_order_summary(filtered_tables).orderBy(
        F.asc_nulls_last("customer_name")
    )


def materialized_summary(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Materialize the summary as a table and read it back. It is not refreshed automatically."""
    store = open_store(spark, source, target)
    store.publish(Change(replace={SUMMARY_TABLE: build_order_summary(store)}))
    return store[SUMMARY_TABLE]


def refresh_summary(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Refresh the materialized summary, excluding customers and reservations deleted in the log.

    The summary is materialized first if it does not exist. Returns each group's `stored_count`,
    computed from the current tables, and its `refreshed_count`, which excludes the deleted rows.
    """
    store = open_store(spark, source, target)
    baseline_summary = build_order_summary(store)
    if SUMMARY_TABLE not in store.published:
        store.publish(Change(replace={SUMMARY_TABLE: baseline_summary}))
        baseline_summary = store[SUMMARY_TABLE]

    filtered_tables = {name: store[name] for name in _INPUT_TABLES}
    for table in (TABLES["hotel_customer"], TABLES["reservation"]):
        deletes = store["desk_log"].filter(is_entry("delete", table.name))
        deleted_keys = deletes.select(*get_log_key_columns(table)).distinct()
        filtered_tables[table.name] = filtered_tables[table.name].join(
            deleted_keys, table.key, "left_anti"
        )
    store.publish(Change(replace={SUMMARY_TABLE: build_order_summary(filtered_tables)}))

    versions = {
        "stored_count": baseline_summary,
        "refreshed_count": store[SUMMARY_TABLE],
    }
    combined_df = union_all(
        df.withColumnRenamed("service_orders_count", name)
        for name, df in versions.items()
    )
    return combined_df.groupBy(*_GROUP_KEYS).agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in versions)
    )
