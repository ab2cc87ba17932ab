"""Payment reports for cashiers and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import (
    DECIMAL_SCALE_1,
    DECIMAL_SCALE_0,
    sum_usd_by_status,
    coalesce_zero,
)
from innkeep.functions.text import ascii_lower
from innkeep.operators.frames import union_all
from innkeep.operators.joins import lookup_join
from innkeep.operators.ordered import running_max, with_running_aggregates
from innkeep.plans.views import orders
from innkeep.sources.tables import Source, open_tables

_COMPLETED_CARD_FILTER = "method = 'card' AND status = 'Completed'"
_STATUS_BY_TOTAL_COLUMN = {
    "completed_usd": "Completed",
    "pending_usd": "Pending",
    "failed_usd": "Failed",
}
_MICROS_PER_SECOND = 1_000_000


def payments_of_card_payers(spark: SparkSession, source: Source) -> DataFrame:
    """Return all payments from customers with at least one completed card payment."""
    tables = open_tables(spark, source)
    card_payers = (
        tables["payment"]
        .filter(_COMPLETED_CARD_FILTER)
        .select("customer_id")
        .distinct()
    )
    card_payers = card_payers.join(
        tables["hotel_customer"].select("customer_id"), "customer_id"
    )
    return lookup_join(
        tables["payment"], card_payers, "customer_id", "left_semi"
    ).select(
        "payment_id",
        "customer_id",
        "amount",
        "currency",
        "pay_time",
        "method",
        "status",
    )


def house_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row of grand totals for reservations, distinct service orders and payments."""
    tables = open_tables(spark, source)
    agg_specs = [
        (tables["reservation"], "total", "reservations", "reservation_total"),
        (orders(tables, how="left"), "price", "service_orders", "service_total"),
        (tables["payment"], "amount", "payments", "payment_total"),
    ]
    table_totals = union_all(
        df.agg(F.count("*").alias(count_col), F.sum(amount_col).alias(total_col))
        for df, amount_col, count_col, total_col in agg_specs
    )
    agg_exprs = []
    for _, _, count_col, total_col in agg_specs:
        agg_exprs += [
            F.sum(count_col).alias(count_col),
            coalesce_zero(F.sum(total_col)).cast(DECIMAL_SCALE_0).alias(total_col),
        ]
    return table_totals.agg(*agg_exprs)


def takings_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up completed, pending and failed payment amounts in USD by month and method.

    `grain` (method, month or all) distinguishes subtotals from groups with a null month or method.
    """
    month = F.trunc(F.col("pay_time").cast("date"), "month").alias("month_start")
    by_method = (
        open_tables(spark, source)["payment"]
        .groupBy(month, "method")
        .agg(
            F.count("*").alias("payments"),
            *(
                sum_usd_by_status(status).alias(name)
                for name, status in _STATUS_BY_TOTAL_COLUMN.items()
            ),
        )
    )
    agg_exprs = [coalesce_zero(F.sum("payments")).alias("payments")]
    agg_exprs += [
        coalesce_zero(F.sum(name)).cast(DECIMAL_SCALE_1).alias(name)
        for name in _STATUS_BY_TOTAL_COLUMN
    ]
    # The three grains share one scan and shuffle. Unlike `rollup`, this does not triple the rows
    # before aggregating, and returns a grand total even when there are no payments.
    grouping_sets = {
        "method": ["month_start", "method"],
        "month": ["month_start"],
        "all": [],
    }
    return union_all(
        by_method.groupBy(*keys)
        .agg(*agg_exprs)
        .select(F.lit(grain).alias("grain"), "*")
        for grain, keys in grouping_sets.items()
    )


def double_charges(
    spark: SparkSession, source: Source, seconds: int = 120
) -> DataFrame:
    """Return completed card payments made within `seconds` of the previous matching charge.

    Charges match if they have the same customer, amount and currency (case-insensitive).
    """
    charges = (
        open_tables(spark, source)["payment"]
        .filter(f"{_COMPLETED_CARD_FILTER} AND amount > 0")
        .select("payment_id", "customer_id", "amount", "pay_time", "currency")
        .dropna()
        .withColumn("currency", ascii_lower("currency"))
    )
    since_epoch = F.col("pay_time") - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    epoch_micros = (since_epoch.cast("decimal(20,6)") * _MICROS_PER_SECOND).cast(
        "bigint"
    )
    with_previous = with_running_aggregates(
        charges.withColumn("moment", epoch_micros),
        ["customer_id", "amount", "currency"],
        ["moment", "payment_id"],
        previous=running_max(F.struct("moment", "payment_id"), own_row=False),
    )
    duplicates = with_previous.filter(
        F.col("moment") - F.col("previous.moment") <= seconds * _MICROS_PER_SECOND
    )
    return duplicates.select(
        "payment_id",
        F.col("previous.payment_id").alias("previous_payment_id"),
        "customer_id",
        "amount",
        "pay_time",
    )
