"""Streaming jobs that consume the payment table.

Each `stream_*` function processes the files that arrived since its last run on `target`, at most
`files_per_batch` per micro-batch, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import DECIMAL_SCALE_0, coalesce_zero
from innkeep.functions.text import ascii_lower
from innkeep.operators.joins import lookup_join
from innkeep.plans.billing.balances import amount_due, balance_columns, with_charges
from innkeep.sources.tables import Change, Source, Store, Target, Upsert
from innkeep.streaming.job import StreamJob


def _credit_accounts(store: Store, batch: DataFrame) -> Change:
    """Initialize all balances on the first batch, then upsert only those with new payments."""
    paid_df = batch.groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    if "current_balance" not in store.published:
        accounts_df = with_charges(store["hotel_customer"].select("customer_id"), store)
        amount_columns = balance_columns(amount_due(), coalesce_zero("paid"))
        initial_df = accounts_df.join(paid_df, "customer_id", "left").select(
            "customer_id", *amount_columns
        )
        return Change(replace={"current_balance": initial_df})
    amount_columns = balance_columns(
        F.col("total_due"), F.col("total_paid") + coalesce_zero("paid")
    )
    updates_df = lookup_join(paid_df, store["current_balance"], "customer_id", "inner")
    updates_df = updates_df.select("customer_id", *amount_columns)
    return Change(upsert={"current_balance": Upsert(updates_df, ["customer_id"])})


def daily_takings(payments: DataFrame) -> DataFrame:
    """Count and sum completed payments by day, method and currency, without currency conversion."""
    return (
        payments.filter("status = 'Completed'")
        .groupBy(
            F.col("pay_time").cast("date").alias("pay_day"),
            "method",
            ascii_lower("currency").alias("currency"),
        )
        .agg(
            F.count("*").alias("payments"),
            coalesce_zero(F.sum("amount")).cast(DECIMAL_SCALE_0).alias("amount_total"),
        )
    )


BALANCES = StreamJob(
    "balances",
    "payment",
    lambda payments: payments.select("customer_id", "amount"),
    _credit_accounts,
)
# The state has only one row per day, method and currency, so complete output mode is cheap.
TAKINGS = StreamJob(
    "takings",
    "payment",
    daily_takings,
    lambda store, totals_df: Change(replace={"daily_takings": totals_df}),
    output_mode="complete",
)


def stream_customer_balance(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain `current_balance` for every customer using the front desk billing rule."""
    return BALANCES.catch_up(spark, source, target, files_per_batch)["current_balance"]


def stream_daily_takings(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain `daily_takings`. Late-arriving payments update the totals for their payment date."""
    return TAKINGS.catch_up(spark, source, target, files_per_batch)["daily_takings"]
