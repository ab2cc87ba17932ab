"""Customer ledger and receivables aging reports. Service orders are excluded as they have no date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import DECIMAL_SCALE_1, amount_in_usd
from innkeep.operators.frames import union_all
from innkeep.operators.ordered import (
    RunningAggregate,
    running_max,
    with_running_aggregates,
    total,
)
from innkeep.operators.skew import materialize_if_large
from innkeep.schema import MIN_ENTRY_ID, TIME
from innkeep.sources.tables import Source, open_tables

# Inclusive upper bound of each aging bucket, in days. Anything older goes in an open-ended bucket.
AGING_BUCKET_DAYS = (30, 60, 90)


def _accumulate_postings(
    accounts: DataFrame,
    postings: DataFrame,
    order_by: list[Column],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Compute running aggregates per account and attach its opening `credit` to each posting.

    The account row is unioned in and sorted before its postings, which avoids a second shuffle
    for a join. Postings with no matching account are dropped.
    """
    running_df = with_running_aggregates(
        materialize_if_large(
            union_all(
                [postings, accounts.selectExpr("customer_id", "credit AS opening")]
            )
        ),
        ["customer_id"],
        [
            F.coalesce(sort_key.cast("bigint"), F.lit(MIN_ENTRY_ID))
            for sort_key in order_by
        ],
        credit=running_max(F.col("opening")),
        **aggregates,
    )
    return running_df.filter("opening IS NULL AND credit IS NOT NULL")


def customer_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's stay charges and completed payments in USD, with a running balance.

    A stay is charged on its arrival date. Within a day, charges are ordered before payments.
    """
    tables = open_tables(spark, source)
    charges = tables["reservation"].select(
        "customer_id",
        F.col("arrival").alias("posted_on"),
        F.lit("charge").alias("kind"),
        F.col("reservation_id").alias("source_id"),
        F.col("total").alias("change_usd"),
    )
    completed_payments = tables["payment"].filter("status = 'Completed'")
    payments = completed_payments.select(
        "customer_id",
        F.col("pay_time").cast("date"),
        F.lit("payment"),
        "payment_id",
        -amount_in_usd(),
    )
    ledger_lines = _accumulate_postings(
        tables["hotel_customer"].withColumn("credit", F.lit(0)),
        charges.union(payments).dropna(),
        [F.unix_date("posted_on"), F.col("kind") == "payment", F.col("source_id")],
        line_no=total(F.col("kind").isNotNull().cast("int")),
        balance_usd=total(F.col("change_usd")),
    )
    return ledger_lines.select(
        "customer_id",
        "line_no",
        "posted_on",
        "kind",
        "source_id",
        F.col("change_usd").cast(DECIMAL_SCALE_1),
        F.col("balance_usd").cast(DECIMAL_SCALE_1),
    )


def receivables_aging(
    spark: SparkSession, source: Source, day: date = date(2024, 1, 1)
) -> DataFrame:
    """Return stays that ended before `day` and are not fully paid, with their days outstanding.

    Payments do not reference a reservation, so a customer's completed payments before that day
    are converted to USD and allocated to the oldest stays first (FIFO).
    """
    tables = open_tables(spark, source)
    within_cutoff = F.col("pay_time").isNull() | (
        F.col("pay_time") < F.lit(day).cast(TIME)
    )
    completed_payments = tables["payment"].filter(
        (F.col("status") == "Completed") & within_cutoff
    )
    paid_totals = completed_payments.groupBy("customer_id").agg(
        F.sum(amount_in_usd()).alias("paid")
    )
    credits = tables["hotel_customer"].join(paid_totals, "customer_id", "left")
    credits = credits.select(
        "customer_id", F.greatest("paid", F.lit(0)).alias("credit")
    )

    bills = tables["reservation"].filter(
        (F.col("total") > 0) & (F.col("departure") < day)
    )
    bills = bills.select("reservation_id", "customer_id", "departure", "total")
    oldest_first = [F.unix_date("departure"), F.col("reservation_id")]
    billed_df = _accumulate_postings(
        materialize_if_large(credits), bills, oldest_first, billed=total(F.col("total"))
    )

    outstanding = F.col("billed") - F.col("credit")
    days_open = F.datediff(F.lit(day), "departure")
    bucket = F.lit(f"{AGING_BUCKET_DAYS[-1] + 1}+")
    for lower, upper in zip((0, *AGING_BUCKET_DAYS), AGING_BUCKET_DAYS):
        bucket = F.when(
            days_open.between(lower + 1, upper), f"{lower + 1}-{upper}"
        ).otherwise(bucket)
    return billed_df.filter(outstanding > 0).select(
        "reservation_id",
        "customer_id",
        F.least(outstanding, "total").cast(DECIMAL_SCALE_1).alias("open_usd"),
        days_open.alias("days_open"),
        bucket.alias("age_band"),
    )
