"""End-to-end front desk job covering bookings, service orders, payments and billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import coalesce_zero
from innkeep.operators.frames import union_all
from innkeep.operators.outcomes import is_accepted
from innkeep.plans.billing.balances import AMOUNT_COLUMNS, customer_balance
from innkeep.plans.desk.booking import BOOKING_STEP
from innkeep.plans.desk.inserts import build_insert_step
from innkeep.plans.desk.steps import run_steps
from innkeep.sources.tables import Source, Target


def book_order_pay_bill(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Process bookings, service orders and payments, then compute each guest's bill.

    The three entry types are independent, so they are validated in parallel and published
    atomically. The bill is computed from the published tables and includes the guest's number of
    accepted entries of each type.
    """
    steps = {
        "new_reservations": BOOKING_STEP,
        "new_orders": build_insert_step("service_customer"),
        "new_payments": build_insert_step("payment"),
    }
    store = run_steps(spark, source, target, *steps.values())
    accepted_df = union_all(
        store[step.decisions]
        .filter(is_accepted())
        .select("customer_id", F.lit(1).alias(name))
        for name, step in steps.items()
    )
    accepted_counts = accepted_df.groupBy("customer_id").agg(
        *(F.count(name).alias(name) for name in steps)
    )
    bills = customer_balance(spark, store).join(accepted_counts, "customer_id", "left")
    return bills.select(
        "customer_id",
        *(coalesce_zero(name).alias(name) for name in steps),
        *AMOUNT_COLUMNS,
    )
