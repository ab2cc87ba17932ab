"""Customer balances, computed with the front desk's billing rule or as a simple sum of charges.

The front desk's rule charges for every pair of a reservation and an ordered service. For a
customer with `n` reservations totalling `R` and `m` services totalling `S`, the amount due is

    max(m, 1) * R + n * S

so services cost nothing without a reservation. Every payment counts as paid, regardless of status
or currency. The closed form needs only per-customer aggregates, whereas joining reservations to
services would be quadratic for a large account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import (
    DECIMAL_SCALE_2,
    DECIMAL_SCALE_1,
    DECIMAL_SCALE_0,
    sum_usd_by_status,
    coalesce_zero,
)
from innkeep.operators import outcomes
from innkeep.operators.frames import union_all
from innkeep.operators.joins import lookup_join
from innkeep.operators.ordered import with_running_aggregates, total
from innkeep.operators.skew import materialize_if_large
from innkeep.plans.views import guests, orders
from innkeep.schema import MAX_ENTRY_ID
from innkeep.sources.log import entries, is_entry
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import (
    Change,
    Source,
    Tables,
    Target,
    open_store,
    open_tables,
)

AMOUNT_COLUMNS = ["total_due", "total_paid", "balance"]
_SUM_COLUMNS = ("stays", "stay_total", "orders", "order_total", "paid")

# Text for the three lines of a statement, in the same order as AMOUNT_COLUMNS.
STATEMENT_PHRASES = ("have total orders on", "paid", "have to pay")

BALANCE_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION customer_balance(id BIGINT)
RETURNS TABLE (total_due DECIMAL(38, 2), total_paid DECIMAL(38, 2), balance DECIMAL(38, 2))
RETURN SELECT total_due, total_paid, balance FROM person_balances WHERE customer_id = id
"""


def amount_due() -> Column:
    """Apply the billing rule to the columns `stays`, `stay_total`, `orders` and `order_total`."""
    stay_charges = F.greatest("orders", F.lit(1)) * coalesce_zero("stay_total")
    return stay_charges + coalesce_zero("stays") * coalesce_zero("order_total")


def balance_columns(due: Column, paid: Column) -> list[Column]:
    """Build the AMOUNT_COLUMNS: total due, total paid and balance."""
    amounts = (due, paid, due - paid)
    return [
        amount.cast(DECIMAL_SCALE_2).alias(name)
        for name, amount in zip(AMOUNT_COLUMNS, amounts)
    ]


def with_charges(accounts: DataFrame, tables: Tables) -> DataFrame:
    """Add the four aggregates that `amount_due` needs, or nulls where there is nothing to sum.

    `accounts` must have one row per `customer_id`.
    """
    stay_totals = tables["reservation"].groupBy("customer_id")
    stay_totals = stay_totals.agg(
        F.count("*").alias("stays"), F.sum("total").alias("stay_total")
    )
    order_totals = orders(tables, how="left").groupBy("customer_id")
    order_totals = order_totals.agg(
        F.count("*").alias("orders"), F.sum("price").alias("order_total")
    )
    return accounts.join(stay_totals, "customer_id", "left").join(
        order_totals, "customer_id", "left"
    )


def with_balance(accounts: DataFrame, tables: Tables) -> DataFrame:
    """Add the AMOUNT_COLUMNS to `accounts`, which must have one row per `customer_id`."""
    payment_totals = (
        tables["payment"].groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    )
    account_totals = with_charges(accounts, tables).join(
        payment_totals, "customer_id", "left"
    )
    return account_totals.select(
        *accounts.columns, *balance_columns(amount_due(), coalesce_zero("paid"))
    )


def compute_balances_as_of(enquiries: DataFrame, postings: DataFrame) -> DataFrame:
    """Answer each balance enquiry with the point-in-time AMOUNT_COLUMNS as of its `entry_id`.

    An enquiry has `entry_id`, `customer_id` and `is_known` (whether the person exists). A posting
    contributes to some of a customer's totals from entry `since` to entry `until`.
    """
    requested_ids = materialize_if_large(enquiries.select("customer_id").distinct())
    deltas = (
        lookup_join(
            postings.filter("since < until"), requested_ids, "customer_id", "left_semi"
        )
        .selectExpr("*", "stack(2, since, 1, until, -1) AS (entry_id, sign)")
        .filter(F.col("entry_id") < MAX_ENTRY_ID)
        .groupBy("customer_id", "entry_id")
        .agg(
            *(
                F.sum(F.col(name) * F.col("sign")).alias(f"{name}_step")
                for name in _SUM_COLUMNS
            )
        )
    )
    timeline = materialize(union_all([enquiries, deltas]))
    aggregates = {name: total(F.col(f"{name}_step")) for name in _SUM_COLUMNS}
    running_totals = with_running_aggregates(
        timeline, ["customer_id"], ["entry_id"], **aggregates
    )

    is_known = F.col("is_known")
    amounts = balance_columns(
        F.when(is_known, amount_due()), F.when(is_known, coalesce_zero("paid"))
    )
    results = outcomes.init_outcomes(
        running_totals.filter(is_known.isNotNull()).select("*", *amounts)
    )
    results = outcomes.reject(
        results, "unknown_person", F.when(~is_known, "no such person")
    )
    return outcomes.accept_remaining(results, "answered")


def statement_lines() -> Column:
    """Build the array of statement lines from `name`, `surname` and the AMOUNT_COLUMNS."""
    prefix = [F.lit("Customer "), "name", F.lit(" "), "surname"]
    lines = (
        F.concat_ws(
            "",
            *prefix,
            F.lit(f" {phrase}: $"),
            F.col(amount_col).cast(DECIMAL_SCALE_0).cast("string"),
        )
        for phrase, amount_col in zip(STATEMENT_PHRASES, AMOUNT_COLUMNS)
    )
    return F.array(*lines)


def customer_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each guest's amount due, amount paid and balance with the front desk's billing rule."""
    tables = open_tables(spark, source)
    return with_balance(guests(tables).select("customer_id", "name", "surname"), tables)


def balance_statement(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    customer_id: int | None = None,
) -> DataFrame:
    """Write each guest's balance as three lines of text to the `balance_statement` table.

    If `customer_id` is given, only that guest's rows are read and only that statement is written.
    """
    store = open_store(spark, source, target)
    balances = customer_balance(spark, store)
    if customer_id is not None:
        balances = balances.filter(F.col("customer_id") == customer_id)
    lines = balances.select(
        "customer_id", F.posexplode(statement_lines()).alias("line_no", "text")
    )
    statements = lines.withColumn("line_no", F.col("line_no") + 1)
    store.publish(Change(replace={"balance_statement": statements}))
    return store["balance_statement"]


def register_balance_function(spark: SparkSession, source: Source) -> None:
    """Let the session's SQL users run `SELECT * FROM customer_balance(<person id>)`.

    The function is plain SQL over a view, so the id is pushed down into every scan. It answers
    for any person, customer or not, and gives no row for an unknown id.
    """
    tables = open_tables(spark, source)
    persons = tables["person"].select(F.col("person_id").alias("customer_id"))
    with_balance(persons, tables).createOrReplaceTempView("person_balances")
    spark.sql(BALANCE_FUNCTION_SQL)


def sql_customer_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Answer every balance enquiry in the log from the stored tables, using the SQL function."""
    tables = open_tables(spark, source)
    register_balance_function(spark, tables)
    enquiries = materialize_if_large(
        entries(tables["desk_log"], is_entry("balance"), ["person_id"])
    )
    balances = spark.sql(
        "SELECT * FROM {asked} AS asked, LATERAL customer_balance(asked.person_id)",
        asked=enquiries.select("person_id").distinct(),
    )
    outcome = F.when(F.col("balance").isNull(), "unknown_person").otherwise("answered")
    results = lookup_join(enquiries, balances, "person_id")
    return results.select(
        "entry_id", "person_id", outcome.alias("outcome"), *AMOUNT_COLUMNS
    )


def settled_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Compute what each customer owes: every stay and service charged once, less completed payments.

    Payments are converted to USD at the hotel's exchange rates. Pending payments are reported
    separately.
    """
    tables = open_tables(spark, source)
    payment_totals = tables["payment"].groupBy("customer_id")
    payment_totals = payment_totals.agg(
        sum_usd_by_status("Completed").alias("paid"),
        sum_usd_by_status("Pending").alias("pending"),
    )
    accounts = with_charges(tables["hotel_customer"].select("customer_id"), tables)
    stay_charges = coalesce_zero("stay_total")
    service_charges = coalesce_zero("order_total")
    paid_usd = coalesce_zero("paid")
    return accounts.join(payment_totals, "customer_id", "left").select(
        "customer_id",
        stay_charges.cast(DECIMAL_SCALE_0).alias("stay_charges"),
        service_charges.cast(DECIMAL_SCALE_0).alias("service_charges"),
        paid_usd.cast(DECIMAL_SCALE_1).alias("paid_usd"),
        coalesce_zero("pending").cast(DECIMAL_SCALE_1).alias("pending_usd"),
        (stay_charges + service_charges - paid_usd)
        .cast(DECIMAL_SCALE_1)
        .alias("owed_usd"),
    )
