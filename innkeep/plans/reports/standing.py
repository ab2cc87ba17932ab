"""Standard front desk reports.

A guest is a customer who also has a person record. Strings are not normalized before grouping, so
reports by name combine guests with identical names but keep spelling variants separate.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import (
    USD_EXCHANGE_RATES,
    DECIMAL_SCALE_1,
    DECIMAL_SCALE_0,
    amount_in_usd,
)
from innkeep.operators.joins import lookup_join
from innkeep.operators.skew import materialize_if_large
from innkeep.plans.views import get_booked_rooms, guests, orders
from innkeep.sources.tables import Source, Tables, open_tables

_NAME_COLUMNS = ["name", "surname"]


def _get_guest_names(tables: Tables) -> DataFrame:
    return guests(tables).select("customer_id", *_NAME_COLUMNS)


def room_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return the name of each room's type."""
    tables = open_tables(spark, source)
    type_names = tables["room_type"].select(
        F.col("type_id").alias("room_type_id"), "name"
    )
    return lookup_join(tables["room"], type_names, "room_type_id", "inner").select(
        "room_number", "name"
    )


def room_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return each room's stored `is_reserved` flag, which does not indicate actual availability."""
    return open_tables(spark, source)["room"].select("room_number", "is_reserved")


def staff_jobs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the name and job title of each staff member."""
    tables = open_tables(spark, source)
    staff = tables["personnel"].join(
        tables["person"], F.col("personnel_id") == F.col("person_id")
    )
    return staff.select(*_NAME_COLUMNS, "job_title")


def customer_reservations(spark: SparkSession, source: Source) -> DataFrame:
    """Return every guest reservation with the guest's name, status and citizenship."""
    tables = open_tables(spark, source)
    guest_columns = [*_NAME_COLUMNS, "status", "citizenship"]
    stay_columns = ["arrival", "departure", "total", "people_amount"]
    stays = tables["reservation"].select("reservation_id", "customer_id", *stay_columns)
    customers = guests(tables).select("customer_id", *guest_columns)
    return lookup_join(stays, customers, "customer_id", "inner").select(
        *guest_columns, *stay_columns
    )


def payments_by_name(spark: SparkSession, source: Source) -> DataFrame:
    """Sum payment amounts by guest name, across all statuses and without currency conversion."""
    tables = open_tables(spark, source)
    payment_totals = (
        tables["payment"].groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    )
    by_name = payment_totals.join(_get_guest_names(tables), "customer_id").groupBy(
        *_NAME_COLUMNS
    )
    return by_name.agg(F.sum("paid").cast(DECIMAL_SCALE_0).alias("sum_of_pays"))


def reservation_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean reservation cost, reservation count and maximum party size by guest name."""
    tables = open_tables(spark, source)
    per_customer = (
        tables["reservation"]
        .groupBy("customer_id")
        .agg(
            F.sum("total").alias("booked"),
            F.count("total").alias("priced"),
            F.count("*").alias("stays"),
            F.max("people_amount").alias("party"),
        )
    )
    by_name = per_customer.join(_get_guest_names(tables), "customer_id").groupBy(
        *_NAME_COLUMNS
    )
    mean_cost = F.try_divide(F.sum("booked").cast("double"), F.sum("priced"))
    return by_name.agg(
        mean_cost.alias("average_reservation_cost"),
        F.sum("stays").alias("reservations_amount"),
        F.max("party").alias("max_people"),
    )


def completed_card_payments(
    spark: SparkSession, source: Source, method: str = "card", status: str = "Completed"
) -> DataFrame:
    """Return guest payments that match both `method` and `status`, with the payer's name."""
    tables = open_tables(spark, source)
    matching_payments = tables["payment"].filter(
        (F.col("method") == method) & (F.col("status") == status)
    )
    guest_payments = lookup_join(
        matching_payments, _get_guest_names(tables), "customer_id", "inner"
    )
    return guest_payments.select(
        *_NAME_COLUMNS, "amount", "currency", "pay_time", "method", "status"
    )


def payments_of_usd_payers(
    spark: SparkSession, source: Source, currency: str = "usd"
) -> DataFrame:
    """Return all payments, in any currency, by guests who have paid in `currency` at least once."""
    tables = open_tables(spark, source)
    payers = (
        tables["payment"]
        .filter(F.col("currency") == currency)
        .select("customer_id")
        .distinct()
    )
    payers = _get_guest_names(tables).join(payers, "customer_id")
    payments = tables["payment"].select(
        "payment_id", "customer_id", "amount", "pay_time"
    )
    return lookup_join(payments, payers, "customer_id", "inner").select(
        *_NAME_COLUMNS, "amount", "pay_time"
    )


def payments_in_usd(
    spark: SparkSession,
    source: Source,
    rates: Mapping[str, Decimal] = USD_EXCHANGE_RATES,
) -> DataFrame:
    """Sum each paying guest's payments of any status, converted to USD at fixed exchange rates."""
    tables = open_tables(spark, source)
    total_usd = (
        F.sum(amount_in_usd(rates)).cast(DECIMAL_SCALE_1).alias("total_payment_in_usd")
    )
    payment_totals = tables["payment"].groupBy("customer_id").agg(total_usd)
    return payment_totals.join(guests(tables), "customer_id").select(
        F.col("name").alias("customer_name"),
        F.col("status").alias("customer_status"),
        "total_payment_in_usd",
    )


def reservations_by_dates(
    spark: SparkSession,
    source: Source,
    arrival: date = date(2023, 10, 6),
    departure: date = date(2023, 10, 25),
) -> DataFrame:
    """Return the booked rooms of reservations with exactly these arrival and departure dates."""
    tables = open_tables(spark, source)
    matches_dates = (F.col("arrival") == arrival) & (F.col("departure") == departure)
    links = tables["reservation_room"]
    stays = materialize_if_large(tables["reservation"].filter(matches_dates))
    # The join is highly selective, so it is cheaper to deduplicate links after it than before.
    return lookup_join(
        links, stays, "reservation_id", "inner", drop_copies=True
    ).distinct()


def customer_room_charges(
    spark: SparkSession, source: Source, customer_id: int | None = None
) -> DataFrame:
    """Return booked rooms for one or all customers. Each row repeats its reservation's total."""
    customer_col = F.col("customer_id")
    customer_filter = (
        customer_col.isNotNull() if customer_id is None else customer_col == customer_id
    )
    rooms = get_booked_rooms(open_tables(spark, source), customer_filter)
    return rooms.select("customer_id", "reservation_id", "room_id", "total")


def service_charges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the price of every service ordered by a guest, with the guest's name."""
    tables = open_tables(spark, source)
    return (
        orders(tables)
        .join(_get_guest_names(tables), "customer_id")
        .select(*_NAME_COLUMNS, "price")
    )
