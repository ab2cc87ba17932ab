"""Exact monetary arithmetic. Amounts are always decimals, never floating point."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_SCALE_0 = "decimal(38,0)"
DECIMAL_SCALE_1 = "decimal(38,1)"
DECIMAL_SCALE_2 = "decimal(38,2)"

# The hotel's fixed exchange rates, in USD per unit of currency.
USD_EXCHANGE_RATES = {"eur": Decimal("1.2"), "gbp": Decimal("1.4")}


def amount_in_usd(rates: Mapping[str, Decimal] = USD_EXCHANGE_RATES) -> Column:
    """Convert `amount` to USD. A `currency` with no exact match in `rates` converts 1:1."""
    rate = F.lit(Decimal(1))
    for currency, usd_rate in rates.items():
        rate = F.when(F.col("currency") == currency, F.lit(usd_rate)).otherwise(rate)
    return F.col("amount") * rate


def sum_usd_by_status(status: str) -> Column:
    """Sum the USD amounts of payments whose status exactly matches `status`."""
    return F.sum(F.when(F.col("status") == status, amount_in_usd()))


def coalesce_zero(column: Column | str) -> Column:
    """Replace a null amount or count with 0."""
    return F.coalesce(column, F.lit(0))


def stay_price(nights: Column, nightly_cost: Column) -> Column:
    """Return the list price of a stay, which does not depend on the number of guests."""
    return (nights * nightly_cost).cast(DECIMAL_SCALE_0)
