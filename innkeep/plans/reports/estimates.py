"""Single-pass approximate aggregations using mergeable sketches with bounded memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.money import coalesce_zero
from innkeep.functions.text import ascii_lower
from innkeep.operators.frames import union_all
from innkeep.schema import MONEY
from innkeep.sources.tables import Source, open_tables

# 2**15 registers give a standard error of about 0.6%.
HLL_REGISTER_BITS = 15
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY of its group's rows.
QUANTILE_ACCURACY = 2000
# Number of groups in the first merge stage of the per-task frequent-items sketches.
MERGE_GROUPS = 512
# Above this value, doubles cannot represent every integer exactly.
_MAX_EXACT_DOUBLE_INT = 2**53


def approx_distinct_guests(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct arriving customers per month, per year and overall.

    One HyperLogLog sketch is built per month, then merged for the coarser grains.
    """
    arrivals = open_tables(spark, source)["reservation"].dropna(
        subset=["arrival", "customer_id"]
    )
    monthly_sketches = arrivals.groupBy(F.trunc("arrival", "month").alias("month")).agg(
        F.count("*").alias("stays"),
        F.hll_sketch_agg("customer_id", HLL_REGISTER_BITS).alias("sketch"),
    )
    aggregates = [
        coalesce_zero(F.sum("stays")).alias("reservations"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("guests"),
    ]
    keys_by_grain = {
        "month": [F.col("month").alias("period_start")],
        "year": [F.trunc("month", "year").alias("period_start")],
        "all": [],
    }
    return union_all(
        monthly_sketches.groupBy(*keys)
        .agg(*aggregates)
        .select(F.lit(grain).alias("grain"), "*")
        for grain, keys in keys_by_grain.items()
    )


def approx_payment_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of completed payments by currency and method.

    Each estimate is an actual payment amount. Currencies are grouped case-insensitively.
    """
    completed = open_tables(spark, source)["payment"].filter("status = 'Completed'")
    payments = completed.dropna(subset=["amount"]).select(
        F.struct(ascii_lower("currency").alias("currency"), "method").alias("group"),
        "amount",
        F.col("amount").cast("double").alias("value"),
    )
    percentiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    estimates = (
        payments.groupBy("group")
        .agg(F.count("*").alias("payments"), percentiles.alias("values"))
        .select("group", "payments", F.posexplode("values").alias("index", "value"))
    )

    # The sketch stores doubles, so estimates beyond their exact range are joined back to the
    # original amounts. Parquet statistics let this second scan skip nearly every file.
    large_amounts = payments.filter(
        ~F.col("amount").between(-_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT)
    )
    large_amounts = large_amounts.groupBy("group", "value").agg(
        F.min("amount").alias("amount")
    )
    amount = F.coalesce("amount", F.col("value").cast("bigint").try_cast(MONEY))
    return (
        estimates.join(large_amounts, ["group", "value"], "left")
        .groupBy("group.currency", "group.method", "payments")
        .agg(
            *(
                F.max(F.when(F.col("index") == index, amount)).alias(name)
                for index, name in enumerate(QUANTILES)
            )
        )
    )


def approx_heavy_payers(
    spark: SparkSession, source: Source, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the accounts, such as agencies, that make at least `share` of all payments.

    A frequent-items sketch estimates each account's share to within `error`, without shuffling by
    customer. Every account at or above `share` is returned, and none below `share - error` is
    included.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    payments = open_tables(spark, source)["payment"].dropna(subset=["customer_id"])
    # The sketch's error is at most 3.5 / num_counters, and must stay within half of `error`.
    num_candidates = math.ceil(1 / (share - error))
    num_counters = max(num_candidates, math.ceil(8 / error))
    # Merge sketches in two stages so that no task receives one from every other task.
    partial_sketches = payments.groupBy(F.spark_partition_id() % MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(customer_id, {num_counters})").alias("sketch"),
        F.count("*").alias("counted"),
    )
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {num_candidates})"
    )
    # Group by a constant so that empty input yields no rows, and no missing sketch is read.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("counted").alias("all_payments"))
        .select(F.inline("top").alias("customer_id", "payments"), "all_payments")
        .filter(F.col("payments") >= (share - error / 2) * F.col("all_payments"))
    )
