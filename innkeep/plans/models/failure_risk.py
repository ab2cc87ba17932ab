"""Predict the probability of payment failure."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.text import ascii_lower
from innkeep.operators.skew import array_literal
from innkeep.schema import PAYMENT_METHODS, TIME
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Source, open_tables

# Number of buckets for feature hashing of the currency.
NUM_CURRENCY_FEATURES = 1 << 13
HOURS_PER_SHIFT = 3
REGULARIZATION = 1e-3

_FEATURE_COLUMNS = ["method", "currency", "shift", "size", "is_refund"]


def payment_failure_risk(
    spark: SparkSession, source: Source, day: date = date(2023, 7, 1)
) -> DataFrame:
    """Train on settled payments before `day` and score the failure `risk` of those from `day` on.

    The model is a logistic regression on method, currency, time of day and amount. Payments are
    first aggregated by feature values and label, so the optimiser iterates over a few thousand
    weighted rows regardless of input size. `failed` is the ground truth label, and is null for
    payments that are neither Failed nor Completed.
    """
    status = F.col("status")
    payments = open_tables(spark, source)["payment"].select(
        "payment_id",
        "pay_time",
        F.when(status.isin("Failed", "Completed"), status == "Failed").alias("failed"),
        F.when(F.col("method").isin(*PAYMENT_METHODS), F.col("method")).alias("method"),
        F.pmod(F.hash(ascii_lower("currency")), NUM_CURRENCY_FEATURES).alias(
            "currency"
        ),
        F.floor(F.hour("pay_time") / HOURS_PER_SHIFT).alias("shift"),
        (F.round(4 * F.log1p(F.abs("amount"))) / 4).alias("size"),
        (F.col("amount") < 0).alias("is_refund"),
    )
    is_before_cutoff = F.col("pay_time") < F.lit(day).cast(TIME)
    settled_payments = payments.filter(is_before_cutoff & F.col("failed").isNotNull())
    risk = _fit_model(
        materialize(settled_payments.groupBy(*_FEATURE_COLUMNS, "failed").count())
    )
    return payments.filter(~is_before_cutoff).select(
        "payment_id", "failed", risk.alias("risk")
    )


def _build_features() -> dict[str, Column]:
    """Build the expressions for all features except currency."""
    features = [F.col("method") == method for method in PAYMENT_METHODS]
    features += [F.col("shift") == shift for shift in range(24 // HOURS_PER_SHIFT)]
    features += [F.col("size"), F.col("size").isNull(), F.col("is_refund")]
    return {
        f"x{i}": F.coalesce(x.cast("double"), F.lit(0.0))
        for i, x in enumerate(features)
    }


def _fit_model(counts: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so scoring uses whole-stage codegen."""
    if counts.isEmpty():
        return F.lit(0.5)
    features = _build_features()
    # Use one sorted partition to fix the summation order, so reruns produce identical weights.
    sorted_counts = counts.repartition(1).sortWithinPartitions(
        *_FEATURE_COLUMNS, "failed"
    )
    training_data = sorted_counts.withColumns(
        features | {"label": F.col("failed").cast("double")}
    )
    stages = [
        OneHotEncoder(inputCol="currency", outputCol="currencies", dropLast=False),
        VectorAssembler(inputCols=[*features, "currencies"], outputCol="features"),
        LogisticRegression(weightCol="count", regParam=REGULARIZATION),
    ]
    model = Pipeline(stages=stages).fit(training_data).stages[-1]
    weights = model.coefficients.toArray().tolist()
    currency_weights = array_literal(weights[len(features) :], "array<double>")
    log_odds = model.intercept + F.coalesce(
        F.get(currency_weights, F.col("currency")), F.lit(0.0)
    )
    for weight, feature in zip(weights, features.values()):
        log_odds += weight * feature
    return 1 / (1 + F.exp(-log_odds))
