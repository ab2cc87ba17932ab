"""Forecast occupied rooms per room type for the coming weeks."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.functions.money import coalesce_zero
from innkeep.plans.reports.occupancy import get_occupancy_by_night, get_occupied_periods
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Source, open_tables

DAYS_PER_YEAR = 365
FOURIER_ORDER = 3
# Ridge prior strength in nights. Shrinks the fit towards a constant, mainly for short histories.
PRIOR_NIGHTS = 2


def occupancy_forecast(
    spark: SparkSession, source: Source, day: date = date(2023, 11, 1), nights: int = 28
) -> DataFrame:
    """Forecast occupied rooms per room type for `nights` nights from `day`, using earlier nights.

    Rare room types have too few stays to model separately, so weekly and yearly seasonality is
    fitted to hotel-wide occupancy since the first occupied night, then scaled by each type's demand
    over the last year. `occupied_rooms` is the booked occupancy for the same night, for comparison.
    """
    tables = open_tables(spark, source)
    occupied = materialize(get_occupied_periods(tables))
    past_nights = max(
        occupied.agg(F.datediff(F.lit(day), F.min("first_day"))).first()[0] or 0, 0
    )
    start_date = F.date_sub(F.lit(day), past_nights)
    end_date = F.date_add(F.lit(day), nights - 1)
    nightly_occupancy = materialize(
        get_occupancy_by_night(tables, occupied, start_date, end_date)
    )
    is_past = F.col("night") < day

    in_last_year = is_past & (F.col("night") >= day - timedelta(DAYS_PER_YEAR))
    type_window = Window.partitionBy("type_id")
    demand, expected = (
        F.sum(F.when(in_last_year, F.col(column))).over(type_window)
        for column in ("occupied_rooms", "shape")
    )
    forecast = F.least(
        coalesce_zero(F.try_divide(demand, expected)) * F.col("shape"), "rooms"
    )
    return (
        nightly_occupancy.withColumn(
            "shape", _fit_hotel_occupancy(nightly_occupancy.filter(is_past))
        )
        .withColumn("forecast", forecast)
        .filter(~is_past)
        .select("type_id", "night", "occupied_rooms", "forecast")
    )


def _fit_hotel_occupancy(history: DataFrame) -> Column:
    """Fit hotel-wide occupancy and return a relative prediction as an expression on `night`."""
    nightly_totals = history.groupBy("night").agg(
        F.sum("occupied_rooms").alias("rooms")
    )
    # One row per night. A single sorted partition fixes the summation order for reproducible fits.
    nightly_totals = nightly_totals.coalesce(1).sortWithinPartitions("night")
    num_nights, stddev = nightly_totals.agg(F.count("*"), F.stddev_pop("rooms")).first()
    if not stddev:
        return F.lit(1.0)

    features = [(F.weekday("night") == weekday).cast("double") for weekday in range(7)]
    angle = F.unix_date("night") * (2 * math.pi / 365.25)
    for harmonic in range(1, FOURIER_ORDER + 1):
        features += [F.sin(angle * harmonic), F.cos(angle * harmonic)]
    training = nightly_totals.select(
        array_to_vector(F.array(*features)).alias("features"),
        (F.col("rooms") / stddev).alias("label"),
    )
    ridge = LinearRegression(
        solver="normal", regParam=PRIOR_NIGHTS / num_nights, standardization=False
    )
    model = ridge.fit(training)
    prediction = F.lit(model.intercept)
    for weight, feature in zip(model.coefficients.toArray().tolist(), features):
        prediction += weight * feature
    return F.greatest(prediction, F.lit(0.0))
