"""Segment guests by stay frequency, length of stay and nightly spend."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.functions.periods import has_nights, nights
from innkeep.sources.scratch import materialize
from innkeep.sources.tables import Source, open_tables

FEATURE_COLUMNS = ("stays", "mean_nights", "nightly_spend")
POINTS_PER_TASK = 100_000


def guest_segments(spark: SparkSession, source: Source, segments: int = 5) -> DataFrame:
    """Cluster customers with paid nights into `segments` groups using k-means.

    The FEATURE_COLUMNS are log-transformed and standardized. Identical feature vectors are
    deduplicated before fitting and weighted by their customer count. Segments are numbered from
    the fewest stays to the most.
    """
    tables = open_tables(spark, source)
    features = materialize(
        tables["reservation"]
        .filter(has_nights() & (F.col("total") > 0))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("stays"),
            (F.sum(nights()) / F.count("*")).alias("mean_nights"),
            (F.sum("total").cast("double") / F.sum(nights())).alias("nightly_spend"),
        )
        .join(tables["hotel_customer"].select("customer_id"), "customer_id")
    )
    if features.isEmpty():
        return features.withColumn("segment", F.lit(1))

    scaled_cols = _standardize_features(features)
    points = materialize(features.groupBy(F.array(*scaled_cols).alias("point")).count())
    candidates = []
    for segment_id, center in enumerate(
        sorted(_fit_cluster_centers(points, segments)), start=1
    ):
        distance = sum(
            (col - _round_for_determinism(mean)) ** 2
            for col, mean in zip(scaled_cols, center)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(segment_id).alias("segment"))
        )
    return features.withColumn("segment", F.array_min(F.array(*candidates))["segment"])


def _fit_cluster_centers(points: DataFrame, num_clusters: int) -> list[list[float]]:
    num_points = points.count()
    if num_points == 1:
        # Spark's k-means fails when it is left with a single center.
        return [points.first().point]
    # Partition and sort by the data alone so that the seeded initialization is reproducible.
    num_partitions = num_points // POINTS_PER_TASK + 1
    training = points.repartition(num_partitions, "point").sortWithinPartitions("point")
    training = training.select(array_to_vector("point").alias("features"), "count")
    kmeans = KMeans(
        k=num_clusters,
        weightCol="count",
        seed=1,
        initSteps=num_clusters,
        maxIter=60,
        tol=0,
    )
    return [center.tolist() for center in kmeans.fit(training).clusterCenters()]


def _standardize_features(features: DataFrame) -> list[Column]:
    """Return the z-score of each log-transformed feature, or 0 if the feature is constant."""
    log_cols = [F.log(name) for name in FEATURE_COLUMNS]
    stddevs = (F.when(F.min(col) < F.max(col), F.stddev_pop(col)) for col in log_cols)
    stats = features.agg(*map(F.array, map(F.avg, log_cols), stddevs)).first()
    return [
        (
            (col - _round_for_determinism(mean)) / _round_for_determinism(stddev)
            if stddev
            else F.lit(0.0)
        )
        for col, (mean, stddev) in zip(log_cols, stats)
    ]


def _round_for_determinism(value: float) -> float:
    """Round to 11 significant digits so summation order cannot change a customer's segment."""
    return float(f"{value:.11g}")
