"""Customer segmentation: k-means on standardized, log-transformed recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.operators.joins import scalar_aggregate
from tillhouse.sources.folders import materialize
from tillhouse.tables import Table

RFM_MEASURES = ("recency_days", "sale_count", "revenue")
# Every row stores the scaling parameters, so this table alone is enough to assign segments to new customers.
CENTROIDS = Table(
    "customer_segment_model",
    "segment int, centre array<double>, means array<double>, deviations array<double>",
    key=("segment",),
)
SEED = 7


def build_rfm_profiles(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute `RFM_MEASURES` for every customer with sales. Recency is relative to the latest sale overall."""
    version_totals = sales.groupBy("customer_sk").agg(
        F.max("sale_date").alias("last_date"),
        F.count("*").alias("sale_count"),
        F.sum("amount").alias("amount"),
    )
    customer_totals = materialize(
        version_totals.join(customers, "customer_sk")
        .groupBy("customer_id")
        .agg(
            F.max("last_date").alias("last_date"),
            F.sum("sale_count").alias("sale_count"),
            total("amount").alias("revenue"),
        )
    )
    recency = F.date_diff(
        scalar_aggregate(customer_totals, F.max("last_date")), "last_date"
    )
    return customer_totals.withColumn("recency_days", recency).select(
        "customer_id", *RFM_MEASURES
    )


def _log_features() -> list[Column]:
    return [F.log1p(F.col(measure).cast("double")) for measure in RFM_MEASURES]


def _standardized_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    return [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, mean, stddev in zip(_log_features(), means, stddevs)
    ]


def train(customers: DataFrame, n_segments: int) -> DataFrame:
    """Fit k-means on RFM profiles and return the rows for `CENTROIDS`. Segments are numbered by ascending revenue."""
    spark = customers.sparkSession
    means, stddevs, count = customers.agg(
        F.array(*map(F.avg, _log_features())),
        F.array(*map(F.stddev_pop, _log_features())),
        F.count("*"),
    ).first()
    if not count:
        return CENTROIDS.empty(spark)
    training_data = customers.select(
        array_to_vector(F.array(*_standardized_features(means, stddevs))).alias(
            "features"
        )
    )
    model = KMeans(k=n_segments, seed=SEED, maxIter=60, tol=0.005).fit(training_data)
    centroids = sorted(
        (centroid.tolist() for centroid in model.clusterCenters()),
        key=lambda centroid: centroid[::-1],
    )
    scaling = {"means": means, "deviations": stddevs}
    rows = [
        {"segment": segment, "centre": centroid, **scaling}
        for segment, centroid in enumerate(centroids)
    ]
    return CENTROIDS.of(spark, rows)


def assign_segments(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Assign each RFM profile the `segment` of the nearest centroid in a stored model."""
    centroids = sorted(model.collect(), key=lambda row: row.segment)
    if not centroids:
        return customers.withColumn("segment", F.lit(0))
    features = _standardized_features(centroids[0].means, centroids[0].deviations)
    distances = F.array(
        *(
            sum((value - coord) ** 2 for value, coord in zip(features, row.centre))
            for row in centroids
        )
    )
    nearest = F.array_position("distances", F.array_min("distances")) - 1
    return (
        customers.withColumn("distances", distances)
        .withColumn("segment", nearest.cast("int"))
        .drop("distances")
    )
