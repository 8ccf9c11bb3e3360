"""K-means customer segmentation on order count and average order value."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    hypot,
    lit,
    log1p,
    stddev_pop,
)

from cupel import storage
from cupel.operators.summary import summarize

FEATURE_COLUMNS = ("total_orders", "avg_order_value")


@dataclass(frozen=True)
class SegmentModel:
    """Mean and standard deviation of each log feature, plus the standardised cluster centres."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def features(self) -> list[Column]:
        """Return the standardised log features. A zero-variance feature is set to 0."""
        return [
            (log1p(col_name) - mean) / stddev if stddev else lit(0.0)
            for col_name, mean, stddev in zip(
                FEATURE_COLUMNS, self.means, self.deviations
            )
        ]

    def segment(self) -> Column:
        """Return the index of the nearest cluster centre."""
        order_count, order_value = self.features()
        distances = array(
            *(hypot(order_count - x, order_value - y) for x, y in self.centres)
        )
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def save(self, spark: SparkSession, model_path: str) -> None:
        storage.write_note(
            spark, f"{model_path}/segments.json", json.dumps(asdict(self))
        )

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> SegmentModel:
        model_json = storage.read_metadata_file(spark, f"{model_path}/segments.json")
        if model_json is None:
            raise FileNotFoundError(f"no segment model at {model_path}")
        return cls(**json.loads(model_json))


def train(customers: DataFrame, n_segments: int = 5, seed: int = 0) -> SegmentModel:
    """Fit the feature scaling and k-means model, numbering segments by ascending order count."""
    log_features = [log1p(col_name) for col_name in FEATURE_COLUMNS]
    means, stddevs = customers.agg(
        array(*map(avg, log_features)), array(*map(stddev_pop, log_features))
    ).first()
    scaler = SegmentModel(means, stddevs, centres=[[0.0, 0.0]])
    if not any(stddevs):
        return scaler

    # Collapse customers with identical features into one weighted point to limit the training size.
    weighted_points = (
        customers.groupBy(*FEATURE_COLUMNS)
        .count()
        .select(array_to_vector(array(*scaler.features())).alias("features"), "count")
    )
    model = KMeans(
        k=n_segments, weightCol="count", maxIter=100, tol=5e-3, seed=seed
    ).fit(weighted_points)
    centres = sorted(centre.tolist() for centre in model.clusterCenters())
    return SegmentModel(means, stddevs, centres)


def train_and_assign_segments(
    silver: DataFrame, model_path: str, n_segments: int = 5
) -> DataFrame:
    """Train and save a segment model, and return the customers with their segments.

    Only customers with a non-null name and a positive average order value are included.
    """
    customers = storage.materialize(
        summarize(silver.dropna(subset=["customer_name"]))
        .filter("avg_order_value > 0")
        .select("customer_name", *FEATURE_COLUMNS)
    )
    model = train(customers, n_segments)
    model.save(silver.sparkSession, model_path)
    return customers.withColumn("segment", model.segment())
