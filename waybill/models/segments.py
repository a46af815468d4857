"""K-means customer segmentation by order frequency, size and urgency."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from waybill.entities import ORDERS
from waybill.plans.lake import open_layers
from waybill.sources.control_log import ControlLog
from waybill.sources.scratch import materialize, new_scratch_path

# Unscaled features. Log transforms stop a few very large customers from forming their own cluster.
CLUSTERING_FEATURES = (
    "ln(order_count)",
    "ln(avg_packages)",
    "ln(avg_weight_kg)",
    "urgent_share",
)


def build_customer_features(orders_df: DataFrame) -> DataFrame:
    """Compute order count, average order size and non-standard service share per customer."""
    return orders_df.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.avg("num_packages").alias("avg_packages"),
        F.avg("total_weight_kg").alias("avg_weight_kg"),
        F.avg((F.col("service_level") != "standard").cast("double")).alias(
            "urgent_share"
        ),
    )


class SegmentModel:
    """Saved k-means centroids and scaling parameters for assigning customers to segments."""

    def __init__(self, spark: SparkSession, model_dir: str) -> None:
        schema = "segment int, centre array<double>, means array<double>, scales array<double>"
        self._centres = ControlLog(spark, model_dir, schema, ("segment",))

    def fit(
        self, features_df: DataFrame, num_segments: int = 4, seed: int = 42
    ) -> None:
        """Fit and save the centroids, numbered by ascending order count.

        ``features_df`` should be materialized because it is read more than once.
        """
        customer_count, means, stddevs = features_df.select(
            F.count("*"),
            F.array(*(F.avg(F.expr(feature)) for feature in CLUSTERING_FEATURES)),
            F.array(
                *(F.stddev_pop(F.expr(feature)) for feature in CLUSTERING_FEATURES)
            ),
        ).first()
        if not customer_count:
            return
        scales = [1 / stddev if stddev > 1e-12 else 0.0 for stddev in stddevs]
        scaled_df = features_df.select(
            array_to_vector(F.array(*_scale_features(means, scales))).alias("features")
        )
        model = KMeans(k=num_segments, seed=seed, maxIter=50, tol=5e-3).fit(scaled_df)
        self._centres.append(
            {"segment": segment_id, "centre": centre, "means": means, "scales": scales}
            for segment_id, centre in enumerate(
                sorted(np.array(model.clusterCenters()).tolist())
            )
        )

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add a ``segment`` column identifying the nearest saved centroid."""

        def build_distance_struct(row: Row) -> Column:
            pairs = zip(_scale_features(row.means, row.scales), row.centre, strict=True)
            squared_distance = sum((feature - centre) ** 2 for feature, centre in pairs)
            return F.struct(squared_distance, F.lit(row.segment).alias("segment"))

        distances = [
            build_distance_struct(row) for row in self._centres.latest().collect()
        ]
        nearest_segment = (
            F.array_min(F.array(*distances)).segment if distances else F.lit(None)
        )
        return features_df.withColumn("segment", nearest_segment.cast("int"))


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a four-segment model on current orders, then assign each customer a segment."""
    features_df = materialize(
        build_customer_features(open_layers(spark, data_dir).current(ORDERS))
    )
    model = SegmentModel(spark, output_dir or new_scratch_path(spark, "segments"))
    model.fit(features_df)
    return model.assign(features_df)


def _scale_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (F.expr(feature) - mean) * scale
        for feature, mean, scale in zip(CLUSTERING_FEATURES, means, scales, strict=True)
    ]
