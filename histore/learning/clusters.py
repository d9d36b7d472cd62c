"""Behavioural customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.reports.customers import compute_archive_rfm_metrics


def with_clusters(
    df: DataFrame, feature_columns: Sequence[str], num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add a ``cluster_id`` from k-means on log-transformed, standardized features. Negative inputs are clipped to 0.

    The log transform prevents a few very large customers from taking up most of the clusters.
    ``df`` is scanned several times and should be materialized or checkpointed.
    """
    log_features = [
        F.expr(f"log1p(greatest(CAST({column} AS DOUBLE), 0))")
        for column in feature_columns
    ]
    stats = df.agg(
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            )
            for feature in log_features
        )
    ).first()
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev, has_variance) in zip(log_features, stats)
        if has_variance
    ]
    if not scaled_features:
        return df.withColumn("cluster_id", F.lit(0))
    features_df = df.withColumn("features", array_to_vector(F.array(*scaled_features)))
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.005, predictionCol="cluster_id"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def cluster_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each customer with orders to one of five behavioural segments."""
    return with_clusters(
        compute_archive_rfm_metrics(spark, source_dir),
        ["recency_days", "order_count", "net_amount"],
    )
