"""K-means segmentation of tenants by their usage share per feature category."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_small
from starloom.reports.common import aggregate_fact_totals, sum_columns
from starloom.session import run_concurrently
from starloom.sources.dataset import Dataset
from starloom.sources.literals import literal_array, collect_distinct_values
from starloom.sources.scratch import materialize
from starloom.tables import TEXT

NUM_SEGMENTS = 4

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)


def build_category_profiles(
    facts: DataFrame, tenants: DataFrame, features: DataFrame
) -> DataFrame:
    """Compute ``usage_events``, ``top_category`` and ``profile`` (event share by category) per tenant with facts."""
    categories = collect_distinct_values(features, "category")
    counts = [
        F.sum(F.when(F.col("category") == name, F.col("usage_events")).otherwise(0))
        for name in categories
    ]
    top_category = F.get(
        literal_array(categories, TEXT),
        F.expr("int(array_position(counts, array_max(counts))) - 1"),
    )
    return (
        aggregate_fact_totals(facts, "tenant_sk", "feature_sk")
        .join(
            broadcast_if_small(features.select("feature_sk", "category")), "feature_sk"
        )
        .groupBy("tenant_sk")
        .agg(
            *sum_columns("usage_events"),
            F.array(*counts).cast("array<bigint>").alias("counts"),
        )
        .join(tenants, "tenant_sk")
        .select(
            "tenant_id",
            "usage_events",
            top_category.alias("top_category"),
            F.expr("transform(counts, count -> count / usage_events) AS profile"),
        )
    )


def fit_centroids(profiles: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit k-means once per seed and return the lowest-cost model's centroids in a deterministic order."""
    training_data = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-3) for seed in _SEEDS
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *[partial(estimator.fit, training_data) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def nearest_centroid(profile: Column, centroids: Sequence[Sequence[float]]) -> Column:
    distances = F.array(
        *[
            sum((profile[i] - coord) ** 2 for i, coord in enumerate(centroid))
            for centroid in centroids
        ]
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def segment_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tenant with facts to one of four segments. Tenants are weighted equally regardless of size."""
    dataset = Dataset(spark, data_dir)
    profiles = materialize(
        build_category_profiles(
            dataset["fact_usage"], dataset["dim_tenant"], dataset["dim_feature"]
        )
    )
    segment = (
        F.lit(0)
        if profiles.isEmpty()
        else nearest_centroid(F.col("profile"), fit_centroids(profiles, NUM_SEGMENTS))
    )
    return profiles.withColumn("segment", segment).drop("profile")
