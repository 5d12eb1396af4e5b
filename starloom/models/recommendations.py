"""Recommendations of features that a user hasn't used yet.

The probability that a user's next event is in a given feature is modelled as their preference for its category times
the feature's popularity within that category. Estimates from few events are noisy, so user preferences are shrunk
towards those of the tenant, and tenant preferences towards the global prior.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_small, skew_join
from starloom.reports.common import (
    build_catalogue_array,
    aggregate_fact_totals,
    sum_columns,
    with_user_id,
)
from starloom.sources.dataset import Dataset
from starloom.sources.literals import literal_array, collect_distinct_values
from starloom.sources.scratch import materialize
from starloom.tables import TEXT

# First day of the holdout period. Pass today as the cutoff to predict rather than evaluate.
DEFAULT_CUTOFF = dt.date(2025, 11, 17)
RECOMMENDATIONS = 3

# Prior strengths as pseudo-counts: in user events for the tenant prior, and in tenant users for the global prior.
TENANT_WEIGHT = 20
GLOBAL_WEIGHT = 0.5


def _compute_feature_popularity(usage: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute each feature's share of its category (``appeal``) and the category's overall share (``common_taste``).

    Both are based on smoothed distinct user counts per feature.
    """
    user_counts = usage.groupBy("feature_sk").agg(
        F.count_distinct("user_id").alias("users")
    )
    return (
        catalogue.join(user_counts, "feature_sk", "left")
        .withColumn("users", F.expr("coalesce(users, 0) + 0.5D"))
        .withColumn("in_category", F.sum("users").over(Window.partitionBy("slot")))
        .withColumn("overall", F.sum("users").over(Window.partitionBy()))
        .selectExpr(
            *catalogue.columns,
            "users / in_category AS appeal",
            "in_category / overall AS common_taste",
        )
    )


def _compute_user_preferences(usage: DataFrame, num_categories: int) -> DataFrame:
    """Compute each user's features used (``tried``), events per category (``own``) and summed tenant ``shares``."""
    category_indices = range(num_categories)
    users = usage.groupBy("user_id").agg(
        F.expr("max_by(tenant_sk, struct(usage_events, tenant_sk)) AS tenant_sk"),
        F.collect_set("feature_sk").alias("tried"),
        *sum_columns("usage_events"),
        F.array(
            *[F.expr(f"sum(IF(slot = {i}, usage_events, 0))") for i in category_indices]
        ).alias("own"),
    )
    tenants = users.groupBy("tenant_sk").agg(
        F.count("*").alias("colleagues"),
        F.array(
            *[F.expr(f"sum(own[{i}] / usage_events)") for i in category_indices]
        ).alias("shares"),
    )
    return skew_join(users, tenants, "tenant_sk")


def recommend(
    facts: DataFrame,
    user_versions: DataFrame,
    features: DataFrame,
    top_k: int = RECOMMENDATIONS,
) -> DataFrame:
    """Recommend up to ``top_k`` unused features for each user with facts, as ``position`` and ``feature_id``."""
    categories = collect_distinct_values(features, "category")
    category_idx = (
        F.array_position(literal_array(categories, TEXT), F.col("category")) - 1
    )
    catalogue = features.select(
        "feature_sk", "feature_id", category_idx.cast("int").alias("slot")
    )
    totals = aggregate_fact_totals(facts, "user_sk", "tenant_sk", "feature_sk").join(
        broadcast_if_small(catalogue), "feature_sk"
    )
    usage = materialize(
        with_user_id(totals, user_versions).drop("feature_id", "total_duration_sec")
    )

    tenant_prior = f"(shares[f.slot] + {GLOBAL_WEIGHT}D * f.common_taste) / (colleagues + {GLOBAL_WEIGHT}D)"
    # Truncate to nine decimal places so that floating-point summation order cannot break ties.
    score = f"bigint((own[f.slot] + {TENANT_WEIGHT} * {tenant_prior}) * f.appeal * 1e9)"
    candidates = "filter(catalogue, f -> NOT array_contains(tried, f.feature_sk))"
    # Rank the catalogue as an array within each user's row to avoid shuffling a row per user-feature pair.
    ranked_ids = f"sort_array(transform({candidates}, f -> struct(-{score} AS rank, f.feature_id))).feature_id"
    return (
        _compute_user_preferences(usage, len(categories))
        .withColumn(
            "catalogue",
            build_catalogue_array(_compute_feature_popularity(usage, catalogue)),
        )
        .selectExpr(
            "user_id",
            f"posexplode(slice({ranked_ids}, 1, {top_k})) AS (index, feature_id)",
        )
        .selectExpr("user_id", "index + 1 AS position", "feature_id")
    )


def recommend_features(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend up to three features per user, based on the facts before the cutoff."""
    dataset = Dataset(spark, data_dir)
    history = dataset["fact_usage"].filter(f"used_at < TIMESTAMP_NTZ'{cutoff}'")
    return recommend(history, dataset["dim_user"], dataset["dim_feature"])
