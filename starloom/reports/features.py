"""Feature reports: adoption, co-occurrence and transitions between features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import seconds_interval
from starloom.operators.graph import page_rank
from starloom.operators.joins import broadcast_if_small
from starloom.operators.ranking import with_previous_row
from starloom.operators.similarity import count_co_occurrences
from starloom.reports.common import build_catalogue_array, sum_columns, with_user_id
from starloom.reports.engagement import SESSION_GAP_SECONDS
from starloom.sources.dataset import Dataset
from starloom.sources.scratch import materialize


def feature_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenant adoption rate since launch and the pre-launch event count for each feature and plan."""
    dataset = Dataset(spark, data_dir)
    tenants = dataset["dim_tenant"].select("tenant_sk", "plan")
    features = broadcast_if_small(dataset["dim_feature"])
    tenant_usage = (
        dataset["fact_usage"]
        .join(features, "feature_sk")
        .groupBy("feature_sk", "tenant_sk")
        .agg(
            F.count("*").alias("events"),
            F.expr("count_if(used_at < introduced_at) AS early_events"),
        )
        .join(tenants, "tenant_sk")
        .selectExpr(
            "feature_sk",
            "plan",
            "0 AS tenants",
            "int(events > early_events) AS adopters",
            "early_events",
        )
    )
    feature_array = build_catalogue_array(dataset["dim_feature"].select("feature_sk"))
    tenant_counts = (
        tenants.groupBy("plan")
        .agg(F.count("*").alias("tenants"))
        .select(F.inline(feature_array), "plan", "tenants", F.lit(0), F.lit(0))
    )
    return (
        tenant_usage.union(tenant_counts)
        .groupBy("feature_sk", "plan")
        .agg(*sum_columns("tenants", "adopters", "early_events"))
        .join(features, "feature_sk")
        .selectExpr(
            "feature_id",
            "plan",
            "tenants",
            "adopters",
            "adopters / tenants AS adoption",
            "early_events",
        )
    )


def feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lift (observed over expected user overlap) for each pair of features with a user in common."""
    dataset = Dataset(spark, data_dir)
    features = broadcast_if_small(dataset["dim_feature"])
    user_features = (
        dataset["fact_usage"]
        .select("user_sk", "feature_sk")
        .distinct()
        .join(features, "feature_sk")
    )
    counts = materialize(
        count_co_occurrences(
            with_user_id(user_features, dataset["dim_user"]), "user_id", "feature_id"
        )
    )
    users_per_feature = counts.filter("item_a = item_b").select("item_a", "groups")
    total_users = counts.filter("item_a IS NULL").select("groups").scalar()
    return (
        counts.filter("item_a < item_b")
        .toDF("feature_a", "feature_b", "users_both")
        .join(users_per_feature.toDF("feature_a", "users_a"), "feature_a")
        .join(users_per_feature.toDF("feature_b", "users_b"), "feature_b")
        .withColumn(
            "lift",
            F.expr("double(users_both)")
            * total_users
            / F.expr("double(users_a) * users_b"),
        )
        .select("feature_a", "feature_b", "users_a", "users_b", "users_both", "lift")
    )


def feature_moves(facts: DataFrame, user_versions: DataFrame) -> DataFrame:
    """Count users' transitions between different features within a session and return them as weighted edges."""
    events = with_user_id(
        facts.select("user_sk", "feature_sk", "used_at", "usage_id"), user_versions
    )
    event_counts = (
        with_user_id(facts.groupBy("user_sk").count(), user_versions)
        .groupBy("user_id")
        .agg(*sum_columns("count"))
    )
    return (
        with_previous_row(
            events, event_counts, ["used_at", "usage_id"], ["used_at", "feature_sk"]
        )
        .filter(
            F.col("used_at")
            <= F.col("previous.used_at") + seconds_interval(SESSION_GAP_SECONDS)
        )
        .filter("feature_sk <> previous.feature_sk")
        .groupBy(
            F.expr("previous.feature_sk AS source"), F.expr("feature_sk AS target")
        )
        .agg(F.count("*").alias("weight"))
    )


def feature_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the feature transition graph to identify the most central features."""
    dataset = Dataset(spark, data_dir)
    features = dataset["dim_feature"].selectExpr("feature_sk AS node", "feature_id")
    facts = dataset["fact_usage"].join(
        broadcast_if_small(dataset["dim_feature"]), "feature_sk", "left_semi"
    )
    transitions = materialize(feature_moves(facts, dataset["dim_user"]))
    degrees = (
        transitions.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (node, moves_in, moves_out)"
        )
        .groupBy("node")
        .agg(*sum_columns("moves_in", "moves_out"))
    )
    return (
        features.join(page_rank(features.select("node"), transitions), "node")
        .join(degrees, "node", "left")
        .fillna(0)
        .select("feature_id", "moves_in", "moves_out", "score")
    )
