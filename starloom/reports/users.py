"""Reports based on the SCD Type 2 history of the user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import ascii_lower
from starloom.operators.dedup import drop_null_keys
from starloom.operators.graph import connected_components
from starloom.operators.intervals import with_effective_periods
from starloom.operators.joins import skew_join
from starloom.reports.common import aggregate_fact_totals, sum_columns
from starloom.sources.dataset import Dataset
from starloom.sources.literals import literal_array, collect_distinct_values
from starloom.tables import DATE


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's versions, numbered from oldest to newest. A user has at most one version per day."""
    version_number = (
        F.row_number()
        .over(Window.partitionBy("user_id").orderBy("valid_from"))
        .alias("version_number")
    )
    return (
        Dataset(spark, data_dir)["dim_user"]
        .select(
            "user_id",
            "valid_from",
            version_number,
            "tenant_id",
            "email",
            "role",
            "valid_to",
            "is_current",
        )
        .orderBy("user_id", "valid_from")
    )


def usage_by_role_then_and_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by the user's role at event time and their current role, if any."""
    dataset = Dataset(spark, data_dir)
    user_versions = dataset["dim_user"]
    current_roles = (
        user_versions.filter("is_current")
        .groupBy("user_id")
        .agg(F.max_by("role", "valid_from").alias("role_now"))
    )
    return (
        aggregate_fact_totals(dataset["fact_usage"], "user_sk")
        .join(
            user_versions.selectExpr("user_sk", "user_id", "role AS role_then"),
            "user_sk",
        )
        .join(current_roles, "user_id", "left")
        .groupBy("role_then", "role_now")
        .agg(
            *sum_columns("usage_events"),
            F.count_distinct("user_id").alias("users"),
            *sum_columns("total_duration_sec"),
        )
    )


def daily_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and newly effective user versions for each tenant and batch date.

    To avoid exploding users into daily rows, each period contributes +1 when it starts and -1 after it ends. Only
    the tenant's running total is forward-filled across batch dates until its next change.
    """
    dataset = Dataset(spark, data_dir)
    batch_dates = literal_array(
        collect_distinct_values(dataset["etl_runs"], "batch_date"), DATE
    )
    user_versions = dataset["dim_user"].select(
        "user_id", "user_sk", "tenant_id", "valid_from", "valid_to"
    )
    seat_deltas = with_effective_periods(
        user_versions, "user_id", "user_sk"
    ).selectExpr(
        "tenant_id",
        """stack(2, period_start, 1, int(period_start = unix_date(valid_from)),
                    period_end + 1, -1, 0) AS (day, joined, started)""",
    )
    tenant_window = Window.partitionBy("tenant_id").orderBy("day")
    fill_dates = F.filter(
        batch_dates,
        lambda as_of: F.unix_date(as_of).between(F.col("day"), F.col("last_day")),
    )
    return (
        seat_deltas.groupBy("tenant_id", "day")
        .agg(*sum_columns("joined", "started"))
        .withColumns(
            {
                "seats": F.sum("joined").over(tenant_window),
                "last_day": F.lead("day").over(tenant_window) - 1,
            }
        )
        .filter("seats > 0")
        .withColumn("as_of", F.explode(fill_dates))
        .selectExpr(
            "as_of",
            "tenant_id",
            "seats",
            "IF(unix_date(as_of) = day, started, 0) AS versions_started",
        )
    )


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that have ever shared an email address, directly or transitively.

    Each account is linked only to the minimum user ID for its address, so a widely shared address adds one edge
    per account rather than one per pair.
    """
    dataset = Dataset(spark, data_dir)
    stored_users, exported_users = (
        dataset[name].select("user_id", "email")
        for name in ("dim_user", "user_exports")
    )
    accounts = drop_null_keys(stored_users.union(exported_users), ["user_id"])
    addresses = (
        accounts.filter("contains(email, '@')")
        .distinct()
        .select(
            F.col("user_id").alias("source"),
            ascii_lower(F.trim("email")).alias("address"),
        )
    )
    user_id_bounds = addresses.groupBy("address").agg(
        F.min("source").alias("target"), F.max("source").alias("last")
    )
    edges = skew_join(
        addresses, user_id_bounds.filter("target <> last"), "address", "inner"
    )
    components = connected_components(edges).toDF("user_id", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        F.expr("count(*) + 1 AS cluster_size")
    )
    user_clusters = (
        accounts.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
        .withColumn("cluster_id", F.coalesce("cluster_id", "user_id"))
    )
    return (
        skew_join(user_clusters, cluster_sizes, "cluster_id")
        .fillna(1)
        .select("user_id", "cluster_id", "cluster_size")
    )
