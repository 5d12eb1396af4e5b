"""Reports that profile source data before it is loaded."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.dedup import deduplicate_by_key, drop_null_keys
from starloom.operators.frequent import find_heavy_hitters
from starloom.operators.joins import broadcast_if_small
from starloom.operators.unions import union_all
from starloom.plans.tenants import first_exports
from starloom.plans.users import normalise_users, dedup_users_per_batch
from starloom.reports.common import event_day
from starloom.sources.dataset import STAGING_TABLES, Dataset
from starloom.sources.literals import collect_distinct_values, create_literal_df
from starloom.tables import DATE, TEXT, USAGE_FIELDS

HEAVY_KEY_MIN_SHARE = 0.001


def profile_staged_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact row, null, empty string and distinct counts for each batch and usage column."""
    stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(F.col(name) == "" if data_type == TEXT else F.lit(False)).alias(
                "empty_count"
            ),
            F.count_distinct(name).alias("distinct_count"),
        )
        for name, data_type in USAGE_FIELDS.items()
    ]
    profiles = (
        Dataset(spark, data_dir)["feature_usage"]
        .groupBy("batch_date")
        .agg(F.array(*stats).alias("columns"))
    )
    return profiles.select("batch_date", F.inline("columns"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tenant, user and event IDs in at least 0.1% of staged rows: large customers, bots and retry storms."""
    usage = Dataset(spark, data_dir)["feature_usage"]
    heavy_hitters = find_heavy_hitters(
        usage, ["tenant_id", "user_id", "usage_id"], HEAVY_KEY_MIN_SHARE
    )
    return heavy_hitters.toDF("column_name", "key_value", "approx_rows", "total_rows")


def late_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag and cumulative completeness by event date and batch, to show how long to await late data."""
    timestamped = Dataset(spark, data_dir)["feature_usage"].filter(
        "used_at IS NOT NULL"
    )
    first_arrivals = deduplicate_by_key(
        timestamped.select("usage_id", "batch_date", event_day()), ["usage_id"]
    )
    by_day = Window.partitionBy("event_day")
    return (
        first_arrivals.groupBy("event_day", "batch_date")
        .agg(
            F.datediff("batch_date", "event_day").alias("lag_days"),
            F.count("*").alias("usage_events"),
        )
        .withColumn(
            "completeness",
            F.sum("usage_events").over(by_day.orderBy("batch_date"))
            / F.sum("usage_events").over(by_day),
        )
    )


def late_arriving_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find new tenants whose usage arrived before their first export, with the affected row count and delay in days."""
    data = Dataset(spark, data_dir)
    return (
        drop_null_keys(data["feature_usage"], ["tenant_id"])
        .groupBy("tenant_id", "batch_date")
        .count()
        .join(data["dim_tenant"], "tenant_id", "left_anti")
        .join(first_exports(data["tenant_exports"]), "tenant_id", "left")
        .filter("exported_on IS NULL OR exported_on > batch_date")
        .groupBy("tenant_id", "exported_on")
        .agg(
            F.min("batch_date").alias("first_seen"),
            F.sum("count").alias("waiting_rows"),
        )
        .selectExpr(
            "tenant_id",
            "first_seen",
            "exported_on",
            "datediff(exported_on, first_seen) AS wait_days",
            "waiting_rows",
        )
    )


def diff_user_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed from consecutive user snapshots. It includes deletes, which the dimension never records."""
    snapshots = Dataset(spark, data_dir)["user_exports"]
    batch_dates = collect_distinct_values(snapshots, "batch_date")
    date_pairs = broadcast_if_small(
        create_literal_df(
            spark, pairwise(batch_dates), dict(earlier=DATE, batch_date=DATE)
        )
    )
    states = normalise_users(dedup_users_per_batch(snapshots)).selectExpr(
        "batch_date",
        "user_id",
        "struct(coalesce(tenant_id, '') AS tenant, coalesce(email, '') AS email, role)",
    )
    before = states.toDF("earlier", "user_id", "before").join(date_pairs, "earlier")
    after = states.toDF("batch_date", "user_id", "after").join(
        date_pairs, "batch_date", "left_semi"
    )
    return (
        after.join(before, ["batch_date", "user_id"], "full")
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            "batch_date",
            "user_id",
            "CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            *[
                f"(before.{name} <> after.{name}) IS TRUE AS {name}_changed"
                for name in ("tenant", "email", "role")
            ],
        )
    )


def staging_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per staging table and batch, with the event date range for usage batches."""
    data = Dataset(spark, data_dir)
    counts = []
    for name in ("tenant_exports", "user_exports", "feature_exports", "feature_usage"):
        day = F.expr("date(used_at)" if name == "feature_usage" else "date(NULL)")
        grouped = data[name].groupBy(
            F.lit(STAGING_TABLES[name].name).alias("target_table"), "batch_date"
        )
        counts.append(
            grouped.agg(
                F.count("*").alias("row_count"),
                F.min(day).alias("first_day"),
                F.max(day).alias("last_day"),
            )
        )
    return union_all(counts)
