"""Reports by tenant and by CRM customer attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.parsing import uuid_digits
from starloom.operators.joins import broadcast_if_small, skew_join
from starloom.operators.similarity import find_pairs_within_one_edit
from starloom.reports.common import aggregate_fact_totals, sum_columns, with_position
from starloom.sources.dataset import Dataset

RECENT_DAYS = 28
TOP_FEATURES = 3


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all tenants and those matched to a CRM customer."""
    tenants = Dataset(spark, data_dir)["dim_tenant"]
    return tenants.agg(
        F.count("*").alias("total_tenants"),
        F.count("customer_name").alias("tenants_with_customer"),
    )


def tenants_missing_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tenants with no CRM customer, for follow-up by the CRM maintainers."""
    return (
        Dataset(spark, data_dir)["dim_tenant"]
        .filter("customer_name IS NULL")
        .select("tenant_id", "name", "plan")
    )


def _aggregate_tenant_totals(data: Dataset) -> DataFrame:
    return aggregate_fact_totals(data["fact_usage"], "tenant_sk").join(
        data["dim_tenant"], "tenant_sk"
    )


def usage_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main report: event counts per CRM customer type, descending. Null types form their own group."""
    counts = (
        _aggregate_tenant_totals(Dataset(spark, data_dir))
        .groupBy("customer_type")
        .agg(*sum_columns("usage_events"))
    )
    return with_position(
        counts, F.desc("usage_events"), F.asc_nulls_last("customer_type")
    )


def usage_by_customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage by customer type, country and industry, with all subtotals.

    ``rolled_up`` is the grouping ID, which distinguishes subtotals from null values: bits 4, 2 and 1 mark the
    respective attributes as rolled up.
    """
    attributes = ["customer_type", "country", "industry"]
    measures = ["usage_events", "total_duration_sec"]
    return (
        _aggregate_tenant_totals(Dataset(spark, data_dir))
        .cube(*attributes)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *sum_columns(*measures),
            F.count("*").alias("tenants"),
        )
        .select("rolled_up", *attributes, *measures, "tenants")
    )


def tenant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's seats, events and active users in the last four weeks of data, and last use, if any."""
    data = Dataset(spark, data_dir)
    facts = data["fact_usage"]
    versions = data["dim_user"]
    cutoff_date = facts.selectExpr(
        f"date_sub(date(max(used_at)), {RECENT_DAYS})"
    ).scalar()
    activity = (
        facts.withColumn("is_recent", F.col("used_at").cast("date") > cutoff_date)
        .groupBy("tenant_sk", F.expr("IF(is_recent, user_sk, NULL) AS user_sk"))
        .agg(
            F.count_if("is_recent").alias("recent_events"),
            F.max("used_at").alias("last_used_at"),
        )
        .join(versions.select("user_sk", "user_id"), "user_sk", "left")
        .groupBy("tenant_sk")
        .agg(
            *sum_columns("recent_events"),
            F.count_distinct("user_id").alias("recent_users"),
            F.max("last_used_at").alias("last_used_at"),
        )
    )
    seats = (
        versions.filter("is_current")
        .groupBy("tenant_id")
        .agg(F.count_distinct("user_id").alias("seats"))
    )
    count_columns = ["seats", "recent_events", "recent_users"]
    return (
        data["dim_tenant"]
        .join(seats, "tenant_id", "left")
        .join(activity, "tenant_sk", "left")
        .fillna(0, count_columns)
        .select("tenant_id", "plan", "account_owner", *count_columns, "last_used_at")
    )


def top_features_per_tenant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tenant's three most used features, with their share of the tenant's total events."""
    data = Dataset(spark, data_dir)
    tenant_window = Window.partitionBy("tenant_sk")
    return (
        aggregate_fact_totals(data["fact_usage"], "tenant_sk", "feature_sk")
        .join(
            broadcast_if_small(data["dim_feature"].select("feature_sk", "feature_id")),
            "feature_sk",
        )
        .withColumn(
            "event_share",
            F.col("usage_events") / F.sum("usage_events").over(tenant_window),
        )
        .withColumn(
            "position",
            F.row_number().over(
                tenant_window.orderBy(F.desc("usage_events"), "feature_id")
            ),
        )
        .filter(F.col("position") <= TOP_FEATURES)
        .join(data["dim_tenant"], "tenant_sk")
        .select(
            "tenant_id",
            "position",
            "feature_id",
            "usage_events",
            "total_duration_sec",
            "event_share",
        )
    )


def cross_tenant_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage where the event's tenant differs from the user's, indicating guests or misattributed events."""
    data = Dataset(spark, data_dir)
    return (
        data["fact_usage"]
        .groupBy("tenant_sk", "user_sk")
        .agg(
            F.count("*").alias("usage_events"),
            F.min("used_at").alias("first"),
            F.max("used_at").alias("last"),
        )
        .join(
            data["dim_tenant"].selectExpr("tenant_sk", "tenant_id AS event_tenant_id"),
            "tenant_sk",
        )
        .join(
            data["dim_user"].selectExpr(
                "user_sk", "user_id", "tenant_id AS user_tenant_id"
            ),
            "user_sk",
        )
        .filter("event_tenant_id <> user_tenant_id")
        .groupBy("event_tenant_id", "user_tenant_id")
        .agg(
            *sum_columns("usage_events"),
            F.count_distinct("user_id").alias("users"),
            F.min("first").alias("first_used_at"),
            F.max("last").alias("last_used_at"),
        )
    )


def _normalise_name(column_name: str) -> Column:
    return F.lower(F.regexp_replace(column_name, "[^A-Za-z0-9]+", ""))


def match_orphan_crm_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match CRM accounts with no matching tenant ID to unenriched tenants by name, within edit distance 1."""
    data = Dataset(spark, data_dir)
    tenants = data["dim_tenant"]
    join_key = uuid_digits(F.col("tenant_id")).alias("key")
    accounts = (
        skew_join(
            data["crm_customers"].select(join_key, "customer_name"),
            tenants.select(join_key),
            "key",
            "left_anti",
        )
        .select("customer_name", _normalise_name("customer_name").alias("account_text"))
        .filter("account_text <> ''")
        .distinct()
    )
    candidates = (
        tenants.filter("customer_name IS NULL")
        .select(
            "tenant_id",
            F.col("name").alias("tenant_name"),
            _normalise_name("name").alias("tenant_text"),
        )
        .filter("tenant_text <> ''")
    )
    return (
        find_pairs_within_one_edit(accounts, "account_text", candidates, "tenant_text")
        .join(accounts, "account_text")
        .join(candidates, "tenant_text")
        .select("customer_name", "tenant_id", "tenant_name", "distance")
    )
