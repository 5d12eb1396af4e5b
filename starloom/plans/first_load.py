"""Compute the main report from raw exports in a single query, without a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import broadcast_if_small, skew_join, drop_orphans
from starloom.plans.crm import account_per_tenant
from starloom.plans.usage import VALID_CONDITION, get_latest_events
from starloom.plans.users import prepare_user_snapshot
from starloom.sources.dataset import Dataset


def first_load_usage_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usage events per CRM customer type as if the first snapshots had been loaded into an empty warehouse.

    In an initial load there is no stored data, and every user has one open-ended version starting on the batch date.
    Dimension lookups therefore reduce to semi joins, and no surrogate keys are needed.
    """
    data = Dataset(spark, data_dir)
    day, _ = data.batch_range("user_exports")
    tenants = data.batch("tenant_exports", day).select("tenant_id").distinct()
    users = drop_orphans(
        prepare_user_snapshot(data.batch("user_exports", day)), tenants, "tenant_id"
    ).select("user_id")

    usage = (
        data["feature_usage"]
        .filter(VALID_CONDITION)
        .filter(F.col("used_at") >= F.lit(day).cast("timestamp_ntz"))
    )
    for dimension_keys in (
        broadcast_if_small(data["dim_feature"].select("feature_id")),
        tenants,
        users,
    ):
        usage = skew_join(usage, dimension_keys, dimension_keys.columns, "left_semi")
    # Only the latest row's tenant is needed, and tenant_id is the first tie-breaker after the timestamp.
    facts = get_latest_events(usage.select("usage_id", "tenant_id", "used_at"))
    return (
        facts.groupBy("tenant_id")
        .count()
        .join(account_per_tenant(data["crm_customers"]), "tenant_id", "left")
        .groupBy("customer_type")
        .agg(F.sum("count").alias("usage_events"))
        .orderBy(F.desc("usage_events"), F.asc_nulls_last("customer_type"))
    )
