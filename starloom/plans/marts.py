"""Data marts derived from the star schema for analysts and dashboards."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import is_weekend, iso_year
from starloom.plans.facts import upsert_facts
from starloom.plans.load import STAR_SCHEMA
from starloom.plans.progress import take_changed_partitions
from starloom.plans.usage import Dimensions
from starloom.sources.dataset import Dataset
from starloom.sources.files import FileSystem
from starloom.sources.scratch import temporarily_materialized
from starloom.sources.warehouse import Release, Warehouse, cluster_by_partition
from starloom.tables import (
    BIGINT,
    BOOLEAN,
    FACT_USAGE,
    INT,
    TEXT,
    TIMESTAMP,
    Table,
    to_struct_type,
)

WIDE_USAGE = dict(
    usage_id=TEXT,
    date_id=INT,
    used_at=TIMESTAMP,
    duration_sec=INT,
    tenant_id=TEXT,
    plan=TEXT,
    region=TEXT,
    customer_type=TEXT,
    user_id=TEXT,
    role=TEXT,
    feature_id=TEXT,
    category=TEXT,
    iso_year=INT,
    iso_week=INT,
    is_weekend=BOOLEAN,
)
DAILY_ROLLUP = Table(
    "mart.tenant_daily_usage",
    dict(date_id=INT, tenant_sk=BIGINT, usage_events=BIGINT, total_duration_sec=BIGINT),
    "date_id",
)


def write_wide_usage_export(release: Release) -> str:
    """Export one denormalized row per fact, with null attributes for unmatched keys, and return the output path.

    The output is always ``exports/wide_usage`` in the warehouse: plain Parquet partitioned by ``date_id``, readable by
    any tool. A new export is moved into place only once complete, and the previous one is renamed and kept beside it.
    """
    dimensions = Dimensions.of_release(release)
    tenants = dimensions.tenants.select(
        "tenant_sk", "tenant_id", "plan", "region", "customer_type"
    )
    day = F.col("used_at").cast("date")
    wide = (
        release.read(FACT_USAGE)
        .join(dimensions.users.select("user_sk", "user_id", "role"), "user_sk", "left")
        .join(tenants, "tenant_sk", "left")
        .join(
            dimensions.features.select("feature_sk", "feature_id", "category"),
            "feature_sk",
            "left",
        )
        .withColumns(
            {
                "iso_year": iso_year(day),
                "iso_week": F.weekofyear(day),
                "is_weekend": is_weekend(day),
            }
        )
    )
    target = f"{release.root}/exports/wide_usage"
    swap_path = f"{release.root}/exports/_wide_usage-{uuid.uuid4().hex}"
    cluster_by_partition(wide.select(*WIDE_USAGE), "date_id").write.parquet(
        f"{swap_path}.new", partitionBy="date_id"
    )
    fs = FileSystem(release.spark, target)
    if fs.exists(target):
        fs.rename(target, f"{swap_path}.old")
    fs.rename(f"{swap_path}.new", target)
    return target


def refresh_rollup(warehouse: Warehouse) -> None:
    """Incrementally refresh the daily rollup per tenant, regardless of which jobs changed the facts.

    Only partitions whose facts were written since the last refresh are recomputed; the others are not rewritten.
    """
    with warehouse.changes() as draft:
        changed_partitions = take_changed_partitions(
            draft, FACT_USAGE, DAILY_ROLLUP.name
        )
        totals = (
            draft.read(FACT_USAGE, changed_partitions)
            .groupBy("date_id", "tenant_sk")
            .agg(
                F.count("*").alias("usage_events"),
                F.sum("duration_sec").alias("total_duration_sec"),
            )
        )
        if changed_partitions is None:
            draft.replace(DAILY_ROLLUP, totals)
        elif changed_partitions:
            draft.append(DAILY_ROLLUP, totals, retiring=changed_partitions)


def export_wide_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the facts with their tenant, user, feature and calendar attributes, partitioned by date."""
    warehouse = Dataset(spark, data_dir).trial_warehouse(*STAR_SCHEMA)
    return (
        spark.read.schema(to_struct_type(WIDE_USAGE))
        .parquet(write_wide_usage_export(warehouse.latest()))
        .select(*WIDE_USAGE)
    )


def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored facts, upsert the staged usage, and return the refreshed rollup with its previous counts."""
    data = Dataset(spark, data_dir)
    warehouse = data.trial_warehouse(*STAR_SCHEMA)
    refresh_rollup(warehouse)
    before = warehouse.read(DAILY_ROLLUP).selectExpr(
        "date_id", "tenant_sk", "usage_events AS events_before"
    )
    with warehouse.changes() as draft:
        with temporarily_materialized(
            Dimensions.of_release(draft).qualifying(data["feature_usage"])
        ) as qualifying:
            upsert_facts(draft, qualifying)
    refresh_rollup(warehouse)
    return (
        warehouse.read(DAILY_ROLLUP)
        .join(before, ["date_id", "tenant_sk"], "left")
        .fillna(0, ["events_before"])
    )
