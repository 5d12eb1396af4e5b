"""Transform staged usage into facts: validation, surrogate key lookup and event deduplication."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import date_key
from starloom.functions.ids import id_columns, pack_ids, unpack_ids
from starloom.operators.dedup import deduplicate_by_key
from starloom.operators.intervals import point_in_time_join
from starloom.operators.joins import broadcast_keys_if_small, broadcast_if_small
from starloom.operators.ordering import LatestFirst
from starloom.sources.dataset import Dataset
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Release
from starloom.tables import DIM_FEATURE, DIM_TENANT, DIM_USER

USAGE_ORDER = [LatestFirst("used_at")]

COMPLETE_CONDITION = (
    "usage_id IS NOT NULL AND tenant_id IS NOT NULL AND user_id IS NOT NULL"
    " AND feature_id IS NOT NULL AND feature_id <> '' AND used_at IS NOT NULL"
)
VALID_CONDITION = (
    f"{COMPLETE_CONDITION} AND duration_sec IS NOT NULL AND duration_sec >= 0"
)
KEYS_RESOLVED_CONDITION = (
    "tenant_sk IS NOT NULL AND feature_sk IS NOT NULL AND user_sk IS NOT NULL"
)


@dataclass(frozen=True)
class Dimensions:
    """The tenant, user and feature dimensions used to look up surrogate keys for usage rows."""

    tenants: DataFrame
    users: DataFrame
    features: DataFrame

    @classmethod
    def of_release(cls, release: Release) -> Dimensions:
        return cls(
            release.read(DIM_TENANT), release.read(DIM_USER), release.read(DIM_FEATURE)
        )

    @classmethod
    def of_dataset(cls, data: Dataset) -> Dimensions:
        return cls(data["dim_tenant"], data["dim_user"], data["dim_feature"])

    def tenant_keys(self) -> DataFrame:
        """Return a lookup table from packed ``tenant_id`` to ``tenant_sk``, broadcast if small enough."""
        return broadcast_keys_if_small(
            pack_ids(self.tenants.select("tenant_id", "tenant_sk"))
        )

    def attach_keys(self, usage: DataFrame) -> DataFrame:
        """Add ``tenant_sk``, ``feature_sk``, ``user_sk`` and ``date_id`` to every row; failed lookups yield null.

        ``user_sk`` identifies the user version in effect on the event date. ``tenant_sk`` comes from the event's own
        tenant, even if the user belongs to a different one.
        """
        event_date = F.col("used_at").cast("date")
        with_tenant = pack_ids(usage).join(self.tenant_keys(), "tenant_id", "left")
        feature_keys = broadcast_if_small(
            self.features.select("feature_id", "feature_sk")
        )
        with_feature = with_tenant.join(feature_keys, "feature_id", "left")
        versions = pack_ids(
            self.users.select("user_id", "user_sk", "valid_from", "valid_to")
        )
        with_keys = point_in_time_join(
            with_feature, versions, "user_id", "user_sk", event_date
        ).select(
            *usage.columns,
            "tenant_sk",
            "feature_sk",
            "user_sk",
            date_key(event_date).alias("date_id"),
        )
        return unpack_ids(with_keys, id_columns(usage))

    def qualifying(self, usage: DataFrame) -> DataFrame:
        """Return the valid rows that match all three dimensions, with their surrogate keys."""
        return self.attach_keys(usage.filter(VALID_CONDITION)).filter(
            KEYS_RESOLVED_CONDITION
        )


def get_latest_events(usage: DataFrame, **aggregations: Column) -> DataFrame:
    """Deduplicate events by ``usage_id``, keeping the row with the latest ``used_at``."""
    return deduplicate_by_key(usage, ["usage_id"], USAGE_ORDER, **aggregations)


def dedup_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each staged event, valid or not, with the number of copies received."""
    return get_latest_events(
        Dataset(spark, data_dir)["feature_usage"], copies=F.count("*")
    )


def point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged usage row with its user's surrogate key, role and tenant as of the event date."""
    data = Dataset(spark, data_dir)
    events = data["feature_usage"].select("usage_id", "user_id", "used_at")
    versions = data["dim_user"].select(
        "user_id", "user_sk", "role", "tenant_id", "valid_from", "valid_to"
    )
    joined = point_in_time_join(
        events, versions, "user_id", "user_sk", F.col("used_at").cast("date")
    )
    return joined.selectExpr(
        *events.columns, "user_sk", "role", "valid_from", "tenant_id AS user_tenant_id"
    )


def reconcile_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staged row exactly one load outcome (``fate``) and count rows by batch and outcome.

    Reject records cannot be used for this: a row may be logged several times, and null durations are never logged.
    """
    data = Dataset(spark, data_dir)
    usage = data["feature_usage"]
    invalid_outcomes = usage.filter(f"NOT ({VALID_CONDITION})").selectExpr(
        "batch_date",
        f"""CASE WHEN NOT ({COMPLETE_CONDITION}) THEN 'invalid'
                 WHEN duration_sec IS NULL THEN 'null_duration'
                 ELSE 'negative_duration' END AS fate""",
        "1 AS weight",
    )
    with_keys = materialize(
        Dimensions.of_dataset(data).attach_keys(usage.filter(VALID_CONDITION))
    )
    # Count every resolved row as superseded, then reclassify each event's latest row as loaded with +1/-1 weights.
    lookup_outcomes = with_keys.selectExpr(
        "batch_date",
        """CASE WHEN tenant_sk IS NULL THEN 'unknown_tenant'
                WHEN feature_sk IS NULL THEN 'unknown_feature'
                WHEN user_sk IS NULL THEN 'no_user_version'
                ELSE 'superseded' END AS fate""",
        "1 AS weight",
    )
    latest_events = get_latest_events(
        with_keys.filter(KEYS_RESOLVED_CONDITION).select(*usage.columns)
    )
    adjustments = latest_events.selectExpr(
        "batch_date", "stack(2, 'loaded', 1, 'superseded', -1) AS (fate, weight)"
    )
    outcomes = invalid_outcomes.union(lookup_outcomes).union(adjustments)
    return (
        outcomes.groupBy("batch_date", "fate")
        .agg(F.sum("weight").alias("row_count"))
        .filter("row_count > 0")
    )
