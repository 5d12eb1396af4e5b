"""SCD Type 2 user dimension: a new version is created whenever a user's tenant, email or role changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starloom.errors import OutOfOrderChangeError
from starloom.functions.text import default_if_empty
from starloom.operators.dedup import deduplicate_by_key, drop_null_keys
from starloom.operators.joins import skew_join, with_match_flag, drop_orphans
from starloom.operators.keys import assign_keys, get_max_key
from starloom.operators.ordering import LatestFirst
from starloom.operators.scd2 import Scd2Spec
from starloom.plans.runs import Metric, Run, record_metrics
from starloom.plans.surrogates import get_max_issued_key
from starloom.plans.tenants import first_exports
from starloom.sources.dataset import Dataset
from starloom.sources.scratch import temporarily_materialized
from starloom.sources.warehouse import Draft
from starloom.tables import DIM_USER, USER_FIELDS

USER_ORDER = [LatestFirst("last_login_at"), LatestFirst("created_at")]
USER_SCD2_CONFIG = Scd2Spec(
    key="user_id",
    surrogate="user_sk",
    tracked=("tenant_id", "email", "role"),
    filled_once=("created_at",),
    moved_forward=("last_login_at",),
)
CHANGE_TYPES = ("new", "changed", "unchanged")
_VERSION_VALUE_COLUMNS = [
    "tenant_id",
    "email",
    "role",
    "created_at",
    "last_login_at",
    "valid_to",
    "is_current",
    "scd_hash",
]


def normalise_users(users: DataFrame) -> DataFrame:
    """Default missing roles to ``unknown`` and add the change detection hash."""
    return USER_SCD2_CONFIG.with_hash(
        users.withColumn("role", default_if_empty("role", "unknown"))
    )


def prepare_user_snapshot(snapshot: DataFrame) -> DataFrame:
    """Deduplicate and normalise a snapshot, keeping each user's latest row by last login, then creation time."""
    return normalise_users(
        deduplicate_by_key(snapshot.select(*USER_FIELDS), ["user_id"], USER_ORDER)
    )


def dedup_users_per_batch(snapshots: DataFrame, **aggregations: Column) -> DataFrame:
    """Deduplicate snapshots by user and batch date, without normalising their values."""
    users = snapshots.select("batch_date", *USER_FIELDS)
    return deduplicate_by_key(
        users, ["user_id", "batch_date"], USER_ORDER, **aggregations
    )


def get_tenant_ids_after_upsert(dimension: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the tenant IDs that will exist after the snapshot upsert, so the user load need not wait for it."""
    return dimension.select("tenant_id").union(snapshot.select("tenant_id"))


def with_tenant_pending(users: DataFrame, tenant_snapshots: DataFrame) -> DataFrame:
    """Add ``tenant_pending``, which flags rows referencing a tenant not yet exported as of their batch date."""
    pending = "tenant_id IS NOT NULL AND coalesce(exported_on > batch_date, true) AS tenant_pending"
    return skew_join(users, first_exports(tenant_snapshots), "tenant_id").selectExpr(
        *users.columns, pending
    )


def get_accepted_user_snapshots(
    snapshots: DataFrame, tenant_snapshots: DataFrame
) -> DataFrame:
    """Return one normalised, hashed row per user and batch, excluding rows whose tenant was not yet exported."""
    return normalise_users(
        with_tenant_pending(dedup_users_per_batch(snapshots), tenant_snapshots).filter(
            "NOT tenant_pending"
        )
    )


def write_user_versions(
    draft: Draft, snapshot: DataFrame, tenants: DataFrame, day: dt.date
) -> dict[str, int]:
    """Merge a snapshot dated ``day`` and return the counts of new, changed and unchanged users.

    Deduplication runs before the tenant check, so a user whose latest row references a tenant missing from
    ``tenants`` is dropped even if a discarded duplicate is valid.
    """
    versions = draft.read(DIM_USER)
    valid_users = drop_orphans(prepare_user_snapshot(snapshot), tenants, "tenant_id")
    observation = Observation()
    classified = USER_SCD2_CONFIG.classify(valid_users, versions).observe(
        observation,
        *[
            F.expr(f"count_if(change = '{change}') AS `{change}`")
            for change in CHANGE_TYPES
        ],
        F.count_if(F.col("closes_version_from") >= day).alias("too_early"),
    )
    with temporarily_materialized(classified) as materialized:
        counts = observation.get
        if out_of_order := counts.pop("too_early"):
            raise OutOfOrderChangeError(
                f"{out_of_order} users changed on {day} have a version from that day or later."
            )
        max_key = get_max_issued_key(draft, DIM_USER, "user_sk")
        draft.replace(
            DIM_USER, USER_SCD2_CONFIG.merge(versions, materialized, day, max_key)
        )
    return counts


def write_user_history(draft: Draft, snapshots: DataFrame) -> None:
    """Overwrite the dimension with the SCD2 history built from the output of :func:`get_accepted_user_snapshots`."""
    versions = USER_SCD2_CONFIG.history(snapshots, "batch_date")
    max_key = get_max_issued_key(draft, DIM_USER, "user_sk")
    draft.replace(
        DIM_USER, assign_keys(versions, "user_sk", ["user_id", "valid_from"], max_key)
    )


def dedup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and snapshot, with its change detection hash and the number of copies received."""
    deduped = normalise_users(
        dedup_users_per_batch(
            Dataset(spark, data_dir)["user_exports"], copies=F.count("*")
        )
    )
    return deduped.select("batch_date", *USER_FIELDS, "scd_hash", "copies")


def detect_user_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge outcome for each user in the latest snapshot, without writing anything."""
    data = Dataset(spark, data_dir)
    day = data.latest_batch_date("user_exports")
    tenants = get_tenant_ids_after_upsert(
        data["dim_tenant"], data.batch("tenant_exports", day)
    )
    classified = USER_SCD2_CONFIG.classify(
        prepare_user_snapshot(data.batch("user_exports", day)), data["dim_user"]
    )
    return with_match_flag(classified, tenants, "tenant_id", "known").selectExpr(
        "user_id",
        "scd_hash",
        "IF(known OR tenant_id IS NULL, change, 'unknown_tenant') AS outcome",
    )


def merge_user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot into the dimension and return all versions; new versions have a null ``stored_sk``."""
    data = Dataset(spark, data_dir)
    run = Run("merge_user_versions", data.load_day())
    tenants = get_tenant_ids_after_upsert(
        data["dim_tenant"], data.batch("tenant_exports", run.batch_date)
    )
    warehouse = data.trial_warehouse("dim_user")
    with warehouse.changes() as draft:
        counts = write_user_versions(
            draft, data.batch("user_exports", run.batch_date), tenants, run.batch_date
        )
        record_metrics(
            draft,
            [
                (run, Metric("load_dim", DIM_USER.name, f"users_{c}"), counts[c])
                for c in CHANGE_TYPES
            ],
        )
    return (
        warehouse.read(DIM_USER)
        .join(
            data["dim_user"].selectExpr("user_sk", "user_sk AS stored_sk"),
            "user_sk",
            "left",
        )
        .select(
            "user_id", "valid_from", "user_sk", "stored_sk", *_VERSION_VALUE_COLUMNS
        )
    )


def rebuild_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full dimension from all snapshots, for use when the stored table is lost or unreliable."""
    data = Dataset(spark, data_dir)
    warehouse = data.trial_warehouse()
    with warehouse.changes() as draft:
        write_user_history(
            draft,
            get_accepted_user_snapshots(data["user_exports"], data["tenant_exports"]),
        )
    return warehouse.read(DIM_USER).select(
        "user_id", "valid_from", *_VERSION_VALUE_COLUMNS
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic surrogate keys to exported users not in the dimension, ordered by their first batch."""
    data = Dataset(spark, data_dir)
    versions = data["dim_user"]
    new_users = (
        drop_null_keys(data["user_exports"], ["user_id"])
        .groupBy("user_id")
        .agg(F.min("batch_date").alias("first_batch"))
        .join(versions, "user_id", "left_anti")
    )
    return assign_keys(
        new_users,
        "user_sk",
        ["user_id"],
        get_max_key(versions, "user_sk"),
        generation="first_batch",
    )
