"""SCD Type 2 user history built from snapshot rows that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.merge import replace_rows
from starloom.plans.users import (
    USER_SCD2_CONFIG,
    normalise_users,
    dedup_users_per_batch,
)
from starloom.session import run_concurrently
from starloom.sources.dataset import Dataset
from starloom.sources.literals import collect_distinct_values
from starloom.sources.scratch import temporarily_materialized
from starloom.sources.warehouse import Draft, Warehouse
from starloom.streaming.sink import export_stream, start_stream
from starloom.tables import BOOLEAN, DATE, TEXT, USER_FIELDS, Table

# Each micro-batch's rows, deduplicated by user and snapshot. All are retained because a late row can split or merge versions.
USER_SNAPSHOTS = Table(
    "state.user_sighting", dict(batch_date=DATE, **USER_FIELDS), "batch_date"
)
USER_HISTORY = Table(
    "mart.user_history",
    dict(
        user_id=TEXT,
        valid_from=DATE,
        tenant_id=TEXT,
        email=TEXT,
        role=TEXT,
        valid_to=DATE,
        is_current=BOOLEAN,
        scd_hash=TEXT,
    ),
    "valid_from",
)


def revise_history(draft: Draft, snapshot_rows: DataFrame) -> None:
    """Recompute the SCD2 versions of the users in this micro-batch, starting from its earliest snapshot date.

    Earlier history is fully captured by the versions that started before that date. Older snapshots are therefore
    reprocessed only when a row arrives late, and only back to that row's date.
    """
    with temporarily_materialized(dedup_users_per_batch(snapshot_rows)) as incoming_df:
        start_date = incoming_df.select(F.min("batch_date")).first()[0]
        user_ids_df = incoming_df.select("user_id").distinct()
        snapshots_df = (
            draft.read(USER_SNAPSHOTS)
            .filter(F.col("batch_date") >= start_date)
            .join(user_ids_df, "user_id", "left_semi")
        )
        existing_df = draft.read(USER_HISTORY).join(user_ids_df, "user_id", "left_semi")
        prior_versions_df = existing_df.filter(
            F.col("valid_from") < start_date
        ).selectExpr(
            "user_id", "valid_from AS batch_date", *USER_SCD2_CONFIG.tracked, "scd_hash"
        )
        recent_df = normalise_users(
            dedup_users_per_batch(incoming_df.unionByName(snapshots_df))
        )
        recomputed_df = USER_SCD2_CONFIG.history(
            recent_df.unionByName(prior_versions_df, allowMissingColumns=True),
            "batch_date",
        )
        run_concurrently(
            draft.spark,
            lambda: _write_history_changes(
                draft, existing_df, recomputed_df.select(*USER_HISTORY.columns)
            ),
            lambda: draft.append(USER_SNAPSHOTS, incoming_df),
        )


def _write_history_changes(
    draft: Draft, existing_df: DataFrame, recomputed_df: DataFrame
) -> None:
    """Append new versions, rewriting a ``valid_from`` partition only if one of its versions was updated or deleted."""
    signed_df = recomputed_df.withColumn("sign", F.lit(1)).unionByName(
        existing_df.withColumn("sign", F.lit(-1))
    )
    diff_df = (
        signed_df.groupBy(*USER_HISTORY.columns)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign <> 0")
    )
    with temporarily_materialized(diff_df) as changes_df:
        deletes_df = changes_df.filter("sign < 0").select("user_id", "valid_from")
        replace_rows(
            draft,
            USER_HISTORY,
            deletes_df,
            collect_distinct_values(deletes_df, "valid_from"),
            changes_df.filter("sign > 0"),
        )


def start_user_history(
    warehouse: Warehouse, snapshot_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start updating user history from a stream of dated snapshot rows."""
    return start_stream(snapshot_rows, warehouse, "user_history", revise_history, every)


def stream_user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all user snapshots into an empty history table, and return the resulting versions."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse()
    start_user_history(
        warehouse, export_stream(dataset, "user_exports")
    ).awaitTermination()
    return warehouse.read(USER_HISTORY)
