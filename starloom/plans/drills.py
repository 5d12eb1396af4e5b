"""Dry runs of a load that preview its changes and exercise idempotency and failure recovery.

All use a temporary warehouse, so they are safe to run on production data.
"""

from __future__ import annotations

import datetime as dt
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import StarloomError
from starloom.functions.ids import pack_ids
from starloom.operators.sieve import BitmapFilter, key_hashes
from starloom.operators.unions import union_all
from starloom.plans.load import STAR_SCHEMA, Load, newest_load
from starloom.session import is_estimated_small
from starloom.sources.dataset import Dataset
from starloom.sources.run_log import read_run_log
from starloom.sources.warehouse import Draft, Release
from starloom.tables import DIM_TENANT, DIM_USER, FACT_USAGE, Table


class InjectedFailure(StarloomError):
    """Raised by :class:`InterruptedLoad` to simulate a failure."""


class InterruptedLoad(Load):
    """A load that simulates a worst-case failure: after writing its dimensions but before writing its facts."""

    def keyed_usage(self, draft: Draft, usage: DataFrame) -> DataFrame:
        raise InjectedFailure(
            "The load was stopped on purpose before its facts were written."
        )


def _scalar_aggregate(df: DataFrame, agg_expr: str) -> Column:
    return df.selectExpr(agg_expr).scalar()


def summarize_last_run(before: Release, after: Release) -> DataFrame:
    """Return the log entry of the latest run, which led from ``before`` to ``after``, with the resulting table totals."""
    user_versions = after.read(DIM_USER)
    facts = after.read(FACT_USAGE)
    return (
        read_run_log(after)
        .orderBy(F.desc("started_at"))
        .limit(1)
        .withColumns(
            {
                "tenants": _scalar_aggregate(after.read(DIM_TENANT), "count(*)"),
                "user_versions": _scalar_aggregate(user_versions, "count(*)"),
                "current_versions": _scalar_aggregate(
                    user_versions, "count_if(is_current)"
                ),
                "versions_opened": _scalar_aggregate(
                    user_versions.join(before.read(DIM_USER), "user_sk", "left_anti"),
                    "count(*)",
                ),
                "facts": _scalar_aggregate(facts, "count(*)"),
                "total_duration_sec": _scalar_aggregate(
                    facts, "coalesce(sum(duration_sec), 0)"
                ),
            }
        )
    )


def count_table_changes(
    before: Release, after: Release, table: Table, key: str
) -> DataFrame:
    """Count inserted, updated and unchanged rows. In large tables, most inserted rows are counted without a shuffle."""
    before_df = before.read(table)
    after_df = after.read(table)
    candidates, inserted = after_df, after_df.limit(0)
    if not is_estimated_small(after_df):
        candidates, inserted = BitmapFilter.of(key_hashes(before_df, [key])).divide(
            after_df, [key]
        )
    values = F.struct(
        *[name for name in table.columns if name not in (key, "updated_at")]
    )
    old_values = pack_ids(before_df).select(key, values.alias("old"))
    joined = (
        pack_ids(candidates)
        .select(key, values.alias("new"))
        .join(old_values, key, "left")
    )
    match_flags = joined.selectExpr("old = new AS is_same").union(
        inserted.selectExpr("boolean(NULL)")
    )
    return match_flags.selectExpr(
        f"'{table.name}' AS table_name",
        "count_if(is_same IS NULL) AS inserted",
        "count_if(NOT is_same) AS altered",
        "count_if(is_same) AS unchanged",
    )


def preview_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tenants, user versions and facts that the next load would insert, update or leave unchanged."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(*STAR_SCHEMA)
    before = warehouse.latest()
    newest_load(dataset).run(warehouse)
    after = warehouse.latest()
    table_keys = {DIM_TENANT: "tenant_sk", DIM_USER: "user_sk", FACT_USAGE: "usage_id"}
    return union_all(
        count_table_changes(before, after, table, key)
        for table, key in table_keys.items()
    )


def rerun_load_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same staged data on two consecutive days, and return a summary of each run.

    The second row shows that the load is idempotent: it opens no new versions and adds no duplicates.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(*STAR_SCHEMA)
    load = newest_load(dataset)
    summaries = []
    for run_number, attempt in enumerate(
        [load, Load(load.staged, load.batch_date + dt.timedelta(days=1))], start=1
    ):
        before = warehouse.latest()
        attempt.run(warehouse)
        summaries.append(
            summarize_last_run(before, warehouse.latest()).withColumn(
                "run_number", F.lit(run_number)
            )
        )
    metric_columns = [
        "tenants",
        "user_versions",
        "current_versions",
        "versions_opened",
        "facts",
        "total_duration_sec",
    ]
    return union_all(summaries).select("run_number", "batch_date", *metric_columns)


def restart_failed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure midway through a load, retry it, and return a summary of each attempt.

    Readers see the previous warehouse state after the failure, and a complete load after the retry.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(*STAR_SCHEMA)
    load = newest_load(dataset)
    summaries = []
    for attempt_number, attempt in enumerate(
        [InterruptedLoad(load.staged, load.batch_date), load], start=1
    ):
        before = warehouse.latest()
        with suppress(InjectedFailure):
            attempt.run(warehouse)
        summaries.append(
            summarize_last_run(before, warehouse.latest()).withColumn(
                "attempt", F.lit(attempt_number)
            )
        )
    return union_all(summaries).select(
        "attempt", "status", "tenants", "user_versions", "facts", "total_duration_sec"
    )
