"""Backfill a warehouse from its dated exports in one pass.

Replaying the daily load would scan the usage data once per batch. However, the final state depends only on the exports:
each tenant's latest snapshot, each user's sequences of unchanged snapshots, and the usage resolved against those.
Computing that state directly reads everything once, regardless of the number of batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import tables
from starloom.errors import WriteConflictError
from starloom.functions.dates import in_date_range
from starloom.functions.ids import pack_ids
from starloom.operators.dedup import drop_null_keys
from starloom.operators.unions import union_all
from starloom.plans import quarantine, runs
from starloom.plans.calendar import cover_usage
from starloom.plans.facts import upsert_facts
from starloom.plans.load import Staged, described_facts
from starloom.plans.maintenance import create_tables
from starloom.plans.runs import Run
from starloom.plans.tenants import enriched, last_listed_members, write_tenants
from starloom.plans.usage import KEYS_RESOLVED_CONDITION, VALID_CONDITION, Dimensions
from starloom.plans.users import (
    get_accepted_user_snapshots,
    with_tenant_pending,
    write_user_history,
)
from starloom.session import run_concurrently
from starloom.sources.dataset import Dataset
from starloom.sources.literals import collect_distinct_values
from starloom.sources.scratch import temporarily_materialized
from starloom.sources.warehouse import Draft, Warehouse


def backfill(
    warehouse: Warehouse,
    exports: Staged,
    start_date: dt.date = dt.date.min,
    end_date: dt.date = dt.date.max,
) -> list[Run]:
    """Load the batches from ``start_date`` to ``end_date`` into a warehouse that holds only its feature catalogue.

    ``exports`` holds the snapshots of all batches. Each batch gets its own run, rejects and metrics, and all are
    published together. Usage is validated once, against the final dimensions, and attributed to its batch's run.
    """
    in_range = in_date_range("batch_date", start_date, end_date)
    tenants, users, usage = (
        df.filter(in_range) for df in (exports.tenants, exports.users, exports.usage)
    )
    exports = Staged(
        tenants,
        users,
        exports.crm_sheet,
        usage.select(*tables.USAGE_FIELDS, "batch_date"),
    )
    batch_dates = collect_distinct_values(
        union_all(df.select("batch_date") for df in (tenants, users, usage)),
        "batch_date",
    )
    batch_runs = [Run("backfill", batch_date) for batch_date in batch_dates]
    with runs.logged(warehouse, *batch_runs) as draft:
        create_tables(draft)
        for table in (tables.DIM_TENANT, tables.DIM_USER, tables.FACT_USAGE):
            if not draft.read(table).isEmpty():
                raise WriteConflictError(
                    f"A backfill starts from nothing, but {table.name} has rows."
                )
        if batch_runs:
            run_concurrently(
                draft.spark,
                lambda: _write_star_schema(draft, exports, batch_runs),
                lambda: _quarantine_rule_violations(draft, exports, batch_runs),
                lambda: cover_usage(draft, usage),
                lambda: _record_audit_metrics(
                    draft, batch_runs, _build_staging_metrics(exports)
                ),
            )
            rejects = draft.read(tables.REJECTED_ROWS).filter(
                F.col("run_id").isin([run.run_id for run in batch_runs])
            )
            _record_audit_metrics(
                draft,
                batch_runs,
                {runs.ROWS_REJECTED: rejects.selectExpr("delivered_on AS batch_date")},
            )
    return batch_runs


def _write_star_schema(
    draft: Draft, exports: Staged, batch_runs: Sequence[Run]
) -> None:
    tenants = enriched(last_listed_members(exports.tenants), exports.crm_sheet)
    run_concurrently(
        draft.spark,
        lambda: write_tenants(draft, tenants, batch_runs[-1]),
        lambda: _write_users(draft, exports, batch_runs),
    )
    with temporarily_materialized(
        Dimensions.of_release(draft).attach_keys(exports.usage.filter(VALID_CONDITION))
    ) as keyed_usage:
        resolved_usage = keyed_usage.filter(KEYS_RESOLVED_CONDITION)
        distinct_events = pack_ids(
            resolved_usage.select("batch_date", "usage_id")
        ).distinct()
        run_concurrently(
            draft.spark,
            lambda: upsert_facts(draft, resolved_usage),
            lambda: quarantine.write_batch_rejects(
                draft, quarantine.find_lookup_rejects(keyed_usage), batch_runs
            ),
            lambda: _record_audit_metrics(
                draft, batch_runs, {runs.FACTS_UPSERTED: distinct_events}
            ),
        )


def _write_users(draft: Draft, exports: Staged, batch_runs: Sequence[Run]) -> None:
    with temporarily_materialized(
        get_accepted_user_snapshots(exports.users, exports.tenants)
    ) as snapshots:
        run_concurrently(
            draft.spark,
            lambda: write_user_history(draft, snapshots),
            lambda: _record_audit_metrics(
                draft, batch_runs, {runs.USERS_MERGED: snapshots}
            ),
        )


def _quarantine_rule_violations(
    draft: Draft, exports: Staged, batch_runs: Sequence[Run]
) -> None:
    batch_dates = [run.batch_date for run in batch_runs]
    users_without_tenant = with_tenant_pending(exports.users, exports.tenants).filter(
        "tenant_pending"
    )
    rejects = run_concurrently(
        draft.spark,
        lambda: quarantine.find_daily_account_rejects(
            exports.crm_sheet, exports.tenants, batch_dates
        ),
        lambda: quarantine.find_tenant_rejects(exports.tenants),
        lambda: quarantine.find_user_rejects(exports.users, users_without_tenant),
        lambda: quarantine.find_usage_duplicates(exports.usage),
        lambda: quarantine.find_usage_row_rejects(
            exports.usage, draft.read(tables.DIM_FEATURE)
        ),
    )
    quarantine.write_batch_rejects(draft, union_all(rejects), batch_runs)


def _build_staging_metrics(exports: Staged) -> dict[runs.Metric, DataFrame]:
    return {
        runs.STAGED_TENANTS: exports.tenants,
        runs.STAGED_USERS: exports.users,
        runs.STAGED_USAGE: exports.usage,
        runs.TENANTS_UPSERTED: drop_null_keys(exports.tenants, ["tenant_id"])
        .select("batch_date", "tenant_id")
        .distinct(),
    }


def _record_audit_metrics(
    draft: Draft, batch_runs: Sequence[Run], metric_dfs: dict[runs.Metric, DataFrame]
) -> None:
    counts = run_concurrently(
        draft.spark, *[partial(runs.rows_per_batch, df) for df in metric_dfs.values()]
    )
    metric_records = [
        (run, metric, batch_counts.get(run.batch_date, 0))
        for metric, batch_counts in zip(metric_dfs, counts, strict=True)
        for run in batch_runs
    ]
    runs.record_metrics(draft, metric_records)


def backfill_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from every exported batch, and return its facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse("dim_feature")
    backfill(warehouse, Staged.of_all_batches(dataset))
    return described_facts(warehouse.latest())
