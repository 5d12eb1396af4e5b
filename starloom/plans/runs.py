"""Run status logging and audit metrics for pipeline jobs."""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.literals import collect_small, create_literal_df
from starloom.sources.run_log import append_statuses
from starloom.sources.warehouse import Draft, Warehouse
from starloom.tables import AUDIT_CHECKS, RUN_LOG

_log = logging.getLogger(__name__)


def utc_now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A single job execution. Its ID and start time are set once to stay consistent across rows and task retries."""

    job_name: str
    batch_date: dt.date | None = None
    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: dt.datetime = field(default_factory=utc_now)

    @property
    def time(self) -> Column:
        return F.expr(f"TIMESTAMP_NTZ'{self.started_at}'")


@dataclass(frozen=True)
class Metric:
    """An audit count. It is informational unless ``must_be_zero`` is set, which also records a pass/fail result."""

    check_name: str
    object_name: str
    metric_name: str
    must_be_zero: bool = False


# The seven audit metrics recorded for a load.
STAGED_TENANTS = Metric("staging_count", "staging.tenant", "rows_in_staging")
STAGED_USERS = Metric("staging_count", "staging.user", "rows_in_staging")
STAGED_USAGE = Metric("staging_count", "staging.feature_usage", "rows_in_staging")
TENANTS_UPSERTED = Metric("load_dim", "dw.dim_tenant", "rows_upserted")
USERS_MERGED = Metric("load_dim", "dw.dim_user", "rows_inserted_or_updated")
FACTS_UPSERTED = Metric("load_fact", "dw.fact_feature_usage", "rows_upserted")
ROWS_REJECTED = Metric(
    "dq_summary", "dq.rejected_rows", "rows_rejected", must_be_zero=True
)

MetricReading = tuple[Run, Metric, int]


def record_metrics(draft: Draft, readings: Sequence[MetricReading]) -> None:
    """Append metric readings to the audit table. Failed checks are recorded but do not fail the run."""
    now = utc_now()
    for run, metric, value in readings:
        _log.info(
            "Batch %s: %s %s = %d",
            run.batch_date,
            metric.object_name,
            metric.metric_name,
            value,
        )
    rows = [
        (
            run.run_id,
            run.batch_date,
            metric.check_name,
            metric.object_name,
            metric.metric_name,
            value,
            value == 0 if metric.must_be_zero else None,
            now,
        )
        for run, metric, value in readings
    ]
    draft.append(
        AUDIT_CHECKS,
        create_literal_df(draft.spark, rows, AUDIT_CHECKS.columns).coalesce(1),
    )


def rows_per_batch(rows: DataFrame) -> dict[dt.date, int]:
    return dict(collect_small(rows.groupBy("batch_date").count(), "batch dates"))


def record_rows_per_batch(
    draft: Draft, run: Run, metric: Metric, rows: DataFrame
) -> None:
    """Record one row count per batch date, for a run that processed several batches at once."""
    counts = rows_per_batch(rows)
    record_metrics(
        draft,
        [
            (replace(run, batch_date=day), metric, count)
            for day, count in counts.items()
        ],
    )


def _build_status_rows(
    warehouse: Warehouse, runs: Sequence[Run], status: str, comment: str | None = None
) -> DataFrame:
    finished_at = None if status == "running" else utc_now()
    rows = [
        (
            run.run_id,
            run.job_name,
            run.batch_date,
            run.started_at,
            finished_at,
            status,
            comment,
        )
        for run in runs
    ]
    return create_literal_df(warehouse.spark, rows, RUN_LOG.columns).coalesce(1)


@contextmanager
def logged(warehouse: Warehouse, *runs: Run) -> Iterator[Draft]:
    """Log the runs as ``running`` and yield a draft for their changes.

    The ``success`` status is committed in the same release as the changes. On error, the changes are not committed,
    the runs are logged as ``failed`` with the error message, and the exception is re-raised.
    """
    append_statuses(warehouse, _build_status_rows(warehouse, runs, "running"))
    try:
        with warehouse.changes() as draft:
            yield draft
            if draft.has_changes():
                draft.append(RUN_LOG, _build_status_rows(warehouse, runs, "success"))
            else:
                append_statuses(
                    warehouse, _build_status_rows(warehouse, runs, "success")
                )
    except Exception as error:
        append_statuses(
            warehouse,
            _build_status_rows(
                warehouse, runs, "failed", f"{type(error).__name__}: {error}"
            ),
        )
        raise
