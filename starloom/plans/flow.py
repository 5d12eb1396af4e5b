"""The daily flow: ingestion, catalogue refresh, load and quality gate.

The flow tracks its own progress, so it can run under any scheduler.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import in_date_range
from starloom.plans.drift import quarantine_drift
from starloom.plans.gate import check_batch
from starloom.plans.ingest import ingest_folder
from starloom.plans.load import Load, Staged
from starloom.session import run_concurrently
from starloom.sources.landing import FEATURES, ROUTES, Route, delivered_days
from starloom.sources.literals import collect_distinct_values, create_literal_df
from starloom.sources.warehouse import Warehouse
from starloom.tables import BIGINT, BOOLEAN, DATE, DIM_USER, FACT_USAGE, TEXT, Table

FLOW_LOG = Table(
    "dq.flow_batch",
    dict(
        site=TEXT,
        batch_date=DATE,
        staged_usage=BIGINT,
        tenants=BIGINT,
        user_versions=BIGINT,
        facts=BIGINT,
        facts_on_day=BIGINT,
        passed=BOOLEAN,
    ),
)


def run_daily_flow(
    warehouse: Warehouse,
    root: str,
    site: str,
    first: dt.date,
    last: dt.date | None = None,
    catalogue: DataFrame | None = None,
    incremental: bool = False,
    routes: Sequence[Route] = ROUTES,
) -> DataFrame:
    """Process a site's batch for ``first``, or all its batches from ``first`` to ``last``, oldest first.

    The flow stops at the first error, which is raised, or at the first batch that fails the quality gate, which is not
    rolled back. A rerun processes every batch that has not passed. If a batch arrives after later ones have passed,
    its usage is loaded and their newer snapshots are retained. Return the log rows for the batches in the range.

    ``catalogue`` is the curated feature list; if omitted, the stored one is retained. Drift between a batch's features
    and the catalogue is quarantined. See :class:`starloom.plans.load.Load` for ``incremental``.
    """
    is_site = F.col("site") == site
    days = (
        [first]
        if last is None
        else [
            d for d in delivered_days(warehouse.spark, root, site) if first <= d <= last
        ]
    )
    passed = set(
        collect_distinct_values(
            warehouse.read(FLOW_LOG).filter(is_site & F.col("passed")), "batch_date"
        )
    )
    for day in sorted(set(days) - passed):
        files = ingest_folder(warehouse, root, site, day, routes)
        staged = Staged.of_release(warehouse.latest(), site)
        Load(staged, max([day, *passed]), catalogue, incremental).run(warehouse)
        if (
            day > max(passed, default=dt.date.min)
            and files.filter(F.col("object_key").endswith(FEATURES.path)).count()
        ):
            exported_features = warehouse.read(FEATURES.table).filter(
                is_site & (F.col("batch_date") == day)
            )
            quarantine_drift(warehouse, exported_features, [day])
        if not _run_quality_gate(warehouse, site, day, staged):
            break
    in_range = in_date_range("batch_date", first, last or first)
    return (
        warehouse.read(FLOW_LOG)
        .filter(is_site & in_range)
        .drop("site")
        .orderBy("batch_date")
    )


def _run_quality_gate(
    warehouse: Warehouse, site: str, day: dt.date, staged: Staged
) -> bool:
    with warehouse.changes() as draft:
        result, usage_count, version_count, fact_count = run_concurrently(
            draft.spark,
            lambda: check_batch(draft, day),
            staged.usage.count,
            lambda: draft.read(DIM_USER).count(),
            lambda: draft.read(FACT_USAGE).count(),
        )
        entry = (
            site,
            day,
            usage_count,
            result.tenants,
            version_count,
            fact_count,
            result.usage_events,
            result.passed,
        )
        retained = draft.read(FLOW_LOG).filter(
            (F.col("site") != site) | (F.col("batch_date") != day)
        )
        # The log has only one row per batch, so coalesce it to a single file.
        draft.replace(
            FLOW_LOG,
            retained.union(
                create_literal_df(draft.spark, [entry], FLOW_LOG.columns)
            ).coalesce(1),
        )
    return result.passed
