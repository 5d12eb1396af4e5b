"""Run log storage. A run commits its ``success`` status with its table changes; all other statuses are appended."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from starloom.operators.dedup import deduplicate_by_key
from starloom.operators.ordering import LatestFirst
from starloom.sources.files import FileSystem
from starloom.sources.warehouse import Release, Warehouse
from starloom.tables import RUN_LOG


def append_statuses(warehouse: Warehouse, statuses: DataFrame) -> None:
    """Write status rows immediately, outside any release, to avoid conflicts with concurrent runs."""
    statuses.write.parquet(f"{warehouse.root}/dq/run_status/{uuid.uuid4().hex}")


def read_run_log(release: Release) -> DataFrame:
    """Return one row per run with its latest status."""
    committed = release.read(RUN_LOG)
    status_dir = f"{release.root}/dq/run_status"
    if not FileSystem(release.spark, status_dir).exists(status_dir):
        return committed
    appended = release.spark.read.schema(RUN_LOG.schema).parquet(
        status_dir, recursiveFileLookup=True
    )
    return committed.union(
        deduplicate_by_key(appended, ["run_id"], [LatestFirst("finished_at")]).join(
            committed, "run_id", "anti"
        )
    )
