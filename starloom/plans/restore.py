"""Rebuild lost staging tables from the manifests, using files that still match their recorded checksums."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.merge import replace_rows
from starloom.plans.ingest import INGESTED_FILES, folder_run_id, staged_rows
from starloom.plans.landing_audit import read_manifest_entries
from starloom.plans.runs import Run
from starloom.plans.triage import (
    parsed_records,
    rows_of_route,
    site_shard,
    with_findings,
)
from starloom.sources.landing import FULL, ROUTES, with_route
from starloom.sources.literals import collect_distinct_values
from starloom.sources.scratch import materialize, temporarily_materialized
from starloom.sources.stores import ObjectStore
from starloom.sources.warehouse import Draft, Warehouse

_LINEAGE_COLUMNS = ["site", "batch_date", "run_id"]


def restore_staging(warehouse: Warehouse, landing: ObjectStore) -> DataFrame:
    """Restore each site's latest recoverable snapshots and all recoverable usage files, skipping duplicate files.

    Returns each manifest entry's ``source`` (``archive``, else ``incoming``, else null), its ``status``
    (``unrecoverable``, ``invalid``, ``superseded`` or ``restored``) and its ``rows_staged``, counted after the write.
    The landing area is not modified. Restored data overwrites the site's snapshot, or its usage for that batch date,
    so the operation is idempotent.
    """
    run = Run("restore_staging")
    with ExitStack() as stack:
        objects = landing.objects(
            F.col("object_key").rlike("^[^/]+/(archive|incoming)/"), stack
        )
        resolved = _with_sources(
            with_route(read_manifest_entries(landing)), objects.measures
        )
        entries = stack.enter_context(temporarily_materialized(resolved))
        readable = entries.dropna(subset=["object_key", "target_table"]).select(
            "object_key", "relative_path"
        )
        parsed = stack.enter_context(
            temporarily_materialized(
                parsed_records(objects, readable.distinct(), ROUTES)
            )
        )
        metadata = {
            "run_id": folder_run_id(run, "sha256"),
            "started_at": run.time,
            "site_shard": site_shard(),
        }
        classified = materialize(
            _with_status(with_findings(entries, parsed)).withColumns(metadata)
        )
        with warehouse.changes() as draft:
            _stage_restored_files(
                draft, classified.filter("status = 'restored'"), parsed
            )
    counts = staged_rows(warehouse.latest()).withColumn("status", F.lit("restored"))
    report = classified.join(
        counts, [*_LINEAGE_COLUMNS, "relative_path", "status"], "left"
    ).fillna(0, ["rows_staged"])
    return report.select(
        "manifest_key", "position", "relative_path", "source", "status", "rows_staged"
    )


def _with_sources(entries: DataFrame, checksums: DataFrame) -> DataFrame:
    """Add the ``source`` and ``object_key`` of the file that matches each entry's recorded checksum."""
    archived = checksums.selectExpr(
        "object_key AS copy", "sha256", "true AS is_archived"
    )
    incoming = checksums.selectExpr(
        "object_key AS s3_key", "sha256", "true AS is_waiting"
    )
    return (
        entries.join(archived, ["copy", "sha256"], "left")
        .join(incoming, ["s3_key", "sha256"], "left")
        .selectExpr(
            "*",
            "CASE WHEN is_archived THEN 'archive' WHEN is_waiting THEN 'incoming' END AS source",
            "CASE WHEN is_archived THEN copy WHEN is_waiting THEN s3_key END AS object_key",
        )
    )


def _with_status(entries: DataFrame) -> DataFrame:
    is_usable = F.expr("source IS NOT NULL AND target_table IS NOT NULL AND is_valid")
    dedup_key = F.expr(f"IF(load_mode = '{FULL}', NULL, struct(batch_date, sha256))")
    newest_first = map(
        F.desc, ("batch_date", "finished_at", "manifest_key", "position")
    )
    rank = F.row_number().over(
        Window.partitionBy("site", "relative_path", dedup_key, is_usable).orderBy(
            *newest_first
        )
    )
    status = (
        F.when(F.isnull("source"), "unrecoverable")
        .when(~is_usable, "invalid")
        .when(rank == 1, "restored")
    )
    return entries.withColumn("status", status.otherwise("superseded"))


def _stage_restored_files(draft: Draft, restored: DataFrame, parsed: DataFrame) -> None:
    for route in ROUTES:
        route_files = restored.filter(F.col("relative_path") == route.path)
        delete_keys = route_files.select("site", route.table.partition).distinct()
        replaced = draft.read(route.table).join(
            delete_keys, delete_keys.columns, "left_semi"
        )
        rows = rows_of_route(
            parsed,
            route,
            route_files.select("object_key", *_LINEAGE_COLUMNS, "site_shard"),
        )
        replace_rows(
            draft,
            route.table,
            delete_keys,
            collect_distinct_values(replaced, route.table.partition),
            rows,
        )
    # The next ingest uses the file log to determine which rows a new snapshot replaces.
    log_columns = {
        "object_key": F.col("s3_key"),
        "status": F.lit("loaded"),
        "rows_loaded": F.col("records"),
    }
    draft.append(
        INGESTED_FILES,
        restored.withColumns(log_columns).withColumnRenamed("sha256", "fingerprint"),
    )
