"""Landing zone audits that report delivered, unprocessed, invalid and missing files."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import skew_join
from starloom.plans.ingest import deliveries_of, folder_run_id, own_landing
from starloom.plans.runs import Run
from starloom.plans.triage import parsed_records, with_findings, with_manifest_check
from starloom.sources.dataset import Dataset
from starloom.sources.landing import objects_in
from starloom.sources.manifests import (
    JOB_NAME,
    manifest_entries,
    read_manifests,
    with_run_fields,
    write_manifests,
)
from starloom.sources.scratch import materialize
from starloom.sources.stores import ObjectStore


def read_manifest_entries(landing: ObjectStore) -> DataFrame:
    """Return the entries of all readable manifests, with each archived file's object key in ``copy``."""
    manifests = read_manifests(landing).selectExpr(
        "*", "get_json_object(content, '$.finished_at') AS finished_at"
    )
    return manifest_entries(manifests).selectExpr(
        "object_key AS manifest_key",
        *[
            "site",
            "batch_date",
            "finished_at",
            "position",
            "relative_path",
            "s3_key",
            "sha256",
        ],
        "site || '/archive/batch_date=' || string(batch_date) || '/run_id=' || run_id || '/' || relative_path AS copy",
    )


def audit_archived_files(landing: ObjectStore) -> DataFrame:
    """Return every manifest entry with the ``status`` of its archived file: ok, damaged, not_moved or lost."""
    with ExitStack() as stack:
        file_stats = landing.objects(
            F.col("object_key").contains("/archive/"), stack
        ).measures
        archived = materialize(
            file_stats.selectExpr("object_key AS copy", "sha256 AS copy_sha256")
        )
    existing_keys = landing.listing().selectExpr(
        "object_key AS s3_key", "true AS still_there"
    )
    return (
        read_manifest_entries(landing)
        .join(archived, "copy", "left")
        .join(existing_keys, "s3_key", "left")
        .selectExpr(
            "manifest_key",
            "position",
            "relative_path",
            """CASE WHEN copy_sha256 = sha256 THEN 'ok'
                    WHEN copy_sha256 IS NOT NULL THEN 'damaged'
                    WHEN still_there THEN 'not_moved'
                    ELSE 'lost' END AS status""",
        )
    )


def route_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target table of each delivered CSV file, exposing misnamed files and folders with nothing to load."""
    files = deliveries_of(Dataset(spark, data_dir)).csv_files()
    routed_counts = files.groupBy("site", "batch_date").agg(
        F.count("target_table").alias("folder_routed")
    )
    return skew_join(files, routed_counts, ["site", "batch_date"]).select(
        "object_key",
        "site",
        "batch_date",
        "relative_path",
        "target_table",
        "load_mode",
        "size_bytes",
        "folder_routed",
    )


def unprocessed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingestion backlog: routed files in no manifest (``new``) or with a new checksum (``changed``)."""
    deliveries = deliveries_of(Dataset(spark, data_dir))
    with ExitStack() as stack:
        files, _ = deliveries.routed(stack)
        pending = materialize(
            with_manifest_check(files, deliveries.manifests()).filter("NOT seen")
        )
    return pending.selectExpr(
        "object_key", "sha256", "IF(recorded IS NULL, 'new', 'changed') AS reason"
    )


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every routed file against its schema without loading it, and report its first invalid record."""
    deliveries = deliveries_of(Dataset(spark, data_dir))
    with ExitStack() as stack:
        routed, objects = deliveries.routed(stack)
        files = routed.select("object_key", "relative_path")
        results = materialize(
            with_findings(files, parsed_records(objects, files, deliveries.routes))
        )
    return results.selectExpr(
        "object_key",
        "records",
        "bad_records",
        "first_bad_record",
        "bad_records = 0 AS is_valid",
    )


def verify_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every file listed in a manifest exists in the archive with a matching checksum."""
    return audit_archived_files(Dataset(spark, data_dir).landing())


def write_ingest_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a manifest of routed files for each folder that has none, then read back and return the entries."""
    data = Dataset(spark, data_dir)
    deliveries = deliveries_of(data)
    run = Run(JOB_NAME)
    manifested = (
        objects_in(deliveries.store.listing(), "manifests")
        .select("site", "batch_date")
        .distinct()
    )
    target = own_landing(data.trial_warehouse())
    with ExitStack() as stack:
        files, _ = deliveries.routed(stack)
        pending = files.join(
            manifested, ["site", "batch_date"], "left_anti"
        ).withColumn("run_id", folder_run_id(run))
        write_manifests(target, pending, deliveries.store.location, run.started_at)
    return manifest_entries(
        with_run_fields(read_manifests(target).select("content"))
    ).selectExpr(
        "s3_key",
        "run_id",
        "substring_index(s3_key, '/', 1) AS site",
        "batch_date",
        "position",
        "relative_path",
        "rows_loaded_estimate",
        "sha256",
    )
