"""Detect drift between the exported features and the curated catalogue, and log it as non-blocking data errors."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import tables
from starloom.operators.quality import QualityRule, RejectSource
from starloom.plans import runs
from starloom.plans.features import catalogue_differences
from starloom.plans.quarantine import write_batch_rejects
from starloom.sources.dataset import Dataset
from starloom.sources.literals import collect_distinct_values
from starloom.sources.run_log import read_run_log
from starloom.sources.warehouse import Warehouse

FEATURE_SOURCE = RejectSource(
    tables.STAGING_FEATURE.name, "feature_id", [*tables.FEATURE_FIELDS], ["batch_date"]
)
DRIFT_RULES = {
    "not_in_catalog": QualityRule("FEATURE_NOT_IN_CATALOG"),
    "changed": QualityRule("FEATURE_CHANGED"),
    "not_exported": QualityRule("FEATURE_NOT_EXPORTED"),
    "null_keys": QualityRule("NULL_FEATURE_ID"),
}


def build_drift_rejects(
    exports: DataFrame, catalogue: DataFrame, batch_dates: Sequence[dt.date]
) -> DataFrame:
    """Build a reject record for each catalogue difference and each row with a null key.

    The payload is the exported row if there is one, otherwise the catalogue row.
    """
    differences = catalogue_differences(exports, catalogue, batch_dates).select(
        "batch_date",
        "feature_id",
        "difference",
        F.inline(F.array(F.coalesce("exported", "catalog"))),
    )
    null_key_rows = exports.filter("feature_id IS NULL").withColumn(
        "difference", F.lit("null_keys")
    )
    violations = differences.union(null_key_rows.select(*differences.columns))
    return FEATURE_SOURCE.first_failure(
        violations,
        {
            rule: f"difference = '{drift_type}'"
            for drift_type, rule in DRIFT_RULES.items()
        },
    )


def quarantine_drift(
    warehouse: Warehouse, exports: DataFrame, batch_dates: Sequence[dt.date]
) -> None:
    """Check each date's feature snapshot for drift, logging a run with its own rejects and reject count metric."""
    batch_runs = [runs.Run("catalogue_drift", batch_date) for batch_date in batch_dates]
    with runs.logged(warehouse, *batch_runs) as draft:
        write_batch_rejects(
            draft,
            build_drift_rejects(exports, draft.read(tables.DIM_FEATURE), batch_dates),
            batch_runs,
        )
        reject_counts = runs.rows_per_batch(
            draft.written(tables.REJECTED_ROWS).selectExpr("delivered_on AS batch_date")
        )
        runs.record_metrics(
            draft,
            [
                (run, runs.ROWS_REJECTED, reject_counts.get(run.batch_date, 0))
                for run in batch_runs
            ],
        )


def quarantine_catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every feature export against the catalogue, and return each run's logged reject counts by drift type."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse("dim_feature")
    quarantine_drift(
        warehouse,
        dataset["feature_exports"],
        collect_distinct_values(dataset["feature_exports"], "batch_date"),
    )
    release = warehouse.latest()
    count_exprs = [
        F.count_if(F.col("reject_reason") == rule.reason).alias(drift_type)
        for drift_type, rule in DRIFT_RULES.items()
    ]
    return (
        read_run_log(release)
        .join(
            release.read(tables.AUDIT_CHECKS).select(
                "run_id", "metric_value", "passed"
            ),
            "run_id",
        )
        .join(
            release.read(tables.REJECTED_ROWS).groupBy("run_id").agg(*count_exprs),
            "run_id",
            "left",
        )
        .select(
            "batch_date",
            "run_id",
            *DRIFT_RULES,
            F.col("metric_value").alias("rows_rejected"),
            "passed",
            "status",
        )
        .fillna(0)
    )
