"""The post-load quality gate. It runs after a load is published, so it reports failures without rolling back.

A batch fails if there are no tenants, or no facts on its batch date. Rejected rows, looked up through the runs for that
batch date, are reported but never fail the batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starloom.errors import GateFailed
from starloom.functions.dates import date_key, date_to_key
from starloom.session import run_concurrently
from starloom.sources.dataset import Dataset
from starloom.sources.literals import collect_small, create_literal_df
from starloom.sources.warehouse import Release
from starloom.tables import BIGINT, DATE, DIM_TENANT, FACT_USAGE, REJECTED_ROWS, RUN_LOG

_COUNTS_SCHEMA = dict(
    batch_date=DATE, tenants=BIGINT, usage_events=BIGINT, reject_records=BIGINT
)


def _evaluate_checks(counts: DataFrame) -> DataFrame:
    failure_expr = "CASE WHEN tenants = 0 THEN 'no_tenants' WHEN usage_events = 0 THEN 'no_facts' END"
    return counts.selectExpr(
        *_COUNTS_SCHEMA,
        f"{failure_expr} AS failure",
        f"{failure_expr} IS NULL AS passed",
    )


def check_batch(release: Release, batch_date: dt.date) -> Row:
    """Return the quality gate result for one batch, counting only that date's facts and its own runs' rejects."""

    def count_rejects() -> int:
        runs = collect_small(
            release.read(RUN_LOG).filter(F.col("batch_date") == batch_date),
            "runs of one batch",
        )
        return (
            release.read(REJECTED_ROWS)
            .filter(F.col("run_id").isin([run.run_id for run in runs]))
            .count()
        )

    counts = run_concurrently(
        release.spark,
        lambda: release.read(DIM_TENANT).count(),
        lambda: release.read(FACT_USAGE, partitions=[date_to_key(batch_date)]).count(),
        count_rejects,
    )
    return _evaluate_checks(
        create_literal_df(release.spark, [(batch_date, *counts)], _COUNTS_SCHEMA)
    ).first()


def require_valid_batch(release: Release, batch_date: dt.date) -> Row:
    """Return the result of :func:`check_batch`, or raise :class:`GateFailed` if the batch fails."""
    result = check_batch(release, batch_date)
    if not result.passed:
        raise GateFailed(f"Batch {batch_date} failed the gate: {result.failure}.")
    return result


def post_load_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result for every batch date in the run log."""
    data = Dataset(spark, data_dir)
    event_counts = (
        data["fact_usage"].groupBy("date_id").agg(F.count("*").alias("usage_events"))
    )
    counts = (
        data["etl_runs"]
        .join(data["rejected_rows"].groupBy("run_id").count(), "run_id", "left")
        .groupBy("batch_date")
        .agg(
            F.sum("count").alias("reject_records"),
            date_key("batch_date").alias("date_id"),
        )
        .join(event_counts, "date_id", "left")
        .withColumn("tenants", data["dim_tenant"].agg(F.count("*")).scalar())
    )
    return _evaluate_checks(counts.fillna(0))
