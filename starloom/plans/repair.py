"""Repair an inconsistent SCD2 user history while preserving the result of every point-in-time lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.intervals import OPEN_END_DAY, with_effective_periods
from starloom.operators.keys import assign_keys
from starloom.plans.facts import repair_user_keys
from starloom.plans.runs import Metric, Run, logged, record_metrics, utc_now
from starloom.plans.surrogates import get_max_issued_key
from starloom.sources.dataset import Dataset
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse
from starloom.tables import DIM_USER, FACT_USAGE

VERSIONS_REMOVED = Metric("repair", DIM_USER.name, "versions_removed")
FACTS_WITHOUT_VERSION = Metric(
    "repair", FACT_USAGE.name, "facts_without_version", must_be_zero=True
)


def repair_version_history(versions: DataFrame, max_key: int) -> DataFrame:
    """Return one row per contiguous effective period of a version, with its original surrogate key as ``stored_sk``.

    Versions with inverted date ranges are dropped, gaps are preserved, and only open-ended periods are current. A
    version's first period, which starts when the version does, keeps its key. Periods that resume after an
    interruption get new keys greater than ``max_key``.
    """
    periods = with_effective_periods(versions, "user_id", "user_sk").withColumns(
        {
            "stored_sk": F.col("user_sk"),
            "valid_from": F.date_from_unix_date("period_start"),
            "valid_to": F.expr(
                f"date_from_unix_date(nullif(period_end, {OPEN_END_DAY}))"
            ),
            "is_current": F.col("period_end") == OPEN_END_DAY,
            "resumes": F.expr(
                "period_start > min(period_start) OVER (PARTITION BY user_sk)"
            ),
        }
    )
    resumed = assign_keys(
        periods.filter("resumes").drop("user_sk"),
        "user_sk",
        ["user_id", "valid_from"],
        max_key,
    )
    return (
        periods.filter("NOT resumes")
        .unionByName(resumed)
        .select(*DIM_USER.columns, "stored_sk")
    )


def repair_history(warehouse: Warehouse) -> DataFrame:
    """Publish the output of :func:`repair_version_history` together with the rekeyed facts, and return the history.

    The run records audit metrics for removed versions and for facts that no version covers. The repair is idempotent.
    """
    run = Run("repair_user_history", utc_now().date())
    with logged(warehouse, run) as draft:
        stored = draft.read(DIM_USER)
        repaired = materialize(
            repair_version_history(
                stored, get_max_issued_key(draft, DIM_USER, "user_sk")
            )
        )
        draft.replace(DIM_USER, repaired)
        unmatched_count = (
            repair_user_keys(draft, owners=stored)
            .filter("outcome <> 'rekeyed'")
            .count()
        )
        removed_count = stored.join(repaired, "user_sk", "left_anti").count()
        record_metrics(
            draft,
            [
                (run, VERSIONS_REMOVED, removed_count),
                (run, FACTS_WITHOUT_VERSION, unmatched_count),
            ],
        )
    return repaired


def repair_user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the user dimension and its facts, and return each version with the number of facts referencing it."""
    warehouse = Dataset(spark, data_dir).trial_warehouse("dim_user", "fact_usage")
    key_mapping = repair_history(warehouse).select("user_sk", "stored_sk")
    release = warehouse.latest()
    event_counts = (
        release.read(FACT_USAGE)
        .groupBy("user_sk")
        .agg(F.count("*").alias("usage_events"))
    )
    leading_columns = ["user_id", "valid_from", "user_sk", "stored_sk"]
    return (
        release.read(DIM_USER)
        .join(key_mapping, "user_sk")
        .join(event_counts, "user_sk", "left")
        .select(
            *leading_columns,
            *[name for name in DIM_USER.columns if name not in leading_columns],
            "usage_events",
        )
        .fillna(0, ["usage_events"])
    )
