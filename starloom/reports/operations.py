"""Operational reports: run history, rejected records, daily volumes and table integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import date_key, explode_date_range
from starloom.operators.constraints import (
    any_null,
    check_foreign_key,
    check_foreign_keys,
    check_not_null,
    check_unique,
)
from starloom.operators.intervals import find_history_violations
from starloom.operators.unions import union_all
from starloom.plans.constraints import CONSTRAINTS
from starloom.reports.common import event_day, aggregate_fact_totals, with_position
from starloom.sources.dataset import STORED_TABLES, Dataset
from starloom.sources.scratch import materialize
from starloom.tables import AUDIT_CHECKS, DIM_DATE, USAGE_FIELDS

BASELINE_WEEKS = 4


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all load runs, newest first, including failed and unfinished runs."""
    runs = Dataset(spark, data_dir)["etl_runs"]
    return with_position(runs, F.desc("started_at"), "run_id").select(
        "run_id", "position", *runs.columns[1:]
    )


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records by reason and severity across all runs, most frequent first."""
    rejects = Dataset(spark, data_dir)["rejected_rows"]
    counts = rejects.groupBy("reject_reason", "reject_severity").agg(
        F.count("*").alias("records")
    )
    return with_position(counts, F.desc("records"), "reject_reason", "reject_severity")


def rejects_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records by their run's batch date, source, reason and severity to show when an issue began."""
    dataset = Dataset(spark, data_dir)
    group_columns = ["source_table", "reject_reason", "reject_severity"]
    return (
        dataset["rejected_rows"]
        .groupBy("run_id", *group_columns)
        .count()
        .join(dataset["etl_runs"], "run_id")
        .groupBy("batch_date", *group_columns)
        .agg(F.count("*").alias("runs"), F.sum("count").alias("records"))
    )


def recurring_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records rejected by multiple runs for the same reason, flagging those the latest successful run rejected."""
    dataset = Dataset(spark, data_dir)
    run_log = dataset["etl_runs"]
    latest_success = (
        run_log.filter("status = 'success'")
        .orderBy(F.desc("started_at"), "run_id")
        .limit(1)
        .select("run_id")
    )
    runs = run_log.select(
        "run_id",
        "batch_date",
        F.col("run_id").eqNullSafe(latest_success.scalar()).alias("is_latest"),
    )
    reject_key = ["source_table", "reject_reason", "record_pk"]
    return (
        dataset["rejected_rows"]
        .filter("record_pk <> '(null)'")
        .groupBy(*reject_key, "run_id")
        .count()
        .join(runs, "run_id")
        .groupBy(*reject_key)
        .agg(
            F.count("*").alias("runs"),
            F.sum("count").alias("records"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
            F.bool_or("is_latest").alias("still_open"),
        )
        .filter("runs > 1")
    )


def usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usage events per day, omitting days with no events."""
    return (
        aggregate_fact_totals(Dataset(spark, data_dir)["fact_usage"], "date_id")
        .drop("total_duration_sec")
        .orderBy("date_id")
    )


def usage_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a feature's usage is under half or over twice its same-weekday mean for the prior four weeks.

    This detects partial outages and duplicate deliveries that an empty-day check would miss.
    """
    facts = Dataset(spark, data_dir)["fact_usage"]
    daily_usage = materialize(
        aggregate_fact_totals(facts, "feature_sk", event_day()).drop(
            "total_duration_sec"
        )
    )
    date_range = daily_usage.selectExpr(
        "struct(min(event_day) AS first, max(event_day) AS last)"
    ).scalar()
    feature_window = Window.partitionBy("feature_sk").orderBy("event_day")
    weekly_lags = [
        F.lag("usage_events", 7 * week).over(feature_window)
        for week in range(1, BASELINE_WEEKS + 1)
    ]
    alert_sql = "CASE WHEN usage_events < baseline / 2 THEN 'drop' WHEN usage_events > baseline * 2 THEN 'spike' END"
    return (
        daily_usage.select("feature_sk", date_range.alias("span"))
        .distinct()
        .select(
            "feature_sk",
            explode_date_range(F.col("span.first"), F.col("span.last")).alias(
                "event_day"
            ),
        )
        .join(daily_usage, ["feature_sk", "event_day"], "left")
        .fillna(0, ["usage_events"])
        .withColumn("baseline", sum(weekly_lags) / BASELINE_WEEKS)
        .withColumn("alert", F.expr(alert_sql))
        .filter("alert IS NOT NULL")
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key and not-null constraint violations in the fact and staging tables."""
    dataset = Dataset(spark, data_dir)
    facts = dataset["fact_usage"].withColumn("day_code", date_key("used_at"))
    foreign_keys = {
        f"fact_{name}_fk": (dataset[f"dim_{name}"], f"{name}_sk")
        for name in ("tenant", "user", "feature")
    }
    return union_all(
        [
            check_foreign_keys(facts, foreign_keys),
            check_unique(
                facts, "fact_unique", ["usage_id"], fact_date_code="date_id <> day_code"
            ),
            check_unique(
                dataset["feature_usage"],
                "usage_unique",
                ["usage_id"],
                usage_not_null=any_null(USAGE_FIELDS),
            ),
            check_unique(
                dataset["tenant_exports"], "tenant_unique", ["batch_date", "tenant_id"]
            ),
            check_unique(
                dataset["user_exports"], "user_unique", ["batch_date", "user_id"]
            ),
        ]
    )


def check_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the key and not-null constraints that lookups rely on in the dimension and log tables.

    For a live warehouse, also validate the date dimension, the audit table and the fact table's date foreign key.
    """
    dataset = Dataset(spark, data_dir)
    stored_tables = {
        name: (table, dataset[name]) for name, table in STORED_TABLES.items()
    }
    checks = [
        check_unique(
            dataset["dim_user"].filter("is_current"),
            "dim_user one current version",
            ["user_id"],
        ),
        check_foreign_key(
            dataset["dim_user"],
            "dim_user known tenant",
            dataset["dim_tenant"],
            "tenant_id",
        ),
        check_foreign_key(
            dataset["rejected_rows"],
            "rejected_rows known run",
            dataset["etl_runs"],
            "run_id",
        ),
    ]
    if dataset.release:
        dim_date = dataset.release.read(DIM_DATE)
        audit_checks = dataset.release.read(AUDIT_CHECKS)
        stored_tables |= {
            "dim_date": (DIM_DATE, dim_date),
            "audit_checks": (AUDIT_CHECKS, audit_checks),
        }
        checks.append(
            check_foreign_key(
                dataset["fact_usage"], "fact_usage known day", dim_date, "date_id"
            )
        )
        checks.append(
            check_foreign_key(
                audit_checks, "audit_checks known run", dataset["etl_runs"], "run_id"
            )
        )
    for name, (table, df) in stored_tables.items():
        constraints = CONSTRAINTS[table]
        checks.append(check_not_null(df, f"{name} required", constraints.required))
        checks += [
            check_unique(df, f"{name} unique {', '.join(key)}", key)
            for key in constraints.unique.values()
        ]
    return union_all(checks)


def check_user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user versions with inverted, overlapping or gapped validity intervals, or inconsistent current flags."""
    violations = find_history_violations(
        Dataset(spark, data_dir)["dim_user"], "user_id"
    )
    return violations.select("user_sk", "problem", "user_id", "valid_from")
