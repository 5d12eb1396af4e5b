"""Engagement reports: active users, retention, sessions and usage duration."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import explode_date_range, start_of_week
from starloom.operators.sessions import aggregate_session_bursts
from starloom.reports.common import (
    get_active_periods,
    event_day,
    aggregate_fact_totals,
    sum_columns,
    with_user_id,
)
from starloom.sources.dataset import Dataset
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Draft
from starloom.tables import BIGINT, BINARY, DATE, DIM_USER, FACT_USAGE, Table

ACTIVITY_WINDOWS = (1, 7, 28)
SESSION_GAP_SECONDS = 1800

# 2^14 registers: at most about 8 KB per sketch, with a standard error under 1%.
SKETCH_BITS = 14
USER_SKETCHES = Table(
    "mart.daily_user_sketch",
    dict(feature_sk=BIGINT, event_day=DATE, usage_events=BIGINT, users=BINARY),
)

# The relative rank error of the duration quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def active_users(user_days: DataFrame, window_sizes: Collection[int]) -> DataFrame:
    """Compute exact distinct user counts over trailing windows for each day, from distinct (user, day) pairs.

    A visit counts until it leaves the window or the user visits again (its ``reach``), so no user is counted twice
    on a day. This allows visits to be pre-aggregated by day and reach before they are exploded into daily rows.
    """
    next_visit = F.lead("event_day").over(
        Window.partitionBy("user_id").orderBy("event_day")
    )
    days_covered = F.least(
        F.datediff(next_visit, "event_day"), F.lit(max(window_sizes))
    )
    visits = materialize(
        user_days.withColumn("reach", days_covered)
        .groupBy("event_day", "reach")
        .count()
    )
    counts = (
        visits.withColumn("age", F.expr("explode(sequence(0, reach - 1))"))
        .groupBy(F.expr("date_add(event_day, age) AS event_day"))
        .agg(
            *[
                F.expr(f"sum(count) FILTER (WHERE age < {size}) AS users_{size}d")
                for size in window_sizes
            ]
        )
    )
    date_bounds = visits.selectExpr("min(event_day) AS first", "max(event_day) AS last")
    date_spine = date_bounds.select(
        explode_date_range(F.col("first"), F.col("last")).alias("event_day")
    )
    return date_spine.join(counts, "event_day", "left").fillna(0)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active users for every day, including days with no activity."""
    data = Dataset(spark, data_dir)
    return active_users(
        get_active_periods(data["fact_usage"], data["dim_user"], event_day()),
        ACTIVITY_WINDOWS,
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention rates for cohorts defined by each user's first active week."""
    data = Dataset(spark, data_dir)
    user_weeks = get_active_periods(
        data["fact_usage"], data["dim_user"], start_of_week("used_at").alias("week")
    )
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) AS weeks_since"),
        )
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .selectExpr("cohort_week", "weeks_since", "cohort_users", "active_users")
        .withColumn("retention", F.expr("active_users / cohort_users"))
    )


def usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, starting a new session after a gap of more than 30 minutes."""
    data = Dataset(spark, data_dir)
    bursts = aggregate_session_bursts(
        with_user_id(data["fact_usage"], data["dim_user"]),
        "user_id",
        "used_at",
        SESSION_GAP_SECONDS,
        events=F.count("*"),
        duration=F.sum("duration_sec"),
        features=F.collect_set("feature_sk"),
    )
    # Feature sets are bounded by the catalogue size. Sum only each burst's first exploded row to avoid double counting.
    return (
        bursts.selectExpr("*", "posexplode(features) AS (nth, feature_sk)")
        .groupBy("user_id", "started_at")
        .agg(
            F.expr("max(last_at) AS ended_at"),
            F.expr("sum(IF(nth = 0, events, 0)) AS usage_events"),
            F.expr("count(DISTINCT feature_sk) AS features"),
            F.expr("sum(IF(nth = 0, duration, 0)) AS total_duration_sec"),
        )
    )


def write_user_sketches(draft: Draft) -> None:
    """Write a HyperLogLog sketch of distinct users for each feature and day."""
    daily_totals = aggregate_fact_totals(
        draft.read(FACT_USAGE), "feature_sk", event_day(), "user_sk"
    )
    sketches = (
        with_user_id(daily_totals, draft.read(DIM_USER))
        .groupBy("feature_sk", "event_day")
        .agg(
            *sum_columns("usage_events"),
            F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("users"),
        )
    )
    draft.replace(USER_SKETCHES, sketches)


def estimate_users_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate users per feature by day, week and month, merging daily sketches to avoid rescanning the facts."""
    period_starts = {
        "day": F.col("event_day"),
        "week": start_of_week("event_day"),
        "month": F.trunc("event_day", "month"),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["feature_sk", "usage_events", "users"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("feature_sk", "grain", "period_start")
        .agg(
            *sum_columns("usage_events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
        )
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and use them to estimate each feature's active users by day, week and month."""
    warehouse = Dataset(spark, data_dir).trial_warehouse("dim_user", "fact_usage")
    with warehouse.changes() as draft:
        write_user_sketches(draft)
    return estimate_users_by_period(warehouse.read(USER_SKETCHES))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 durations per feature and plan, using mergeable quantile summaries to avoid a sort."""
    data = Dataset(spark, data_dir)
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "duration_sec",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    return (
        data["fact_usage"]
        .join(data["dim_tenant"].select("tenant_sk", "plan"), "tenant_sk")
        .groupBy("feature_sk", "plan")
        .agg(
            F.count("*").alias("usage_events"),
            F.max("duration_sec").alias("max_sec"),
            quantiles.alias("quantiles"),
        )
        .withColumns(
            {
                f"p{percentile}_sec": F.col("quantiles")[index]
                for index, percentile in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )
