"""Churn prediction for recently active users."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.reports.common import (
    event_day,
    aggregate_fact_totals,
    sum_columns,
    with_user_id,
)
from starloom.sources.dataset import Dataset
from starloom.sources.scratch import materialize

# First day of the holdout period. Pass today as the cutoff to predict rather than evaluate.
DEFAULT_CUTOFF = dt.date(2025, 11, 17)
HISTORY_DAYS = 28
OUTCOME_DAYS = 14

_FEATURE_EXPRS = (
    "ln(recent_events)",
    "ln(active_days)",
    "ln(idle_days)",
    "idle_days / 7",
    "log1p(last_week_events)",
    "log1p(last_fortnight_events)",
    # Expected number of active days in the current idle period, given the user's past activity rate.
    "log1p((idle_days - 1) * active_days / (first_seen_days - idle_days + 7))",
)


def build_churn_features(
    facts: DataFrame, user_versions: DataFrame, cutoff: dt.date, training_cutoffs: int
) -> DataFrame:
    """Build each user's activity features as of ``shift`` days before the cutoff, with the churn label ``left``.

    Only facts before the cutoff are read, so ``left`` is not a valid label at shift 0.
    """
    shifts = [0, *range(OUTCOME_DAYS, OUTCOME_DAYS + 7 * training_cutoffs, 7)]
    history_start = cutoff - dt.timedelta(days=max(shifts) + HISTORY_DAYS)
    history = facts.filter(
        f"used_at >= TIMESTAMP_NTZ'{history_start}' AND used_at < TIMESTAMP_NTZ'{cutoff}'"
    )
    daily_usage = with_user_id(
        aggregate_fact_totals(history, "user_sk", event_day()), user_versions
    )
    return (
        daily_usage.groupBy("user_id", "event_day")
        .agg(*sum_columns("usage_events"))
        .withColumn("shift", F.explode(F.lit(shifts)))
        .withColumn("age", F.expr(f"datediff(DATE'{cutoff}', event_day) - shift"))
        .filter(f"age > {-OUTCOME_DAYS} AND age <= {HISTORY_DAYS}")
        .groupBy("user_id", "shift")
        .agg(
            F.expr("sum(IF(age > 0, usage_events, 0)) AS recent_events"),
            F.expr("sum(IF(age BETWEEN 1 AND 7, usage_events, 0)) AS last_week_events"),
            F.expr(
                "sum(IF(age BETWEEN 1 AND 14, usage_events, 0)) AS last_fortnight_events"
            ),
            F.expr("count_if(age > 0) AS active_days"),
            F.expr("min(age) FILTER (WHERE age > 0) AS idle_days"),
            F.expr("max(age) AS first_seen_days"),
            F.expr("double(min(age) > 0) AS left"),
        )
        .filter("recent_events > 0")
    )


def fit_churn_score(examples: DataFrame) -> Column:
    """Fit a logistic regression and return the churn probability as a column expression.

    Falls back to a smoothed base rate if either class is missing from the examples.
    """
    num_examples, num_churned = examples.selectExpr(
        "count(*)", "count_if(left = 1)"
    ).first()
    if num_churned in (0, num_examples):
        return F.lit((num_churned + 1) / (num_examples + 2))
    features = [F.expr(expr) for expr in _FEATURE_EXPRS]
    training_data = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("left").alias("label"),
    )
    model = LogisticRegression(regParam=0.02, maxIter=30, tol=1e-4).fit(training_data)
    margin = sum(
        feature * weight
        for feature, weight in zip(
            features, model.coefficients.toArray().tolist(), strict=True
        )
    )
    return 1 / (1 + F.exp(-(margin + model.intercept)))


def predict_user_churn(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    training_cutoffs: int = 3,
) -> DataFrame:
    """Return each recently active user's churn score and actual outcome.

    Churn means no activity in the 14 days starting at the cutoff. ``training_cutoffs`` limits the training set: it is
    the number of earlier cutoffs, a week apart, whose outcomes were known by ``cutoff``. Each user contributes at most
    one labelled example per training cutoff.
    """
    dataset = Dataset(spark, data_dir)
    facts = dataset["fact_usage"]
    user_versions = dataset["dim_user"]
    features = materialize(
        build_churn_features(facts, user_versions, cutoff, training_cutoffs)
    )
    score = fit_churn_score(features.filter("shift > 0"))
    holdout_end = cutoff + dt.timedelta(days=OUTCOME_DAYS)
    holdout_facts = facts.filter(
        f"used_at >= TIMESTAMP_NTZ'{cutoff}' AND used_at < TIMESTAMP_NTZ'{holdout_end}'"
    )
    retained_users = (
        with_user_id(holdout_facts.select("user_sk").distinct(), user_versions)
        .distinct()
        .withColumn("back", F.lit(1))
    )
    return (
        features.filter("shift = 0")
        .join(retained_users, "user_id", "left")
        .select(
            "user_id",
            "recent_events",
            F.isnull("back").alias("churned"),
            F.round(score, 9).alias("score"),
        )
    )
