"""Daily usage forecasts per feature.

A single feature's daily count is noisy, so trend and weekly seasonality are estimated from the total of all features.
The forecast total is then allocated to features by their recent share of usage.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.reports.common import event_day, aggregate_fact_totals
from starloom.sources.dataset import Dataset
from starloom.sources.literals import collect_small
from starloom.sources.scratch import materialize

# First day of the holdout period. Pass today as the cutoff to predict rather than evaluate.
DEFAULT_CUTOFF = dt.date(2025, 11, 24)

# The full history is used, with weights that decay exponentially at this half-life.
HALF_LIFE_DAYS = 14


def forecast_next_week(daily_totals: np.ndarray) -> np.ndarray:
    """Forecast the next seven days from whole weeks of daily totals, ordered oldest first.

    The trend is a weighted median of the pairwise slopes of the log weekly totals, which makes it robust to a single
    week with an outage or a traffic spike.
    """
    weeks = daily_totals.reshape(-1, 7)
    (active_idx,) = np.nonzero(weeks.sum(axis=1))
    if not active_idx.size:
        return np.zeros(7)
    log_totals = np.log(weeks.sum(axis=1)[active_idx])
    earlier, later = np.triu_indices(active_idx.size, 1)
    slopes = (log_totals[later] - log_totals[earlier]) / (
        active_idx[later] - active_idx[earlier]
    )
    decay = 0.5 ** (7 * (active_idx[-1] - active_idx) / HALF_LIFE_DAYS)
    # Slopes between weeks that are further apart are more reliable, so they get more weight.
    weights = np.sqrt(decay[earlier] * decay[later]) * (
        active_idx[later] - active_idx[earlier]
    )
    trend = (
        np.quantile(slopes, 0.5, weights=weights, method="inverted_cdf")
        if active_idx.size > 3 and weights.any()
        else 0.0
    )
    log_level = np.median((log_totals + trend * (len(weeks) - active_idx))[-3:])
    return np.exp(log_level) * weeks.sum(axis=0) / weeks.sum()


def forecast_feature_usage(
    spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return forecast and actual events per feature for the seven days starting at the cutoff.

    The forecast uses only facts before the cutoff.
    """
    dataset = Dataset(spark, data_dir)
    facts = dataset["fact_usage"].filter(
        f"used_at < TIMESTAMP_NTZ'{cutoff + dt.timedelta(days=7)}'"
    )
    daily_usage = materialize(
        aggregate_fact_totals(facts, "feature_sk", event_day()).selectExpr(
            "feature_sk",
            "event_day",
            "usage_events",
            f"datediff(DATE'{cutoff}', event_day) AS age",
        )
    )
    history = daily_usage.filter("age > 0").withColumn(
        "weight", F.expr(f"usage_events * pow(0.5, age / {HALF_LIFE_DAYS})")
    )
    events_by_age = dict(
        collect_small(history.groupBy("age").agg(F.sum("usage_events")), "days")
    )
    ages = np.arange(7 * math.ceil(max(events_by_age, default=1) / 7), 0, -1)
    daily_totals = np.array(
        [events_by_age.get(age, 0) for age in ages.tolist()], dtype=float
    )
    total_weight = daily_totals @ 0.5 ** (ages / HALF_LIFE_DAYS)
    forecast_per_weight = (
        forecast_next_week(daily_totals) / (total_weight or 1.0)
    ).tolist()
    return (
        dataset["dim_feature"]
        .join(
            history.groupBy("feature_sk").agg(F.sum("weight").alias("weight")),
            "feature_sk",
            "left",
        )
        .select(
            "*", F.posexplode(F.lit(forecast_per_weight)).alias("ahead", "per_weight")
        )
        .withColumn("event_day", F.expr(f"date_add(DATE'{cutoff}', ahead)"))
        .join(daily_usage, ["feature_sk", "event_day"], "left")
        .selectExpr(
            "feature_id",
            "event_day",
            "coalesce(usage_events, 0) AS actual_events",
            "round(coalesce(weight, 0) * per_weight, 6) AS forecast_events",
        )
    )
