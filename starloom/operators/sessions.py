"""Sessionization of each key's events by inactivity gap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import seconds_interval, time_bucket


def aggregate_session_bursts(
    events: DataFrame, key: str, time_col: str, gap_seconds: int, /, **measures: Column
) -> DataFrame:
    """Aggregate events into bursts, each with its ``last_at``, the named measures and its session's ``started_at``.

    A session ends after more than ``gap_seconds`` of inactivity. Events in a time bucket of that width always share a
    session, so they are pre-aggregated into one row (a burst) before windowing. Each window partition therefore holds
    one row per bucket, no matter how many events a bot sends.
    """
    bursts = events.groupBy(key, time_bucket(time_col, gap_seconds).alias("_slot")).agg(
        F.min(time_col).alias("_first_at"),
        F.max(time_col).alias("last_at"),
        *[measure.alias(name) for name, measure in measures.items()],
    )
    key_window = Window.partitionBy(key).orderBy("_slot")
    continues_session = F.col("_first_at") <= F.lag("last_at").over(
        key_window
    ) + seconds_interval(gap_seconds)
    with_session_starts = bursts.withColumn(
        "_opens_at", F.when(continues_session, None).otherwise(F.col("_first_at"))
    )
    return with_session_starts.select(
        key,
        F.max("_opens_at").over(key_window).alias("started_at"),
        "last_at",
        *measures,
    )
