"""Transformations shared by reports and models.

Facts are pre-aggregated by surrogate key before they are joined to a dimension. This keeps joins small and limits
skew by reducing a high-volume tenant or bot to a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.literals import literal_array, collect_small


def event_day() -> Column:
    return F.expr("date(used_at) AS event_day")


def aggregate_fact_totals(facts: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute ``usage_events`` and ``total_duration_sec``, grouped by the given keys."""
    measures = [
        F.count("*").alias("usage_events"),
        F.sum("duration_sec").alias("total_duration_sec"),
    ]
    return facts.groupBy(*keys).agg(*measures)


def sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def with_user_id(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Replace ``user_sk`` with the natural key ``user_id``, shared by all of a user's versions; drop unmatched rows."""
    return df.join(versions.select("user_sk", "user_id"), "user_sk").drop("user_sk")


def get_active_periods(
    facts: DataFrame, versions: DataFrame, period: Column
) -> DataFrame:
    """Return the distinct (``user_id``, period) pairs that have at least one fact.

    The result is partitioned by user, so a per-user window needs no further shuffle.
    """
    return (
        with_user_id(facts.select("user_sk", period).distinct(), versions)
        .repartition("user_id")
        .distinct()
    )


def build_catalogue_array(features: DataFrame) -> Column:
    """Build a literal array with one struct per row of a per-feature table, after checking that the table is small."""
    return literal_array(
        [row.asDict() for row in collect_small(features, "features")], features.schema
    )


def with_position(summary: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a summary and add a ``position`` row number. Runs on a single partition, so use only for small reports."""
    return summary.withColumn(
        "position", F.row_number().over(Window.orderBy(*order_by)).cast("long")
    ).orderBy("position")
