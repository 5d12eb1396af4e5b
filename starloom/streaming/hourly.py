"""Streaming aggregation of usage by feature and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import date_key, start_of_hour
from starloom.operators.merge import prefilter_stored_rows
from starloom.plans.usage import VALID_CONDITION
from starloom.session import run_concurrently
from starloom.sources.dataset import Dataset
from starloom.sources.literals import collect_distinct_values
from starloom.sources.scratch import temporarily_materialized
from starloom.sources.warehouse import Draft, Warehouse
from starloom.streaming.sink import export_stream, start_stream
from starloom.tables import BIGINT, INT, TEXT, TIMESTAMP, USAGE_FIELDS, Table

HOURLY_USAGE = Table(
    "mart.hourly_usage",
    dict(
        hour_start=TIMESTAMP,
        feature_id=TEXT,
        usage_events=BIGINT,
        total_duration_sec=BIGINT,
        month_id=INT,
    ),
    "month_id",
)

# Duplicates can arrive arbitrarily late, so no watermark could safely evict rows from a state store. Deduplication
# state is therefore kept in a table, and each micro-batch reads only the date partitions that it has events for.
COUNTED_USAGE = Table("state.counted_usage", dict(USAGE_FIELDS, date_id=INT), "date_id")


def count_usage_batch(draft: Draft, usage: DataFrame) -> None:
    """Deduplicate valid rows within and across micro-batches, and add the new ones to the hourly totals."""
    events_df = usage.filter(VALID_CONDITION).select(
        *USAGE_FIELDS, date_key("used_at").alias("date_id")
    )
    date_ids = collect_distinct_values(events_df, "date_id")
    month_ids = {date_id // 100 for date_id in date_ids}
    counted_df = prefilter_stored_rows(
        draft.read(COUNTED_USAGE, date_ids), events_df.distinct(), events_df.columns
    )
    with temporarily_materialized(
        events_df.distinct().join(counted_df, events_df.columns, "left_anti")
    ) as new_events_df:
        increments_df = new_events_df.withColumn(
            "hour_start", start_of_hour("used_at")
        ).selectExpr("hour_start", "feature_id", "1", "duration_sec", "date_id div 100")
        totals_df = (
            draft.read(HOURLY_USAGE, month_ids)
            .union(increments_df)
            .groupBy("month_id", "hour_start", "feature_id")
            .agg(
                F.sum("usage_events").alias("usage_events"),
                F.sum("total_duration_sec").alias("total_duration_sec"),
            )
        )
        run_concurrently(
            draft.spark,
            lambda: draft.append(COUNTED_USAGE, new_events_df),
            lambda: draft.append(HOURLY_USAGE, totals_df, retiring=month_ids),
        )


def start_hourly_usage(
    warehouse: Warehouse, usage: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start updating the hourly totals. Duplicates are counted once, and late rows are aggregated by event time."""
    return start_stream(usage, warehouse, "hourly_usage", count_usage_batch, every)


def stream_hourly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all usage into hourly totals, and return them."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse()
    start_hourly_usage(
        warehouse, export_stream(dataset, "feature_usage")
    ).awaitTermination()
    return warehouse.read(HOURLY_USAGE).drop("month_id")
