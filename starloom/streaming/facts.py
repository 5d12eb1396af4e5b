"""Streaming upserts of usage events and their corrections into the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.merge import upsert_rows
from starloom.plans.calendar import cover_usage
from starloom.plans.facts import record_breakers
from starloom.plans.load import STAR_SCHEMA
from starloom.plans.quarantine import (
    find_lookup_rejects,
    find_usage_row_rejects,
    write_rejects,
)
from starloom.plans.runs import Run
from starloom.plans.usage import KEYS_RESOLVED_CONDITION, VALID_CONDITION, Dimensions
from starloom.session import run_concurrently
from starloom.sources.dataset import Dataset
from starloom.sources.scratch import temporarily_materialized
from starloom.sources.warehouse import Draft, Warehouse
from starloom.streaming.sink import export_stream, start_stream
from starloom.tables import FACT_USAGE, INT, USAGE_FIELDS, Table

STREAMED_EVENTS = Table(
    "state.streamed_event", dict(USAGE_FIELDS, date_id=INT), "date_id"
)


def _upsert_latest_events(draft: Draft, resolved_df: DataFrame) -> None:
    with record_breakers(draft, resolved_df, STREAMED_EVENTS) as latest_df:
        run_concurrently(
            draft.spark,
            lambda: upsert_rows(draft, FACT_USAGE, latest_df, ["usage_id"]),
            lambda: cover_usage(draft, latest_df),
        )


def merge_usage_batch(draft: Draft, usage: DataFrame) -> None:
    """Upsert the latest streamed version of each event, and quarantine rows that cannot be loaded."""
    dimensions = Dimensions.of_release(draft)
    rejects_df = find_usage_row_rejects(
        usage.filter(f"NOT ({VALID_CONDITION})"),
        dimensions.features,
        null_durations=True,
    )
    with temporarily_materialized(
        dimensions.attach_keys(usage.filter(VALID_CONDITION))
    ) as keyed_df:
        run_concurrently(
            draft.spark,
            lambda: _upsert_latest_events(
                draft, keyed_df.filter(KEYS_RESOLVED_CONDITION)
            ),
            lambda: write_rejects(
                draft,
                rejects_df.union(find_lookup_rejects(keyed_df)),
                Run("fact_upsert"),
            ),
        )


def start_fact_upsert(
    warehouse: Warehouse, usage: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start upserting a usage stream into the fact table, using the dimensions as of the start of each micro-batch."""
    return start_stream(usage, warehouse, "fact_upsert", merge_usage_batch, every)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all usage into the fact table and return it. Keep each event's latest version regardless of arrival order."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse(*STAR_SCHEMA)
    start_fact_upsert(
        warehouse, export_stream(dataset, "feature_usage")
    ).awaitTermination()
    return warehouse.read(FACT_USAGE)
