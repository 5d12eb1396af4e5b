"""Streaming data quality checks that detect bad usage exports before the nightly load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.plans import quarantine
from starloom.plans.runs import Run
from starloom.session import run_concurrently
from starloom.sources.dataset import Dataset
from starloom.sources.warehouse import Draft, Warehouse
from starloom.streaming.sink import export_stream, start_stream
from starloom.tables import BIGINT, DATE, DIM_FEATURE, Table

_RULES = quarantine.USAGE_ROW_RULES
_COUNT_CONDITIONS = {
    "row_count": "true",
    "invalid_rows": _RULES[quarantine.INCOMPLETE_USAGE],
    "negative_rows": _RULES[quarantine.NEGATIVE_DURATION],
    "unknown_feature_rows": _RULES[quarantine.UNKNOWN_FEATURE],
    "clean_rows": " AND ".join(
        f"({violation}) IS NOT TRUE" for violation in _RULES.values()
    ),
}
USAGE_QUALITY = Table(
    "dq.usage_quality",
    dict(batch_date=DATE, **dict.fromkeys(_COUNT_CONDITIONS, BIGINT)),
)


def check_usage_batch(draft: Draft, usage: DataFrame) -> None:
    """Quarantine rows that violate a row-level rule, and update the running counts per batch date."""
    features_df = draft.read(DIM_FEATURE)
    counts_df = (
        quarantine.with_catalogue_flag(usage, features_df)
        .selectExpr(
            "batch_date",
            *[
                f"IF({condition}, 1, 0) AS {name}"
                for name, condition in _COUNT_CONDITIONS.items()
            ],
        )
        .union(draft.read(USAGE_QUALITY))
        .groupBy("batch_date")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_CONDITIONS])
    )
    run_concurrently(
        draft.spark,
        lambda: draft.replace(USAGE_QUALITY, counts_df),
        lambda: quarantine.write_rejects(
            draft,
            quarantine.find_usage_row_rejects(usage, features_df),
            Run("usage_quality"),
        ),
    )


def start_usage_quality(
    warehouse: Warehouse, usage: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start validating a usage stream. Rejected rows and counts are committed atomically, so they stay consistent."""
    return start_stream(usage, warehouse, "usage_quality", check_usage_batch, every)


def stream_usage_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all usage through the row-level rules, and return the counts per batch date."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.trial_warehouse("dim_feature")
    start_usage_quality(
        warehouse, export_stream(dataset, "feature_usage")
    ).awaitTermination()
    return warehouse.read(USAGE_QUALITY)
