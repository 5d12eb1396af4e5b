"""Helpers for materializing intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.files import FileSystem, ManagedFolder


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create an empty folder on shared storage that is deleted on application exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return FileSystem(spark, checkpoint_dir).new_folder(
        checkpoint_dir, f"starloom-{purpose}"
    )


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or Zstandard if unset. Hex IDs take twice the space with Spark's default codec."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def materialize(rows: DataFrame, folder: ManagedFolder | None = None) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage by writing it to Parquet and reading it back.

    Parquet also gives Spark accurate size statistics, so the result is broadcast only if it is small, and
    enables column pruning for downstream reads.
    """
    path = (folder or create_scratch_folder(rows.sparkSession, "rows")).path
    rows.write.mode("append").parquet(
        path, compression=get_parquet_codec(rows.sparkSession)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporarily_materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the result of :func:`materialize` and delete its files when the ``with`` block exits."""
    folder = create_scratch_folder(rows.sparkSession, "rows")
    try:
        yield materialize(rows, folder)
    finally:
        folder.remove()


class IterativeMaterializer:
    """Applies :func:`materialize` to each iteration's state, retaining only the latest."""

    def __init__(self):
        self._folder: ManagedFolder | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, "rows"
        )
        state = materialize(rows, self._folder)
        if previous_folder:
            previous_folder.remove()
        return state
