"""Checkpointing of a long job's intermediate results to shared storage, so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starloom.session import with_defaults
from starloom.sources.files import ManagedFolder
from starloom.sources.scratch import create_scratch_folder

_SHUFFLE_CLEANUP_CONF = {
    # Nothing reads a step's shuffle files once its result is written, so they need not wait for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": str(32 * 2**20)}


@dataclass(frozen=True)
class ScratchTable:
    """A DataFrame backed by a scratch folder. As a context manager, returns it and deletes the folder on exit."""

    rows: DataFrame
    folder: ManagedFolder

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.folder.remove()


def append_parquet(df: DataFrame, path: str) -> None:
    """Append ``df`` to a Parquet folder and clean up its upstream shuffle files."""
    with with_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_OPTIONS).mode("append").parquet(path)


def store(df: DataFrame) -> ScratchTable:
    """Materialize ``df`` in a scratch folder to truncate its lineage."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "step")
    append_parquet(df, folder.path)
    return ScratchTable(spark.read.schema(df.schema).parquet(folder.path), folder)


def write_bucketed(df: DataFrame, path: str, key: str, num_buckets: int) -> DataFrame:
    """Write ``df`` to a new folder, bucketed and sorted by ``key``. Tables bucketed alike join without a shuffle."""
    table_name = _temp_table_name()
    writer = df.write.format("parquet").options(path=path, **_PARQUET_OPTIONS)
    with with_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        writer.bucketBy(num_buckets, key).sortBy(key).saveAsTable(table_name)
    return _detach_from_catalog(df.sparkSession, table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Read a table written by :func:`write_bucketed`, including one written by another Spark application."""
    table_name = _temp_table_name()
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
    )
    return _detach_from_catalog(spark, table_name)


def _temp_table_name() -> str:
    return f"starloom_sorted_{uuid.uuid4().hex}"


def _detach_from_catalog(spark: SparkSession, table_name: str) -> DataFrame:
    """Load an external table, then drop it. Its files remain, and the DataFrame retains the bucketing metadata."""
    df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return df


def store_bucketed(df: DataFrame, key: str, num_buckets: int) -> ScratchTable:
    """Materialize ``df`` like :func:`store`, using the bucketed layout of :func:`write_bucketed`."""
    folder = create_scratch_folder(df.sparkSession, "sorted")
    return ScratchTable(write_bucketed(df, folder.path, key, num_buckets), folder)


def apply_in_steps[Part](
    df: DataFrame, step: Callable[[DataFrame, Part], DataFrame], parts: Sequence[Part]
) -> DataFrame:
    """Apply ``step`` for each part in order, checkpointing in between so that each job handles only one part."""
    previous = None
    for part in parts[:-1]:
        checkpoint = store(step(df, part))
        if previous:
            previous.folder.remove()
        previous, df = checkpoint, checkpoint.rows
    return step(df, parts[-1]) if parts else df
