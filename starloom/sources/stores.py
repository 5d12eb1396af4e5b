"""Landing area object stores, backed by a table or by files of any size. Both backends return the same results."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starloom.operators.joins import broadcast_if_small
from starloom.session import with_defaults
from starloom.sources import strict_csv, task_files
from starloom.sources.files import FileSystem
from starloom.sources.literals import create_empty_df, create_literal_df
from starloom.sources.scratch import temporarily_materialized
from starloom.tables import BIGINT, BINARY, TEXT, to_struct_type

BLOCK_BYTES = 8 * 2**20
_BLOCKS_PER_TASK = 8

# Approximate batch size for file contents in Python workers, regardless of the number of files per task.
BATCH_BYTES = 2**20


class ObjectSet(ABC):
    """A subset of a store's objects. ``measures`` holds their ``object_key``, ``sha256`` and ``rows_loaded_estimate``.

    The estimate is the physical line count, excluding the header.
    """

    measures: DataFrame

    @abstractmethod
    def records(self, selected_objects: DataFrame) -> DataFrame:
        """Return the CSV records for the object keys in ``selected_objects``, preserving its other columns."""


class ObjectStore(ABC):
    spark: SparkSession
    location: str

    @abstractmethod
    def listing(self) -> DataFrame:
        """Return the ``object_key`` and ``size_bytes`` of every object, including empty ones."""

    @abstractmethod
    def documents(self, key_filter: Column) -> DataFrame:
        """Return the ``object_key`` and full ``content`` of the small objects matching ``key_filter``."""

    @abstractmethod
    def objects(self, key_filter: Column, exit_stack: ExitStack) -> ObjectSet:
        """Return the objects matching ``key_filter``. The result is valid until ``exit_stack`` is closed."""


class TableStore(ObjectStore):
    """An object store backed by a table with ``object_key`` and ``content`` columns."""

    def __init__(self, df: DataFrame, location: str):
        self.spark = df.sparkSession
        self.location = location
        self._rows = df.select("object_key", "content")

    def listing(self) -> DataFrame:
        return self._rows.selectExpr(
            "object_key", "bigint(octet_length(content)) AS size_bytes"
        )

    def documents(self, key_filter: Column) -> DataFrame:
        return self._rows.where(key_filter)

    def objects(self, key_filter: Column, exit_stack: ExitStack) -> ObjectSet:
        return _TableObjectSet(self._rows.where(key_filter))


class _TableObjectSet(ObjectSet):
    def __init__(self, df: DataFrame):
        self._rows = df
        row_estimate = F.greatest(
            strict_csv.count_physical_lines("content") - 1, F.lit(0)
        ).alias("rows_loaded_estimate")
        self.measures = df.select(
            "object_key", F.sha2("content", 256).alias("sha256"), row_estimate
        )

    def records(self, selected_objects: DataFrame) -> DataFrame:
        return strict_csv.split_into_records(
            self._rows.join(broadcast_if_small(selected_objects), "object_key")
        )


class FileStore(ObjectStore):
    """An object store backed by the files under the given ``prefixes`` of a root folder (default: all subfolders).

    A Spark-style ``NAME.csv`` folder, containing part files with headers and a ``_SUCCESS`` marker, is treated as
    one object. Its checksum is the SHA-256 of its parts' sorted hex digests.
    """

    def __init__(
        self, spark: SparkSession, root: str, prefixes: Sequence[str] | None = None
    ):
        self.spark = spark
        self._storage = FileSystem(spark, root)
        self.location = self._storage.qualified(root)
        self._prefixes = prefixes

    def exists(self) -> bool:
        return self._storage.exists(self.location)

    def listing(self) -> DataFrame:
        return (
            self._parts()
            .groupBy("object_key")
            .agg(F.sum("size_bytes").alias("size_bytes"))
        )

    def documents(self, key_filter: Column) -> DataFrame:
        length_sql = f"IF(size_bytes <= {strict_csv.MAX_RECORD_BYTES}, size_bytes, NULL) AS length"
        byte_ranges = (
            self._parts()
            .where(key_filter)
            .selectExpr("object_key", "part", "0L AS start", length_sql)
        )
        # Repartition to separate listing from reading; a task doing both would need two Python workers at once.
        return _with_content(
            byte_ranges.repartition(_get_task_count(self.spark)), self.location
        )

    def objects(self, key_filter: Column, exit_stack: ExitStack) -> ObjectSet:
        return _FileObjectSet(
            self._parts().where(key_filter), self.location, exit_stack
        )

    def write(self, objects: DataFrame, tasks: int | None = None) -> None:
        """Write each ``content`` to a file at its ``object_key``. Cost is per file, so even small writes run in parallel."""
        files = objects.selectExpr("object_key AS part", "binary(content) AS content")
        repartitioned = files.repartition(
            _get_task_count(self.spark, at_most=tasks), "part"
        )
        written_files = repartitioned.mapInArrow(
            partial(task_files.write_files, self.location), "part string"
        )
        with with_defaults(
            written_files.sparkSession,
            {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)},
        ):
            written_files.write.format("noop").mode("append").save()

    def listed_once(self, exit_stack: ExitStack) -> FileListing:
        """Return a snapshot of the current file listing that can be reused until ``exit_stack`` is closed."""
        return FileListing(
            self.location,
            exit_stack.enter_context(temporarily_materialized(self._parts())),
        )

    def _parts(self) -> DataFrame:
        if self._prefixes is None:
            root_df = create_literal_df(self.spark, [(self.location,)], dict(root=TEXT))
            folders = root_df.mapInArrow(
                task_files.list_folders, "prefix string"
            ).repartition(_get_task_count(self.spark))
        elif self._prefixes:
            folders = create_literal_df(
                self.spark, zip(self._prefixes), dict(prefix=TEXT)
            )
        else:
            return create_empty_df(
                self.spark, dict(object_key=TEXT, part=TEXT, size_bytes=BIGINT)
            )
        return folders.mapInArrow(
            partial(task_files.list_files, self.location),
            from_arrow_schema(task_files.LISTING_SCHEMA),
        )


class FileListing(FileStore):
    """A file store backed by a listing snapshot. Files added after the snapshot are not visible."""

    def __init__(self, root: str, parts: DataFrame):
        super().__init__(parts.sparkSession, root)
        self._listed = parts

    def within(self, folders: DataFrame) -> FileListing:
        """Filter to the given batch folders, each a row with a ``prefix`` like ``SITE/AREA/batch_date=DAY``."""
        prefix = F.substring_index("part", "/", task_files.BATCH_FOLDER_DEPTH)
        is_in_folder = (prefix == folders["prefix"]) & (prefix != F.col("part"))
        return FileListing(
            self.location, self._listed.join(folders, is_in_folder, "left_semi")
        )

    def _parts(self) -> DataFrame:
        return self._listed


class _FileObjectSet(ObjectSet):
    """File-backed objects. One task hashes each file and finds record boundaries so it can be parsed in parallel."""

    def __init__(self, parts: DataFrame, root: str, exit_stack: ExitStack):
        compute_stats = partial(
            task_files.measure_files, root, BLOCK_BYTES, strict_csv.MAX_RECORD_BYTES
        )
        repartitioned = parts.repartition(_get_task_count(parts.sparkSession))
        file_stats = repartitioned.mapInArrow(
            compute_stats, from_arrow_schema(task_files.FILE_STATS_SCHEMA)
        )
        self._root = root
        self._parts = exit_stack.enter_context(temporarily_materialized(file_stats))
        multipart_checksum_sql = (
            "sha2(array_join(sort_array(collect_list(sha256)), ''), 256)"
        )
        self.measures = self._parts.groupBy("object_key").agg(
            F.expr(
                f"IF(every(part = object_key), max(sha256), {multipart_checksum_sql}) AS sha256"
            ),
            F.expr("sum(greatest(lines - 1, 0)) AS rows_loaded_estimate"),
        )

    def records(self, selected_objects: DataFrame) -> DataFrame:
        blocks = self._parts.select("object_key", "part", F.inline("blocks")).join(
            selected_objects, "object_key"
        )
        total_bytes = blocks.agg(F.sum("length")).first()[0] or 0
        num_tasks = max(
            math.ceil(total_bytes / BLOCK_BYTES / _BLOCKS_PER_TASK),
            _get_task_count(blocks.sparkSession, total_bytes // 2**18 + 1),
        )
        return strict_csv.split_into_records(
            _with_content(blocks.repartition(num_tasks), self._root), "first_record"
        )


def read_csv_file(spark: SparkSession, path: str, exit_stack: ExitStack) -> DataFrame:
    """Read a CSV file as ``record_no`` and ``record`` columns. The result is valid until ``exit_stack`` is closed."""
    fs = FileSystem(spark, path)
    root, _, name = fs.qualified(path).rpartition("/")
    columns = dict(object_key=TEXT, part=TEXT, size_bytes=BIGINT)
    listing = create_literal_df(spark, [(name, name, fs.total_bytes(path))], columns)
    return (
        _FileObjectSet(listing, root, exit_stack)
        .records(listing.select("object_key"))
        .drop("object_key")
    )


def _get_task_count(spark: SparkSession, at_most: int | None = None) -> int:
    return min(spark.sparkContext.defaultParallelism, at_most or math.inf)


def _with_content(byte_ranges: DataFrame, root: str) -> DataFrame:
    schema = to_struct_type(
        {field.name: field.dataType for field in byte_ranges.schema}
        | {"content": BINARY}
    )
    blocks = byte_ranges.mapInArrow(
        partial(task_files.read_blocks, root, BATCH_BYTES), schema
    )
    return blocks.drop("part", "start", "length").withColumn(
        "content", F.col("content").cast("string")
    )
