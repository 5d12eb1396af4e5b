"""Parquet tables with atomic multi-table commits.

This is the write-then-publish pattern. A job writes new folders next to the existing ones and never modifies a file.
It then commits by creating a small, numbered release file that lists the folders of every table. Readers use the
latest release, so a job that fails before committing leaves no visible changes. A warehouse has one writer at a time.

    ROOT/_releases/0000000007.json
    ROOT/dw/fact_feature_usage/write=w3f.../date_id=20260107/part-....parquet
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.errors import WriteConflictError
from starloom.functions.ids import id_columns, pack_ids, unpack_ids
from starloom.session import is_estimated_small, with_defaults
from starloom.sources.files import FileSystem
from starloom.sources.literals import collect_distinct_values, create_empty_df
from starloom.sources.scratch import get_parquet_codec, create_scratch_folder
from starloom.tables import Columns, Table, to_struct_type

_FOLDERS_PER_LISTING_TASK = 32
_TASKS_PER_SMALL_WRITE = 8
_MIN_ROWS_PER_FILE = 5_000

# In a shuffle-free write, each task sorts its input by partition. This split size keeps that sort in memory.
_SORT_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "64m"}

# Active writer per warehouse root: the draft of the job in this application that started writing first.
_WRITERS: dict[str, Draft] = {}


@dataclass(frozen=True, eq=False)
class _TableManifest:
    """Metadata for one table in a release."""

    schema: dict
    partition: str | None
    folders: Collection[str] = ()
    adopted: str | None = None
    retired_from_adopted: Collection[str] = ()

    @cached_property
    def columns(self) -> Columns:
        return {
            field.name: field.dataType for field in StructType.fromJson(self.schema)
        }


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def cluster_by_partition(df: DataFrame, partition_col: str) -> DataFrame:
    """Shuffle rows by the partition column so that each partition is written as a few large files."""
    if is_estimated_small(df):
        # File creation dominates the cost of a small write, and a rebalance would run it all in a single task.
        return df.repartition(_TASKS_PER_SMALL_WRITE, partition_col)
    # A rebalance splits a skewed partition across several tasks.
    return unpack_ids(pack_ids(df).hint("rebalance", partition_col), id_columns(df))


def split_by_shuffle_need(
    df: DataFrame, partition_col: str
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows that need :func:`cluster_by_partition`, and the already clustered rows (or None).

    A partition counts as clustered if it produces reasonably sized files without a shuffle. Large inputs are scanned
    an extra time to measure their distribution, so they should be materialized.
    """
    if is_estimated_small(df):
        return df, None
    rows_per_file = (
        df.select(partition_col, F.spark_partition_id().alias("_task"))
        .groupBy(partition_col, "_task")
        .count()
    )
    avg_rows_per_file = (
        rows_per_file.dropna().groupBy(partition_col).agg(F.avg("count").alias("_rows"))
    )
    clustered_partitions = collect_distinct_values(
        avg_rows_per_file.filter(f"_rows >= {_MIN_ROWS_PER_FILE}"), partition_col
    )
    if not clustered_partitions:
        return df, None
    is_clustered = F.col(partition_col).isin(clustered_partitions)
    return df.filter(~is_clustered | F.isnull(partition_col)), df.filter(is_clustered)


class Release:
    """A snapshot of the warehouse at one commit. Reads are consistent and unaffected by later commits.

    ``marks`` holds counters that must be committed atomically with the tables, such as a stream's position.
    """

    def __init__(self, spark: SparkSession, root: str, version: int, manifest: dict):
        self.spark = spark
        self.root = root
        self.number = version
        self.marks: dict[str, int] = dict(manifest["marks"])
        self._tables = {
            name: _TableManifest(**entry) for name, entry in manifest["tables"].items()
        }
        self._scans: dict[_TableManifest, DataFrame] = {}

    def tables(self) -> list[Table]:
        return [
            Table(name, manifest.columns, manifest.partition)
            for name, manifest in self._tables.items()
        ]

    def parts(self, table: Table) -> dict[str, str | None]:
        """Map each entry in a table's manifest to its partition value, or to None if it covers the whole table."""
        manifest = self._tables.get(table.name, _TableManifest({}, None))
        parts = {
            folder: _parse_partition_value(folder) if table.partition else None
            for folder in manifest.folders
        }
        if manifest.adopted:
            parts |= {manifest.adopted: None} | {
                f"without {value}": value for value in manifest.retired_from_adopted
            }
        return parts

    def read(
        self, table: Table | str, partitions: Collection | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to the given partitions. A declared table that was never written is empty."""
        name = table if isinstance(table, str) else table.name
        if isinstance(table, Table) and name not in self._tables:
            return create_empty_df(self.spark, table.columns)
        manifest = self._tables[name]
        if partitions is not None:
            return self._scan(name, manifest, {str(value) for value in partitions})
        if manifest not in self._scans:
            self._scans[manifest] = self._scan(name, manifest, None)
        return self._scans[manifest]

    def filed_and_adopted(
        self, table: Table, partitions: Collection
    ) -> tuple[DataFrame, DataFrame]:
        """Read the given partitions as two DataFrames: rows in partition folders, and rows in adopted external data."""
        manifest = self._tables[table.name]
        partition_values = {str(value) for value in partitions}
        partitioned = replace(manifest, adopted=None)
        adopted = replace(manifest, folders=())
        return self._scan(table.name, partitioned, partition_values), self._scan(
            table.name, adopted, partition_values
        )

    def create_views(self) -> None:
        """Expose every table to Spark SQL as a temporary view; ``dw.dim_user`` becomes ``dw_dim_user``."""
        for name in self._tables:
            self.read(name).createOrReplaceTempView(name.replace(".", "_"))

    def _location(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def _scan(
        self, name: str, manifest: _TableManifest, partition_values: set[str] | None
    ) -> DataFrame:
        folders_by_location = defaultdict(list)
        for folder in manifest.folders:
            if (
                partition_values is None
                or _parse_partition_value(folder) in partition_values
            ):
                source_location, separator, suffix = folder.rpartition("write=")
                folders_by_location[
                    source_location.rstrip("/") or self._location(name)
                ].append(separator + suffix)
        dfs = [
            self._read_folders(location, manifest, folders)
            for location, folders in folders_by_location.items()
        ]
        if manifest.adopted:
            dfs.append(self._read_adopted(manifest, partition_values))
        if not dfs:
            return create_empty_df(self.spark, manifest.columns)
        return reduce(
            DataFrame.union, [df.to(to_struct_type(manifest.columns)) for df in dfs]
        )

    def _read_folders(
        self, location: str, manifest: _TableManifest, folders: list[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(to_struct_type(manifest.columns)).option(
            "basePath", location
        )
        listing_conf = {}
        if len(folders) > _FOLDERS_PER_LISTING_TASK:
            # By default Spark would start one listing task per folder.
            num_tasks = len(folders) // _FOLDERS_PER_LISTING_TASK + 1
            listing_conf["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = (
                str(num_tasks)
            )
        with with_defaults(self.spark, listing_conf):
            return reader.parquet(*[f"{location}/{folder}" for folder in folders])

    def _read_adopted(
        self, manifest: _TableManifest, partition_values: set[str] | None
    ) -> DataFrame:
        df = self.spark.read.schema(to_struct_type(manifest.columns)).parquet(
            manifest.adopted
        )

        def build_partition_filter(values: Collection[str]) -> str:
            data_type = manifest.columns[manifest.partition].simpleString()
            literals = ", ".join(
                f"CAST('{value}' AS {data_type})" for value in sorted(values)
            )
            return f"`{manifest.partition}` IN ({literals})" if values else "false"

        if manifest.retired_from_adopted:
            df = df.filter(
                f"({build_partition_filter(manifest.retired_from_adopted)}) IS NOT TRUE"
            )
        return (
            df
            if partition_values is None
            else df.filter(build_partition_filter(partition_values))
        )


class Draft(Release):
    """Uncommitted changes on top of a release. A draft reads its own writes and accepts writes from multiple threads."""

    def __init__(self, spark: SparkSession, root: str, version: int, manifest: dict):
        super().__init__(spark, root, version, manifest)
        self._base = manifest
        self._lock = threading.RLock()

    def declare(self, table: Table) -> None:
        """Create the table, or add missing columns if it already exists. New columns are null in existing rows."""
        with self._lock:
            manifest = self._tables.get(
                table.name, _TableManifest(table.schema.jsonValue(), table.partition)
            )
            columns = dict(manifest.columns)
            for name, data_type in table.columns.items():
                if columns.setdefault(name, data_type) != data_type:
                    raise WriteConflictError(
                        f"{table.name}.{name} is stored as {columns[name].simpleString()}."
                    )
            if manifest.partition != table.partition:
                raise WriteConflictError(
                    f"{table.name} is filed by {manifest.partition}."
                )
            self._tables[table.name] = replace(
                manifest, schema=to_struct_type(columns).jsonValue()
            )

    def adopt(self, table: Table, path: str) -> None:
        """Register external Parquet data as a table's initial contents, without copying or ever modifying it."""
        with self._lock:
            self.declare(table)
            manifest = self._tables[table.name]
            if manifest.folders or manifest.adopted:
                raise WriteConflictError(f"{table.name} already has contents.")
            self._tables[table.name] = replace(manifest, adopted=path)

    def borrow(self, table: Table, source: Release) -> None:
        """Shallow-clone a table from another warehouse. Like :meth:`adopt`, this copies no data."""
        if manifest := source._tables.get(table.name):
            location = source._location(table.name)
            folders = [
                f"{location}/{name}" if name.startswith("write=") else name
                for name in manifest.folders
            ]
            self._tables[table.name] = replace(manifest, folders=folders)

    def append(
        self,
        table: Table,
        df: DataFrame,
        retiring: Collection = (),
        filed: DataFrame | None = None,
    ) -> int:
        """Append rows, dropping the existing data in the ``retiring`` partitions. Return the number of rows written.

        ``filed`` holds additional rows that are already clustered by partition, so they are written without a shuffle.
        """
        new_folders, row_count = self._write(table, df, filed)
        dropped_partitions = {str(value) for value in retiring}
        with self._lock:
            manifest = self._tables[table.name]
            retained_folders = [
                folder
                for folder in manifest.folders
                if _parse_partition_value(folder) not in dropped_partitions
            ]
            excluded = (
                sorted(dropped_partitions.union(manifest.retired_from_adopted))
                if manifest.adopted
                else ()
            )
            self._tables[table.name] = replace(
                manifest,
                folders=retained_folders + new_folders,
                retired_from_adopted=excluded,
            )
        return row_count

    def replace(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table with ``df``, which may be derived from that table. Return the number of rows written."""
        new_folders, row_count = self._write(table, df)
        with self._lock:
            self._tables[table.name] = _TableManifest(
                self._tables[table.name].schema, table.partition, new_folders
            )
        return row_count

    def written(self, table: Table) -> DataFrame:
        """Read the rows in the folders that this draft has added to a table."""
        base_folders = set(self._base["tables"].get(table.name, {}).get("folders", ()))
        new_folders = [
            folder
            for folder in self._tables[table.name].folders
            if folder not in base_folders
        ]
        return self._scan(
            table.name,
            replace(self._tables[table.name], folders=new_folders, adopted=None),
            None,
        )

    def document(self) -> dict:
        """Return the release manifest to write when this draft is published."""
        return {
            "marks": self.marks,
            "tables": {
                name: asdict(manifest) for name, manifest in self._tables.items()
            },
        }

    def has_changes(self) -> bool:
        return self.document() != self._base

    def _write(
        self, table: Table, df: DataFrame, filed: DataFrame | None = None
    ) -> tuple[list[str], int]:
        self.declare(table)
        if (
            missing_cols := self._tables[table.name].columns.keys()
            - table.columns.keys()
        ):
            raise WriteConflictError(
                f"{table.name} has columns that this job would wipe: {', '.join(sorted(missing_cols))}."
            )
        folder = f"write=w{uuid.uuid4().hex}"
        path = f"{self._location(table.name)}/{folder}"
        cast_exprs = [
            f"CAST(`{name}` AS {data_type.simpleString()})"
            for name, data_type in table.columns.items()
        ]
        df = df.selectExpr(*cast_exprs)
        if table.partition:
            df = cluster_by_partition(df, table.partition)
        if filed is not None:
            df = df.union(filed.selectExpr(*cast_exprs))
        observation = Observation()
        writer = df.observe(observation, F.expr("count(*) AS rows")).write
        with with_defaults(self.spark, {} if filed is None else _SORT_SPLIT_SETTINGS):
            writer.parquet(
                path,
                partitionBy=table.partition,
                compression=get_parquet_codec(self.spark),
            )
        row_count = observation.get["rows"]
        if not table.partition:
            return [folder] if row_count else [], row_count
        partitions = FileSystem(self.spark, path).names(f"{path}/{table.partition}=*")
        return [f"{folder}/{name}" for name in partitions], row_count


class Warehouse:
    """A set of tables stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space. It lasts until the application ends."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def latest(self) -> Release:
        """Return the latest release. Its number is 0 if nothing has been published yet."""
        version = self._newest_number()
        return Release(self.spark, self.root, version, self._document(version))

    def read(self, table: Table | str) -> DataFrame:
        """Read a table from the latest release. Use :meth:`latest` for consistent reads across tables."""
        return self.latest().read(table)

    def draft(self) -> Draft:
        version = self._newest_number()
        return Draft(self.spark, self.root, version, self._document(version))

    def publish(self, draft: Draft) -> None:
        """Commit the draft atomically. Raise ``WriteConflictError`` if it overlaps with an earlier writer."""
        if not draft.has_changes():
            return
        if (
            _WRITERS.get(self.root, draft) is not draft
            or self._newest_number() != draft.number
        ):
            raise WriteConflictError(
                f"Another job is writing to {self.root}, or has done so since this one began."
            )
        self._files.create_text(
            self._release_file(draft.number + 1), json.dumps(draft.document())
        )

    @contextmanager
    def changes(self) -> Iterator[Draft]:
        """Yield a draft and publish it if the ``with`` block exits without an error."""
        draft = self.draft()
        is_first_writer = _WRITERS.setdefault(self.root, draft) is draft
        try:
            yield draft
            self.publish(draft)
        finally:
            if is_first_writer:
                del _WRITERS[self.root]

    def _release_file(self, version: int) -> str:
        return f"{self.root}/_releases/{version:010d}.json"

    def _newest_number(self) -> int:
        name = self._files.last_name(f"{self.root}/_releases/[0-9]*.json")
        return int(name.removesuffix(".json")) if name else 0

    def _document(self, version: int) -> dict:
        return (
            json.loads(self._files.read_text(self._release_file(version)))
            if version
            else {"marks": {}, "tables": {}}
        )
