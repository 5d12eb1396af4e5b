"""A uniform shuffle into shards of exact sizes, without a global sort (Sanders, 1998; Gustedt, 2003).

Rows start in source partitions, and each shard is a sequence of segments of known sizes. In a uniform permutation, the
row counts sent from each partition to each segment follow a multivariate hypergeometric distribution, so that matrix
is sampled first. Every partition then permutes its rows and routes them according to its row of the matrix, and every
segment permutes the rows it receives.

For a stored table, source partitions are contiguous row ranges, so each row is shuffled once. An arbitrary DataFrame
has no stable row positions and is hash-partitioned first. Neither approach depends on Spark's input splits, and all
sampling is seeded, so a retried task sends the same rows to the same destinations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.sources.literals import collect_small, create_literal_df
from starloom.tables import BIGINT, TEXT

MAX_PARTITIONS = 2**20
MAX_FILES = 2**21


def draw_without_replacement(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return per-category counts for ``sample_size`` items drawn without replacement from the ``population`` counts.

    The sample is exact, even beyond NumPy's hypergeometric limit of a billion items. Each item is selected with equal
    probability, then any excess or shortfall is corrected in the same way. No step favours any item, so every subset
    of the requested size is equally likely.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


@dataclass(frozen=True)
class CommunicationMatrix:
    """Row counts sent from each partition to each segment. Never fully materialized: tasks sample only what they need."""

    partition_rows: np.ndarray
    segment_rows: np.ndarray
    seed: int

    def line(self, partition: int) -> np.ndarray:
        """Return the number of rows that ``partition`` sends to each segment.

        Bisects the partition range, sampling the lower half's per-segment counts at each step.
        """
        low = 0
        high = len(self.partition_rows)
        counts = self.segment_rows
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            lower = draw_without_replacement(
                rng, counts, self.partition_rows[low:middle].sum()
            )
            low, high, counts = (
                (low, middle, lower)
                if partition < middle
                else (middle, high, counts - lower)
            )
        return counts

    def segments(
        self, batches: Iterator[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.Array]:
        """Yield each row's destination segment, given its partition and its rank within that partition."""
        current_partition, bounds = None, None
        for partitions, ranks in batches:
            partitions = partitions.to_numpy()
            ranks = ranks.to_numpy()
            segment_ids = np.zeros(len(ranks), dtype=np.int64)
            for partition in np.unique(partitions).tolist():
                if partition != current_partition:
                    current_partition = partition
                    bounds = np.cumsum(self.line(partition))
                segment_ids[partitions == partition] = np.searchsorted(
                    bounds, ranks[partitions == partition]
                )
            yield pa.array(segment_ids)

    def permuted_segments(
        self, batches: Iterator[tuple[pa.Array, pa.Array]]
    ) -> Iterator[pa.Array]:
        """Randomly permute the ranks, then apply :meth:`segments`. Tasks sharing a partition use the same permutation."""

        @lru_cache(maxsize=2)
        def get_permutation(partition: int) -> np.ndarray:
            return (
                np.random.default_rng([self.seed, partition]).permutation(
                    self.partition_rows[partition]
                )
                + 1
            )

        def permute_ranks(
            partitions: pa.Array, ranks: pa.Array
        ) -> tuple[pa.Array, pa.Array]:
            partition_ids = partitions.to_numpy()
            positions = ranks.to_numpy() - 1
            for partition in np.unique(partition_ids).tolist():
                positions[partition_ids == partition] = get_permutation(partition)[
                    positions[partition_ids == partition]
                ]
            return partitions, pa.array(positions)

        yield from self.segments(permute_ranks(*batch) for batch in batches)


@dataclass(frozen=True)
class ShardAssigner:
    """Assigns rows to ``shards`` shards whose row counts differ by at most one; the first shards take the remainder.

    The work is spread over ``partitions`` segments, by default the session's shuffle partitions, however few shards
    there are. A DataFrame is first hashed into that many partitions on the ``keys`` that identify its rows. A stored
    table is split into ranges of ``run_rows`` rows, which bounds the size of the permutation a task holds in memory.
    """

    shards: int
    seed: int = 0
    keys: Sequence[str] = ("doc_id", "text")
    partitions: int | None = None
    run_rows: int = 2**20

    def __post_init__(self):
        if not 1 <= self.shards <= MAX_PARTITIONS or self.seed < 0:
            raise ValueError(
                f"Expected 1 to {MAX_PARTITIONS} shards and a seed that is not negative."
            )
        if self.run_rows < 1:
            raise ValueError("run_rows must be positive.")

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``shard`` and ``slot``, its contiguous zero-based position within the shard.

        Existing columns with those names are replaced. Null keys are allowed. Rows with duplicate keys get distinct
        positions, in unspecified relative order.
        """
        num_partitions = self._partitions(df.sparkSession)
        packed_df = df.drop("shard", "slot").select(
            F.struct("*").alias("row"),
            F.pmod(
                F.xxhash64(F.lit(self.seed), *self.keys), F.lit(num_partitions)
            ).alias("partition"),
            F.xxhash64(F.lit(self.seed), F.lit("order"), *self.keys).alias("order"),
        )
        partition_rows = np.zeros(num_partitions, dtype=np.int64)
        counts = packed_df.groupBy("partition").count().toArrow()
        partition_rows[counts["partition"].to_numpy()] = counts["count"].to_numpy()
        ranked_df = packed_df.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("partition").orderBy("order")),
        )
        return self._exchange(ranked_df, partition_rows, permute=False)

    def assign_table(
        self, spark: SparkSession, path: str, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Like :meth:`assign`, but read the given ``columns`` of a Parquet table and use a single shuffle.

        Rows are identified by their position in the files, sorted by path. Row contents are not used, so nulls and
        duplicates cannot cause skew. Tables with more than ``MAX_FILES`` files are rejected.
        """
        table_df = spark.read.parquet(path)
        metadata = table_df.metadataColumn("_metadata")
        escaped_names = [
            name.replace("`", "``")
            for name in table_df.select(*columns).drop("shard", "slot").columns
        ]
        packed_df = table_df.select(
            F.struct(*(f"`{name}`" for name in escaped_names)).alias("row"),
            metadata["file_path"].alias("file"),
            metadata["row_index"].alias("index"),
        )
        rows_per_file = dict(
            sorted(collect_small(packed_df.groupBy("file").count(), "files", MAX_FILES))
        )
        *offsets, total = accumulate(rows_per_file.values(), initial=0)
        offsets_df = create_literal_df(
            spark,
            zip(rows_per_file, offsets, strict=True),
            dict(file=TEXT, first=BIGINT),
        )
        ranked_df = packed_df.join(F.broadcast(offsets_df), "file").selectExpr(
            "row",
            f"(first + index) DIV {self.run_rows} AS partition",
            f"(first + index) % {self.run_rows} + 1 AS rank",
        )
        return self._exchange(
            ranked_df,
            np.diff(np.arange(0, total, self.run_rows), append=total),
            permute=True,
        )

    def _partitions(self, spark: SparkSession) -> int:
        return min(
            self.partitions or int(spark.conf.get("spark.sql.shuffle.partitions")),
            MAX_PARTITIONS,
        )

    def _exchange(
        self, ranked_df: DataFrame, partition_rows: np.ndarray, permute: bool
    ) -> DataFrame:
        """Route each ``row`` to a segment by its ``partition`` and one-based ``rank``, then permute each segment."""
        # Segment k belongs to shard k mod shards, and the first ``remainder`` segments hold one extra row.
        num_segments = self.shards * math.ceil(
            self._partitions(ranked_df.sparkSession) / self.shards
        )
        base_size, remainder = divmod(int(partition_rows.sum()), num_segments)
        matrix = CommunicationMatrix(
            partition_rows, base_size + (np.arange(num_segments) < remainder), self.seed
        )
        segment_udf = F.arrow_udf(
            matrix.permuted_segments if permute else matrix.segments, "bigint"
        )

        routed_df = ranked_df.withColumn("segment", segment_udf("partition", "rank"))
        segment_window = Window.partitionBy("segment").orderBy(
            F.xxhash64(F.lit(self.seed), "partition", "rank"), "partition", "rank"
        )
        shard = f"segment % {self.shards}"
        num_preceding = f"segment DIV {self.shards}"
        num_larger = f"({remainder + self.shards - 1} - {shard}) DIV {self.shards}"
        first_slot = F.expr(
            f"{base_size}L * ({num_preceding}) + least({num_preceding}, {num_larger})"
        )
        slot = first_slot + F.row_number().over(segment_window) - 1
        return routed_df.select(
            "row.*", F.expr(f"INT({shard}) AS shard"), slot.alias("slot")
        )

    def write(self, df: DataFrame, path: str) -> None:
        """Shard the rows with :meth:`assign` and write them with :func:`write_shards`."""
        write_shards(self.assign(df), path)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet files to new ``shard=N`` partition directories, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
