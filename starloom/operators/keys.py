"""Surrogate key generation without a global sequence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import shard_id
from starloom.operators.joins import broadcast_if_small
from starloom.sources.literals import collect_small, create_literal_df
from starloom.tables import BIGINT

NUM_KEY_BUCKETS = 4096


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum key in use, or 0 if there are no positive keys."""
    return df.selectExpr(f"greatest(max(`{key_col}`), 0)").first()[0]


def assign_keys(
    df: DataFrame,
    key_col: str,
    business_keys: Sequence[str],
    offset: int,
    generation: str | None = None,
) -> DataFrame:
    """Assign unique integer surrogate keys greater than ``offset``. Rows must be unique by ``business_keys``.

    Rows are hashed into buckets that are numbered independently, and bucket ``i`` uses every ``NUM_KEY_BUCKETS``-th
    key starting at ``offset + i + 1``. This leaves gaps but avoids a global sort. The keys depend only on the set of
    input rows, so they are deterministic across task retries.

    ``generation`` names a non-null, low-cardinality column, such as a batch date. If given, earlier generations get
    smaller keys, which stay stable when a later generation is added.
    """
    bucketed = df.withColumn("_lane", shard_id(business_keys, NUM_KEY_BUCKETS))
    if generation is None:
        with_offsets = bucketed.withColumn("_after", F.lit(offset))
    else:
        with_offsets = bucketed.join(
            broadcast_if_small(
                _compute_generation_offsets(bucketed, generation, offset)
            ),
            generation,
        )
    row_idx = (
        F.row_number()
        .over(Window.partitionBy("_lane", "_after").orderBy(*business_keys))
        .cast("long")
        - 1
    )
    return with_offsets.select(
        *df.columns,
        (row_idx * NUM_KEY_BUCKETS + F.col("_lane") + F.col("_after") + 1).alias(
            key_col
        ),
    )


def _compute_generation_offsets(
    bucketed: DataFrame, generation: str, offset: int
) -> DataFrame:
    """Compute each generation's key offset (``_after``), reserving a key range sized by its largest bucket."""
    max_bucket_sizes = (
        bucketed.groupBy(generation, "_lane")
        .count()
        .groupBy(generation)
        .agg(F.max("count"))
    )
    offsets = []
    for value, max_bucket_size in sorted(
        collect_small(max_bucket_sizes, "generations")
    ):
        offsets.append((value, offset))
        offset += max_bucket_size * NUM_KEY_BUCKETS
    return create_literal_df(
        bucketed.sparkSession,
        offsets,
        {generation: bucketed.schema[generation].dataType, "_after": BIGINT},
    )
