"""Window functions that stay parallel under key skew.

A window sends all rows of a key to one task, so these operators count rows per key first. Non-skewed keys use a
regular window. Skewed keys are range-partitioned into consecutive slices that are processed independently, and a
one-row summary per slice propagates the result across slice boundaries. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from starloom.operators.dedup import drop_null_keys
from starloom.operators.ordering import (
    SortOrder,
    sort_columns,
    sortable_struct,
    total_order,
)
from starloom.operators.sieve import find_candidate_duplicates
from starloom.sources.literals import create_literal_df
from starloom.sources.scratch import materialize

MAX_GROUP_ROWS = 100_000

# Slice at most this many of the largest keys, to bound the broadcast size. Any other key holds less than
# 1 / MAX_SLICED_KEYS of the rows, so a regular window distributes those well enough.
MAX_SLICED_KEYS = 10_000


def _split_skewed_keys(
    df: DataFrame, key_counts: DataFrame, threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed and skewed rows. The latter is None if no key's ``count`` exceeds ``threshold``."""
    largest_keys = (
        key_counts.filter(f"count > {threshold}").orderBy(F.desc("count")).drop("count")
    )
    key_rows = largest_keys.take(MAX_SLICED_KEYS)
    if not key_rows:
        return df, None
    skewed_keys = F.broadcast(
        create_literal_df(
            df.sparkSession,
            key_rows,
            {field.name: field.dataType for field in largest_keys.schema},
        )
    )
    return df.join(skewed_keys, skewed_keys.columns, "left_anti"), df.join(
        skewed_keys, skewed_keys.columns, "left_semi"
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _assign_range_slices(
    df: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Add ``_slice``, a range partition ID that increases with the sort order.

    Range boundaries are sampled, so the result is materialized to keep them stable. Each boundary splits at most one
    key, so a summary per key and slice has no more rows than the number of keys plus the number of boundaries.
    """
    partitioned = df.repartitionByRange(
        _get_shuffle_partitions(df), *keys, *sort_columns(order)
    )
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))


def _rank_in_slices(
    df: DataFrame, keys: Sequence[str], order: SortOrder, block_size: int
) -> DataFrame:
    # Range partitioning cannot split identical rows, so collapse them to one row with a count and explode it in blocks.
    sliced = _assign_range_slices(
        df.groupBy(*df.columns).agg(F.expr("count(*) AS _copies")), keys, order
    )
    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.sum("_copies").alias("_rows"))
        .withColumn("_before", F.sum("_rows").over(offset_window) - F.col("_rows"))
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*sort_columns(order))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.join(F.broadcast(offsets), [*keys, "_slice"])
        .withColumn(
            "_last", F.col("_before") + F.sum("_copies").over(cumulative_window)
        )
        .withColumn(
            "_first",
            F.expr(f"explode(sequence(_last - _copies + 1, _last, {block_size}))"),
        )
        .repartition(_get_shuffle_partitions(df), *keys, "_first")
        .withColumn(
            "rn",
            F.expr(
                f"explode(sequence(_first, least(_first + {block_size - 1}, _last)))"
            ),
        )
        .select(*df.columns, "rn")
    )


def rank_discarded_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder = (),
    max_group_rows: int | None = None,
) -> DataFrame:
    """Return all but the first row by ``order`` for each non-null key, with the row number ``rn`` starting at 2.

    Identical rows get different row numbers. Rows per key are always counted first: duplicates from a retry storm
    compress extremely well, so input size is not a reliable indicator of skew.
    """
    df = find_candidate_duplicates(drop_null_keys(df, keys), keys)
    order = total_order(df.columns, keys, order)
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy(*sort_columns(order)))
        .cast("long")
    )
    threshold = max_group_rows or MAX_GROUP_ROWS
    observation = Observation()
    key_counts = (
        df.groupBy(*keys)
        .count()
        .observe(observation, F.expr("coalesce(max(count), 0) AS largest"))
    )
    duplicate_keys = materialize(key_counts.filter("count > 1"))
    non_skewed, skewed = (
        _split_skewed_keys(df, duplicate_keys, threshold)
        if observation.get["largest"] > threshold
        else (df, None)
    )
    ranked = non_skewed.join(duplicate_keys, list(keys), "left_semi").select(
        *df.columns, row_number.alias("rn")
    )
    if skewed is not None:
        ranked = ranked.unionByName(_rank_in_slices(skewed, keys, order, threshold))
    return ranked.filter("rn > 1")


def with_previous_row(
    df: DataFrame,
    key_counts: DataFrame,
    order: SortOrder,
    columns: Sequence[str],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a ``previous`` struct with ``columns`` from the preceding row of the same key, or null for the first row.

    ``key_counts`` has the key columns and each key's row ``count``, or an upper bound on it. Callers can often get
    this far more cheaply than by evaluating ``df`` twice.
    """
    keys = key_counts.drop("count").columns
    order = total_order(columns, keys, order)
    values = F.struct(*columns)

    def lag_values(*partition_cols: str) -> Column:
        return F.lag(values).over(
            Window.partitionBy(*partition_cols).orderBy(*sort_columns(order))
        )

    non_skewed, skewed = _split_skewed_keys(df, key_counts, max_group_rows)
    lagged = non_skewed.withColumn("previous", lag_values(*keys))
    if skewed is None:
        return lagged
    sliced = _assign_range_slices(skewed, keys, order)
    boundary_values = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.max_by(values, sortable_struct(order)).alias("_last"))
        .select(
            *keys,
            "_slice",
            F.lag("_last")
            .over(Window.partitionBy(*keys).orderBy("_slice"))
            .alias("_handed"),
        )
    )
    return lagged.unionByName(
        sliced.join(F.broadcast(boundary_values), [*keys, "_slice"])
        .withColumn("previous", F.coalesce(lag_values(*keys, "_slice"), "_handed"))
        .drop("_slice", "_handed")
    )
