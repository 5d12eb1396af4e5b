"""Deduplication by business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.ordering import SortOrder, sortable_struct, total_order


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any key column."""
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder = (), **aggregates: Column
) -> DataFrame:
    """Keep the first row per non-null key by ``order_by``, adding any ``aggregates`` over all rows of that key.

    Uses an aggregation rather than a window: partial aggregation emits one candidate per key, so each task shuffles
    at most one row per key, regardless of the number of duplicates.
    """
    first_row = F.min(sortable_struct(total_order(df.columns, keys, order_by)))
    return (
        drop_null_keys(df, keys)
        .groupBy(*keys)
        .agg(
            first_row.alias("_best"),
            *[aggregate.alias(name) for name, aggregate in aggregates.items()],
        )
        .selectExpr(
            *[
                f"`{name}`" if name in keys else f"_best.`{name}`"
                for name in df.columns
            ],
            *aggregates,
        )
    )
