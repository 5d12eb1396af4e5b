"""Joins between a large, possibly skewed table and a lookup table with few rows per key.

Spark broadcasts the lookup side if it is under the session's broadcast threshold. Otherwise it shuffles both sides and
splits skewed partitions across several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import estimate_size_bytes, is_estimated_small

# At this limit, packed ids and their surrogate keys use about 100 MB of executor memory.
MAX_BROADCAST_KEYS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table's estimated size is small; otherwise leave it to be shuffled.

    Use for joins that would shuffle a large table on a low-cardinality key if automatic broadcasts were disabled.
    """
    return F.broadcast(df) if is_estimated_small(df) else df


def broadcast_keys_if_small(key_lookup: DataFrame) -> DataFrame:
    """Broadcast a lookup of packed ids and surrogate keys, unless it has too many rows or broadcasts are disabled.

    Counts the rows because Spark estimates 100 bytes per packed id and would fall back to a shuffle far too early.
    A table under the session's threshold needs neither the count nor the hint, and is left to Spark.
    """
    threshold = key_lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    exceeds_threshold = 0 <= threshold < estimate_size_bytes(key_lookup)
    return (
        F.broadcast(key_lookup)
        if exceeds_threshold and key_lookup.count() <= MAX_BROADCAST_KEYS
        else key_lookup
    )


def prepare_for_skew_join(df: DataFrame, key: str) -> DataFrame:
    """Return the same rows with a plan that lets adaptive query execution (AQE) split a skewed join on ``key``.

    Spark splits a skewed partition only if both join inputs come directly from a shuffle. An input that was just
    aggregated or windowed by the key would reuse its partitioning instead, leaving the hot key in a single task.
    Regenerating the key forces Spark to reshuffle that smaller side.
    """
    return df.withColumn(key, F.expr(f"explode(array(`{key}`))"))


def skew_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join ``df`` to ``lookup``, allowing hot keys in ``df`` to be split across tasks."""
    join_keys = [on] if isinstance(on, str) else list(on)
    return df.join(prepare_for_skew_join(lookup, join_keys[0]), join_keys, how)


def find_orphans(
    df: DataFrame, parents: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Return the rows whose foreign key is non-null but has no match in ``parents``."""
    join_keys = [on] if isinstance(on, str) else list(on)
    return skew_join(
        df.dropna(subset=join_keys),
        parents.select(*join_keys).distinct(),
        join_keys,
        "left_anti",
    ).select(*df.columns)


def with_match_flag(
    df: DataFrame, parents: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``parents``."""
    parent_keys = parents.select(key).distinct().withColumn(flag_col, F.lit(True))
    return skew_join(df, parent_keys, key).select(
        *df.columns, F.expr(f"`{flag_col}` IS NOT NULL AS `{flag_col}`")
    )


def drop_orphans(df: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key has no match in ``parents``. Null keys are kept, as the foreign key is optional."""
    return (
        with_match_flag(df, parents, key, "_known")
        .filter(f"_known OR `{key}` IS NULL")
        .drop("_known")
    )
