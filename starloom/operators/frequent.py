"""Heavy-hitter detection without counting every distinct value."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

# Hash buckets per possible heavy hitter. At most one in this many buckets can then reach the threshold.
_SPARSENESS = 32


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Find the non-null values of string columns that occur in at least a ``min_support`` fraction of the rows.

    Returns ``column_name``, ``value`` and the exact counts ``rows`` and ``total_rows``. The first pass counts a fixed
    number of hash buckets per column; a frequent value always falls in a frequent bucket. The second pass counts only
    the values in those buckets, so few rare values are shuffled. Neither pass narrows the scan or ends in a single task.
    """

    def filter_frequent(groups: GroupedData) -> DataFrame:
        counts = groups.agg(F.count("*").alias("rows")).withColumn(
            "total_rows", df.agg(F.count("*")).scalar()
        )
        return counts.filter(
            f"rows >= total_rows * CAST('{min_support}' AS DECIMAL(12, 11))"
        )

    values = df.unpivot([], list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    bucketed = values.withColumn(
        "bucket",
        F.pmod(F.xxhash64("value"), F.lit(math.ceil(_SPARSENESS / min_support))),
    )
    # At most 1 / min_support buckets per column, regardless of table size.
    frequent_buckets = filter_frequent(
        bucketed.groupBy("column_name", "bucket")
    ).select("column_name", "bucket")
    return filter_frequent(
        bucketed.join(
            F.broadcast(frequent_buckets), frequent_buckets.columns, "left_semi"
        ).groupBy("column_name", "value")
    )
