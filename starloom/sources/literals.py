"""Helpers for converting small datasets between Python objects and Spark."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from starloom.errors import SizeLimitExceededError
from starloom.tables import Columns, to_struct_type

SMALL_TABLE_ROWS = 100_000


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    select_list = ", ".join(
        f"CAST(NULL AS {dtype.simpleString()}) AS `{name}`"
        for name, dtype in columns.items()
    )
    return spark.sql(f"SELECT {select_list} LIMIT 0")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow so that the plan needs no Python workers."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    if not records:
        return create_empty_df(spark, columns)
    return spark.createDataFrame(pa.Table.from_pylist(records), to_struct_type(columns))


def literal_array(values: Iterable, element_type: DataType) -> Column:
    """Build a constant array of scalars or structs (given as dicts). JSON encoding keeps it to a single plan node."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), ArrayType(element_type)
    )


def collect_small(
    df: DataFrame, description: str, limit: int = SMALL_TABLE_ROWS
) -> list[Row]:
    """Collect a DataFrame expected to be small. Raise an error instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitExceededError(f"Expected at most {limit} {description}.")
    return rows


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the sorted, distinct non-null values of a low-cardinality column, such as a date or shard number."""
    distinct_df = df.select(column).dropna().distinct()
    return sorted(row[0] for row in collect_small(distinct_df, f"values of {column}"))
