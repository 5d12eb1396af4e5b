"""Shared helpers for corpus operators: reading and normalizing document tables, and applying functions to text."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from starloom.llm.arrays import iter_text_slices

HOLDOUT_CONDITION = "crc32(CAST(doc_id AS STRING)) % 4 = 2"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the labels table, excluding the 25% holdout set."""
    labels_df = read_table(spark, data_dir, "labels")
    return labels_df.filter(f"NOT ({HOLDOUT_CONDITION})").select(
        "doc_id", F.col(label_col).alias("label")
    )


def text_as_utf8() -> Column:
    """Return ``text`` as valid UTF-8, mapping null to an empty string and invalid bytes to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_as_binary() -> Column:
    """Return ``text`` as binary, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda references it for every array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, overwriting columns with the same names."""
    name = unique_column_name(df, "fields")
    tmp_df = df.withColumn(name, struct)
    return tmp_df.withColumns(
        {field: tmp_df[name][field] for field in tmp_df.schema[name].dataType.names}
    ).drop(name)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: DataType | str, text: Column
) -> Column:
    """Apply ``func`` to small slices of a text column in an Arrow UDF. The column must not contain nulls."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                yield func(texts[text_slice])

    return F.arrow_udf(apply, return_type)(text)


def deduplicate_by_doc_id(docs: DataFrame, order_by: str = "text") -> DataFrame:
    """Keep the row with the greatest ``order_by`` value for each ``doc_id``, dropping rows with a null id.

    The id column is checked for duplicates first, to avoid shuffling the text when ids are already unique.
    """
    non_null_df = docs.filter("doc_id IS NOT NULL")
    if (
        non_null_df.select("doc_id")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return non_null_df
    struct_df = non_null_df.select(
        "doc_id", F.col(order_by).alias("rank"), F.struct("*").alias("row")
    )
    return (
        struct_df.groupBy("doc_id")
        .agg(F.expr("max_by(row, struct(rank, to_json(row))) AS row"))
        .select("row.*")
    )


def sample_labelled_rows(
    df: DataFrame, column: str, labels_df: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` labelled ids by hash, returning ``doc_id``, the given column and a 0/1 ``label``.

    Null labels are ignored, and conflicting labels for an id resolve to 1.
    """
    matched_df = labels_df.dropna(subset=["doc_id", "label"]).join(
        df.select("doc_id"), "doc_id", "left_semi"
    )
    merged_df = matched_df.groupBy("doc_id").agg(
        F.expr("max(INT(INT(label) > 0)) AS label")
    )
    sampled_df = merged_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return deduplicate_by_doc_id(df.select("doc_id", column), column).join(
        F.broadcast(sampled_df), "doc_id"
    )
