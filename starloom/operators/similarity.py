"""Fuzzy matching and co-occurrence counting without a cross join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import skew_join


def _build_deletion_signatures(
    df: DataFrame, text_col: str, digest_col: str
) -> DataFrame:
    """Return hashes of each string and of its single-character deletions, alongside ``digest_col``."""
    deletion_positions = df.withColumn(
        "_cut", F.expr(f"explode(sequence(1, length(`{text_col}`) + 1))")
    )
    return deletion_positions.select(
        digest_col,
        F.xxhash64(F.overlay(text_col, F.lit(""), "_cut", 1)).alias("_signature"),
    ).distinct()


def _hash_distinct_texts(df: DataFrame, text_col: str, digest_col: str) -> DataFrame:
    return (
        df.select(text_col)
        .dropna()
        .distinct()
        .withColumn(digest_col, F.unhex(F.sha2(text_col, 256)))
    )


def find_pairs_within_one_edit(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return all distinct pairs of strings, one from each side, with a Levenshtein ``distance`` of at most 1.

    Two such strings can always be made equal by deleting at most one character from each (symmetric delete). Using
    deletion signatures as the join key makes the join scale with the number of near matches rather than all pairs.
    That join shuffles only hashes, and the strings are joined back to the resulting candidate pairs.
    """
    left = _hash_distinct_texts(left, left_col, "_left")
    right = _hash_distinct_texts(right, right_col, "_right")
    candidates = _build_deletion_signatures(left, left_col, "_left").join(
        _build_deletion_signatures(right, right_col, "_right"), "_signature"
    )
    matched = skew_join(
        skew_join(candidates.select("_left", "_right").distinct(), left, "_left"),
        right,
        "_right",
    )
    pairs = matched.select(left_col, right_col)
    return pairs.withColumn("distance", F.levenshtein(left_col, right_col, 1)).filter(
        "distance >= 0"
    )


def count_co_occurrences(
    memberships: DataFrame, group_col: str, item_col: str
) -> DataFrame:
    """Return item pairs (``item_a <= item_b``) with the number of ``groups`` that contain both.

    An item paired with itself gives that item's group count, and a pair of nulls gives the total number of groups.

    Intended for low-cardinality string items, which also bounds the size of each group's set. Instead of generating
    pairs per group, each task multiplies the incidence matrix of a batch of groups by its transpose and emits the sums.
    """

    def count_batch_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            item_sets = batch.column("items")
            items = item_sets.flatten().dictionary_encode()
            incidence = np.zeros((batch.num_rows, len(items.dictionary)))
            incidence[
                item_sets.value_parent_indices().to_numpy(), items.indices.to_numpy()
            ] = 1
            pair_counts = (incidence.T @ incidence).astype(np.int64)
            row_idx, col_idx = np.nonzero(np.triu(pair_counts))
            columns = [
                items.dictionary.take(row_idx),
                items.dictionary.take(col_idx),
                pa.array(pair_counts[row_idx, col_idx]),
            ]
            pairs = pa.record_batch(columns, names=["one", "other", "groups"])
            yield pairs
            yield pa.record_batch(
                [[None], [None], [batch.num_rows]], schema=pairs.schema
            )

    return (
        memberships.groupBy(group_col)
        .agg(F.collect_set(item_col).alias("items"))
        .select("items")
        .mapInArrow(count_batch_pairs, "one STRING, other STRING, groups BIGINT")
        .groupBy(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
        .agg(F.sum("groups").alias("groups"))
    )
