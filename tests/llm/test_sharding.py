import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.llm.sharding import (
    CommunicationMatrix,
    ShardAssigner,
    draw_without_replacement,
)
from tests.helpers import get_executed_plan, settings
from tests.llm.texts import documents, with_conflicting_columns


def collect_shard_assignments(result):
    return sorted((row.shard, row.slot, row.doc_id) for row in result.collect())


@pytest.mark.parametrize(
    "rows, shards, partitions",
    [(1003, 16, 50), (1000, 3, 7), (5, 16, 4), (0, 4, 4), (9, 1, 1)],
)
def test_shard_sizes_are_exact_and_slots_are_contiguous(
    spark, rows, shards, partitions
):
    assignments = collect_shard_assignments(
        ShardAssigner(shards, partitions=partitions).assign(
            documents(spark, ["same"] * rows)
        )
    )
    assert [assignment[:2] for assignment in assignments] == sorted(
        (i % shards, i // shards) for i in range(rows)
    )
    assert sorted(assignment[2] for assignment in assignments) == list(range(rows))


def test_assignment_depends_on_seed_but_not_input_partitioning(spark):
    docs = documents(spark, ["text"] * 4000)
    result = ShardAssigner(4).assign(docs)
    baseline = collect_shard_assignments(result)
    assert (
        baseline
        == collect_shard_assignments(ShardAssigner(4).assign(docs.repartition(5)))
        != collect_shard_assignments(ShardAssigner(4, seed=1).assign(docs))
    )
    assert "SinglePartition" not in get_executed_plan(result)
    bin_counts = Counter(
        (shard, slot // 250, doc_id // 1000) for shard, slot, doc_id in baseline
    )
    assert (
        sum((count - 62.5) ** 2 / 62.5 for count in bin_counts.values()) < 90
        and len(bin_counts) == 64
    )


def test_communication_matrix_matches_marginals_and_hypergeometric_distribution():
    partition_sizes = np.array([5, 0, 3, 4])
    segment_sizes = np.array([4, 4, 4])
    corner_counts = Counter()
    for seed in range(1500):
        matrix = np.array(
            [
                CommunicationMatrix(partition_sizes, segment_sizes, seed).line(i)
                for i in range(4)
            ]
        )
        assert (matrix.sum(axis=1) == partition_sizes).all() and (
            matrix.sum(axis=0) == segment_sizes
        ).all()
        corner_counts[matrix[3, 0]] += 1
    for count in range(5):
        expected_probability = (
            math.comb(4, count) * math.comb(8, 4 - count) / math.comb(12, 4)
        )
        assert corner_counts[count] / 1500 == pytest.approx(
            expected_probability, abs=0.035
        )


def test_draw_without_replacement_handles_a_trillion_items():
    sample_counts = draw_without_replacement(
        np.random.default_rng(0), np.array([6, 4]) * 10**11, 5 * 10**11
    )
    assert sample_counts.sum() == 5 * 10**11 and sample_counts[0] == pytest.approx(
        3e11, rel=1e-5
    )


def test_write_preserves_edge_case_rows(spark, tmp_path):
    docs = documents(
        spark,
        [None, None, "", "x" * 3_000_000, "a", "a"],
        doc_id=[None, None, 1, 2, 3, 3],
    )
    ShardAssigner(3).write(
        with_conflicting_columns(docs, "shard", "slot"), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.select("shard", "slot", "row").collect()) == [
        (n // 2, n % 2, "extra") for n in range(6)
    ]
    assert written_df.agg(F.sum(F.length("text"))).first()[0] == 3_000_002


def test_assign_table_shuffles_once_and_is_independent_of_file_layout(spark, tmp_path):
    table = pa.table({"doc_id": range(1003), "text": ["copy"] * 1003})
    for name, step in (("whole", 1003), ("parts", 90)):
        (tmp_path / name).mkdir()
        for start in range(0, 1003, step):
            pq.write_table(
                table[start : start + step],
                tmp_path / name / f"{start:04d}.parquet",
                row_group_size=40,
            )
    assigner = ShardAssigner(shards=5, partitions=12, run_rows=64)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        one_file_df, multi_file_df = (
            assigner.assign_table(spark, str(tmp_path / name))
            for name in ("whole", "parts")
        )
        rows = sorted(one_file_df.collect())
    assert rows == sorted(multi_file_df.collect()) and [
        row.doc_id for row in rows
    ] == list(range(1003))
    expected_slots = [
        (shard, slot) for shard in range(5) for slot in range(200 + (shard < 3))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots
    assert (
        get_executed_plan(multi_file_df)
        .partition("Initial Plan")[0]
        .count("Exchange hashpartitioning")
        == 1
    )
    # About one in five adjacent row pairs share a shard, and slots are uncorrelated with input position.
    assert 150 < sum(a.shard == b.shard for a, b in pairwise(rows)) < 250
    assert abs(np.corrcoef(range(1003), [row.slot for row in rows])[0, 1]) < 0.1


def test_segment_permutations_are_uniformly_distributed():
    rows = pa.array([0, 0, 0, 1, 1]), pa.array([1, 2, 3, 1, 2])
    matrices = (
        CommunicationMatrix(np.array([3, 2]), np.array([3, 2]), seed)
        for seed in range(3000)
    )
    permutation_counts = Counter(
        tuple(next(matrix.permuted_segments([rows])).to_pylist()) for matrix in matrices
    )
    assert len(permutation_counts) == 10 and all(
        240 < count < 360 for count in permutation_counts.values()
    )


def test_assign_table_handles_edge_case_rows_and_empty_tables(spark, tmp_path):
    texts = [None, "", "same", "same", "long " * 200_000]
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=[None, 1, 2, 2, 3]),
        "_metadata",
        "file",
        "index",
        "shard",
    )
    docs.write.parquet(str(tmp_path / "odd"))
    docs.limit(0).write.parquet(str(tmp_path / "empty"))
    result = ShardAssigner(shards=8).assign_table(spark, str(tmp_path / "odd"))
    assert sorted(result.select("shard", "slot").collect()) == [
        (shard, 0) for shard in range(5)
    ]
    assert Counter(result.drop("shard", "slot").collect()) == Counter(
        docs.drop("shard").collect()
    )
    assert (
        ShardAssigner(shards=8).assign_table(spark, str(tmp_path / "empty")).collect()
        == []
    )
