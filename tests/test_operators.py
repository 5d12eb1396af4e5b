"""Test the generic operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.operators.dedup import deduplicate_by_key
from starloom.operators.frequent import find_heavy_hitters
from starloom.operators.graph import connected_components, page_rank
from starloom.operators.intervals import (
    find_history_violations,
    with_effective_periods,
    point_in_time_join,
)
from starloom.operators.keys import assign_keys
from starloom.operators.ordering import LatestFirst
from starloom.operators.ranking import rank_discarded_duplicates, with_previous_row
from starloom.operators.scd2 import Scd2Spec
from starloom.operators.similarity import (
    count_co_occurrences,
    find_pairs_within_one_edit,
)
from starloom.sources.literals import create_empty_df, create_literal_df
from starloom.tables import BIGINT, BOOLEAN, DATE, INT, TEXT, TIMESTAMP
from tests.helpers import assert_same_rows, at, day, collect_multiset, settings

DUPLICATE_ROW_COLUMNS = dict(key=TEXT, seen=TIMESTAMP, note=TEXT)


def make_skewed_duplicates():
    rng = random.Random(3)
    keys = (
        [None, "lone"] + ["hot"] * 300 + [f"k{rng.randrange(40)}" for _ in range(120)]
    )
    timestamps = [None, at(-30000), at(8, "02:30:00"), at(8, "03:10:00"), at(9)]
    return [
        (key, rng.choice(timestamps), rng.choice([None, "", "B", "a"])) for key in keys
    ]


def compute_expected_ranks(rows):
    groups = defaultdict(list)
    for row in sorted(
        rows,
        key=lambda r: (r[1] is None, at(0) - (r[1] or at(0)), r[2] is None, r[2] or ""),
    ):
        groups[row[0]].append(row)
    return [
        (*row, rank)
        for key, group in groups.items()
        if key
        for rank, row in enumerate(group, start=1)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplicate_by_key_is_independent_of_partitioning(spark, partitions):
    rows = make_skewed_duplicates()
    key_counts = Counter(row[0] for row in rows)
    duplicates = create_literal_df(spark, rows, DUPLICATE_ROW_COLUMNS).repartition(
        partitions
    )
    deduplicated = deduplicate_by_key(
        duplicates, ["key"], [LatestFirst("seen")], copies=F.count("*")
    )
    assert_same_rows(
        deduplicated.collect(),
        [
            (*row, key_counts[row[0]])
            for *row, rank in compute_expected_ranks(rows)
            if rank == 1
        ],
    )


@pytest.mark.parametrize("max_group_rows", [None, 1000, 4])
def test_discarded_duplicate_ranks_are_independent_of_key_splitting(
    spark, max_group_rows
):
    rows = make_skewed_duplicates()
    discarded = rank_discarded_duplicates(
        create_literal_df(spark, rows, DUPLICATE_ROW_COLUMNS),
        ["key"],
        [LatestFirst("seen")],
        max_group_rows,
    )
    assert_same_rows(
        discarded.collect(),
        [row for row in compute_expected_ranks(rows) if row[-1] > 1],
    )


@pytest.mark.parametrize("max_group_rows", [1000, 5])
def test_with_previous_row_works_across_split_boundaries(spark, max_group_rows):
    rows = [
        (key, step)
        for key, size in dict(hot=200, warm=20, cold=3).items()
        for step in range(size)
    ]
    steps = create_literal_df(
        spark, random.Random(1).sample(rows, len(rows)), dict(key=TEXT, step=INT)
    )
    lagged = with_previous_row(
        steps, steps.groupBy("key").count(), ["step"], ["step"], max_group_rows
    )
    expected = [(key, step, step - 1 if step else None) for key, step in rows]
    assert_same_rows(lagged.select("key", "step", "previous.step").collect(), expected)


def test_point_in_time_join_on_all_four_version_histories(spark):
    starts, ends = (1, 3, 4, 7), (None, 0, 2, 3, 5, 8)
    histories = list(itertools.product(ends, repeat=len(starts)))
    versions = [
        (key, 10 * key + start, day(start), None if end is None else day(end))
        for key, history in enumerate(histories)
        for start, end in zip(starts, history, strict=True)
    ]
    events = [
        (key, day(day_number))
        for key in range(len(histories))
        for day_number in range(10)
    ]

    def get_effective_sk(key, as_of):
        valid_sks = [
            sk
            for _, sk, start, end in versions[4 * key : 4 * key + 4]
            if start <= as_of <= (end or as_of)
        ]
        return max(valid_sks, default=None)

    unmatched = [(None, day(3)), (0, None), (-1, day(3))]
    joined = point_in_time_join(
        create_literal_df(spark, events + unmatched, dict(key=INT, on_day=DATE)),
        create_literal_df(
            spark, versions, dict(key=INT, sk=BIGINT, valid_from=DATE, valid_to=DATE)
        ),
        "key",
        "sk",
        F.col("on_day"),
    )
    expected = [(*event, get_effective_sk(*event)) for event in events] + [
        (*event, None) for event in unmatched
    ]
    assert_same_rows(joined.select("key", "on_day", "sk").collect(), expected)


def test_effective_periods_fall_back_to_latest_open_version_in_long_history(spark):
    versions = spark.range(40_000).selectExpr(
        "'robot' AS key",
        "id AS sk",
        "date_add(DATE'2000-01-01', int(2 * id)) AS valid_from",
        "IF(id % 2 = 1, valid_from, NULL) AS valid_to",
    )
    periods = sorted(
        with_effective_periods(versions, "key", "sk")
        .select("period_start", "period_end", "sk")
        .collect()
    )
    assert [period.sk for period in periods] == [
        sk + step for sk in range(0, 40_000, 2) for step in (0, 1, 0)
    ]
    assert all(
        earlier.period_end + 1 == later.period_start
        for earlier, later in itertools.pairwise(periods)
    )


def test_surrogate_keys_are_unique_deterministic_and_ordered_by_generation(spark):
    members = spark.range(30_000).selectExpr(
        "string(id) AS name", "int(id div 12000) AS wave"
    )

    def collect_assigned_keys(df):
        return {
            row.name: (row.wave, row.sk)
            for row in assign_keys(df, "sk", ["name"], 500, "wave").collect()
        }

    assigned = collect_assigned_keys(members)
    ordered_sks = [sk for _, sk in sorted(assigned.values())]
    assert (
        len(assigned) == 30_000
        and ordered_sks == sorted(set(ordered_sks))
        and ordered_sks[0] > 500
    )
    assert (
        collect_assigned_keys(members.filter("wave < 2").repartition(5)).items()
        <= assigned.items()
    )


TIMESTAMP_STRATEGY = st.none() | st.integers(0, 3)
SNAPSHOT_ROW_STRATEGY = st.tuples(
    st.sampled_from([None, "", "a", "b"]), TIMESTAMP_STRATEGY, TIMESTAMP_STRATEGY
)


@hypothesis_settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 24), SNAPSHOT_ROW_STRATEGY, min_size=15),
        min_size=3,
        max_size=3,
    )
)
def test_incremental_scd2_merge_matches_full_history_rebuild(spark, snapshots):
    spec = Scd2Spec(
        "key", "sk", tracked=("state",), filled_once=("born",), moved_forward=("seen",)
    )
    source_columns = dict(key=INT, state=TEXT, born=INT, seen=INT)
    columns = dict(
        source_columns,
        valid_from=DATE,
        valid_to=DATE,
        is_current=BOOLEAN,
        scd_hash=TEXT,
        sk=BIGINT,
    )
    snapshot_rows = [
        (key, *values, day(3 * n))
        for n, snapshot in enumerate(snapshots)
        for key, values in snapshot.items()
    ]
    snapshots_df = spec.with_hash(
        create_literal_df(spark, snapshot_rows, dict(source_columns, on_day=DATE))
    )

    versions = create_empty_df(spark, columns)
    keys = {}
    for n in range(len(snapshots)):
        classified = spec.classify(
            snapshots_df.filter(F.col("on_day") == day(3 * n)), versions
        )
        merged = spec.merge(
            versions, classified, day(3 * n), max(keys, default=0)
        ).collect()
        previous_keys = keys
        keys = {row.sk: (row.key, row.valid_from) for row in merged}
        assert len(keys) == len(merged) and previous_keys.items() <= keys.items()
        versions = create_literal_df(spark, merged, columns)

    compared_columns = list(columns)[:-1]
    assert collect_multiset(versions, *compared_columns) == collect_multiset(
        spec.history(snapshots_df, "on_day"), *compared_columns
    )
    assert find_history_violations(versions, "key").isEmpty()


def test_connected_components_on_long_chain_star_and_cycle(spark):
    nodes = random.Random(2).sample(range(1000), 420)
    chain = nodes[:300]
    star = nodes[300:400]
    cycle = nodes[400:]
    edges = [
        *itertools.pairwise(chain),
        *[(star[0], n) for n in star],
        *itertools.pairwise(cycle + cycle[:2]),
    ]
    components = connected_components(
        create_literal_df(spark, edges, dict(source=INT, target=INT))
    )
    expected = [
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(components.collect(), expected)


@pytest.mark.parametrize("max_dense_nodes", [100, 0])
def test_page_rank_matches_stationary_distribution(spark, max_dense_nodes):
    weights = np.array(
        [[0, 3, 1, 1, 0], [1, 0, 2, 1, 0], [1, 1, 0, 4, 0], [0] * 5, [0] * 5]
    )
    transition_matrix = np.array(
        [row / row.sum() if row.any() else [0.2] * 5 for row in weights]
    )
    expected = np.linalg.matrix_power(0.85 * transition_matrix + 0.15 / 5, 500)[0]
    edges = [
        (a, b, int(weight)) for (a, b), weight in np.ndenumerate(weights) if weight
    ]
    ranks = page_rank(
        create_literal_df(spark, [(n,) for n in range(5)], dict(node=INT)),
        create_literal_df(spark, edges, dict(source=INT, target=INT, weight=BIGINT)),
        tolerance=1e-8,
        max_dense_nodes=max_dense_nodes,
    )
    assert [row.score for row in sorted(ranks.collect())] == pytest.approx(
        expected, abs=1e-7
    )


def test_finds_all_pairs_within_one_edit(spark):
    words = [
        "".join(letters)
        for size in range(1, 5)
        for letters in itertools.product("ab", repeat=size)
    ]
    words += ["a" * 500 + "b", "a" * 501, "b" + "a" * 500]

    def is_within_one_edit(left, right):
        shorter, longer = sorted((left, right), key=len)
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(left, right, strict=True)) <= 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    words_df = create_literal_df(spark, [(word,) for word in words * 2], dict(one=TEXT))
    expected = [
        (a, b, int(a != b)) for a in words for b in words if is_within_one_edit(a, b)
    ]
    assert_same_rows(
        find_pairs_within_one_edit(
            words_df, "one", words_df.toDF("other"), "other"
        ).collect(),
        expected,
    )


def test_co_occurrence_counts_accumulate_across_arrow_batches(spark):
    rng = random.Random(4)
    baskets = [rng.choices("abcdeé", k=rng.randint(1, 6)) for _ in range(200)]
    expected = Counter(
        p
        for basket in baskets
        for p in itertools.combinations_with_replacement(sorted(set(basket)), 2)
    )
    expected[None, None] = len(baskets)
    basket_items = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    df = create_literal_df(spark, basket_items, dict(n=INT, item=TEXT))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_same_rows(
            count_co_occurrences(df, "n", "item").collect(),
            [(*pair, n) for pair, n in expected.items()],
        )


def test_heavy_hitters_are_exact_at_threshold(spark):
    name_sql = "CASE id % 100 WHEN 0 THEN 'at' WHEN 1 THEN IF(id = 1, 'x', 'under') WHEN 2 THEN NULL ELSE string(id) END"
    df = spark.range(20_000, numPartitions=9).selectExpr(f"{name_sql} AS name")
    assert find_heavy_hitters(df, ["name"], 0.01).collect() == [
        ("name", "at", 200, 20_000)
    ]
