"""Check that large-table plans return the same rows as small-table plans with minimal shuffling."""

import pytest
from pyspark.sql import functions as F

from starloom.functions.ids import pack_ids, unpack_ids
from starloom.operators.merge import replace_rows, upsert_rows
from starloom.operators.ranking import rank_discarded_duplicates
from starloom.operators.sieve import find_candidate_duplicates
from starloom.plans.backfill import backfill_warehouse
from starloom.plans.drills import count_table_changes
from starloom.plans.facts import build_fact_rows, materialized_facts
from starloom.plans.usage import Dimensions
from starloom.sources.scratch import materialize
from starloom.specifications import load_specifications
from starloom.streaming.facts import stream_fact_upsert
from starloom.tables import DIM_TENANT, DIM_USER, FACT_USAGE
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    day,
    get_executed_plan,
    make_df,
    collect_multiset,
    run_sql,
    settings,
    shuffling_under,
    uid,
)

ROWS = 40_000


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr("starloom.session.SMALL_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def events(spark):
    """Unique events over four days, with dimension keys. ``duration_sec`` doubles as a row index."""
    return materialize(
        spark.range(ROWS, numPartitions=2).selectExpr(
            *[f"uuid() AS {name}_id" for name in ("usage", "tenant", "user")],
            "'search' AS feature_id",
            "make_timestamp_ntz(2026, 3, int(1 + id % 4), 12, 0, 0) AS used_at",
            "int(id) AS duration_sec",
            *[f"1L AS {name}_sk" for name in ("tenant", "user", "feature")],
            "int(20260301 + id % 4) AS date_id",
        )
    )


def test_partition_rewrite_does_not_shuffle_retained_rows(spark, warehouse, events):
    facts = events.select(*FACT_USAGE.columns)
    draft = warehouse.draft()
    draft.append(FACT_USAGE, facts)
    keys_to_delete = facts.filter("duration_sec < 8").select("usage_id")
    with shuffling_under(spark, 2 * ROWS):
        replace_rows(
            draft,
            FACT_USAGE,
            keys_to_delete,
            range(20260301, 20260305),
            facts.filter("duration_sec = 7"),
        )
    assert_same_rows(
        draft.read(FACT_USAGE).collect(), facts.filter("duration_sec >= 7").collect()
    )


def test_cross_partition_upsert_preserves_adopted_and_appended_rows(
    warehouse, events, tmp_path
):
    facts = events.select(*FACT_USAGE.columns)
    draft = warehouse.draft()
    facts.filter("duration_sec % 3 = 0").write.parquet(str(tmp_path / "adopted"))
    draft.adopt(FACT_USAGE, str(tmp_path / "adopted"))
    draft.append(FACT_USAGE, facts.filter("duration_sec % 3 = 1"))
    updated = facts.withColumn(
        "date_id", F.expr("IF(duration_sec % 100 = 0, 20260309, date_id)")
    )
    upsert_rows(
        draft,
        FACT_USAGE,
        updated.filter("date_id = 20260309 OR duration_sec % 3 = 2"),
        ["usage_id"],
    )
    assert_same_rows(draft.read(FACT_USAGE).collect(), updated.collect())


def test_upsert_of_unchanged_facts_limits_shuffle_and_skips_write(
    spark, warehouse, events
):
    with warehouse.changes() as draft:
        draft.append(FACT_USAGE, events)
    draft = warehouse.draft()
    with shuffling_under(spark, 75 * ROWS):
        assert upsert_rows(draft, FACT_USAGE, events, ["usage_id"]) == ROWS
    assert not draft.has_changes()


def test_materialized_facts_reuse_source_files_for_unique_events(spark, events):
    usage = events.union(
        events.filter("duration_sec < 50").withColumn(
            "used_at", F.expr("used_at + INTERVAL 1 HOUR")
        )
    )
    expected = build_fact_rows(usage).collect()
    with shuffling_under(spark, 20 * ROWS), materialized_facts(usage) as facts:
        assert_same_rows(facts.collect(), expected)
        assert set(events.inputFiles()) <= set(facts.inputFiles())


def test_packed_ids_round_trip_without_collisions(spark):
    similar_ids = [
        "61616161-6161-6161-6161-616161616161",
        "a" * 16,
        "a" * 15,
        "\0" + "a" * 15,
        "\0" + "a" * 16,
    ]
    ids = [
        None,
        "",
        uid(1),
        uid(1).upper(),
        uid(1) + "\n",
        uid(1).replace("-", ""),
        "é" * 8,
        *similar_ids,
    ]
    packed = pack_ids(
        make_df(
            spark, "fact_usage", *[dict(usage_id=usage_id) for usage_id in ids]
        ).select("usage_id")
    )
    values = {None if value is None else bytes(value) for (value,) in packed.collect()}
    assert len(values) == len(ids) and bytes.fromhex(uid(1).replace("-", "")) in values
    assert collect_multiset(unpack_ids(packed, ["usage_id"])) == to_multiset(zip(ids))


def test_upsert_of_new_keys_does_not_shuffle_existing_rows(spark, warehouse, events):
    facts = events.select(*FACT_USAGE.columns)
    draft = warehouse.draft()
    draft.append(FACT_USAGE, facts.filter("date_id < 20260304"))
    with shuffling_under(spark, 20 * ROWS):
        upsert_rows(draft, FACT_USAGE, facts.filter("date_id = 20260304"), ["usage_id"])
    assert_same_rows(draft.read(FACT_USAGE).collect(), facts.collect())


def test_usage_joins_large_dimensions_with_packed_ids(spark, events):
    first = events.first()
    dimensions = Dimensions(
        make_df(spark, "dim_tenant", dict(tenant_id=first.tenant_id, tenant_sk=1)),
        make_df(
            spark, "dim_user", dict(user_id=first.user_id, user_sk=1, valid_from=day(1))
        ),
        F.broadcast(
            make_df(spark, "dim_feature", dict(feature_id="search", feature_sk=1))
        ),
    )
    with shuffling_under(spark, 170 * ROWS):
        keyed = dimensions.attach_keys(
            events.drop("tenant_sk", "user_sk", "feature_sk", "date_id")
        ).collect()
    assert len(keyed) == ROWS and [
        row.asDict() for row in keyed if row.user_sk or row.tenant_sk
    ] == [first.asDict()]


def test_large_backfill_matches_sql_spec(spark, awkward_dir):
    columns, expected = run_sql(
        awkward_dir, load_specifications()["backfill_warehouse"]
    )
    assert_same_rows(
        backfill_warehouse(spark, awkward_dir).select(*columns).collect(), expected
    )


def test_ranking_shuffles_only_candidate_duplicates(spark, events):
    usage = events.union(events.filter("duration_sec < 3"))
    with shuffling_under(spark, 20 * ROWS):
        assert collect_multiset(
            rank_discarded_duplicates(usage, ["usage_id"]), "duration_sec", "rn"
        ) == to_multiset([(0, 2), (1, 2), (2, 2)])


def test_large_fact_stream_matches_sql_spec(spark, awkward_dir):
    columns, expected = run_sql(
        awkward_dir, load_specifications()["stream_fact_upsert"]
    )
    facts = stream_fact_upsert(spark, awkward_dir)
    assert_same_rows(facts.select(*columns).collect(), expected)
    assert {file.split(".")[-2] for file in facts.inputFiles() if "write=" in file} == {
        "zstd"
    }


def test_upsert_skips_shuffle_for_large_partitions_and_compacts_small_ones(
    spark, warehouse, events
):
    date_id = F.expr(
        "IF(duration_sec % 1000 = 0, 20260309, 20260301 + duration_sec % 2)"
    )
    facts = events.select(*FACT_USAGE.columns).withColumn("date_id", date_id)
    draft = warehouse.draft()
    with shuffling_under(spark, 10 * ROWS):
        upsert_rows(draft, FACT_USAGE, facts, ["usage_id"])
    assert_same_rows(draft.read(FACT_USAGE).collect(), facts.collect())
    assert len(draft.read(FACT_USAGE, [20260309]).inputFiles()) == 1


def test_tenant_lookup_shuffles_usage_only_above_broadcast_limit(
    spark, events, monkeypatch
):
    dimensions = Dimensions(
        events.selectExpr("tenant_id", "bigint(duration_sec) AS tenant_sk"),
        make_df(
            spark,
            "dim_user",
            dict(user_id=events.first().user_id, user_sk=1, valid_from=day(1)),
        ),
        F.broadcast(
            make_df(spark, "dim_feature", dict(feature_id="search", feature_sk=1))
        ),
    )
    usage = events.drop("tenant_sk", "user_sk", "feature_sk", "date_id")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        with shuffling_under(spark, 100 * ROWS):
            broadcast_rows = dimensions.attach_keys(usage).collect()
        monkeypatch.setattr("starloom.operators.joins.MAX_BROADCAST_KEYS", ROWS - 1)
        sort_merge_df = dimensions.attach_keys(usage)
        assert_same_rows(sort_merge_df.collect(), broadcast_rows)
    assert "SortMergeJoin [tenant_id" in get_executed_plan(sort_merge_df)
    assert len(broadcast_rows) == ROWS and all(
        row.tenant_sk == row.duration_sec for row in broadcast_rows
    )


def test_count_table_changes_does_not_shuffle_inserted_facts(spark, warehouse, events):
    before = warehouse.draft()
    after = warehouse.draft()
    before.append(FACT_USAGE, events.filter("duration_sec < 100"))
    after.append(
        FACT_USAGE,
        events.withColumn("user_sk", F.expr("IF(duration_sec < 7, NULL, user_sk)")),
    )
    with shuffling_under(spark, 5 * ROWS):
        changes = collect_multiset(
            count_table_changes(before, after, FACT_USAGE, "usage_id")
        )
    assert changes == to_multiset([(FACT_USAGE.name, ROWS - 100, 7, 93)])


def test_adopted_rows_clustered_by_date_are_rewritten_without_shuffle(
    spark, warehouse, events, tmp_path
):
    facts = events.select(*FACT_USAGE.columns)
    draft = warehouse.draft()
    facts.repartition(2, "date_id").write.parquet(str(tmp_path / "adopted"))
    draft.adopt(FACT_USAGE, str(tmp_path / "adopted"))
    keys_to_delete = facts.filter("duration_sec < 8").select("usage_id")
    with shuffling_under(spark, 2 * ROWS):
        replace_rows(
            draft,
            FACT_USAGE,
            keys_to_delete,
            range(20260301, 20260305),
            facts.filter("duration_sec = 7"),
        )
    assert_same_rows(
        draft.read(FACT_USAGE).collect(), facts.filter("duration_sec >= 7").collect()
    )


def test_candidate_duplicates_have_low_false_positive_rate(events):
    candidates = find_candidate_duplicates(
        events.union(events.filter("duration_sec < 4000")), ["usage_id"]
    )
    duplicates, false_positives = candidates.selectExpr(
        "count_if(duration_sec < 4000)", "count_if(duration_sec >= 4000)"
    ).first()
    assert duplicates == 8000 and false_positives < ROWS // 40
