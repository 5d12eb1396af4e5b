"""Tests for physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from starloom.operators import ranking
from starloom.operators.joins import skew_join
from starloom.operators.similarity import find_pairs_within_one_edit
from starloom.plans.first_load import first_load_usage_by_customer_type
from starloom.plans.quarantine import find_daily_account_rejects
from starloom.plans.usage import Dimensions, dedup_usage
from starloom.plans.users import detect_user_changes
from starloom.reports.customers import usage_by_customer_type
from starloom.reports.deliveries import approx_heavy_keys
from starloom.reports.operations import check_constraints, run_history, usage_by_day
from starloom.reports.users import user_history
from tests.helpers import day, get_executed_plan, make_df, settings, uid

# Simulate large tables with small data: disable automatic broadcast joins and lower the AQE skew threshold.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
}


def make_skewed_usage(spark):
    skewed_key_sql = "string(IF(id % 3 = 0, 0, id % 1000))"
    return spark.range(90_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS usage_id",
        *[
            f"{skewed_key_sql} AS {name}"
            for name in ("tenant_id", "user_id", "feature_id")
        ],
        "TIMESTAMP_NTZ'2026-03-01 12:00:00' AS used_at",
    )


def count_skew_joins(spark, df):
    with settings(spark, LARGE_TABLE_SETTINGS):
        aggregated = df.agg(*[F.max(name) for name in df.columns])
        aggregated.collect()
        return get_executed_plan(aggregated).count("skew=true")


@pytest.mark.parametrize(("small_bytes", "shuffled_lookups"), [(0, 3), (2**20, 2)])
def test_dimension_lookups_split_hot_keys_and_broadcast_only_small_feature_dimension(
    spark, monkeypatch, small_bytes, shuffled_lookups
):
    monkeypatch.setattr("starloom.session.SMALL_BYTES", small_bytes)

    def make_dimension(name):
        return spark.range(1000).selectExpr(
            f"id AS {name}_sk", f"string(id) AS {name}_id"
        )

    users = make_dimension("user").selectExpr(
        "*", "DATE'2026-01-01' AS valid_from", "date(NULL) AS valid_to"
    )
    dimensions = Dimensions(make_dimension("tenant"), users, make_dimension("feature"))
    assert (
        count_skew_joins(spark, dimensions.attach_keys(make_skewed_usage(spark)))
        == shuffled_lookups
    )


def test_skew_join_to_aggregate_splits_partitions_unlike_plain_join(spark):
    usage = make_skewed_usage(spark)
    counts_by_user = usage.groupBy("user_id").count()
    assert count_skew_joins(spark, usage.join(counts_by_user, "user_id", "left")) == 0
    assert count_skew_joins(spark, skew_join(usage, counts_by_user, "user_id")) == 1


def test_dedup_uses_partial_aggregation_before_single_shuffle(spark, awkward_dir):
    plan = get_executed_plan(dedup_usage(spark, awkward_dir))
    assert (
        plan.count("Exchange") == 1
        and plan.index("Exchange") < plan.index("partial_min")
        and "Window" not in plan
    )


def test_scans_prune_columns_and_push_down_batch_filter(spark, awkward_dir):
    assert "ReadSchema: struct<tenant_sk:bigint>" in get_executed_plan(
        usage_by_customer_type(spark, awkward_dir)
    )
    plan = get_executed_plan(detect_user_changes(spark, awkward_dir))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(batch_date", plan)


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (usage_by_day, lambda row: row.date_id),
        (user_history, lambda row: (row.user_id, row.valid_from)),
        (run_history, lambda row: row.position),
        (first_load_usage_by_customer_type, lambda row: -row.usage_events),
    ],
)
def test_reports_are_sorted(spark, awkward_dir, report, order):
    rows = report(spark, awkward_dir).collect()
    assert len(rows) > 1 and rows == sorted(rows, key=order)


def sum_shuffle_metric(df, metric):
    """Sum a metric over all shuffles in the executed plan. ``df`` must already have been collected."""

    def sum_subtree(node):
        if node.nodeName() == "AdaptiveSparkPlan" or node.nodeName().endswith(
            "QueryStage"
        ):
            return sum_subtree(
                node.executedPlan()
                if node.nodeName() == "AdaptiveSparkPlan"
                else node.plan()
            )
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def test_ranking_splits_hot_key_across_tasks_despite_small_file_size(spark, tmp_path):
    spark.range(3_000_000).selectExpr("'event' AS key", "1 AS value").write.parquet(
        str(tmp_path / "storm")
    )
    ranks = ranking.rank_discarded_duplicates(
        spark.read.parquet(str(tmp_path / "storm")), ["key"]
    )
    per_task = (
        ranks.select(F.spark_partition_id().alias("task"), "rn")
        .groupBy("task")
        .agg(F.count("*"), F.sum("rn"))
    )
    _, counts, rank_sums = zip(*per_task.collect(), strict=True)
    assert (sum(counts), sum(rank_sums)) == (
        2_999_999,
        sum(range(2, 3_000_001)),
    ) and max(counts) < 1_500_000


def test_long_name_is_not_shuffled_with_each_deletion_variant(spark):
    name = "".join(uid(number) for number in range(280))
    left, right = (
        make_df(spark, "dim_tenant", dict(name=text, plan=text))
        for text in (name, name[1:])
    )
    pairs = find_pairs_within_one_edit(left, "name", right, "plan")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            pairs.collect() == [(name, name[1:], 1)]
            and 0 < sum_shuffle_metric(pairs, "dataSize") < 5_000_000
        )


def test_backfill_shuffles_crm_accounts_once_for_all_dates(spark):
    accounts = make_df(
        spark,
        "crm_customers",
        *[dict(tenant_id=uid(number % 90)) for number in range(100)],
    )
    rejects = find_daily_account_rejects(
        accounts,
        make_df(spark, "tenant_exports"),
        [day(number) for number in range(50)],
    )
    assert (
        len(rejects.collect()) == 50 * 110
        and sum_shuffle_metric(rejects, "shuffleRecordsWritten") <= 200
    )


def test_constraint_checks_share_scans(spark, sample_dirs):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_executed_plan(check_constraints(spark, sample_dirs["sf0.001"])),
    )
    # Two fact table scans (different columns), plus one each for staged usage, three dimensions and two snapshots.
    assert len(scans) == 8


def test_approx_heavy_keys_preserves_scan_parallelism(spark, sample_dirs):
    assert "Coalesce" not in get_executed_plan(
        approx_heavy_keys(spark, sample_dirs["sf0.001"])
    )
