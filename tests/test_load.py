"""Tests for individual load steps and the end-to-end load."""

import json
from dataclasses import replace

import pytest

from starloom import tables
from starloom.errors import GateFailed, OutOfOrderChangeError
from starloom.plans import quarantine
from starloom.plans.facts import recover_quarantined, repair_user_keys
from starloom.plans.gate import require_valid_batch
from starloom.plans.marts import refresh_rollup, write_wide_usage_export
from starloom.plans.runs import Run, logged
from starloom.plans.usage import Dimensions
from starloom.plans.users import merge_user_versions, write_user_versions
from starloom.reports.operations import check_star_schema
from starloom.sources.dataset import Dataset
from starloom.sources.run_log import read_run_log
from tests.helpers import at, to_multiset, day, make_df, collect_multiset


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def collect_business_data(warehouse):
    star_tables = (
        tables.DIM_TENANT,
        tables.DIM_USER,
        tables.DIM_FEATURE,
        tables.DIM_DATE,
        tables.FACT_USAGE,
    )
    return [
        collect_multiset(warehouse.read(table).drop("updated_at"))
        for table in star_tables
    ]


def test_run_log_tracks_status_and_empty_warehouse_fails_quality_gate(warehouse):
    with logged(warehouse, Run("demo", day(1))):
        assert collect_multiset(
            read_run_log(warehouse.latest()), "status", "finished_at"
        ) == to_multiset([("running", None)])
    assert collect_multiset(read_run_log(warehouse.latest()), "status") == to_multiset(
        [["success"]]
    )
    with pytest.raises(GateFailed, match="no_tenants"):
        require_valid_batch(warehouse.latest(), day(1))


def test_scd2_merge_rejects_out_of_order_changes_but_allows_replays(spark, warehouse):
    def merge(role, day_number):
        snapshot = make_df(spark, "user_exports", dict(user_id="u", role=role))
        with warehouse.changes() as draft:
            return write_user_versions(
                draft, snapshot, make_df(spark, "dim_tenant"), day(day_number)
            )

    assert merge("admin", 5) == dict(new=1, changed=0, unchanged=0)
    assert merge("admin", 5) == dict(new=0, changed=0, unchanged=1)
    for day_number in (5, 4):
        with pytest.raises(OutOfOrderChangeError):
            merge("viewer", day_number)
    assert merge("", 6) == dict(new=0, changed=1, unchanged=0)
    versions = collect_multiset(
        warehouse.read(tables.DIM_USER), "role", "valid_from", "valid_to", "is_current"
    )
    assert versions == to_multiset(
        [("admin", day(5), day(5), False), ("unknown", day(6), None, True)]
    )


@pytest.mark.parametrize(
    ("query", "dimension", "key"),
    [
        (merge_user_versions, "dim_user", "user_sk"),
    ],
)
def test_surrogate_keys_are_stable_and_new_keys_exceed_existing_max(
    spark, data, query, dimension, key
):
    keys = query(spark, data.folder).select(key, "stored_sk").collect()
    max_stored_sk = max(row[key] for row in data[dimension].collect())
    assert len({sk for sk, _ in keys}) == len(keys) and any(
        stored_sk is None for _, stored_sk in keys
    )
    assert all(
        sk > max_stored_sk if stored_sk is None else sk == stored_sk
        for sk, stored_sk in keys
    )


def test_reject_payloads_include_full_row_and_rule_diagnostics(spark):
    event = dict(
        usage_id="e",
        tenant_id="t",
        user_id="u",
        feature_id="f",
        used_at=at(1, "12:00:00.000001"),
    )
    usage = make_df(spark, "feature_usage", dict(event, duration_sec=1), event)
    dim_feature = make_df(spark, "dim_feature", dict(feature_sk=4, feature_id="f"))
    keyed = Dimensions(
        make_df(spark, "dim_tenant"), make_df(spark, "dim_user"), dim_feature
    ).attach_keys(usage)
    rejects = (
        quarantine.find_usage_duplicates(usage)
        .union(
            quarantine.find_usage_row_rejects(usage, dim_feature, null_durations=True)
        )
        .union(quarantine.find_lookup_rejects(keyed.filter("duration_sec = 1")))
    )
    base_payload = dict(event, used_at="2026-03-01T12:00:00.000001", duration_sec=None)
    assert {
        record.reject_reason: json.loads(record.record_payload)
        for record in rejects.collect()
    } == {
        "DUPLICATE_USAGE_ID": dict(base_payload, rn=2),
        "NULL_DURATION": base_payload,
        "FK_TENANT_NOT_FOUND": dict(
            base_payload,
            duration_sec=1,
            tenant_sk=None,
            feature_sk=4,
            user_sk=None,
            date_exists=20260301,
        ),
    }
    assert quarantine.find_usage_row_rejects(usage, dim_feature).isEmpty()
