"""Tests on small synthetic datasets with hand-computed results, including boundary cases."""

import pytest

from starloom.cli import discover_dataset_queries
from tests.helpers import at, to_multiset, day, collect_multiset, uid, write_dataset

QUERIES = discover_dataset_queries()


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, *options, **tables: QUERIES[name](
        spark, write_dataset(tmp_path, **tables), *options
    )


def version(user_sk, user_id, start_day=1, end_day=None, **overrides):
    valid_to = None if end_day is None else day(end_day)
    return (
        dict(
            user_sk=user_sk,
            user_id=user_id,
            valid_from=day(start_day),
            valid_to=valid_to,
            is_current=end_day is None,
        )
        | overrides
    )


def fact(user_sk, used_at, **overrides):
    return (
        dict(
            user_sk=user_sk, tenant_sk=1, feature_sk=1, used_at=used_at, duration_sec=1
        )
        | overrides
    )


def exported(day_number, *rows):
    return [dict(row, batch_date=day(day_number)) for row in rows]


TWO_USERS = [version(1, "ann", 1, 4), version(2, "ann", 5), version(3, "bo")]


def test_quarantine_crm(run):
    known_id = uid("known")
    unknown_id = uid("stranger")
    accounts = [
        (known_id, "b"),
        ("{" + known_id.upper() + "}", "B"),
        (known_id, None),
        (unknown_id, "x"),
        (f" {known_id}", "y"),
    ]
    result = run(
        "quarantine_crm",
        crm_customers=[
            dict(tenant_id=key, customer_name=name) for key, name in accounts
        ],
        tenant_exports=exported(1, dict(tenant_id=unknown_id))
        + exported(2, dict(tenant_id=known_id)),
    )
    assert collect_multiset(
        result, "reject_reason", "record_pk", "rn", "customer_name"
    ) == to_multiset(
        [
            ("DUPLICATE_TENANT_ID_IN_CUSTOMERS", known_id, 2, "b"),
            ("DUPLICATE_TENANT_ID_IN_CUSTOMERS", known_id, 3, None),
            ("CUSTOMER_FOR_UNKNOWN_TENANT", unknown_id, None, "x"),
            ("NULL_TENANT_ID", None, None, "y"),
        ]
    )


def test_quarantine_tenants(run):
    duplicate = dict(tenant_id="twin", region="a")
    tied = dict(tenant_id="tied", region="a", created_at=at(1))
    first_batch = exported(
        1,
        duplicate,
        duplicate,
        tied,
        dict(tied, region=None),
        dict(tied, region="0", created_at=None),
        {},
    )
    result = run(
        "quarantine_tenants", tenant_exports=first_batch + exported(2, duplicate)
    )
    assert collect_multiset(
        result, "reject_severity", "record_pk", "rn", "region"
    ) == to_multiset(
        [
            ("warn", "twin", 2, "a"),
            ("warn", "tied", 2, None),
            ("warn", "tied", 3, "0"),
            ("error", None, None, None),
        ]
    )


def test_quarantine_users(run):
    users = exported(
        2,
        dict(
            user_id="ann",
            tenant_id="stored",
            last_login_at=at(2),
            email="not an address",
        ),
        dict(user_id="ann", tenant_id="gone", last_login_at=at(1), created_at=at(9)),
        dict(user_id="bo", tenant_id="new"),
        dict(user_id="cy"),
        dict(tenant_id="gone"),
    )
    tenants = exported(1, dict(tenant_id="gone")) + exported(2, dict(tenant_id="new"))
    result = run(
        "quarantine_users",
        user_exports=users,
        tenant_exports=tenants,
        dim_tenant=[dict(tenant_id="stored")],
    )
    assert collect_multiset(
        result, "reject_reason", "record_pk", "rn", "tenant_id"
    ) == to_multiset(
        [
            ("DUPLICATE_USER_ID", "ann", 2, "gone"),
            ("UNKNOWN_TENANT_ID", "ann", None, "gone"),
            ("NULL_USER_ID", None, None, "gone"),
        ]
    )


def test_usage_sessions(run):
    times = [
        at(4, "23:45:00"),
        at(5, "00:15:00"),
        at(5, "00:15:00"),
        at(5, "00:45:00.000001"),
    ]
    facts = [
        fact(1, times[0]),
        fact(2, times[1]),
        fact(2, times[2], feature_sk=2),
        fact(2, times[3]),
        fact(9, at(1)),
    ]
    assert collect_multiset(
        run("usage_sessions", fact_usage=facts, dim_user=TWO_USERS)
    ) == to_multiset(
        [("ann", times[0], times[1], 3, 2, 3), ("ann", times[3], times[3], 1, 1, 1)]
    )


def test_rolling_active_users(run):
    facts = [
        fact(1, at(1)),
        fact(2, at(1)),
        fact(3, at(7)),
        fact(3, at(29)),
        fact(9, at(40)),
    ]
    counts = {
        row[0]: row[1:]
        for row in run(
            "rolling_active_users", fact_usage=facts, dim_user=TWO_USERS
        ).collect()
    }
    assert len(counts) == 29
    assert [counts[day(n)] for n in (1, 7, 8, 28, 29)] == [
        (1, 1, 1),
        (1, 2, 2),
        (0, 1, 2),
        (0, 0, 2),
        (1, 1, 1),
    ]


def test_daily_seats(run):
    versions = [
        version(1, "ann", tenant_id="a"),
        version(2, "ann", 3, 3, tenant_id="b"),
        version(3, "bo", 2, 3),
    ]
    result = run(
        "daily_seats",
        dim_user=versions,
        etl_runs=[dict(batch_date=day(n)) for n in (1, 3, 3, 4)],
    )
    expected = [
        (day(1), "a", 1, 1),
        (day(3), "b", 1, 1),
        (day(3), None, 1, 0),
        (day(4), "a", 1, 0),
    ]
    assert collect_multiset(result) == to_multiset(expected)


def test_weekly_retention(run):
    # Day 2 is a Monday.
    facts = [fact(1, at(2)), fact(3, at(8, "23:59:59")), fact(2, at(16, "00:00:00"))]
    result = run("weekly_retention", fact_usage=facts, dim_user=TWO_USERS)
    assert collect_multiset(result) == to_multiset(
        [(day(2), 0, 2, 2, 1.0), (day(2), 2, 2, 1, 0.5)]
    )


def test_usage_volume_alerts(run):
    # Each feature has four events on each of four Sundays. On the fifth, its event count equals its feature_sk.
    counts = [
        (key, n, key if n == 29 else 4)
        for key in (0, 1, 2, 8, 9)
        for n in (1, 8, 15, 22, 29)
    ]
    facts = [
        fact(1, at(n), feature_sk=key) for key, n, count in counts for _ in range(count)
    ]
    assert collect_multiset(
        run("usage_volume_alerts", fact_usage=facts)
    ) == to_multiset(
        [
            (0, day(29), 0, 4.0, "drop"),
            (1, day(29), 1, 4.0, "drop"),
            (9, day(29), 9, 4.0, "spike"),
        ]
    )


def test_tenant_activity(run):
    result = run(
        "tenant_activity",
        dim_tenant=[
            dict(tenant_sk=1, tenant_id="busy"),
            dict(tenant_sk=2, tenant_id="idle"),
        ],
        dim_user=[
            dict(row, tenant_id="idle" if row["user_id"] == "bo" else "busy")
            for row in TWO_USERS
        ],
        fact_usage=[fact(1, at(2)), fact(3, at(3)), fact(9, at(30))],
    )
    actual = collect_multiset(
        result, "tenant_id", "seats", "recent_events", "recent_users", "last_used_at"
    )
    assert actual == to_multiset([("busy", 1, 2, 1, at(30)), ("idle", 1, 0, 0, None)])


def test_diff_user_snapshots(run):
    snapshots = [
        *exported(1, dict(user_id="ann", email="", role="unknown"), dict(user_id="bo")),
        *exported(4, dict(user_id="ann")),
        *exported(5, dict(user_id="ann", role="Unknown"), dict(user_id="bo")),
    ]
    assert collect_multiset(
        run("diff_user_snapshots", user_exports=snapshots)
    ) == to_multiset(
        [
            (day(4), "bo", "removed", False, False, False),
            (day(5), "bo", "added", False, False, False),
            (day(5), "ann", "changed", False, False, True),
        ]
    )


def test_check_user_versions(run):
    invalid_versions = [
        version(4, "cy", 1, 3),
        version(5, "cy", 3, 4),
        version(6, "cy", 6, 7),
        version(7, "cy", 9, 8),
    ]
    invalid_versions += [version(8, "di", 1, 2, is_current=True), version(9, "di", 3)]
    assert collect_multiset(
        run("check_user_versions", dim_user=TWO_USERS + invalid_versions),
        "user_sk",
        "problem",
    ) == to_multiset(
        [(5, "overlap"), (6, "gap"), (7, "inverted"), (7, "no_current"), (8, "flag")]
        + [(8, "many_current"), (9, "many_current")]
    )


def test_forecast_includes_feature_with_only_old_usage(run):
    facts = [fact(1, at(n)) for n in range(1, 100)] + [fact(1, at(1), feature_sk=2)]
    features = [
        dict(feature_sk=key, feature_id=name)
        for key, name in enumerate(["daily", "old", "never"], start=1)
    ]
    result = run(
        "forecast_feature_usage", day(100), fact_usage=facts, dim_feature=features
    )
    assert collect_multiset(result.filter("forecast_events > 0"), "feature_id") == {
        ("daily",): 7,
        ("old",): 7,
    }
