import threading
from types import SimpleNamespace

import pytest

from starloom.session import run_concurrently, with_defaults


def mock_cluster_session(**conf):
    """Return a mock SparkSession for a YARN cluster."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    failed = threading.Event()
    finished = threading.Event()

    def fail():
        failed.set()
        raise KeyError

    with pytest.raises(KeyError):
        run_concurrently(spark, fail, lambda: failed.wait() and finished.set())
    assert finished.is_set()


def test_run_concurrently_propagates_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("demo.owner", "nightly")
    try:
        assert run_concurrently(
            spark, lambda: sc.getLocalProperty("demo.owner"), lambda: 2
        ) == ["nightly", 2]
    finally:
        sc.setLocalProperty("demo.owner", None)


def test_with_defaults_respects_session_config_and_resets_on_exit(spark):
    with with_defaults(
        spark, {"spark.sql.shuffle.partitions": "3", "demo.setting": "on"}
    ):
        assert (
            spark.conf.get("spark.sql.shuffle.partitions"),
            spark.conf.get("demo.setting"),
        ) == ("8", "on")
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("demo.setting", None),
    ) == ("8", None)
