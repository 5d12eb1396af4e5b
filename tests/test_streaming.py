"""Streaming tests covering out-of-order batches, restarts between batches and batch replay."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom import tables
from starloom.sources.dataset import Dataset
from starloom.specifications import load_specifications
from starloom.streaming.users import USER_HISTORY, revise_history
from starloom.tables import Table
from tests.helpers import (
    assert_same_rows,
    to_multiset,
    day,
    make_df,
    collect_multiset,
    run_sql,
)

STATEMENTS = load_specifications()


def delete_first_checkpoint_commit(warehouse):
    """Simulate a crash after the first batch is published but before Spark commits it to the checkpoint."""
    (commits_dir,) = Path(warehouse.root.removeprefix("file:")).glob(
        "_streams/*/commits"
    )
    for name in ("0", ".0.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "arrival", [(40, 41, 44, 44), (40, 44, 41, 41), (44, 41, 40, 44)]
)
def test_user_history_is_unaffected_by_late_or_split_snapshots(
    spark, warehouse, awkward_dir, arrival
):
    dataset = Dataset(spark, awkward_dir)
    for position, day_number in enumerate(arrival):
        batch_df = dataset.batch("user_exports", day(day_number))
        if day_number == arrival[-1]:
            batch_df = batch_df.filter(f"(xxhash64(email, role) < 0) = {position == 3}")
        with warehouse.changes() as draft:
            revise_history(draft, batch_df)
    columns, expected = run_sql(awkward_dir, STATEMENTS["stream_user_versions"])
    assert_same_rows(warehouse.read(USER_HISTORY).select(*columns).collect(), expected)


def test_user_history_rewrites_only_changed_partitions(spark, warehouse):
    def apply_snapshot(day_number, **roles):
        rows = [
            dict(user_id=user_id, role=role, batch_date=day(day_number))
            for user_id, role in roles.items()
        ]
        with warehouse.changes() as draft:
            revise_history(draft, make_df(spark, "user_exports", *rows))
            return collect_multiset(
                draft.written(USER_HISTORY), "user_id", "valid_from"
            )

    apply_snapshot(1, a="viewer")
    assert apply_snapshot(2, a="viewer", b="viewer") == to_multiset([("b", day(2))])
    assert apply_snapshot(3, a="viewer", b="admin") == to_multiset(
        [("b", day(2)), ("b", day(3))]
    )
