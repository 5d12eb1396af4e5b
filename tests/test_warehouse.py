"""Tests for warehouse commits, partition rewrites and temporary storage."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from starloom.errors import SizeLimitExceededError, WriteConflictError
from starloom.operators.merge import upsert_rows
from starloom.plans.maintenance import create_tables
from starloom.sources.literals import collect_small, create_literal_df
from starloom.sources.scratch import get_checkpoint_dir, temporarily_materialized
from starloom.sources.warehouse import Warehouse
from starloom.tables import BIGINT, CORE_TABLES, INT, TEXT, Table
from tests.helpers import to_multiset, collect_multiset

EVENTS = Table("demo.events", dict(key=TEXT, day=INT, note=TEXT), "day")
NOTES = Table("demo.notes", dict(note=TEXT))
STORED_ROWS = [("a", 1, "x"), ("b", 1, None), ("c", 2, "x"), ("d", 3, "x")]


def rows(draft, table, *values):
    return create_literal_df(draft.spark, values, table.columns)


def test_failed_draft_rolls_back_and_published_snapshots_are_immutable(warehouse):
    with warehouse.changes() as draft:
        draft.append(NOTES, rows(draft, NOTES, ["first"]))
    first_snapshot = warehouse.latest()
    with pytest.raises(ZeroDivisionError), warehouse.changes() as draft:
        draft.replace(NOTES, rows(draft, NOTES, ["lost"]))
        draft.append(EVENTS, rows(draft, EVENTS, *STORED_ROWS))
        assert collect_multiset(draft.read(NOTES)) == to_multiset([["lost"]])
        raise ZeroDivisionError
    assert warehouse.read(EVENTS).isEmpty()
    with warehouse.changes() as draft:
        draft.replace(NOTES, draft.read(NOTES).selectExpr("note || '!' AS note"))
    assert collect_multiset(first_snapshot.read(NOTES)) == to_multiset([["first"]])
    assert collect_multiset(warehouse.read("demo.notes")) == to_multiset([["first!"]])


def test_concurrent_writer_is_rejected_without_affecting_first_writer(warehouse):
    stale_draft = warehouse.draft()
    with warehouse.changes() as first:
        first.append(NOTES, rows(first, NOTES, ["first"]))
        with pytest.raises(WriteConflictError), warehouse.changes() as second:
            second.append(NOTES, rows(second, NOTES, ["second"]))
    stale_draft.marks["position"] = 3
    with pytest.raises(WriteConflictError):
        warehouse.publish(stale_draft)
    assert collect_multiset(warehouse.read(NOTES)) == to_multiset([["first"]])


def test_schema_evolution_allows_new_columns_but_rejects_type_changes_and_data_loss(
    warehouse,
):
    evolved_table = Table(NOTES.name, dict(note=TEXT, size=INT))
    with warehouse.changes() as draft:
        draft.append(NOTES, rows(draft, NOTES, ["old"]))
        draft.declare(evolved_table)
        draft.declare(evolved_table)
        draft.append(evolved_table, rows(draft, evolved_table, ["new", 1]))
        with pytest.raises(WriteConflictError):
            draft.declare(Table(NOTES.name, dict(note=TEXT, size=BIGINT)))
        with pytest.raises(WriteConflictError, match="would wipe: size"):
            draft.replace(NOTES, draft.read(NOTES))
    assert collect_multiset(warehouse.read(evolved_table)) == to_multiset(
        [("old", None), ("new", 1)]
    )


def test_created_tables_have_sql_views_with_declared_schemas(spark, warehouse):
    with warehouse.changes() as draft:
        create_tables(draft)
    warehouse.latest().create_views()
    for table in CORE_TABLES:
        assert spark.table(table.name.replace(".", "_")).schema == table.schema


def test_shallow_clone_shares_source_files_and_isolates_writes(spark, warehouse):
    with warehouse.changes() as draft:
        draft.append(EVENTS, rows(draft, EVENTS, *STORED_ROWS))
    temp_warehouse = Warehouse.temporary(spark)
    with temp_warehouse.changes() as draft:
        draft.borrow(EVENTS, warehouse.latest())
        assert set(draft.read(EVENTS).inputFiles()) == set(
            warehouse.read(EVENTS).inputFiles()
        )
        upsert_rows(draft, EVENTS, rows(draft, EVENTS, ("a", 2, "y")), ["key"])
    assert collect_multiset(temp_warehouse.read(EVENTS)) == to_multiset(
        [("a", 2, "y"), *STORED_ROWS[1:]]
    )
    assert collect_multiset(warehouse.read(EVENTS)) == to_multiset(STORED_ROWS)


def test_temporary_materialization_uses_checkpoint_dir_and_cleans_up(spark):
    with temporarily_materialized(spark.range(3)) as df:
        file = Path(urlparse(df.inputFiles()[0]).path)
        assert file.exists() and file.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert not file.parent.exists() and file.parent.parent.exists()


def test_collect_small_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(3), "numbers", limit=3)) == 3
    with pytest.raises(SizeLimitExceededError):
        collect_small(spark.range(4), "numbers", limit=3)
