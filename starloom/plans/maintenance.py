"""Bootstrap a warehouse and import existing tables into it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.unions import union_all
from starloom.session import run_concurrently
from starloom.sources.dataset import STORED_TABLES, Dataset
from starloom.sources.warehouse import Draft, Release
from starloom.tables import CORE_TABLES


def create_tables(draft: Draft) -> None:
    """Create missing tables and add missing columns, such as the CRM columns of an older tenant dimension.

    This is idempotent and never rewrites or deletes existing data.
    """
    for table in CORE_TABLES:
        draft.declare(table)


def import_tables(draft: Draft, data: Dataset) -> None:
    """Append the rows of a dataset's stored tables to the warehouse unchanged."""
    tasks = [
        partial(draft.append, table, data[name])
        for name, table in STORED_TABLES.items()
    ]
    run_concurrently(draft.spark, *tasks)


def count_table_rows(release: Release) -> DataFrame:
    """Return one row per table with its ``layer``, ``table_name`` and ``row_count``."""
    counts = []
    for table in release.tables():
        layer, _, name = table.name.partition(".")
        label_exprs = [f"'{layer}' AS layer", f"'{name}' AS table_name"]
        counts.append(
            release.read(table).selectExpr(*label_exprs, "count(*) AS row_count")
        )
    return union_all(counts)


def bootstrap_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three layers, import the stored tables, rerun table creation as a redeploy would, and count rows."""
    data = Dataset(spark, data_dir)
    warehouse = data.trial_warehouse()
    with warehouse.changes() as draft:
        create_tables(draft)
        import_tables(draft, data)
    with warehouse.changes() as draft:
        create_tables(draft)
    return count_table_rows(warehouse.latest())
