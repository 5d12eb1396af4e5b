"""Helpers for building small test tables and comparing results."""

import datetime as dt
import hashlib
import uuid
from collections import Counter
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.sources.dataset import COLUMNS
from starloom.sources.literals import create_literal_df
from starloom.tables import to_struct_type


def uid(name):
    """Return a deterministic UUID derived from a readable name."""
    return str(uuid.UUID(hashlib.md5(str(name).encode()).hexdigest()))


def day(day_number):
    """Return the date for a day number. Day 1 is 1 March 2026, so day 8 has a DST transition in the test time zone."""
    return dt.date(2026, 2, 28) + dt.timedelta(days=day_number)


def at(day_number, time="12:00:00"):
    return dt.datetime.combine(day(day_number), dt.time.fromisoformat(time))


def make_df(spark, table, *records):
    """Create a DataFrame with a dataset table's schema from dicts; omitted columns are null."""
    columns = COLUMNS[table]
    return create_literal_df(
        spark, [[record.get(name) for name in columns] for record in records], columns
    )


def write_dataset(data_dir, **tables):
    """Write lists of dicts as Parquet tables in a dataset directory; omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, columns in COLUMNS.items():
        schema = to_arrow_schema(to_struct_type(columns))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            Path(data_dir, f"{name}.parquet"),
        )
    return str(data_dir)


def write_landing_file(root, site, batch_date, path, content):
    """Write one file to a landing zone."""
    target = Path(root, site, "incoming", f"batch_date={batch_date}", path)
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(content.encode())


def to_multiset(rows):
    """Return rows as a multiset of tuples, rounding doubles so that results are comparable across engines."""
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def collect_multiset(df, *columns):
    return to_multiset((df.select(*columns) if columns else df).collect())


def run_sql(data_dir, statement):
    """Run a statement in DuckDB over a dataset's tables, and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(statement)
        return [column[0] for column in cursor.description], cursor.fetchall()


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    assert not (
        actual - expected or expected - actual
    ), f"unexpected: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


@contextmanager
def settings(spark, overrides):
    """Override session settings inside a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def shuffling_under(spark, limit):
    """Assert that a ``with`` block writes fewer than ``limit`` bytes of shuffle files. Requires a local session."""
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    shuffle_bytes = 0
    yield
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    assert shuffle_bytes < limit, f"{shuffle_bytes} bytes were shuffled"


def get_executed_plan(df):
    """Return the physical plan as text; after an action on ``df``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()
