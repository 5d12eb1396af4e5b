"""Access to exports and warehouse tables by name, used by every ``(spark, data_dir)`` entry point."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import tables
from starloom.errors import NothingToLoadError
from starloom.sources.files import FileSystem
from starloom.sources.run_log import read_run_log
from starloom.sources.stores import FileStore, ObjectStore, TableStore
from starloom.sources.warehouse import Warehouse
from starloom.tables import DATE, TEXT, TIMESTAMP, Columns, Table, to_struct_type

STORED_TABLES: dict[str, Table] = {
    "dim_tenant": tables.DIM_TENANT,
    "dim_user": tables.DIM_USER,
    "dim_feature": tables.DIM_FEATURE,
    "fact_usage": tables.FACT_USAGE,
    "etl_runs": tables.RUN_LOG,
    "rejected_rows": tables.REJECTED_ROWS,
}

COLUMNS: dict[str, Columns] = {
    "tenant_exports": dict(tables.TENANT_FIELDS, batch_date=DATE),
    "user_exports": dict(tables.USER_FIELDS, batch_date=DATE),
    "feature_exports": dict(tables.FEATURE_FIELDS, batch_date=DATE),
    "feature_usage": dict(tables.USAGE_FIELDS, batch_date=DATE),
    "crm_customers": tables.CRM_FIELDS,
    "landing_files": dict(object_key=TEXT, modified_at=TIMESTAMP, content=TEXT),
    **{name: table.columns for name, table in STORED_TABLES.items()},
}

STAGING_TABLES: dict[str, Table] = {
    "tenant_exports": tables.STAGING_TENANT,
    "user_exports": tables.STAGING_USER,
    "feature_exports": tables.STAGING_FEATURE,
    "feature_usage": tables.STAGING_USAGE,
    "crm_customers": tables.STAGING_CUSTOMER,
}
_WAREHOUSE_TABLES = STAGING_TABLES | STORED_TABLES


def reconstruct_crm_sheet(staging_df: DataFrame) -> DataFrame:
    """Reconstruct the raw CRM sheet from its staging table."""
    raw_columns = {
        "tenant_id": F.col("source_key"),
        "contract_start_date": F.col("source_date"),
    }
    return staging_df.withColumns(raw_columns).select(*tables.CRM_FIELDS)


class Dataset:
    """Read-only access to a live warehouse or a folder with one ``NAME.parquet`` file or directory per table.

    In a live warehouse, exports are read from the staging tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        release = Warehouse(spark, self.folder).latest()
        self.release = release if release.number else None

    def __getitem__(self, name: str) -> DataFrame:
        if self.release is None or name not in _WAREHOUSE_TABLES:
            schema = to_struct_type(COLUMNS[name])
            return self.spark.read.schema(schema).parquet(self.path(name)).to(schema)
        df = (
            read_run_log(self.release)
            if name == "etl_runs"
            else self.release.read(_WAREHOUSE_TABLES[name])
        )
        return (
            reconstruct_crm_sheet(df)
            if name == "crm_customers"
            else df.select(*COLUMNS[name])
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def landing(self) -> ObjectStore:
        """Return a store backed by the ``landing_files`` table, falling back to this folder as the landing root."""
        if FileSystem(self.spark, self.folder).exists(self.path("landing_files")):
            return TableStore(self["landing_files"], self.path("landing_files"))
        return FileStore(self.spark, self.folder)

    def batch_range(self, name: str) -> tuple[dt.date | None, dt.date | None]:
        """Return the earliest and latest batch dates of an export."""
        return tuple(
            self[name].selectExpr("min(batch_date)", "max(batch_date)").first()
        )

    def latest_batch_date(self, name: str) -> dt.date | None:
        return self.batch_range(name)[1]

    def load_day(self) -> dt.date:
        """Return the batch date for the next load, taken from the latest user snapshot."""
        batch_date = self.latest_batch_date("user_exports")
        if batch_date is None:
            raise NothingToLoadError(f"{self.folder} has no user snapshot to load.")
        return batch_date

    def batch(self, name: str, batch_date: dt.date | None) -> DataFrame:
        return self[name].filter(F.col("batch_date") == batch_date)

    def trial_warehouse(self, *table_names: str) -> Warehouse:
        """Create a temporary warehouse seeded with the given stored tables, for jobs that need to write."""
        warehouse = Warehouse.temporary(self.spark)
        with warehouse.changes() as transaction:
            for name in table_names:
                if self.release is None:
                    transaction.adopt(STORED_TABLES[name], self.path(name))
                else:
                    transaction.borrow(STORED_TABLES[name], self.release)
        return warehouse
