"""Usage warehouse table definitions: ``staging`` holds raw rows, ``dw`` the star schema and ``dq`` the audit trail."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

Columns = Mapping[str, DataType]


def to_struct_type(columns: Columns) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: its ``layer.table`` name, its columns and an optional integer or date partition column."""

    name: str
    columns: Columns
    partition: str | None = None

    @property
    def schema(self) -> StructType:
        return to_struct_type(self.columns)


# Schemas of the export files, in source column order.
TENANT_FIELDS = dict(
    tenant_id=TEXT, name=TEXT, plan=TEXT, region=TEXT, created_at=TIMESTAMP
)
USER_FIELDS = dict(
    user_id=TEXT,
    tenant_id=TEXT,
    email=TEXT,
    role=TEXT,
    created_at=TIMESTAMP,
    last_login_at=TIMESTAMP,
)
FEATURE_FIELDS = dict(
    feature_id=TEXT, name=TEXT, category=TEXT, introduced_at=TIMESTAMP
)
USAGE_FIELDS = dict(
    usage_id=TEXT,
    tenant_id=TEXT,
    user_id=TEXT,
    feature_id=TEXT,
    used_at=TIMESTAMP,
    duration_sec=INT,
)
UUID_FIELDS = frozenset({"tenant_id", "user_id", "usage_id"})

# Tenant attributes from the CRM. The source sheet provides them all as strings.
CRM_ATTRIBUTES = dict(
    customer_name=TEXT,
    customer_type=TEXT,
    country=TEXT,
    industry=TEXT,
    contract_start_date=DATE,
    account_owner=TEXT,
)
CRM_FIELDS = dict(
    tenant_id=TEXT, **dict.fromkeys(CRM_ATTRIBUTES, TEXT), loaded_at=TIMESTAMP
)

# Lineage columns that identify the source of a staged row.
_LINEAGE_FIELDS = dict(site=TEXT, batch_date=DATE, run_id=TEXT)

STAGING_TENANT = Table(
    "staging.tenant",
    dict(TENANT_FIELDS, **_LINEAGE_FIELDS, site_shard=INT),
    "site_shard",
)
STAGING_USER = Table(
    "staging.user", dict(USER_FIELDS, **_LINEAGE_FIELDS, site_shard=INT), "site_shard"
)
STAGING_FEATURE = Table(
    "staging.feature",
    dict(FEATURE_FIELDS, **_LINEAGE_FIELDS, site_shard=INT),
    "site_shard",
)
STAGING_USAGE = Table(
    "staging.feature_usage", dict(USAGE_FIELDS, **_LINEAGE_FIELDS), "batch_date"
)
STAGING_CUSTOMER = Table(
    "staging.customer",
    dict(
        source_key=TEXT,
        tenant_id=TEXT,
        **CRM_ATTRIBUTES,
        loaded_at=TIMESTAMP,
        bad_key=BOOLEAN,
        bad_date=BOOLEAN,
        source_date=TEXT,
    ),
)

DIM_TENANT = Table(
    "dw.dim_tenant",
    dict(tenant_sk=BIGINT, **TENANT_FIELDS, updated_at=TIMESTAMP, **CRM_ATTRIBUTES),
)
DIM_USER = Table(
    "dw.dim_user",
    dict(
        user_sk=BIGINT,
        **USER_FIELDS,
        valid_from=DATE,
        valid_to=DATE,
        is_current=BOOLEAN,
        scd_hash=TEXT,
    ),
)
DIM_FEATURE = Table("dw.dim_feature", dict(feature_sk=BIGINT, **FEATURE_FIELDS))
DIM_DATE = Table(
    "dw.dim_date",
    dict(
        date_id=INT,
        date=DATE,
        year=INT,
        quarter=INT,
        month=INT,
        day=INT,
        iso_year=INT,
        iso_week=INT,
        day_of_week=INT,
        day_name=TEXT,
        is_weekend=BOOLEAN,
    ),
)
FACT_USAGE = Table(
    "dw.fact_feature_usage",
    dict(
        usage_id=TEXT,
        tenant_sk=BIGINT,
        user_sk=BIGINT,
        feature_sk=BIGINT,
        date_id=INT,
        used_at=TIMESTAMP,
        duration_sec=INT,
    ),
    "date_id",
)

RUN_LOG = Table(
    "dq.etl_run",
    dict(
        run_id=TEXT,
        job_name=TEXT,
        batch_date=DATE,
        started_at=TIMESTAMP,
        finished_at=TIMESTAMP,
        status=TEXT,
        comment=TEXT,
    ),
)
AUDIT_CHECKS = Table(
    "dq.audit_checks",
    dict(
        run_id=TEXT,
        batch_date=DATE,
        check_name=TEXT,
        object_name=TEXT,
        metric_name=TEXT,
        metric_value=BIGINT,
        passed=BOOLEAN,
        created_at=TIMESTAMP,
    ),
)
REJECTED_ROWS = Table(
    "dq.rejected_rows",
    dict(
        run_id=TEXT,
        source_table=TEXT,
        reject_reason=TEXT,
        reject_severity=TEXT,
        record_pk=TEXT,
        record_payload=TEXT,
        rejected_at=TIMESTAMP,
        delivered_on=DATE,
    ),
)

CORE_TABLES = (
    STAGING_TENANT,
    STAGING_USER,
    STAGING_FEATURE,
    STAGING_USAGE,
    STAGING_CUSTOMER,
    DIM_TENANT,
    DIM_USER,
    DIM_FEATURE,
    DIM_DATE,
    FACT_USAGE,
    RUN_LOG,
    AUDIT_CHECKS,
    REJECTED_ROWS,
)
