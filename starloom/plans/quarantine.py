"""Data quality rules for the four staged sources, and the quarantine table that stores their rejects.

Input rows must have a ``batch_date``, which is stored on each reject record as ``delivered_on``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import tables
from starloom.operators.joins import (
    broadcast_if_small,
    skew_join,
    find_orphans,
    with_match_flag,
)
from starloom.operators.quality import QualityRule, RejectSource
from starloom.operators.ranking import rank_discarded_duplicates
from starloom.operators.unions import union_all
from starloom.plans.calendar import calendar_days
from starloom.plans.crm import ACCOUNT_ORDER, with_tenant_key
from starloom.plans.runs import Run
from starloom.plans.tenants import TENANT_ORDER
from starloom.plans.usage import (
    COMPLETE_CONDITION,
    USAGE_ORDER,
    VALID_CONDITION,
    Dimensions,
)
from starloom.plans.users import USER_ORDER
from starloom.sources.dataset import Dataset
from starloom.sources.literals import literal_array, create_empty_df, create_literal_df
from starloom.sources.warehouse import Draft
from starloom.tables import (
    BIGINT,
    DIM_DATE,
    INT,
    REJECTED_ROWS,
    Columns,
    to_struct_type,
)

_BATCH_DATE_COLUMNS = ["batch_date"]
ACCOUNTS = RejectSource(
    tables.STAGING_CUSTOMER.name,
    "tenant_key",
    [*tables.CRM_FIELDS],
    _BATCH_DATE_COLUMNS,
)
TENANTS = RejectSource(
    tables.STAGING_TENANT.name,
    "tenant_id",
    [*tables.TENANT_FIELDS],
    _BATCH_DATE_COLUMNS,
)
USERS = RejectSource(
    tables.STAGING_USER.name, "user_id", [*tables.USER_FIELDS], _BATCH_DATE_COLUMNS
)
USAGE = RejectSource(
    tables.STAGING_USAGE.name,
    "usage_id",
    [*tables.USAGE_FIELDS],
    _BATCH_DATE_COLUMNS,
    missing_key="(null)",
)

# Reason codes and severities written to the quarantine table.
NULL_TENANT = QualityRule("NULL_TENANT_ID")
DUPLICATE_ACCOUNT = QualityRule("DUPLICATE_TENANT_ID_IN_CUSTOMERS", "warn")
ORPHAN_ACCOUNT = QualityRule("CUSTOMER_FOR_UNKNOWN_TENANT", "warn")
DUPLICATE_TENANT = QualityRule("DUPLICATE_TENANT_ID", "warn")
NULL_USER = QualityRule("NULL_USER_ID")
DUPLICATE_USER = QualityRule("DUPLICATE_USER_ID", "warn")
UNKNOWN_TENANT = QualityRule("UNKNOWN_TENANT_ID")
DUPLICATE_USAGE = QualityRule("DUPLICATE_USAGE_ID", "warn")
INCOMPLETE_USAGE = QualityRule("INVALID_FACT_BASIC")
NEGATIVE_DURATION = QualityRule("NEGATIVE_DURATION")
NULL_DURATION = QualityRule("NULL_DURATION")
UNKNOWN_FEATURE = QualityRule("UNKNOWN_FEATURE_ID")
TENANT_NOT_FOUND = QualityRule("FK_TENANT_NOT_FOUND")
FEATURE_NOT_FOUND = QualityRule("FK_FEATURE_NOT_FOUND")
USER_NOT_FOUND = QualityRule("FK_USER_NOT_FOUND_OR_NO_SCD2_MATCH")
DATE_NOT_FOUND = QualityRule("FK_DATE_NOT_FOUND")

USAGE_ROW_RULES = {
    INCOMPLETE_USAGE: f"NOT ({COMPLETE_CONDITION})",
    NEGATIVE_DURATION: "duration_sec < 0",
    UNKNOWN_FEATURE: "usage_id IS NOT NULL AND feature_id <> '' AND NOT in_catalogue",
}
_LOOKUP_RULES = {
    TENANT_NOT_FOUND: "tenant_sk IS NULL",
    FEATURE_NOT_FOUND: "feature_sk IS NULL",
    USER_NOT_FOUND: "user_sk IS NULL",
    DATE_NOT_FOUND: "date_exists IS NULL",
}
_LOOKUP_COLUMNS = dict(
    tenant_sk=BIGINT, feature_sk=BIGINT, user_sk=BIGINT, date_exists=INT
)


def _select_source_columns(df: DataFrame, source: RejectSource) -> DataFrame:
    return df.select(*source.payload, *source.carried)


def find_account_rejects(crm_df: DataFrame, tenant_snapshots: DataFrame) -> DataFrame:
    """Return rejects for CRM rows with no parseable key, a duplicate key, or a tenant missing from the same batch."""
    accounts = with_tenant_key(_select_source_columns(crm_df, ACCOUNTS))
    tenant_keys = tenant_snapshots.selectExpr("tenant_id AS tenant_key", "batch_date")
    return union_all(
        [
            ACCOUNTS.reject(accounts.filter("tenant_key IS NULL"), NULL_TENANT),
            ACCOUNTS.duplicates(
                accounts, DUPLICATE_ACCOUNT, ACCOUNT_ORDER, within=_BATCH_DATE_COLUMNS
            ),
            ACCOUNTS.reject(
                find_orphans(accounts, tenant_keys, tenant_keys.columns), ORPHAN_ACCOUNT
            ),
        ]
    )


def find_daily_account_rejects(
    crm_df: DataFrame, tenant_snapshots: DataFrame, days: Sequence[dt.date]
) -> DataFrame:
    """Return the :func:`find_account_rejects` result of a single CRM sheet for each of ``days``.

    The sheet is ranked once, and only rejected rows are exploded by date.
    """
    all_days = literal_array(days, tables.DATE)
    reject_source = replace(ACCOUNTS, carried=["days"])
    accounts = with_tenant_key(crm_df.select(*tables.CRM_FIELDS))
    tenant_days = (
        tenant_snapshots.groupBy("tenant_id")
        .agg(F.collect_set("batch_date"))
        .toDF("tenant_key", "listed")
    )
    missing_days_df = skew_join(
        accounts.filter("tenant_key IS NOT NULL"), tenant_days, "tenant_key"
    ).withColumn("days", F.array_except(all_days, F.coalesce("listed", F.array())))
    duplicates = rank_discarded_duplicates(accounts, ["tenant_key"], ACCOUNT_ORDER)
    rejects = [
        reject_source.reject(
            accounts.filter("tenant_key IS NULL").withColumn("days", all_days),
            NULL_TENANT,
        ),
        reject_source.reject(
            duplicates.withColumn("days", all_days), DUPLICATE_ACCOUNT, ["rn"]
        ),
        reject_source.reject(missing_days_df.filter("size(days) > 0"), ORPHAN_ACCOUNT),
    ]
    return union_all(rejects).withColumn("batch_date", F.explode("days")).drop("days")


def find_tenant_rejects(snapshots: DataFrame) -> DataFrame:
    """Return rejects for tenants with a null key and for duplicates discarded within each batch."""
    tenants = _select_source_columns(snapshots, TENANTS)
    null_keys = TENANTS.reject(tenants.filter("tenant_id IS NULL"), NULL_TENANT)
    return null_keys.union(
        TENANTS.duplicates(
            tenants, DUPLICATE_TENANT, TENANT_ORDER, within=_BATCH_DATE_COLUMNS
        )
    )


def find_users_with_unknown_tenant(
    snapshots: DataFrame, dim_tenant: DataFrame, tenant_snapshots: DataFrame
) -> DataFrame:
    """Return user rows whose tenant is neither in the dimension nor exported in the same batch."""
    return find_orphans(
        find_orphans(snapshots, dim_tenant, "tenant_id"),
        tenant_snapshots,
        ["tenant_id", "batch_date"],
    )


def find_user_rejects(snapshots: DataFrame, orphan_users: DataFrame) -> DataFrame:
    """Return rejects for null user keys, duplicates discarded within each batch, and ``orphan_users`` with a key."""
    users = _select_source_columns(snapshots, USERS)
    return union_all(
        [
            USERS.reject(users.filter("user_id IS NULL"), NULL_USER),
            USERS.duplicates(
                users, DUPLICATE_USER, USER_ORDER, within=_BATCH_DATE_COLUMNS
            ),
            USERS.reject(orphan_users.filter("user_id IS NOT NULL"), UNKNOWN_TENANT),
        ]
    )


def with_catalogue_flag(usage: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the ``in_catalogue`` column required by :data:`USAGE_ROW_RULES`."""
    return with_match_flag(
        usage, broadcast_if_small(catalogue), "feature_id", "in_catalogue"
    )


def find_usage_row_rejects(
    usage: DataFrame, catalogue: DataFrame, null_durations: bool = False
) -> DataFrame:
    """Return rejects for usage rows with missing required fields, a negative duration or an unknown feature.

    Rows with a null duration are never loaded, but are logged only if ``null_durations`` is set.
    """
    rules = USAGE_ROW_RULES | (
        {NULL_DURATION: "duration_sec IS NULL"} if null_durations else {}
    )
    return USAGE.each_failure(
        with_catalogue_flag(_select_source_columns(usage, USAGE), catalogue), rules
    )


def find_usage_duplicates(usage: DataFrame) -> DataFrame:
    """Return rejects for all but the latest row of each event, across all batches.

    Duplicates are ranked regardless of validity. If the latest is invalid, an older row is logged here but still loads.
    """
    return USAGE.duplicates(
        _select_source_columns(usage, USAGE), DUPLICATE_USAGE, USAGE_ORDER
    )


def find_lookup_rejects(
    keyed_usage: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Return a reject for each row's first failed dimension lookup, given valid usage with surrogate keys attached.

    If ``calendar`` is omitted, every date is assumed to exist.
    """
    if calendar is None:
        lookup_results = keyed_usage.withColumn("date_exists", F.col("date_id"))
    else:
        date_keys = broadcast_if_small(
            calendar.selectExpr("date_id", "date_id AS date_exists")
        )
        lookup_results = keyed_usage.join(date_keys, "date_id", "left")
    return USAGE.first_failure(
        lookup_results, _LOOKUP_RULES, details=[*_LOOKUP_COLUMNS]
    )


def with_run_metadata(
    rejects: DataFrame, run_id: Column, rejected_at: Column
) -> DataFrame:
    return rejects.withColumns(
        {
            "run_id": run_id,
            "rejected_at": rejected_at,
            "delivered_on": F.col("batch_date"),
        }
    )


def write_rejects(draft: Draft, rejects: DataFrame, run: Run) -> int:
    """Append rejects to the quarantine table with the run's ID and timestamp, and return the row count."""
    return draft.append(
        REJECTED_ROWS, with_run_metadata(rejects, F.lit(run.run_id), run.time)
    )


def write_batch_rejects(
    draft: Draft, rejects: DataFrame, batch_runs: Sequence[Run]
) -> int:
    """Like :func:`write_rejects`, but for several runs at once, joining each reject to its run on ``batch_date``."""
    rows = [(run.batch_date, run.run_id, run.started_at) for run in batch_runs]
    runs = create_literal_df(
        draft.spark,
        rows,
        dict(batch_date=tables.DATE, run_id=tables.TEXT, time=tables.TIMESTAMP),
    )
    run_rejects = rejects.join(broadcast_if_small(runs), "batch_date")
    return draft.append(
        REJECTED_ROWS, with_run_metadata(run_rejects, F.col("run_id"), F.col("time"))
    )


def unpack_payload(records: DataFrame, fields: Columns) -> DataFrame:
    """Return quarantine records with their ``batch_date``, flattening ``rn`` and ``fields`` from the JSON payload."""
    payload = F.from_json("record_payload", to_struct_type(dict(rn=BIGINT, **fields)))
    return records.withColumn("payload", payload).selectExpr(
        "delivered_on AS batch_date",
        "reject_reason",
        "reject_severity",
        "record_pk",
        "payload.*",
    )


def _quarantine_rejects(
    data: Dataset, rejects: DataFrame, fields: Columns
) -> DataFrame:
    warehouse = data.trial_warehouse()
    with warehouse.changes() as draft:
        write_rejects(draft, rejects, Run("quarantine"))
    return unpack_payload(warehouse.read(REJECTED_ROWS), fields)


def quarantine_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the CRM sheet against the latest tenant export, and return the quarantined records."""
    data = Dataset(spark, data_dir)
    day = data.latest_batch_date("tenant_exports")
    crm_df = data["crm_customers"].withColumn("batch_date", F.lit(day).cast("date"))
    records = _quarantine_rejects(
        data,
        find_account_rejects(crm_df, data.batch("tenant_exports", day)),
        tables.CRM_FIELDS,
    )
    return records.select(
        "reject_reason",
        "reject_severity",
        "record_pk",
        "rn",
        "customer_name",
        "customer_type",
    )


def quarantine_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every tenant export, and return the quarantined records."""
    data = Dataset(spark, data_dir)
    return _quarantine_rejects(
        data, find_tenant_rejects(data["tenant_exports"]), tables.TENANT_FIELDS
    ).drop("tenant_id")


def quarantine_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every user export, and return the quarantined records."""
    data = Dataset(spark, data_dir)
    users = data["user_exports"]
    rejects = find_user_rejects(
        users,
        find_users_with_unknown_tenant(
            users, data["dim_tenant"], data["tenant_exports"]
        ),
    )
    return _quarantine_rejects(data, rejects, tables.USER_FIELDS).drop("user_id")


def quarantine_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check all staged usage for duplicates and row-level rule violations, and return the quarantined records."""
    data = Dataset(spark, data_dir)
    usage = data["feature_usage"]
    rejects = find_usage_duplicates(usage).union(
        find_usage_row_rejects(usage, data["dim_feature"])
    )
    records = _quarantine_rejects(data, rejects, tables.USAGE_FIELDS)
    return records.select(*records.drop("usage_id", "batch_date").columns, "batch_date")


def diagnose_usage_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed lookups for valid usage against the stored dimensions and a calendar ending at the last batch."""
    data = Dataset(spark, data_dir)
    usage = data["feature_usage"]
    first, last = usage.selectExpr(
        "least(date(min(used_at)), max(batch_date))", "max(batch_date)"
    ).first()
    calendar = (
        calendar_days(spark, first, last)
        if last
        else create_empty_df(spark, DIM_DATE.columns)
    )
    rejects = find_lookup_rejects(
        Dimensions.of_dataset(data).attach_keys(usage.filter(VALID_CONDITION)), calendar
    )
    return _quarantine_rejects(
        data, rejects, dict(used_at=tables.TIMESTAMP, **_LOOKUP_COLUMNS)
    ).drop("batch_date", "rn")
