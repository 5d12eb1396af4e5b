"""Jobs that modify the fact table: upserting usage, repairing keys and replaying quarantined rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.parsing import parse_int, parse_iso_timestamp
from starloom.functions.text import parse_json_object
from starloom.operators.dedup import deduplicate_by_key, drop_null_keys
from starloom.operators.intervals import point_in_time_join
from starloom.operators.joins import skew_join
from starloom.operators.merge import (
    prefilter_stored_rows,
    find_candidate_matches,
    replace_rows,
    upsert_rows,
)
from starloom.operators.ordering import LatestFirst
from starloom.operators.sieve import divided_by_copies
from starloom.plans.calendar import cover_usage
from starloom.plans.runs import FACTS_UPSERTED, Run, record_rows_per_batch
from starloom.plans.usage import USAGE_ORDER, Dimensions, get_latest_events
from starloom.session import run_concurrently
from starloom.sources.dataset import Dataset
from starloom.sources.literals import collect_distinct_values
from starloom.sources.scratch import materialize, temporarily_materialized
from starloom.sources.warehouse import Draft
from starloom.tables import (
    DIM_USER,
    FACT_USAGE,
    REJECTED_ROWS,
    STAGING_USAGE,
    USAGE_FIELDS,
    Table,
)


def build_fact_rows(qualifying: DataFrame) -> DataFrame:
    """Return the latest qualifying row for each event, projected to the fact table schema."""
    return get_latest_events(
        qualifying.select(*{**USAGE_FIELDS, **FACT_USAGE.columns})
    ).select(*FACT_USAGE.columns)


@contextmanager
def materialized_facts(qualifying: DataFrame) -> Iterator[DataFrame]:
    """Yield :func:`build_fact_rows` for materialized input. Most events without duplicates are read in place."""
    with divided_by_copies(drop_null_keys(qualifying, ["usage_id"]), ["usage_id"]) as (
        duplicates,
        unique,
    ):
        with temporarily_materialized(build_fact_rows(duplicates)) as deduplicated:
            yield deduplicated.union(unique.select(*FACT_USAGE.columns))


def upsert_facts(draft: Draft, qualifying: DataFrame) -> int:
    """Upsert each event's latest qualifying row, even if the stored fact is newer. Return the number of events."""
    with materialized_facts(qualifying) as facts:
        return upsert_rows(draft, FACT_USAGE, facts, ["usage_id"])


@contextmanager
def record_breakers(
    draft: Draft, qualifying: DataFrame, memory: Table
) -> Iterator[DataFrame]:
    """Yield facts for the rows that rank at least as high as every row the job has seen for the same event.

    ``memory`` is a state table with the usage fields and ``date_id`` of each event's top-ranked row, and is updated
    here. The fact table cannot serve as that state: it lacks the business keys used as tie-breakers and does not
    record which job wrote each row.

    ``qualifying`` should be materialized, since most rows without duplicates are read directly from it several times.
    """
    incoming = qualifying.select(
        *{**USAGE_FIELDS, **FACT_USAGE.columns}, F.lit(False).alias("is_old")
    )
    stored = find_candidate_matches(
        draft, memory, incoming.select("usage_id").distinct(), ["usage_id"]
    )
    combined = stored.withColumn("is_old", F.lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )
    with divided_by_copies(drop_null_keys(combined, ["usage_id"]), ["usage_id"]) as (
        duplicates,
        unique,
    ):
        latest = get_latest_events(
            duplicates, beaten_day=F.expr("max(IF(is_old, date_id, NULL))")
        )
        with temporarily_materialized(latest.filter("NOT is_old")) as latest_incoming:
            upserts = latest_incoming.unionByName(
                unique.filter("NOT is_old"), allowMissingColumns=True
            )
            updates = latest_incoming.filter("beaten_day IS NOT NULL")
            partitions = collect_distinct_values(updates, "beaten_day")
            replace_rows(
                draft,
                memory,
                updates.select("usage_id"),
                partitions,
                upserts,
                rereadable=True,
            )
            yield upserts.select(*FACT_USAGE.columns)


def upsert_fact_batches(draft: Draft, usage: DataFrame, run: Run) -> DataFrame:
    """Upsert batches as if applied in date order, and return the written facts with their ``batch_date``.

    Later batches overwrite earlier ones, so only an event's last qualifying batch matters and a single merge handles
    any number of batches.
    """
    qualifying = Dimensions.of_release(draft).qualifying(usage)
    order = [LatestFirst("batch_date"), *USAGE_ORDER]
    latest = deduplicate_by_key(
        qualifying, ["usage_id"], order, batches=F.collect_set("batch_date")
    )
    facts = materialize(latest.select(*FACT_USAGE.columns, "batch_date", "batches"))
    upserts = facts.selectExpr("explode(batches) AS batch_date")
    run_concurrently(
        draft.spark,
        lambda: upsert_rows(draft, FACT_USAGE, facts, ["usage_id"]),
        lambda: record_rows_per_batch(draft, run, FACTS_UPSERTED, upserts),
        lambda: cover_usage(draft, facts),
    )
    return facts.drop("batches")


def find_miskeyed_facts(
    facts: DataFrame, versions: DataFrame, owners: DataFrame
) -> DataFrame:
    """Return facts that don't reference the user version valid on their date, with ``new_user_sk`` and ``outcome``.

    ``owners`` maps each stored surrogate key to its ``user_id``. The outcome depends only on that key and the event
    date, so it is computed once per distinct pair.
    """
    dated = facts.withColumn("day", F.col("used_at").cast("date"))
    key_dates = (
        dated.select("user_sk", "day")
        .distinct()
        .join(owners.select("user_sk", "user_id"), "user_sk", "left")
    )
    target_versions = versions.selectExpr(
        "user_id", "user_sk AS new_user_sk", "valid_from", "valid_to"
    )
    mismatches = (
        point_in_time_join(
            key_dates, target_versions, "user_id", "new_user_sk", F.col("day")
        )
        .filter("new_user_sk IS DISTINCT FROM user_sk")
        .selectExpr(
            "user_sk",
            "day",
            "new_user_sk",
            """CASE WHEN new_user_sk IS NOT NULL THEN 'rekeyed'
                    WHEN user_id IS NULL THEN 'dangling'
                    ELSE 'uncovered' END AS outcome""",
        )
    )
    return skew_join(dated, mismatches, ["user_sk", "day"], "inner").drop("day")


def repair_user_keys(draft: Draft, owners: DataFrame | None = None) -> DataFrame:
    """Rekey facts to the correct user version where one exists, and return all rows from :func:`find_miskeyed_facts`.

    If the dimension has just been rewritten, pass the previous one, which the facts still reference, as ``owners``.
    """
    versions = draft.read(DIM_USER)
    miskeyed = materialize(
        find_miskeyed_facts(
            draft.read(FACT_USAGE), versions, versions if owners is None else owners
        )
    )
    repaired = miskeyed.filter("outcome = 'rekeyed'").withColumn(
        "user_sk", F.col("new_user_sk")
    )
    replace_rows(
        draft,
        FACT_USAGE,
        repaired.select("usage_id"),
        collect_distinct_values(repaired, "date_id"),
        repaired,
    )
    return miskeyed


def parse_failed_lookup_payloads(rejects: DataFrame) -> DataFrame:
    """Parse usage rows from the payloads of failed foreign key lookups. Missing or unparseable values become null."""
    payload = parse_json_object(
        F.col("record_payload"), ", ".join(f"{name} STRING" for name in USAGE_FIELDS)
    )
    return (
        rejects.filter(
            f"source_table = '{STAGING_USAGE.name}' AND startswith(reject_reason, 'FK_')"
        )
        .select(F.inline(F.array(payload)))
        .withColumn("used_at", parse_iso_timestamp(F.col("used_at")))
        .withColumn("duration_sec", parse_int(F.col("duration_sec")))
    )


def recover_quarantined(draft: Draft, rejects: DataFrame) -> DataFrame:
    """Insert and return quarantined events whose lookups now succeed and that are not yet in the fact table."""
    qualifying = Dimensions.of_release(draft).qualifying(
        parse_failed_lookup_payloads(rejects)
    )
    with temporarily_materialized(
        get_latest_events(qualifying).select(*FACT_USAGE.columns)
    ) as candidates:
        stored = prefilter_stored_rows(draft.read(FACT_USAGE), candidates, ["usage_id"])
        recovered = materialize(candidates.join(stored, "usage_id", "left_anti"))
    draft.append(FACT_USAGE, recovered)
    cover_usage(draft, recovered)
    return recovered


def upsert_usage_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the usage batches into the fact table in delivery order, so later corrections take precedence.

    Return every fact with the last batch that wrote it.
    """
    data = Dataset(spark, data_dir)
    warehouse = data.trial_warehouse(
        "dim_tenant", "dim_user", "dim_feature", "fact_usage"
    )
    with warehouse.changes() as draft:
        upserted = upsert_fact_batches(
            draft, data["feature_usage"], Run("upsert_usage_facts")
        )
    last_batches = upserted.selectExpr("usage_id", "batch_date AS last_batch")
    return warehouse.read(FACT_USAGE).join(last_batches, "usage_id", "left")


def rekey_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey facts after a user history correction, and return both the repaired and the unresolved facts."""
    warehouse = Dataset(spark, data_dir).trial_warehouse("dim_user", "fact_usage")
    with warehouse.changes() as draft:
        miskeyed = repair_user_keys(draft)
    return miskeyed.selectExpr(
        "usage_id", "user_sk AS old_user_sk", "new_user_sk", "outcome"
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load usage rejected only because of a late-arriving tenant, feature or user, and return the new facts."""
    data = Dataset(spark, data_dir)
    warehouse = data.trial_warehouse(
        "dim_tenant", "dim_user", "dim_feature", "fact_usage", "rejected_rows"
    )
    with warehouse.changes() as draft:
        return recover_quarantined(draft, draft.read(REJECTED_ROWS))
