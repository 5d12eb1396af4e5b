"""Command-line interface: ``python -m starloom COMMAND WAREHOUSE ...``. A failed command exits with status 1."""

from __future__ import annotations

import argparse
import datetime as dt
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import starloom
from starloom import models, plans, reports, streaming, tables
from starloom.errors import GateFailed, IngestError, StarloomError
from starloom.plans import (
    calendar,
    crm,
    facts,
    features,
    landing_audit,
    maintenance,
    marts,
)
from starloom.plans.backfill import backfill
from starloom.plans.flow import run_daily_flow
from starloom.plans.gate import require_valid_batch
from starloom.plans.ingest import ingest_folder
from starloom.plans.load import Load, Staged
from starloom.plans.repair import repair_history
from starloom.plans.restore import restore_staging
from starloom.plans.runs import Run
from starloom.session import build_session
from starloom.sources.dataset import COLUMNS, Dataset
from starloom.sources.landing import ROUTES, VERBATIM_ROUTES, layout_of
from starloom.sources.scratch import materialize
from starloom.sources.stores import FileStore, read_csv_file
from starloom.sources.strict_csv import is_malformed, cast_fields, with_fields
from starloom.sources.warehouse import Warehouse
from starloom.streaming.facts import start_fact_upsert
from starloom.streaming.hourly import start_hourly_usage
from starloom.streaming.quality import start_usage_quality
from starloom.streaming.sink import arriving_files
from starloom.streaming.staging import start_landing_ingest, start_usage_staging
from starloom.streaming.users import start_user_history

# Maps each stream name to its start function and the export that defines its input schema.
_STREAMS = {
    "usage-staging": (start_usage_staging, "feature_usage"),
    "fact-upsert": (start_fact_upsert, "feature_usage"),
    "usage-quality": (start_usage_quality, "feature_usage"),
    "hourly-usage": (start_hourly_usage, "feature_usage"),
    "user-history": (start_user_history, "user_exports"),
}


def discover_dataset_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in the warehouse packages whose first parameters are ``(spark, data_dir)``, by name."""
    queries = {}
    for package in (plans, reports, models, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if list(inspect.signature(func).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = func
    return queries


def _read_csv(spark: SparkSession, path: str, columns: tables.Columns) -> DataFrame:
    """Read a CSV file with the same strict validation as ingestion, without parsing ids as UUIDs."""
    layout = layout_of(columns, uuids=())
    with ExitStack() as stack:
        fields_df = with_fields(read_csv_file(spark, path, stack), len(columns))
        df = materialize(
            fields_df.select(
                *cast_fields(layout), "record_no", is_malformed(layout).alias("is_bad")
            )
        )
    if (
        first_bad_record := df.filter("is_bad").agg(F.min("record_no")).first()[0]
    ) is not None:
        raise IngestError(f"{path} is malformed at record {first_bad_record}.")
    return df.select(*columns)


def _read_catalogue(spark: SparkSession, path: str | None) -> DataFrame | None:
    return _read_csv(spark, path, tables.FEATURE_FIELDS) if path else None


def _init(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Create missing tables and columns, and optionally import stored tables."""
    with warehouse.changes() as draft:
        maintenance.create_tables(draft)
        if args.import_from:
            maintenance.import_tables(draft, Dataset(warehouse.spark, args.import_from))
    return maintenance.count_table_rows(warehouse.latest())


def _ingest(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load one site's CSV drop for one day into staging."""
    return ingest_folder(
        warehouse, args.landing, args.site, args.batch_date, args.routes
    )


def _watch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Ingest the batch folders of all sites as files appear in them."""
    start_landing_ingest(warehouse, args.landing, every=args.every).awaitTermination()


def _sync_crm(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace CRM staging with a CSV export of the account sheet."""
    fields = {
        name: dtype for name, dtype in tables.CRM_FIELDS.items() if name != "loaded_at"
    }
    sheet_df = _read_csv(warehouse.spark, args.sheet, fields).withColumn(
        "loaded_at", Run("sync_crm").time
    )
    with warehouse.changes() as draft:
        crm.stage_sheet(draft, sheet_df, args.strict)


def _seed_features(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace the feature catalogue with the entries of a CSV file."""
    with warehouse.changes() as draft:
        features.write_catalogue(
            draft, _read_catalogue(warehouse.spark, args.catalogue)
        )


def _calendar(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Add a range of days to the calendar."""
    with warehouse.changes() as draft:
        calendar.extend_calendar(draft, args.first, args.last)


def _load(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load staging into the star schema."""
    staged = Staged.of_release(warehouse.latest(), args.site)
    load = Load(
        staged,
        args.batch_date,
        incremental=args.incremental,
        null_durations=args.null_durations,
    )
    run = load.run(warehouse)
    return warehouse.read(tables.AUDIT_CHECKS).filter(F.col("run_id") == run.run_id)


def _gate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fail unless the warehouse has tenants and facts on the batch day."""
    print(require_valid_batch(warehouse.latest(), args.batch_date))


def _flow(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Ingest, load and gate one batch or a range, resuming after the last that passed."""
    catalogue_df = _read_catalogue(warehouse.spark, args.catalogue)
    log_df = run_daily_flow(
        warehouse,
        args.landing,
        args.site,
        args.first,
        args.last,
        catalogue_df,
        args.incremental,
        args.routes,
    )
    if failed_batch := log_df.filter("NOT passed").first():
        raise GateFailed(f"The flow stopped at the gate: {failed_batch}.")
    return log_df


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Fill an empty warehouse from a folder of dated export tables."""
    exports = Staged.of_all_batches(Dataset(warehouse.spark, args.exports))
    backfill(warehouse, exports, args.first or dt.date.min, args.last or dt.date.max)


def _replay(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Load quarantined usage whose tenant, feature or user has since arrived."""
    with warehouse.changes() as draft:
        return facts.recover_quarantined(draft, draft.read(tables.REJECTED_ROWS))


def _rekey(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Point facts to the user version of their day."""
    with warehouse.changes() as draft:
        return facts.repair_user_keys(draft)


def _rollup(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Recount the days of the per-tenant summary whose facts have changed."""
    marts.refresh_rollup(warehouse)


def _export_wide(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the wide usage table as plain Parquet, and print its folder."""
    print(marts.write_wide_usage_export(warehouse.latest()))


def _repair_history(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rewrite inverted, overlapping and wrongly flagged user versions, and move their facts."""
    repair_history(warehouse)


def _restore(warehouse: Warehouse, args: argparse.Namespace) -> DataFrame:
    """Rebuild staging from a landing area's manifests and the files that still match them."""
    return restore_staging(warehouse, FileStore(warehouse.spark, args.landing))


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a stream over the Parquet files that arrive in a folder."""
    start, export = _STREAMS[args.stream]
    start(
        warehouse,
        arriving_files(warehouse.spark, args.inbox, COLUMNS[export]),
        every=args.every,
    ).awaitTermination()


def _verify_archive(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check a landing area's archive against its manifests."""
    return landing_audit.audit_archived_files(FileStore(spark, args.landing))


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a report, a model or a trial of a job on a warehouse or a folder of tables, changing neither."""
    query = discover_dataset_queries()[args.name]
    options = {
        name: value
        for name, value in dict(cutoff=args.cutoff, url=args.url).items()
        if value
    }
    if (
        unsupported_options := options.keys()
        - inspect.signature(query).parameters.keys()
    ):
        raise StarloomError(f"{args.name} takes no --{unsupported_options.pop()}.")
    return query(spark, args.data, **options)


_DAY = dict(type=dt.date.fromisoformat)
_ARGUMENTS = {
    "warehouse": dict(help="root folder of the warehouse"),
    "landing": dict(help="root folder of the landing area"),
    "site": dict(help="the site whose files are meant"),
    "batch_date": dict(_DAY, help="the batch's day, as yyyy-mm-dd"),
    "first": dict(_DAY, help="first day of the range"),
    "last": dict(_DAY, help="last day of the range"),
    "incremental": dict(
        action="store_true",
        help="read only new deliveries of usage and the rows still waiting",
    ),
    "null-durations": dict(
        action="store_true", help="quarantine usage without a duration"
    ),
    "verbatim-ids": dict(
        dest="routes",
        action="store_const",
        const=VERBATIM_ROUTES,
        default=ROUTES,
        help="don't read ids as UUIDs",
    ),
    "catalogue": dict(help="CSV file of feature_id, name, category and introduced_at"),
    "sheet": dict(help="CSV file of tenant_id and the six CRM attributes"),
    "strict": dict(action="store_true", help="fail on any unreadable key or date"),
    "import-from": dict(help="folder of stored tables to copy in"),
    "exports": dict(help="folder of export tables"),
    "stream": dict(choices=list(_STREAMS)),
    "inbox": dict(help="folder in which the files arrive"),
    "every": dict(help="keep running and look this often, such as '1 minute'"),
    "data": dict(
        help="root of a warehouse or of a landing area, or a folder of NAME.parquet tables"
    ),
    "cutoff": dict(_DAY, help="for a model, the first day that it must not learn from"),
    "url": dict(help="for a relational load, the JDBC URL"),
}
_COMMANDS = {
    _init: "warehouse --import-from",
    _ingest: "warehouse landing site batch_date --verbatim-ids",
    _watch: "warehouse landing --every",
    _sync_crm: "warehouse sheet --strict",
    _seed_features: "warehouse catalogue",
    _calendar: "warehouse first last",
    _load: "warehouse batch_date --site --incremental --null-durations",
    _gate: "warehouse batch_date",
    _flow: "warehouse landing site first --last --catalogue --incremental --verbatim-ids",
    _backfill: "warehouse exports --first --last",
    _replay: "warehouse",
    _rekey: "warehouse",
    _rollup: "warehouse",
    _export_wide: "warehouse",
    _repair_history: "warehouse",
    _restore: "warehouse landing",
    _stream: "warehouse stream inbox --every",
    _verify_archive: "landing",
    _query: "data --cutoff --url",
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=starloom.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for action, arguments in _COMMANDS.items():
        name = action.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        if action is _query:
            subparser.add_argument(
                "name",
                choices=sorted(discover_dataset_queries()),
                metavar="name",
                help="one of %(choices)s",
            )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument.lstrip("-")])
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of previewing it",
        )
        subparser.set_defaults(action=action)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        result = args.action(
            Warehouse(spark, args.warehouse) if "warehouse" in args else spark, args
        )
    except StarloomError as error:
        print(f"starloom: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(50, truncate=60)
    return 0
