"""Run jobs, streams and reports from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetspark.config import Settings, load_settings
from fleetspark.jobs import (
    chains,
    exports,
    imports,
    ledger,
    lookups,
    service_items,
    sheets,
    tracking,
    work_orders,
)
from fleetspark.plans.history import FACET_COLUMNS, LOOKUP_KEYS, HistoryFilter, Period
from fleetspark.plans.lines import PART_USAGE, SOURCES
from fleetspark.queries import catalogue
from fleetspark.session import build_session
from fleetspark.sources.csv import CsvSnapshot
from fleetspark.sources.database import Database
from fleetspark.sources.schemas import SCHEMAS
from fleetspark.sources.warehouse import Warehouse
from fleetspark.streaming.intake import start_intake_screening
from fleetspark.streaming.landing import LandingZone
from fleetspark.streaming.ledger import start_ledger_sync
from fleetspark.streaming.odometer import start_odometer_alerts
from fleetspark.streaming.quotas import start_quota_usage
from fleetspark.streaming.roadside import start_roadside_sla
from fleetspark.streaming.usage import start_usage_dedup

STREAMS = {
    "ledger": start_ledger_sync,
    "usage": start_usage_dedup,
    "intake": start_intake_screening,
    "quotas": start_quota_usage,
    "odometer": start_odometer_alerts,
    "roadside": start_roadside_sla,
}
FILTERS = (
    *FACET_COLUMNS,
    "warranty_coverage",
    "location_category",
    "order_number",
    "order_pattern",
)
REPORT_OPTION_TYPES = {
    "page": int,
    "page_size": int,
    "top": int,
    "bins": int,
    "within_days": int,
    "jitter": float,
    "item_pattern": str,
    "download": str,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Invalid arguments exit the process before Spark starts or anything is written."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.period = Period.parse(
            getattr(args, "first", None), getattr(args, "last", None)
        )
        settings = load_settings(args.settings)
        if args.run is _run_report:
            args.options = _parse_report_options(args)
    except (ValueError, TypeError, OSError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fleetspark").setLevel(logging.INFO)
    result = args.run(
        Warehouse(spark or build_session(args.master), args.inputs, args.warehouse),
        args,
        settings,
    )
    if isinstance(result, DataFrame):
        result.show(args.show, truncate=False)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetspark", description=__doc__)
    parser.add_argument(
        "--inputs",
        required=True,
        help="folder with the input tables, each as NAME.parquet",
    )
    parser.add_argument(
        "--warehouse", help="folder that jobs write to (default: the inputs folder)"
    )
    parser.add_argument("--settings", help="TOML file that overrides business settings")
    parser.add_argument(
        "--master", help="Spark master (default: as spark-submit decides)"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="how many rows of a result to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, description: str, handler: Callable, date_range: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        if date_range:
            subparser.add_argument(
                "--from", dest="first", metavar="DAY", help="first day, as yyyy-MM-dd"
            )
            subparser.add_argument(
                "--to", dest="last", metavar="DAY", help="last day, included"
            )
        return subparser

    def make_handler(job: Callable) -> Callable:
        return lambda warehouse, _, settings: _call_with_settings(
            job, warehouse, settings=settings
        )

    add_command(
        "import-forms",
        "read the forms' CSV exports, one subfolder per form",
        _run_import_forms,
    ).add_argument("folder")
    sheet_parser = add_command(
        "import-sheet",
        "replace an input table with a folder of CSV exports",
        _run_import_sheet,
    )
    sheet_parser.add_argument(
        "table", choices=sorted(SCHEMAS.keys() - {imports.INTAKE_FORMS_TABLE})
    )
    sheet_parser.add_argument("folder")
    query_parser = add_command(
        "import-query",
        "replace a table with the result of a database query",
        _run_import_query,
    )
    query_parser.add_argument("table")
    query_parser.add_argument("sql")
    query_parser.add_argument(
        "--split-by",
        metavar="COLUMN",
        help="whole-number column by which to read in parallel",
    )
    export_parser = add_command(
        "export-table",
        "load a table into the database table of the same name",
        _run_export_table,
    )
    export_parser.add_argument("table")
    write_mode_group = export_parser.add_mutually_exclusive_group(required=True)
    write_mode_group.add_argument(
        "--keys",
        nargs="+",
        metavar="COLUMN",
        help="insert new keys and overwrite known ones",
    )
    write_mode_group.add_argument(
        "--full-refresh", action="store_true", help="replace all rows"
    )
    export_parser.add_argument(
        "--overwrite",
        nargs="+",
        metavar="COLUMN",
        help="columns that known keys take (default: all)",
    )
    export_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="store this time as the rows' ingested_at",
    )
    for subparser in (query_parser, export_parser):
        subparser.add_argument(
            "--database",
            required=True,
            metavar="FILE",
            help="TOML file with the JDBC connection",
        )

    orders_parser = add_command(
        "work-orders",
        "clean the intake forms into work orders",
        _run_work_orders,
        date_range=True,
    )
    orders_parser.add_argument(
        "--mode", choices=work_orders.MODES, default=work_orders.FULL
    )
    orders_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="end of an incremental window (default: now)",
    )
    orders_parser.add_argument(
        "--lookback-days", type=float, default=work_orders.DEFAULT_LOOKBACK.days
    )
    add_command(
        "remap-locations",
        "write a review copy with locations resolved again",
        make_handler(work_orders.remap_locations),
    )
    add_command(
        "service-items",
        "build service items from the work orders",
        make_handler(service_items.build_service_items),
    )

    add_command(
        "ledger-rebuild",
        "rebuild the ledger from both line sheets",
        make_handler(ledger.rebuild),
    )
    add_command(
        "ledger-sync",
        "append lines newer than the high-water marks",
        make_handler(ledger.sync_new_lines),
    )
    add_command(
        "ledger-reconcile",
        "append orders that the ledger lacks",
        make_handler(ledger.load_missing_orders),
    )
    add_command(
        "ledger-recalculate",
        "decide all stored units again",
        make_handler(ledger.recalculate),
    )
    add_command(
        "ledger-corrections",
        "merge corrected usage lines into the ledger",
        make_handler(ledger.merge_corrections),
    )
    add_command(
        "ledger-serve",
        "load the units ingested on these days into the ledger for lookups",
        _run_serve,
        date_range=True,
    )
    lookup_parser = add_command(
        "ledger-lookup",
        "list the served units of some vehicles, orders or spares",
        _run_lookup,
        date_range=True,
    )
    lookup_parser.add_argument("column", choices=LOOKUP_KEYS)
    lookup_parser.add_argument("values", nargs="+", metavar="VALUE")
    add_command(
        "partner-extract",
        "publish the fleet partner's history",
        make_handler(ledger.publish_partner_extract),
    )
    add_command(
        "refresh",
        "repair the usage sheet, rebuild the ledger, publish the extract",
        make_handler(chains.refresh_ledger),
    )
    nightly_parser = add_command(
        "nightly", "go from forms to ledger, resuming a run that stopped", _run_nightly
    )
    nightly_parser.add_argument(
        "--run",
        dest="run_name",
        default=date.today().isoformat(),
        help="(default: today)",
    )

    usage_load_parser = add_command(
        "usage-load",
        "append new order lines from a folder of CSV exports",
        _run_usage_load,
    )
    usage_load_parser.add_argument("folder")
    add_command(
        "usage-backfill",
        "patch blank vehicle details in the usage sheet",
        make_handler(sheets.backfill_usage),
    )
    usage_typed_parser = add_command(
        "usage-typed",
        "append usage lines to a typed table, setting misfits aside",
        _run_usage_typed,
    )
    usage_typed_parser.add_argument(
        "--load",
        default=PART_USAGE,
        help="rows that a load of this name brought before are skipped",
    )
    reenrich_parser = add_command(
        "reenrich", "fill blank vehicle details from the asset list", _run_reenrich
    )
    reenrich_parser.add_argument(
        "--sheets", nargs="+", choices=SOURCES, default=SOURCES
    )
    reenrich_parser.add_argument(
        "--dry-run", action="store_true", help="only count; write nothing"
    )
    add_command("tracking", "apply saved edits to the tracking table", _run_tracking)
    add_command(
        "snapshot", "publish a table as CSV, in TABLE_csv beside it", _run_snapshot
    ).add_argument("table")
    add_command(
        "compact", "rewrite a table that has had many small writes", _run_compact
    ).add_argument("table")

    stream_parser = add_command(
        "stream", "keep a table current as files land", _run_stream
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--landing",
        required=True,
        help="folder with a subfolder of Parquet files per table",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--interval",
        help='keep running, for example every "1 minute" (default: drain and stop)',
    )

    report_parser = add_command(
        "report",
        "answer a query, and print or save the result",
        _run_report,
        date_range=True,
    )
    report_parser.add_argument(
        "name",
        choices=sorted(catalogue.get_report_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    report_parser.add_argument(
        "--save-as",
        metavar="TABLE",
        help="replace this table of the warehouse with the result",
    )
    report_parser.add_argument("--excluded-skus", nargs="+", metavar="SKU")
    for name, option_type in (
        dict.fromkeys(FILTERS, str) | REPORT_OPTION_TYPES
    ).items():
        report_parser.add_argument(
            f"--{name.replace('_', '-')}", type=option_type, metavar="VALUE"
        )
    report_parser.add_argument(
        "--whole-histories",
        action="store_true",
        default=None,
        help="measure lives before filtering",
    )
    return parser


def _run_import_forms(
    warehouse: Warehouse, args: argparse.Namespace, settings: Settings
) -> None:
    imports.import_forms(warehouse, args.folder, settings)


def _run_import_sheet(
    warehouse: Warehouse, args: argparse.Namespace, settings: Settings
) -> None:
    imports.import_sheet(warehouse, args.table, args.folder, settings)


def _run_import_query(
    warehouse: Warehouse, args: argparse.Namespace, _: Settings
) -> None:
    imports.import_query(
        warehouse,
        args.table,
        Database.from_file(args.database),
        args.sql,
        args.split_by,
    )


def _run_export_table(
    warehouse: Warehouse, args: argparse.Namespace, _: Settings
) -> None:
    df = warehouse.read(args.table)
    database = Database.from_file(args.database)
    if args.full_refresh:
        exports.refresh_fully(df, database, args.table, args.as_of)
    else:
        exports.load_by_key(
            warehouse, df, database, args.table, args.keys, args.overwrite, args.as_of
        )


def _run_work_orders(
    warehouse: Warehouse, args: argparse.Namespace, settings: Settings
) -> None:
    lookback = timedelta(days=args.lookback_days)
    work_orders.load_work_orders(
        warehouse, args.mode, args.as_of, lookback, args.period, settings=settings
    )


def _run_nightly(
    warehouse: Warehouse, args: argparse.Namespace, settings: Settings
) -> None:
    chains.run_forms_to_ledger(warehouse, args.run_name, settings)


def _run_serve(
    warehouse: Warehouse, args: argparse.Namespace, settings: Settings
) -> None:
    lookups.load_units(
        warehouse,
        ledger.read_ledger_with_decisions(warehouse, settings).filter(
            args.period.holds("ingested_at")
        ),
    )


def _run_lookup(
    warehouse: Warehouse, args: argparse.Namespace, _: Settings
) -> DataFrame:
    return lookups.lookup_units(
        warehouse, args.column, args.values, args.period
    ).orderBy("position")


def _run_usage_load(
    warehouse: Warehouse, args: argparse.Namespace, settings: Settings
) -> None:
    sheets.load_exports(warehouse, args.folder, settings=settings)


def _run_usage_typed(
    warehouse: Warehouse, args: argparse.Namespace, _: Settings
) -> None:
    sheets.append_typed(warehouse, warehouse.read_declared(PART_USAGE), load=args.load)


def _run_reenrich(
    warehouse: Warehouse, args: argparse.Namespace, _: Settings
) -> DataFrame:
    return sheets.reenrich(warehouse, args.sheets, args.dry_run)


def _run_tracking(warehouse: Warehouse, *_) -> None:
    tracking.save_edits(warehouse, warehouse.read("tracking_edits"))


def _run_snapshot(warehouse: Warehouse, args: argparse.Namespace, _: Settings) -> None:
    print(
        CsvSnapshot(warehouse.spark, f"{warehouse.root}/{args.table}_csv").write(
            warehouse.read(args.table)
        )
    )


def _run_compact(warehouse: Warehouse, args: argparse.Namespace, _: Settings) -> None:
    table = warehouse.table(args.table)
    table.replace(table.read(), table.label())


def _run_stream(
    warehouse: Warehouse, args: argparse.Namespace, settings: Settings
) -> None:
    landing_zone = LandingZone(args.landing, args.files_per_batch, args.interval)
    _call_with_settings(
        STREAMS[args.name], warehouse, landing_zone, settings=settings
    ).awaitTermination()


def _run_report(
    warehouse: Warehouse, args: argparse.Namespace, settings: Settings
) -> DataFrame | None:
    result_df = _call_with_settings(
        catalogue.get_report_queries()[args.name],
        warehouse.spark,
        warehouse,
        settings=settings,
        **args.options,
    )
    if args.save_as is None:
        return result_df
    warehouse.table(args.save_as).replace(result_df)
    return None


def _parse_report_options(args: argparse.Namespace) -> dict:
    """Build the report's keyword arguments. Unsupported options raise an error instead of being ignored."""
    report_params = inspect.signature(
        catalogue.get_report_queries()[args.name]
    ).parameters
    provided_args = {
        name: value for name, value in vars(args).items() if value is not None
    }
    options = {
        name: provided_args[name]
        for name in (*REPORT_OPTION_TYPES, "whole_histories")
        if name in provided_args
    }
    filters = {
        name: provided_args[name]
        for name in (*FILTERS, "excluded_skus")
        if name in provided_args
    }
    if args.period != Period():
        filters["period"] = args.period
    options |= (
        {"criteria": HistoryFilter(**filters)}
        if "criteria" in report_params
        else filters
    )
    if "page" in report_params:
        options.setdefault("page", 1)
    if unsupported := options.keys() - report_params.keys():
        raise ValueError(f"{args.name} takes no {', '.join(sorted(unsupported))}")
    return options


def _call_with_settings(func: Callable, *args, settings: Settings, **options):
    """Call ``func``, passing ``settings`` only if its signature declares that parameter."""
    if "settings" in inspect.signature(func).parameters:
        options["settings"] = settings
    return func(*args, **options)
