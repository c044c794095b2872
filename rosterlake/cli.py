"""The command line: one subcommand per job. See ``python -m rosterlake --help``."""

from __future__ import annotations

import importlib
import inspect
import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterlake.audits.files import validate_landed_files
from rosterlake.dashboard.page import build_page, build_default_page, summarise_page
from rosterlake.dashboard.selection import Selection
from rosterlake.datasets import DATASETS, DIMENSIONS, STAFFING
from rosterlake.inputs import Source, StoredTables
from rosterlake.jobs.bronze import run_bronze
from rosterlake.jobs.common import Mode
from rosterlake.jobs.end_to_end import run_end_to_end
from rosterlake.jobs.gold import refresh_gold, run_gold, run_gold_audited
from rosterlake.jobs.ingest import run_ingest
from rosterlake.jobs.maintenance import (
    archive_history,
    compute_archive_totals,
    repair_fact_table,
)
from rosterlake.jobs.setup import open_warehouse
from rosterlake.jobs.silver import merge_into_silver, run_silver
from rosterlake.session import build_session, concurrently, mute_warnings
from rosterlake.sources.drive import read_change_feed, read_file_listing
from rosterlake.sources.landing import HEADER_LOGGER, open_landing_zone
from rosterlake.storage import materialize
from rosterlake.streaming.bronze import start_bronze_load
from rosterlake.streaming.end_to_end import start_end_to_end
from rosterlake.streaming.ingest import start_change_feed_ingest
from rosterlake.streaming.runner import await_all
from rosterlake.streaming.silver import start_silver_upsert
from rosterlake.streaming.totals import start_state_totals
from rosterlake.warehouse import Warehouse, WarehouseConfig
from rosterlake.warehouse.inventory import row_counts

REPORT_PACKAGES = ("plans", "dashboard", "analysis", "audits", "models", "jobs")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand. A failure raises, so the process ends with a non-zero status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    export = getattr(args, "export", None)
    if not (export or args.config or args.root):
        parser.error(f"{args.command} needs --config or --root")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rosterlake").setLevel(logging.INFO)
    spark = build_session(f"rosterlake {args.command}", args.master)
    mute_warnings(spark, HEADER_LOGGER)
    args.action(export or open_warehouse(spark, _load_config(args)), args)


def reports() -> dict[str, Callable[[SparkSession, Source], DataFrame]]:
    """Every report by name: the functions of the ``queries`` modules that take a session."""
    modules = (
        importlib.import_module(f"rosterlake.{name}.queries")
        for name in REPORT_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def _load_config(args: Namespace) -> WarehouseConfig:
    return (
        WarehouseConfig.load(args.config)
        if args.config
        else WarehouseConfig.under(args.root)
    )


def _setup(warehouse: Warehouse, args: Namespace) -> None:
    """Declare the tables, register partitions that other writers added, and count rows."""
    _write_or_show(row_counts(warehouse.layers), args)


def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Copy CSV files from the shared drive to the landing zone."""
    manifest = run_ingest(
        warehouse,
        *_read_drive_inputs(warehouse.spark, args),
        full_refresh=args.full_refresh,
        persist_state=args.persist_state,
        run_time=args.run_time,
    )
    _write_or_show(manifest, args)


def _validate(warehouse: Warehouse, args: Namespace) -> None:
    """List the landed files whose header or records do not fit their dataset."""
    landed = open_landing_zone(warehouse.spark, warehouse.config.landing_dir)
    _write_or_show(validate_landed_files(landed).filter("status != 'ok'"), args)


def _bronze(warehouse: Warehouse, args: Namespace) -> None:
    """Load landed CSV files into the bronze tables."""
    run_bronze(
        warehouse,
        args.mode,
        args.start_date,
        sample=args.sample,
        job_name=args.job_name,
    )


def _silver(warehouse: Warehouse, args: Namespace) -> None:
    """Build the typed fact table and the dimensions from bronze."""
    run_silver(
        warehouse,
        args.mode,
        args.start_date,
        reconcile=args.reconcile,
        job_name=args.job_name,
    )


def _gold(warehouse: Warehouse, args: Namespace) -> None:
    """Build the report tables from silver."""
    if not args.audited:
        run_gold(warehouse)
    elif (outcome := run_gold_audited(warehouse).outcome) != "published":
        raise SystemExit(f"rebuild {outcome}; the live tables are unchanged")


def _merge(warehouse: Warehouse, args: Namespace) -> None:
    """Merge the bronze drops from a date on into silver, without reading older ones."""
    for dataset in DATASETS:
        merge_into_silver(
            warehouse, dataset, warehouse.bronze(dataset).read_since(args.start_date)
        )


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Take the staffing drops from a date on into silver and gold, rewriting only changed dates."""
    _write_or_show(
        refresh_gold(warehouse, warehouse.bronze(STAFFING).read_since(args.start_date)),
        args,
    )


def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """Mend the partitions in which the fact table has drifted from bronze."""
    _write_or_show(repair_fact_table(warehouse), args)


def _archive(warehouse: Warehouse, args: Namespace) -> None:
    """Move the repeated and superseded rows of old drops from bronze to its archive."""
    archive_history(warehouse, args.before)
    _write_or_show(compute_archive_totals(warehouse), args)


def _run(warehouse: Warehouse, args: Namespace) -> None:
    """Run ingest, bronze, silver and gold in order."""
    run_end_to_end(
        warehouse,
        *_read_drive_inputs(warehouse.spark, args),
        args.mode,
        args.start_date,
        persist_state=args.persist_state,
        ingest_time=args.run_time,
    )


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Keep one stage, or all from ingest to silver, current from its checkpoint."""
    spark = warehouse.spark
    pace = {"interval": args.interval}
    if args.stage in ("all", "ingest"):
        if not (args.files and args.changes):
            raise ValueError("streaming from the drive needs --files and --changes")
        start = start_end_to_end if args.stage == "all" else start_change_feed_ingest
        listing = partial(read_file_listing, spark, args.files)
        await_all(start(warehouse, args.changes, listing, **pace))
    elif args.stage == "totals":
        dimensions = (
            materialize(warehouse.silver(dataset).read()) for dataset in DIMENSIONS
        )
        await_all(start_state_totals(warehouse, *dimensions, **pace))
    else:
        start = start_bronze_load if args.stage == "bronze" else start_silver_upsert
        await_all(
            *concurrently(
                spark, (partial(start, warehouse, ds, **pace) for ds in DATASETS)
            )
        )


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Answer SQL over the gold tables."""
    parameters = dict(binding.split("=", 1) for binding in args.param)
    _write_or_show(warehouse.query(args.statement, parameters), args)


def _dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Write each dashboard panel's dataset for one selection, or print a digest of them."""
    selection = Selection(
        args.start_date, args.end_date, args.weekdays_only, args.states, args.providers
    )
    if selection == Selection():
        page = build_default_page(StoredTables(warehouse).summaries())
    else:
        page = build_page(warehouse.provider_days.read(), selection)
    if args.output:
        for panel, rows in page.items():
            rows.write.parquet(f"{args.output}/{panel}")
    else:
        _write_or_show(summarise_page(page), args)


def _report(source: Source, args: Namespace) -> None:
    """Compute a named report from the warehouse, or from an export."""
    report = reports()[args.name]
    if not args.export and "source" not in inspect.signature(report).parameters:
        raise ValueError(f"{args.name} is a trial run and needs --export")
    _write_or_show(report(SparkSession.active(), source), args)


def _read_drive_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame | None]:
    changes = read_change_feed(spark, args.changes) if args.changes else None
    return read_file_listing(spark, args.files), changes


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "rosterlake", description="Nurse staffing warehouse on Spark."
    )
    where = parser.add_mutually_exclusive_group()
    where.add_argument("--config", help="TOML file that describes the warehouse")
    where.add_argument("--root", help="folder of a warehouse with default settings")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets one")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        action: Callable, *option_sets: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = action.__name__.removeprefix("_")
        purpose = action.__doc__
        subparser = commands.add_parser(name, help=purpose, description=purpose)
        subparser.set_defaults(action=action)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    command(_setup, _output_options)

    ingest = command(_ingest, _drive_options, _output_options)
    ingest.add_argument(
        "--full-refresh", action="store_true", help="take unchanged files too"
    )
    ingest.add_argument(
        "--persist-state", action="store_true", help="move the checkpoint"
    )

    command(_validate, _output_options)

    bronze = command(_bronze, _load_options)
    bronze.add_argument("--job-name", default="bronze")
    bronze.add_argument(
        "--sample", default="false", help="'true' keeps 5%% of the records"
    )

    silver = command(_silver, _load_options)
    silver.add_argument("--job-name", default="silver")
    silver.add_argument(
        "--reconcile", action="store_true", help="keep one fact row per key"
    )

    gold = command(_gold)
    gold.add_argument(
        "--audited", action="store_true", help="refuse repeated provider days"
    )

    for action in (command(_merge), command(_refresh, _output_options)):
        action.add_argument("--start-date", type=date.fromisoformat, required=True)

    command(_repair, _output_options)

    archive = command(_archive, _output_options)
    archive.add_argument(
        "--before", type=date.fromisoformat, required=True, help="an ingest date"
    )

    run = command(_run, _drive_options, _load_options)
    run.add_argument("--persist-state", action=BooleanOptionalAction, default=True)

    stream = command(_stream)
    stream.add_argument(
        "stage", choices=["all", "ingest", "bronze", "silver", "totals"]
    )
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and end"
    )
    stream.add_argument(
        "--files", help="for all, ingest: the drive's file listing, as Parquet"
    )
    stream.add_argument(
        "--changes", help="for all, ingest: folder of the drive's JSON change feed"
    )

    sql = command(_sql, _output_options)
    sql.add_argument("statement")
    sql.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")

    dashboard = command(_dashboard, _output_options)
    dashboard.add_argument("--start-date", type=date.fromisoformat)
    dashboard.add_argument("--end-date", type=date.fromisoformat)
    dashboard.add_argument("--weekdays-only", action="store_true")
    dashboard.add_argument("--states", nargs="*")
    dashboard.add_argument("--providers", nargs="*")

    report = command(_report, _output_options)
    report.add_argument(
        "name", choices=sorted(reports()), metavar="name", help="%(choices)s"
    )
    report.add_argument(
        "--export", help="folder with one <table>.parquet per exported table"
    )
    return parser


def _load_options(parser: ArgumentParser) -> None:
    parser.add_argument("--mode", choices=[mode.value for mode in Mode], required=True)
    parser.add_argument(
        "--start-date", type=date.fromisoformat, help="first ingest date to read"
    )


def _drive_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--files", required=True, help="the drive's file listing, as Parquet"
    )
    parser.add_argument("--changes", help="folder of the drive's JSON change feed")
    parser.add_argument(
        "--run-time", type=datetime.fromisoformat, help="UTC; by default, now"
    )


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the whole result as Parquet")
    parser.add_argument(
        "--show", type=int, default=200, help="rows to print without --output"
    )
