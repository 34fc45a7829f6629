"""Command-line interface with one subcommand per job, for schedulers and operators."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from starmill.model.calendar import Calendar
from starmill.operators.constraints import ConstraintViolation
from starmill.plans import restate
from starmill.plans.calendar import UNCOVERED_DATES, rebuild_calendar
from starmill.plans.export import control_totals, export_raw_tables, export_sales
from starmill.plans.folder_load import CatchUp, FolderLoader, LoadRefused, load_archives
from starmill.plans.summaries import refresh_daily_product_sales
from starmill.plans.sync import sync_star
from starmill.plans.table_load import load_raw_tables
from starmill.plans.warehouse import (
    ConcurrentUpdate,
    Warehouse,
    set_up_warehouse,
    staging_name,
)
from starmill.quality.files import count_validation_errors, validate_batches
from starmill.quality.warehouse import constraint_report, load_history
from starmill.schemas import SALES
from starmill.session import build_session
from starmill.sources.archives import INPUT_SUBTREE, read_zip_files
from starmill.sources.database import DatabaseConfig, IncompleteExportError
from starmill.sources.input_root import InputRoot
from starmill.sources.manifest import list_tables_per_batch
from starmill.sources.registry import DEFAULT_REGISTRY, Registry, parse_registry
from starmill.sources.tables import read_raw_tables
from starmill.streaming.loads import watch_input_root

log = logging.getLogger(__name__)

_EXPECTED_FAILURES = (
    ConcurrentUpdate,
    ConstraintViolation,
    FileNotFoundError,
    IncompleteExportError,
    LoadRefused,
)

Command = Callable[[Warehouse, Namespace], None]


def _create_loader(warehouse: Warehouse, args: Namespace) -> FolderLoader:
    root = InputRoot(warehouse.spark, args.input_root, args.registry)
    return FolderLoader(warehouse, root, args.quarantine, args.require)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write the full result to a new folder if ``--output`` is set, or show its first rows."""
    if args.output:
        df.write.save(args.output, args.format, header=True)
    else:
        df.show(args.rows, truncate=False)


def _report_outcome(outcome: CatchUp) -> None:
    log.info("loaded %d batch(es)", len(outcome.loaded))
    if outcome.refused:
        raise outcome.refused


def _init(warehouse: Warehouse, args: Namespace) -> None:
    """Create the tables and the calendar; existing data is kept."""
    set_up_warehouse(warehouse.spark, warehouse.location, reset=args.reset)


def _pending(warehouse: Warehouse, args: Namespace) -> None:
    """Show what pending batches would refresh or skip, and missed batches behind the watermark."""
    root = InputRoot(warehouse.spark, args.input_root, args.registry)
    loader = FolderLoader(warehouse, root)
    for batch in loader.missed():
        log.warning("batch %s lies behind the mark, but was never loaded", batch)
    manifest_df = root.manifest(loader.pending())
    skipped_df = manifest_df.where("status != 'routed'").select(
        "batchid", "path", "status"
    )
    plan_df = list_tables_per_batch(manifest_df).unionByName(
        skipped_df, allowMissingColumns=True
    )
    _write_or_show(plan_df.orderBy("batchid", "path", "table_name"), args)


def _validate(warehouse: Warehouse, args: Namespace) -> None:
    """Validate the records in the pending batches without loading them."""
    root = InputRoot(warehouse.spark, args.input_root, args.registry)
    invalid_df = validate_batches(
        warehouse, root, FolderLoader(warehouse, root).pending()
    )
    if not invalid_df.isEmpty():
        _write_or_show(
            count_validation_errors(invalid_df).orderBy("path", "column_name", "rule"),
            args,
        )
        raise LoadRefused("the pending batches have faulty records")


def _load_next(warehouse: Warehouse, args: Namespace) -> None:
    """Load the oldest pending batch folder."""
    log.info("loaded batch %s", _create_loader(warehouse, args).load_next(args.after))


def _catch_up(warehouse: Warehouse, args: Namespace) -> None:
    """Load all pending batch folders, stopping before an invalid one."""
    _report_outcome(_create_loader(warehouse, args).catch_up(args.through))


def _watch(warehouse: Warehouse, args: Namespace) -> None:
    """Continuously load batch folders as they arrive."""
    watch_input_root(_create_loader(warehouse, args), args.every)


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill a batch folder that arrived after later batches were loaded."""
    _write_or_show(_create_loader(warehouse, args).backfill(args.batch), args)


def _late_files(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest all files that arrived after the watermark had passed their batch."""
    _write_or_show(_create_loader(warehouse, args).take_in_late_files(), args)


def _load_archives(warehouse: Warehouse, args: Namespace) -> None:
    """Extract a folder of ZIP files and load the pending batches in them."""
    archives = read_zip_files(warehouse.spark, args.archives)
    options = {
        "subtree": args.subtree,
        "registry": args.registry,
        "quarantine": args.quarantine,
    }
    _report_outcome(load_archives(warehouse, archives, args.unpack_to, **options))


def _load_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Load the pending batches from a folder of raw Parquet tables."""
    snapshot = load_raw_tables(warehouse, read_raw_tables(warehouse.spark, args.tables))
    log.info("the mark is %s", snapshot.mark)


def _roll_back(warehouse: Warehouse, args: Namespace) -> None:
    """Roll back every batch after the given date."""
    log.info("the mark is %s", restate.roll_back(warehouse, args.day).mark)


def _repair(warehouse: Warehouse, _args: Namespace) -> None:
    """Resolve null foreign keys in facts using late-arriving master data."""
    log.info("repaired %d fact(s)", restate.repair_keys(warehouse).count())


def _refresh(warehouse: Warehouse, _args: Namespace) -> None:
    """Merge newly loaded facts into the daily product sales summary."""
    refresh_daily_product_sales(warehouse)


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite a database table with the staged sales, and show its control totals."""
    sales_df = warehouse.read(staging_name(SALES))
    exported_df = export_sales(
        warehouse, sales_df, DatabaseConfig(args.url), args.table
    )
    _write_or_show(control_totals(exported_df).orderBy("batchid"), args)


def _export_tables(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite a database's staging tables with the rows of the raw tables."""
    raw_tables = read_raw_tables(warehouse.spark, args.tables)
    export_raw_tables(warehouse, raw_tables, DatabaseConfig(args.url), args.batch)


def _sync(warehouse: Warehouse, args: Namespace) -> None:
    """Sync new and changed rows from the star schema to a database."""
    for name, n_rows in sync_star(warehouse, DatabaseConfig(args.url)).items():
        log.info("sent %d row(s) of %s", n_rows, name)


def _calendar(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the calendar, and show the staged sale dates that it doesn't cover."""
    rebuild_calendar(
        warehouse, Calendar(args.first, args.last), warehouse.staged()[SALES]
    )
    _write_or_show(warehouse.read(UNCOVERED_DATES).orderBy("salesdate"), args)


def _check(warehouse: Warehouse, _args: Namespace) -> None:
    """Validate key constraints across the entire star schema."""
    violations = constraint_report(warehouse).where("not passed").collect()
    if violations:
        raise ConstraintViolation(", ".join(row.constraint_name for row in violations))
    log.info("all constraints hold")


def _history(warehouse: Warehouse, args: Namespace) -> None:
    """Show the latest loaded batches and what each added."""
    _write_or_show(load_history(warehouse).orderBy("batchid", ascending=False), args)


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run Spark SQL against tables and views such as dm.fact_sales, stg.sales and sales_star."""
    warehouse.serve()
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(args.statement), args)


def _register_tables(warehouse: Warehouse, _args: Namespace) -> None:
    """Register the tables in the configured metastore as stg.* and dm.*."""
    warehouse.serve()


def _list_unused(warehouse: Warehouse, _args: Namespace) -> None:
    """List the data folders that are no longer needed."""
    for folder in warehouse.unused_folders():
        print(folder)


def _read_registry(path: str) -> Registry:
    return parse_registry(Path(path).read_text(encoding="utf-8"))


_DATE_OPTIONS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARGUMENTS = {
    "warehouse": {"help": "the warehouse's folder"},
    "input_root": {"help": "the folder of dated batch folders"},
    "archives": {"help": "the folder of ZIP files"},
    "unpack_to": {"help": "the folder that receives their input files"},
    "tables": {"help": "the folder with raw_sales.parquet and the other raw tables"},
    "batch": {**_DATE_OPTIONS, "help": "the date of the late batch"},
    "day": {**_DATE_OPTIONS, "help": "the last batch date to keep"},
    "first": {**_DATE_OPTIONS, "help": "the calendar's first day"},
    "last": {**_DATE_OPTIONS, "help": "the calendar's last day"},
    "url": {"help": "the JDBC address of the database"},
    "statement": {"help": "the query"},
    "--reset": {"action": "store_true", "help": "empty all tables but the calendar"},
    "--registry": {
        "type": _read_registry,
        "default": DEFAULT_REGISTRY,
        "metavar": "FILE",
        "help": "JSON from source name to table and delimiter",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set faulty records aside and go on",
    },
    "--require": {
        "nargs": "+",
        "default": (),
        "metavar": "SOURCE",
        "help": "needed in each batch",
    },
    "--after": {**_DATE_OPTIONS, "help": "skip the batches up to this date"},
    "--through": {**_DATE_OPTIONS, "help": "leave later batches pending"},
    "--batch": {
        **_DATE_OPTIONS,
        "help": "send only this batch, and replace only the tables it delivers",
    },
    "--every": {
        "type": int,
        "default": 60,
        "help": "the seconds between looks for new files",
    },
    "--subtree": {
        "default": INPUT_SUBTREE,
        "help": "the archives' folder of input files",
    },
    "--table": {"default": "stg.sales", "help": "the table to replace"},
    "--rows": {"type": int, "default": 200, "help": "how many rows to show"},
    "--output": {"metavar": "FOLDER", "help": "write the whole result there instead"},
    "--format": {
        "choices": ("parquet", "csv", "json"),
        "default": "parquet",
        "help": "to write",
    },
}
_OUTPUT_ARGS = ("--rows", "--output", "--format")
_FOLDER_LOAD_ARGS = ("input_root", "--registry", "--quarantine", "--require")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "init": (_init, ["--reset"]),
    "pending": (_pending, ["input_root", "--registry", *_OUTPUT_ARGS]),
    "validate": (_validate, ["input_root", "--registry", *_OUTPUT_ARGS]),
    "load-next": (_load_next, [*_FOLDER_LOAD_ARGS, "--after"]),
    "catch-up": (_catch_up, [*_FOLDER_LOAD_ARGS, "--through"]),
    "watch": (_watch, [*_FOLDER_LOAD_ARGS, "--every"]),
    "backfill": (_backfill, [*_FOLDER_LOAD_ARGS, "batch", *_OUTPUT_ARGS]),
    "late-files": (_late_files, [*_FOLDER_LOAD_ARGS, *_OUTPUT_ARGS]),
    "load-archives": (
        _load_archives,
        ["archives", "unpack_to", "--subtree", "--registry", "--quarantine"],
    ),
    "load-tables": (_load_tables, ["tables"]),
    "roll-back": (_roll_back, ["day"]),
    "repair": (_repair, []),
    "refresh": (_refresh, []),
    "export": (_export, ["url", "--table", *_OUTPUT_ARGS]),
    "export-tables": (_export_tables, ["tables", "url", "--batch"]),
    "sync": (_sync, ["url"]),
    "calendar": (_calendar, ["first", "last", *_OUTPUT_ARGS]),
    "check": (_check, []),
    "history": (_history, _OUTPUT_ARGS),
    "sql": (_sql, ["statement", *_OUTPUT_ARGS]),
    "serve": (_register_tables, []),
    "unused": (_list_unused, []),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 0 on success, or 1 on an expected error such as a rejected load."""
    parser = ArgumentParser(
        prog="starmill", description="Load and maintain a sales warehouse."
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subcommand.set_defaults(run=handler)
        for argument in ("warehouse", *arguments):
            subcommand.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starmill").setLevel(logging.INFO)
    try:
        args.run(Warehouse(build_session(), args.warehouse), args)
    except _EXPECTED_FAILURES as exc:
        log.error("%s: %s", type(exc).__name__, exc)
        return 1
    return 0
