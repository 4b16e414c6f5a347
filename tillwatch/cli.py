"""The command line: create and load a warehouse, look at it, and run any job."""

import argparse
import inspect
import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from tillwatch.catalog import discover_jobs, get_job_options, parse_options
from tillwatch.model import WAREHOUSE_TABLES
from tillwatch.plans.fraud.report import report_latest_day
from tillwatch.plans.load.daily import DailyLoad, Step, summarise_warehouse
from tillwatch.plans.load.lifecycle import adopt_existing_warehouse
from tillwatch.plans.load.warehouse import WATERMARKS, Warehouse
from tillwatch.session import build_session
from tillwatch.sources.inbox import Inbox
from tillwatch.sources.operational import Database, ExtractSource
from tillwatch.sources.tables import open_tables
from tillwatch.storage.store import Store

# The exit codes of a load that left files waiting, or transactions unjudged, so that a scheduler can raise an alarm.
DAYS_WAITING, BACKFILL_DUE = 3, 4
_EXIT_CODES = {
    Step.INCOMPLETE: DAYS_WAITING,
    Step.LIST_TOO_LATE: DAYS_WAITING,
    Step.NEEDS_BACKFILL: BACKFILL_DUE,
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments) or 0


def _init(arguments: argparse.Namespace) -> None:
    """Create a warehouse, empty or from existing Parquet tables."""
    spark = build_session(arguments.master)
    if arguments.tables and arguments.in_place:
        Warehouse.starting_from(
            open_tables(spark, arguments.tables), WAREHOUSE_TABLES, arguments.warehouse
        )
    elif arguments.tables:
        adopt_existing_warehouse(spark, arguments.tables, arguments.warehouse)
    else:
        Warehouse.starting_empty(spark, WAREHOUSE_TABLES, arguments.warehouse)


def _load(arguments: argparse.Namespace) -> int:
    """Load every day that waits in the inbox."""
    spark = build_session(arguments.master)
    if arguments.database:
        source = Database(spark, **json.loads(arguments.database.read_text()))
    else:
        source = ExtractSource(open_tables(spark, arguments.extracts))
    inbox = Inbox(spark, arguments.inbox, arguments.archive)
    root = _open_existing_store(spark, arguments.warehouse).root
    load = DailyLoad(
        spark,
        root,
        inbox,
        source,
        max_missing_share=arguments.max_missing_share,
        legacy=arguments.legacy,
    )
    exit_code = 0
    for day, step in load.steps():
        print(f"{day}: {step.value}")
        exit_code = max(exit_code, _EXIT_CODES.get(step, 0))
    return exit_code


def _report(arguments: argparse.Namespace) -> None:
    """Report on the latest loaded day, stamped with the clock."""
    report_latest_day(
        build_session(arguments.master), arguments.data, arguments.store
    ).show(truncate=False)


def _status(arguments: argparse.Namespace) -> None:
    """Show a warehouse's tables and marks."""
    store = _open_existing_store(build_session(arguments.master), arguments.warehouse)
    print(
        f"version {store.version}, last loaded day: {store.progress.get('last_day', 'none')}"
    )
    summarise_warehouse(store).show(truncate=False)
    store.read(WATERMARKS).show(truncate=False)


def _superseded(arguments: argparse.Namespace) -> None:
    """List the folders that a warehouse no longer uses."""
    for folder in _open_existing_store(
        build_session(arguments.master), arguments.warehouse
    ).superseded():
        print(folder)


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs and their options."""
    for name, job in discover_jobs().items():
        options = " ".join(f"[{option}=]" for option in get_job_options(job))
        print(
            f"{name} {options}".rstrip(),
            f"    {inspect.getdoc(job).splitlines()[0]}",
            sep="\n",
        )


def _run(arguments: argparse.Namespace) -> None:
    """Run one job, and show its first rows or write all of them."""
    job = discover_jobs()[arguments.job]
    try:
        options = parse_options(job, arguments.options)
    except ValueError as error:
        raise SystemExit(str(error)) from None
    result = job(build_session(arguments.master), arguments.data, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=False)


def _open_existing_store(spark: SparkSession, warehouse_dir: str) -> Store:
    store = Store(spark, warehouse_dir)
    if not store.version:
        raise SystemExit(
            f"there is no warehouse at {warehouse_dir}; create one with 'init'"
        )
    return store


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(action) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(command=action)
        return added

    init = command(_init)
    init.add_argument("warehouse")
    init.add_argument(
        "--tables", help="a folder with the facts and histories to start from"
    )
    init.add_argument(
        "--in-place",
        action="store_true",
        help="use the tables where they lie, without a copy by day",
    )

    load = command(_load)
    load.add_argument("warehouse")
    load.add_argument(
        "--inbox",
        required=True,
        help="the folder into which the daily files are delivered",
    )
    load.add_argument(
        "--archive",
        help="where loaded files are moved (default: archive/ in the inbox)",
    )
    load.add_argument(
        "--max-missing-share",
        type=float,
        help="hold back a day that would delete more live keys",
    )
    load.add_argument(
        "--legacy",
        action="store_true",
        help="use the old system's delete step and report",
    )
    source = load.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--extracts", help="a folder with the daily extracts of the operational tables"
    )
    source.add_argument(
        "--database",
        type=Path,
        help="a JSON file with the JDBC settings of the live database",
    )

    report = command(_report)
    report.add_argument("data", help="a warehouse, or a folder of Parquet tables")
    report.add_argument(
        "--store", help="the store to whose report table the rows are appended"
    )

    command(_status).add_argument("warehouse")
    command(_superseded).add_argument("warehouse")
    command(_jobs)

    run = command(_run)
    run.add_argument("job", choices=discover_jobs(), metavar="job")
    run.add_argument("data", help="a warehouse, or a folder of Parquet tables")
    run.add_argument("options", nargs="*", metavar="name=value")
    run.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser
