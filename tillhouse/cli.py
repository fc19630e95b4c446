"""Load sales files into a warehouse, refresh its marts and run its reports.

A command exits with 1 if a file or a check failed, so that a scheduler can raise the alarm.
"""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import (
    deliveries,
    history,
    learning,
    mart_upkeep,
    marts,
    quality,
    reports,
    staged_load,
)
from tillhouse.plans.file_load import LoadOptions, load_files
from tillhouse.plans.inbox_load import load_inbox_in_groups, validate_inbox_files
from tillhouse.plans.quarantine import release_quarantine
from tillhouse.plans.star_load import STANDARD_DIMENSIONS
from tillhouse.session import build_session
from tillhouse.sources.database import Database, import_warehouse
from tillhouse.sources.store import Store
from tillhouse.streaming.files import stream_inbox_files, stream_sales_files
from tillhouse.tables import FAILED, LEDGER

Command = Callable[[SparkSession, Namespace], bool]


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The jobs that `run` offers, by name: all that take a session and the location of their tables."""
    modules = (
        deliveries,
        quality,
        history,
        staged_load,
        marts,
        mart_upkeep,
        reports,
        learning,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
        and function.__code__.co_argcount - len(function.__defaults__ or ()) == 2
    }


def load(spark: SparkSession, arguments: Namespace) -> bool:
    """Load the waiting sales files of an inbox."""
    earlier_loads = Store(spark, arguments.warehouse).last_key(LEDGER)
    job = load_inbox_in_groups if arguments.small_files else load_files
    job(spark, arguments.inbox, arguments.warehouse, _build_load_options(arguments))
    if arguments.refresh:
        marts.refresh_marts(spark, arguments.warehouse, arguments.refresh)
    loads = (
        Store(spark, arguments.warehouse)
        .read(LEDGER)
        .filter(F.col("id") > earlier_loads)
    )
    counts = dict(loads.groupBy("status").count().collect())
    print(f"{sum(counts.values())} files taken, {counts.get(FAILED, 0)} failed")
    return FAILED not in counts


def watch(spark: SparkSession, arguments: Namespace) -> bool:
    """Load sales files as they arrive; with --small-files, stage them for the next `load --small-files`."""
    stream = stream_inbox_files if arguments.small_files else stream_sales_files
    stream(
        spark,
        arguments.inbox,
        arguments.warehouse,
        _build_load_options(arguments),
        arguments.every,
    ).awaitTermination()
    return True


def release(spark: SparkSession, arguments: Namespace) -> bool:
    """Load the late sales that wait in quarantine, each with the nearest versions."""
    _output_result(release_quarantine(spark, arguments.warehouse), arguments)
    return True


def triage(spark: SparkSession, arguments: Namespace) -> bool:
    """Tell which files of an inbox a load could read, without loading any."""
    _output_result(validate_inbox_files(spark, arguments.inbox), arguments)
    return True


def refresh(spark: SparkSession, arguments: Namespace) -> bool:
    """Build the five standard marts for a load date."""
    store = marts.refresh_marts(
        spark, arguments.warehouse, arguments.load_date, arguments.mode
    )
    if arguments.views_in:
        marts.share_views(store, arguments.views_in)
    marts.mart_status(store).show(truncate=False)
    return True


def validate(spark: SparkSession, arguments: Namespace) -> bool:
    """Run the standard quality rules on the staging table and store the report."""
    report = quality.validate_staging(
        spark, arguments.warehouse, target=arguments.warehouse
    )
    report.show(truncate=False)
    return report.first().suite_success


def health(spark: SparkSession, arguments: Namespace) -> bool:
    """Report how many file loads succeeded and failed on a day."""
    report = reports.build_daily_load_report(
        spark, arguments.warehouse, arguments.day
    ).first()
    print(
        f"{report.report_date}: {report.success_count} succeeded, {report.failed_count} failed"
    )
    return report.all_ok


def run(spark: SparkSession, arguments: Namespace) -> bool:
    """Run a report, audit, merge or model by name."""
    job = discover_table_jobs()[arguments.job]
    kinds = {
        name: kind
        for name, kind in get_type_hints(job).items()
        if name not in ("spark", "source", "return")
    }
    parameters = {}
    for name, _, text in (setting.partition("=") for setting in arguments.settings):
        if name not in kinds:
            raise SystemExit(
                f"{arguments.job} has no parameter {name}; it has: {', '.join(kinds) or 'none'}"
            )
        parameters[name] = _parse_parameter(text, kinds[name])
    _output_result(job(spark, arguments.source, **parameters), arguments)
    return True


def import_database(spark: SparkSession, arguments: Namespace) -> bool:
    """Copy the dimensions, the fact and the ledger from a SQL database."""
    options = json.loads(arguments.options.read_text()) if arguments.options else {}
    database = Database(arguments.url, options, arguments.connections)
    import_warehouse(spark, database, arguments.warehouse).show(truncate=False)
    return True


def unused_folders(spark: SparkSession, arguments: Namespace) -> bool:
    """List the folders of a warehouse that no table uses any more. Nothing is removed."""
    for folder in Store(spark, arguments.warehouse).unused_folders():
        print(folder)
    return True


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *positionals: str) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        for positional in positionals:
            options.add_argument(positional)
        return options

    loading = add(load, "inbox", "warehouse")
    watching = add(watch, "inbox", "warehouse")
    for options in (loading, watching):
        options.add_argument(
            "--small-files",
            action="store_true",
            help="take very many small files in groups",
        )
        options.add_argument(
            "--on-violation",
            choices=["fail", "quarantine"],
            default="fail",
            help="for late sales",
        )
        options.add_argument(
            "--retry-failed",
            action="store_true",
            help="take new deliveries of failed files",
        )
        options.add_argument(
            "--reload-succeeded",
            action="store_true",
            help="take new deliveries of loaded files",
        )
        options.add_argument(
            "--ignore-spelling",
            action="store_true",
            help="let case and accents open no version",
        )
        options.add_argument(
            "--processed", metavar="FOLDER", help="where loaded files go"
        )
        options.add_argument("--failed", metavar="FOLDER", help="where failed files go")
    loading.add_argument(
        "--refresh",
        type=date.fromisoformat,
        metavar="DATE",
        help="then refresh the marts",
    )
    watching.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '1 minute'"
    )

    refreshing = add(refresh, "warehouse")
    refreshing.add_argument(
        "--load-date", type=date.fromisoformat, default=date.today()
    )
    refreshing.add_argument(
        "--mode", choices=get_args(marts.WriteMode), default="upsert"
    )
    refreshing.add_argument(
        "--views-in",
        metavar="DATABASE",
        help="keep the latest-load views there from now on",
    )
    add(validate, "warehouse")
    add(health, "warehouse").add_argument(
        "--day", type=date.fromisoformat, default=date.today()
    )

    running = add(run)
    running.formatter_class = RawDescriptionHelpFormatter
    running.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {_get_job_summary(job)}"
        for name, job in discover_table_jobs().items()
    )
    running.add_argument("job", choices=discover_table_jobs(), metavar="job")
    running.add_argument(
        "source", help="a warehouse, or a folder of <table>.parquet files"
    )
    running.add_argument(
        "settings",
        nargs="*",
        metavar="name=value",
        help="such as target=... or load_date=...",
    )
    for options in (running, add(triage, "inbox"), add(release, "warehouse")):
        options.add_argument(
            "--output", metavar="FOLDER", help="write the whole result as Parquet"
        )
        options.add_argument(
            "--rows", type=int, default=50, help="otherwise, how many rows to print"
        )

    importing = add(import_database, "url", "warehouse")
    importing.add_argument(
        "--options",
        type=Path,
        metavar="FILE",
        help="JDBC options, such as the login, as JSON",
    )
    importing.add_argument("--connections", type=int, default=8)
    add(unused_folders, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return (
        0
        if arguments.command(
            SparkSession.getActiveSession() or build_session(), arguments
        )
        else 1
    )


def _build_load_options(arguments: Namespace) -> LoadOptions:
    return LoadOptions(
        on_violation=arguments.on_violation,
        retry_failed=arguments.retry_failed,
        reload_succeeded=arguments.reload_succeeded,
        dimensions=[
            replace(dimension, ignore_spelling=arguments.ignore_spelling)
            for dimension in STANDARD_DIMENSIONS
        ],
        processed=arguments.processed,
        failed=arguments.failed,
    )


def _get_job_summary(job: Callable) -> str:
    return job.__doc__.splitlines()[0]


def _parse_parameter(text: str, kind: Any) -> Any:
    """A parameter's value from its text; lists are separated by commas."""
    origin = get_origin(kind)
    if origin is UnionType:
        return _parse_parameter(text, get_args(kind)[0])
    if origin is Sequence:
        return [_parse_parameter(item, get_args(kind)[0]) for item in text.split(",")]
    parsers = {date: date.fromisoformat, int: int, float: float, str: str, Literal: str}
    if (origin or kind) not in parsers:
        raise SystemExit(f"a {kind.__name__} can only be passed from Python")
    return parsers[origin or kind](text)


def _output_result(result: DataFrame, arguments: Namespace) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=False)
