"""CLI for publishing and rendering snapshots, checking the database and running reports."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from typing import get_args

from pyspark.sql import SparkSession

from syncgauge.catalog import DEFAULT_PREFIX
from syncgauge.functions.times import utc_now
from syncgauge.operators.history import RUN_KEYS
from syncgauge.period import shift_to_recent_period
from syncgauge.plans.publishing.exposition import render_store
from syncgauge.plans.publishing.from_database import fetch_for_collection
from syncgauge.plans.publishing.publish import Source, publish_snapshot
from syncgauge.reports import Report, reports
from syncgauge.session import build_session
from syncgauge.sources import database
from syncgauge.sources.exports import load_table_exports
from syncgauge.storage.snapshots import SnapshotStore
from syncgauge.streaming.refresh import refresh_on_timer
from syncgauge.streaming.runner import DEFAULT_INTERVAL_SECONDS

Command = Callable[[SparkSession, argparse.Namespace], bool]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if it reports a failure and 2 on invalid input."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("syncgauge").setLevel(options.log_level)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        return 0 if options.command(spark, options) else 1
    except ValueError as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _publish(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Collect metrics once and publish the snapshot."""
    run_record = publish_snapshot(
        _resolve_source(spark, options),
        SnapshotStore(spark, options.store),
        options.instance,
        options.run_id,
        options.as_of or utc_now(),
        options.prefix,
        options.strict,
    )
    print(json.dumps(asdict(run_record), default=datetime.isoformat))
    return run_record.ok


def _refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Publish a new snapshot at a fixed interval until stopped."""
    refresh_on_timer(
        _resolve_source(spark, options),
        SnapshotStore(spark, options.store),
        options.instance,
        options.interval,
        options.prefix,
        options.strict,
    ).awaitTermination()
    return True


def _render(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Write an instance's current gauges in the Prometheus text format."""
    render_store(SnapshotStore(spark, options.store), options.instance, options.output)
    return True


def _export(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Export a store's metric history and run log as input tables for the monitoring reports."""
    store = SnapshotStore(spark, options.store)
    store.runs().write.parquet(f"{options.output}/collection_runs.parquet")
    # Sort by run so that queries for current gauges can prune all but the latest runs' row groups.
    store.history().orderBy(*RUN_KEYS).write.parquet(
        f"{options.output}/metric_history.parquet"
    )
    return True


def _check_database(spark: SparkSession, _: argparse.Namespace) -> bool:
    """Check whether the metadata database is reachable."""
    status = database.check_database(spark, _load_database_from_env())
    print(json.dumps(status._asdict()))
    return status.answers


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a report on a folder of Parquet tables."""
    report = reports()[options.report]
    report_kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_report_parameters(report)
    }
    result_df = report(spark, options.folder, **report_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)
    return True


def _load_database_from_env() -> database.Database:
    return database.DatabaseSettings.from_environment(os.environ).database()


def _resolve_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    if options.database:
        source_db = _load_database_from_env()
        return lambda: fetch_for_collection(spark, source_db, options.partitions)
    if options.exports:
        return lambda: load_table_exports(spark, options.exports)
    return options.tables


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="syncgauge", description="Monitor data-sync pipelines."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--log-level",
        type=str.upper,
        choices=logging.getLevelNamesMapping(),
        default="INFO",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    publish = add_command("publish", _publish)
    refresh = add_command("refresh", _refresh)
    render = add_command("render", _render)
    export = add_command("export", _export)
    for command_parser in (publish, refresh, render, export):
        command_parser.add_argument(
            "--store", required=True, help="the folder of published snapshots"
        )
    for command_parser in (publish, refresh, render):
        command_parser.add_argument(
            "--instance", default="main", help="the collector's name"
        )
    for command_parser in (render, export):
        command_parser.add_argument("--output", required=True, help="a new folder")
    for command_parser in (publish, refresh):
        _add_collection_options(command_parser)
    publish.add_argument(
        "--run-id", type=int, required=True, help="greater than any before"
    )
    publish.add_argument(
        "--as-of", type=datetime.fromisoformat, help="in UTC; by default now"
    )
    refresh.add_argument(
        "--interval", type=int, default=DEFAULT_INTERVAL_SECONDS, help="seconds"
    )

    add_command("check-database", _check_database)
    report_parsers = add_command("run", _run).add_subparsers(
        dest="report", required=True, metavar="REPORT"
    )
    for name, report in reports().items():
        doc = inspect.getdoc(report)
        subparser = report_parsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_report_options(subparser, report)
    return parser


def _add_collection_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="read a folder of Parquet tables")
    source_group.add_argument(
        "--exports", help="read a folder of CSV and JSON-lines exports"
    )
    source_group.add_argument(
        "--database", action="store_true", help="read PGHOST, PGDATABASE, ..."
    )
    parser.add_argument(
        "--partitions",
        type=int,
        default=database.DEFAULT_PARTITIONS,
        help="per database table",
    )
    parser.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="the start of metric names"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on an unreadable output"
    )


def _add_report_options(parser: argparse.ArgumentParser, report: Report) -> None:
    parser.add_argument("folder", help="holds one <table>.parquet per table")
    parser.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    for param in _get_report_parameters(report):
        param_type = (get_args(param.annotation) or [param.annotation])[0]
        if param_type is bool:
            arg_kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            arg_kwargs = {
                "type": datetime.fromisoformat if param_type is datetime else param_type
            }
        flag = "--" + param.name.replace("_", "-")
        parser.add_argument(
            flag,
            default=_get_default_value(param),
            help="default: %(default)s",
            **arg_kwargs,
        )


def _get_default_value(param: inspect.Parameter) -> object:
    """Return a report parameter's CLI default, with timestamps relative to the current time.

    An optional `as_of` defaults to None so that streaming reports read the clock for each batch.
    """
    if not isinstance(param.default, datetime):
        return param.default
    if param.name != "as_of":
        return shift_to_recent_period(param.default, utc_now())
    return None if type(None) in get_args(param.annotation) else utc_now()


def _get_report_parameters(report: Report) -> list[inspect.Parameter]:
    """Return the report's parameters after `spark` and `folder`."""
    return list(inspect.signature(report).parameters.values())[2:]
