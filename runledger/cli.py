"""Daily loads, object stores and run history on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from runledger.errors import (
    AlreadyExistsError,
    OverdueInputError,
    SchemaMismatchError,
    UnresolvedRequestError,
)
from runledger.plans.catalog import reports
from runledger.plans.loads import jobs, late_days
from runledger.plans.logs.lines import scan_log_tree
from runledger.plans.objects.uploads import build_copy_manifest
from runledger.plans.runs.archive import RunHistory
from runledger.session import build_session
from runledger.sources.database import Database, Split, scan_table
from runledger.sources.file_tree import ingest_files
from runledger.sources.objects import copy_objects
from runledger.sources.tables import read_table_stream, read_table
from runledger.streaming.facts import load_incrementally, aggregate_daily_totals
from runledger.streaming.finish_times import track_finish_times
from runledger.streaming.logs import count_log_errors
from runledger.streaming.poll_ingest import ingest_polls
from runledger.streaming.silent_steps import InactivityMonitor
from runledger.streaming.uploads import track_current_uploads
from runledger.streaming.verdicts import VerdictMonitor

# Read the password from the environment, since CLI arguments are visible in process listings.
PASSWORD_ENV_VAR = "RUNLEDGER_DB_PASSWORD"


def load_day(
    spark: SparkSession,
    year: str,
    month: str,
    day: str,
    *,
    url: str,
    table: str,
    target: str,
    user: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Load one day of a database table into a day-partitioned table, overwriting that partition."""
    database = Database(url, user, os.environ.get(PASSWORD_ENV_VAR))
    return jobs.load_day(
        spark,
        year,
        month,
        day,
        database,
        table,
        target,
        Split("write_seq", connections),
    )


def extract_table(
    spark: SparkSession,
    *,
    url: str,
    table: str,
    split_column: str,
    tie_column: str | None = None,
    user: str | None = None,
    connections: int = 8,
) -> DataFrame:
    """Read a whole database table in parallel ranges."""
    database = Database(url, user, os.environ.get(PASSWORD_ENV_VAR))
    return scan_table(
        spark, database, table, Split(split_column, connections, tie_column)
    )


def backfill(
    spark: SparkSession, data_dir: str, first: date, last: date, *, target: str
) -> DataFrame:
    """Backfill a table's missing daily partitions within a date range."""
    return jobs.backfill(
        read_table(spark, data_dir, "daily_facts"), target, first, last
    )


def merge_facts(
    spark: SparkSession, data_dir: str, *, target: str, replace: bool = True
) -> DataFrame:
    """Upsert records into a table with one row per fact."""
    return jobs.merge_facts(read_table(spark, data_dir, "daily_facts"), target, replace)


def reload_late_days(
    spark: SparkSession, data_dir: str, *, target: str, until: datetime | None = None
) -> DataFrame:
    """Rebuild the daily partitions of a current-facts table that are affected by new writes."""
    return late_days.reload_late_days(
        read_table(spark, data_dir, "daily_facts"), target, until
    )


def copy_files(
    spark: SparkSession,
    data_dir: str,
    *,
    source_root: str,
    store: str,
    replace: bool = True,
) -> DataFrame:
    """Copy the files listed in the upload requests to the object store."""
    return copy_objects(
        build_copy_manifest(read_table(spark, data_dir, "upload_requests")),
        source_root,
        store,
        replace,
    )


def archive_runs(
    spark: SparkSession, cutoff: datetime, *, live: str, archive: str
) -> DataFrame:
    """Move runs that finished before the cutoff from the live history to an archive."""
    history = RunHistory(spark, live, archive)
    history.archive_before(cutoff)
    return history.census()


def stream_facts(
    spark: SparkSession, inbox: str, output_dir: str, batch_files: int | None = None
) -> DataFrame:
    """Append new fact files to a day-partitioned table."""
    return load_incrementally(
        read_table_stream(spark, inbox, "daily_facts", batch_files), output_dir
    )


def stream_day_totals(
    spark: SparkSession, inbox: str, output_dir: str, batch_files: int | None = None
) -> DataFrame:
    """Update the daily totals from new fact files."""
    return aggregate_daily_totals(
        read_table_stream(spark, inbox, "daily_facts", batch_files), output_dir
    )


def stream_uploads(
    spark: SparkSession, inbox: str, output_dir: str, batch_files: int | None = None
) -> DataFrame:
    """Update each object's current upload from new upload requests."""
    return track_current_uploads(
        read_table_stream(spark, inbox, "upload_requests", batch_files), output_dir
    )


def stream_log_counts(
    spark: SparkSession, inbox: str, output_dir: str, batch_files: int | None = None
) -> DataFrame:
    """Update the hourly warning and error counts from new logs."""
    return count_log_errors(
        read_table_stream(spark, inbox, "task_logs", batch_files), output_dir
    )


def stream_polls(
    spark: SparkSession, inbox: str, output_dir: str, batch_files: int | None = None
) -> DataFrame:
    """Parse, deduplicate and store new polls."""
    return ingest_polls(
        read_table_stream(spark, inbox, "step_polls", batch_files), output_dir
    )


def stream_verdicts(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    batch_files: int | None = None,
    final: bool = False,
    accept_overdue: bool = False,
) -> DataFrame:
    """Append the step verdicts finalized by the polls received so far."""
    polls = read_table_stream(spark, inbox, "step_polls", batch_files)
    return VerdictMonitor(spark, output_dir, accept_overdue=accept_overdue).run(
        polls, final
    )


def stream_silence(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    batch_files: int | None = None,
    final: bool = False,
    accept_overdue: bool = False,
) -> DataFrame:
    """Append an alert for every unfinished step that is no longer polled."""
    polls = read_table_stream(spark, inbox, "step_polls", batch_files)
    return InactivityMonitor(spark, output_dir, accept_overdue=accept_overdue).run(
        polls, final
    )


def stream_finish_times(
    spark: SparkSession,
    result_inbox: str,
    poll_inbox: str,
    output_dir: str,
    batch_files: int | None = None,
) -> DataFrame:
    """Join incoming submissions and polls to compute each job's time to completion."""
    results = read_table_stream(spark, result_inbox, "task_results", batch_files)
    return track_finish_times(
        results,
        read_table_stream(spark, poll_inbox, "step_polls", batch_files),
        output_dir,
    )


JOBS = (
    load_day,
    extract_table,
    backfill,
    merge_facts,
    reload_late_days,
    ingest_files,
    copy_files,
    scan_log_tree,
    archive_runs,
    stream_facts,
    stream_day_totals,
    stream_uploads,
    stream_log_counts,
    stream_polls,
    stream_verdicts,
    stream_silence,
    stream_finish_times,
)


def build_parser(
    functions: Sequence[Callable[..., DataFrame]] = (),
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand mirroring each function's signature. Defaults to all jobs and reports."""
    parser = argparse.ArgumentParser(prog="runledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in functions or (*JOBS, *reports().values()):
        description = inspect.getdoc(function)
        name = function.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_arguments(subparser, function)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet table, not the screen",
        )
        subparser.set_defaults(function=function)
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, function: Callable[..., DataFrame]
) -> None:
    hints = get_type_hints(function)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        arg_type = next(
            hint
            for hint in get_args(hints[name]) or [hints[name]]
            if hint is not NoneType
        )
        option = f"--{name.replace('_', '-')}"
        parse = arg_type.fromisoformat if issubclass(arg_type, date) else arg_type
        if arg_type is bool:
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        elif parameter.default is not parameter.empty:
            parser.add_argument(
                option,
                type=parse,
                default=parameter.default,
                help="default: %(default)s",
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(option, type=parse, required=True)
        else:
            parser.add_argument(name, type=parse)


def main(
    argv: Sequence[str] | None = None,
    functions: Sequence[Callable[..., DataFrame]] = (),
) -> None:
    parser = build_parser(functions)
    arguments = vars(parser.parse_args(argv))
    function = arguments.pop("function")
    save_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("runledger").setLevel(logging.INFO)
    try:
        result = function(build_session(f"runledger {function.__name__}"), **arguments)
    except (
        ValueError,
        AlreadyExistsError,
        OverdueInputError,
        SchemaMismatchError,
        UnresolvedRequestError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=60)
