"""Run ratemill's jobs and reports from the command line. Use an external scheduler for recurring runs."""

import argparse
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, time, timedelta
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from ratemill import queries
from ratemill.plans import (
    checks,
    daily_run,
    extract,
    load,
    models,
    publishing,
    ranges,
    refresh,
    retention,
    retry,
)
from ratemill.session import build_session
from ratemill.sources.api import HttpClient, HttpSource, RecordedSource, Source
from ratemill.sources.tables import save_table
from ratemill.sources.warehouse import Warehouse
from ratemill.streaming import files, monitoring, rates, runner

# Holds a JSON object mapping provider to access key, so that keys never appear on the command line.
ACCESS_KEYS_ENV_VAR = "RATEMILL_ACCESS_KEYS"

EXIT_CHECKS_FAILED = 3

# Command-line settings are injected into each job by parameter name.
JOBS: dict[str, Callable] = {
    "daily": daily_run.requests_to_report,
    "take-in-requests": extract.take_in_requests,
    "extract": extract.run_extract,
    "retry": retry.retry_failed_dates,
    "load-raw": load.load_raw,
    "load": load.run_load,
    "archive": load.archive_loaded,
    "refresh-weekly": refresh.refresh_weekly,
    "rebuild-weekly": refresh.rebuild_weekly,
    "apply-changes": refresh.apply_changes,
    "models": models.run_models,
    "load-to-models": models.load_to_models,
    "publish-models": publishing.publish_fresh_models,
    "quarantine-source": checks.quarantine_source_rows,
    "range-requests": ranges.run_range_requests,
    "plan-backfill": ranges.plan_backfill,
    "backfill": ranges.run_backfill,
    "validate-requests": extract.validate_requests,
    "compact-ledger": extract.compact_ledger,
    "archive-versions": retention.archive_old_versions,
}

# Maps stream name to (job, source table). A table of None means the job reads documents from the landing directory.
STREAMS = {
    "raw-ingest": (files.ingest_raw, None),
    "load-rates": (files.load_rates, None),
    "weekly": (rates.refresh_weekly, "rate_updates"),
    "daily": (rates.refresh_daily, "rate_updates"),
    "latest-quotes": (rates.latest_quotes, "rates"),
    "request-progress": (monitoring.request_progress, "date_tracking"),
    "failure-alerts": (monitoring.failure_alerts, "api_responses"),
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions under :mod:`ratemill.queries` that take an ``inputs`` parameter, keyed by name."""
    modules = [
        import_module(info.name)
        for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "inputs" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("ratemill").setLevel(logging.INFO)
    return arguments.action(build_session(arguments.master), arguments)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    if not (arguments.inputs or arguments.warehouse):
        raise SystemExit("A query needs --inputs, --warehouse or both")
    tables = (
        _build_warehouse(spark, arguments) if arguments.warehouse else arguments.inputs
    )
    return _output_result(discover_queries()[arguments.name](spark, tables), arguments)


def _read_table(spark: SparkSession, arguments: argparse.Namespace) -> int:
    return _output_result(
        _build_warehouse(spark, arguments).read(arguments.name), arguments
    )


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> int:
    if arguments.output:
        save_table(df, arguments.output)
    elif arguments.publish:
        publishing.publish(df, arguments.publish)
    else:
        df.show()
    return 0


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = _build_warehouse(spark, arguments)
    arg_factories = {
        "warehouse": lambda: warehouse,
        "source": lambda: _build_source(warehouse, arguments),
        "policy": lambda: (
            retry.RetryPolicy(arguments.max_calls)
            if arguments.max_calls
            else retry.DEFAULT_POLICY
        ),
        "run_time": lambda: arguments.run_time,
        "incremental": lambda: arguments.incremental,
        "target": lambda: arguments.target,
        "retention": lambda: timedelta(days=arguments.keep_days),
        "updates": lambda: warehouse.read("rate_updates"),
    }
    job = JOBS[arguments.name]
    result = job(
        **{
            name: arg_factories[name]()
            for name in inspect.signature(job).parameters
            if name in arg_factories
        }
    )
    if isinstance(result, models.ModelRun):
        result.checks.results.show()
        result.freshness.groupBy("status").count().show()
    elif isinstance(result, publishing.Publication):
        result.summary.orderBy("freshness").show()
    else:
        return 0
    return 0 if result.passed else EXIT_CHECKS_FAILED


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = _build_warehouse(spark, arguments)
    job, table = STREAMS[arguments.name]
    if table and not arguments.watch:
        raise SystemExit(
            f"Stream {arguments.name} needs --watch, the folder in which {table} files arrive"
        )
    df = (
        runner.read_table_stream(spark, arguments.watch, table)
        if table
        else runner.read_document_stream(warehouse.landing)
    )
    if arguments.every:
        job(warehouse, df).trigger(
            processingTime=arguments.every
        ).start().awaitTermination()
    else:
        runner.run_available_now(job(warehouse, df))
    return 0


def _build_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        arguments.warehouse,
        arguments.inputs,
        landing_path=arguments.landing,
        backup_path=arguments.backup,
    )


def _build_source(warehouse: Warehouse, arguments: argparse.Namespace) -> Source:
    if arguments.recorded:
        source = RecordedSource(warehouse.read("api_responses"))
    else:
        source = HttpSource(
            warehouse.read("feeds"),
            HttpClient(json.loads(os.environ.get(ACCESS_KEYS_ENV_VAR, "{}"))),
        )
    if not arguments.max_calls or JOBS[arguments.name] is retry.retry_failed_dates:
        return source
    policy = retry.RetryPolicy(arguments.max_calls)
    return retry.RetryingSource(
        warehouse, source, arguments.name, arguments.run_time, policy
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, summary: str, action: Callable, choices: dict[str, Callable]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, formatter_class=argparse.RawDescriptionHelpFormatter
        )
        subparser.epilog = "\n".join(
            f"  {key:26}{choice.__doc__.splitlines()[0]}"
            for key, choice in choices.items()
        )
        subparser.add_argument(
            "name", choices=choices or None, metavar="NAME", help=f"which {name}"
        )
        subparser.add_argument(
            "--inputs", help="folder of input tables, or catalog:<namespace>"
        )
        subparser.add_argument(
            "--warehouse",
            required=name != "query",
            help="folder that holds everything the jobs write",
        )
        subparser.add_argument("--landing", help="default: <warehouse>/landing")
        subparser.add_argument("--backup", help="default: <warehouse>/backup")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit has set one"
        )
        subparser.set_defaults(action=action)
        return subparser

    query = add_command(
        "query", "show or save a report or a trial run", _run_query, discover_queries()
    )
    job = add_command("job", "run or resume a batch job", _run_job, JOBS)
    stream = add_command(
        "stream",
        "run a streaming job",
        _run_stream,
        {key: entry[0] for key, entry in STREAMS.items()},
    )
    table = add_command(
        "table", "show or save a table of the warehouse", _read_table, {}
    )

    for read_command in (query, table):
        output_group = read_command.add_mutually_exclusive_group()
        output_group.add_argument(
            "--output",
            help="new folder, or catalog:<table>; otherwise the first rows are shown",
        )
        output_group.add_argument(
            "--publish",
            help="folder whose published contents the rows become, as often as needed",
        )

    midnight = datetime.combine(datetime.now(UTC), time.min, UTC)
    job.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=midnight,
        help="default: last midnight UTC",
    )
    job.add_argument(
        "--recorded",
        action="store_true",
        help="answer calls from api_responses, not over HTTP",
    )
    job.add_argument(
        "--max-calls",
        type=int,
        help="call a failing date up to so many times, with backoff",
    )
    job.add_argument(
        "--incremental",
        action="store_true",
        help="for models: refresh the weekly table from its mark",
    )
    job.add_argument(
        "--target",
        help="where daily and publish-models publish, and archive-versions archives",
    )
    job.add_argument(
        "--keep-days",
        type=int,
        default=retention.DEFAULT_RETENTION.days,
        help="for archive-versions",
    )
    stream.add_argument(
        "--watch", help="folder in which the stream's Parquet files arrive"
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute'; default: catch up, stop",
    )
    return parser
