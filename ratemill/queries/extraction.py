"""Queries for requests, the extract ledger and the daily extract job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, when

from ratemill.functions.dates import timestamp_literal, utc_date
from ratemill.operators import ledger as ledger_ops
from ratemill.operators import requests as request_ops
from ratemill.plans import daily_run, extract
from ratemill.plans.extract import ExtractRun
from ratemill.queries import MAIN_FEED, RUN_TIME, build_recorded_source
from ratemill.schemas import CALL_KEY, COMPLETED, PENDING, WEEKLY_KEY
from ratemill.sources.api import RecordedSource
from ratemill.sources.tables import Location, read_table
from ratemill.sources.warehouse import Warehouse


def pending_requests(
    spark: SparkSession, inputs: Location, process_name: str = MAIN_FEED
) -> DataFrame:
    """Return the pending requests for a process, with their requested dates."""
    return request_ops.extract_raw_dates(
        read_table(spark, inputs, "requests"), process_name
    )


def validate_requests(spark: SparkSession, inputs: Location) -> DataFrame:
    """Validate each pending request's date list, reporting the reason if it is invalid."""
    validated = extract.validate_requests(Warehouse.temporary(spark, inputs), RUN_TIME)
    return validated.select(
        "request_id", "process_name", "verdict", "n_elements", "n_bad", "n_dates"
    )


def flatten_request_dates(spark: SparkSession, inputs: Location) -> DataFrame:
    """Explode valid pending requests into one row per requested date."""
    return request_ops.explode_request_dates(_read_validated_requests(spark, inputs))


def lookup_date_status(spark: SparkSession, inputs: Location) -> DataFrame:
    """Look up the ledger status (completed, failed or untracked) of each date in the valid pending requests."""
    return request_ops.build_work_items(
        _read_validated_requests(spark, inputs),
        read_table(spark, inputs, "extract_ledger"),
    )


def plan_fetches(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the next run's API calls, each with its URL, landing file name and rate-limited minute slot."""
    return request_ops.schedule_calls(
        unfinished_calls(spark, inputs), read_table(spark, inputs, "feeds")
    )


def unfinished_calls(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the requested dates that are not yet completed, each with its owning request."""
    ledger = read_table(spark, inputs, "extract_ledger")
    return request_ops.unfinished_calls(_read_validated_requests(spark, inputs), ledger)


def fetch_rates(spark: SparkSession, inputs: Location) -> DataFrame:
    """Execute the next run's API calls and return the stored responses."""
    return _build_trial_extract(spark, inputs).replies.select(
        *CALL_KEY, "http_status", "body", "error", "status"
    )


def request_status_rollup(spark: SparkSession, inputs: Location) -> DataFrame:
    """Roll up each valid request's date statuses before and after the fetch, and derive the request status."""
    job = _build_trial_extract(spark, inputs)
    return request_ops.rollup_request_status(job.requests, job.replies)


def failure_digest(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the next run's failure digest: the failed requests, with their dates and failure reasons."""
    return _build_trial_extract(spark, inputs).failure_digest


def new_ledger_entries(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the ledger rows that the next run inserts for dates fetched for the first time."""
    job = _build_trial_extract(spark, inputs)
    return ledger_ops.build_ledger_inserts(
        job.warehouse.read("extract_ledger"), job.replies, job.run_time
    )


def run_extract(
    spark: SparkSession, inputs: Location, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily extract and return the updated requests table."""
    warehouse = Warehouse.temporary(spark, inputs)
    extract.run_extract(warehouse, build_recorded_source(spark, inputs), run_time)
    return warehouse.read("requests")


def resume_extract(
    spark: SparkSession, inputs: Location, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate recovery by restarting the extract after each stage and rerunning it once more; return the ledger."""
    warehouse = Warehouse.temporary(spark, inputs)
    source = build_recorded_source(spark, inputs)
    for stage in extract.STAGES:
        ExtractRun(warehouse, source, run_time).run(stop_after=stage)
    extract.run_extract(warehouse, source, run_time)
    return warehouse.read("extract_ledger")


def extract_daily_reruns(
    spark: SparkSession, inputs: Location, first_run: datetime = RUN_TIME, days: int = 7
) -> DataFrame:
    """Run the extract daily for ``days`` days; return each initially pending request's final status and run count."""
    warehouse = Warehouse.temporary(spark, inputs)
    pending = request_ops.filter_feed_requests(
        warehouse.read("requests"), warehouse.read("feeds")
    )
    responses = read_table(spark, inputs, "api_responses")
    extract.run_daily(
        warehouse, lambda day: RecordedSource(responses, used=day), first_run, days
    )

    runs_to_complete = (
        datediff(utc_date("ts_completed"), utc_date(timestamp_literal(first_run))) + 1
    )
    run_count = when(col("status") == COMPLETED, runs_to_complete).otherwise(days)
    processed = warehouse.read("requests").join(pending, "request_id", "left_semi")
    return processed.select(
        "request_id", "status", run_count.alias("runs"), "ts_completed"
    )


def requests_to_report(
    spark: SparkSession, inputs: Location, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the extract, load and model steps end to end and return the weekly closes."""
    warehouse = Warehouse.temporary(spark, inputs)
    daily_run.requests_to_report(
        warehouse, build_recorded_source(spark, inputs), run_time
    )
    return warehouse.read("weekly_comparison").select(
        *WEEKLY_KEY, "curr_last_val", "prev_last_val", "slope"
    )


def compact_ledger(spark: SparkSession, inputs: Location) -> DataFrame:
    """Deduplicate the ledger to one row per process and date, and return it."""
    warehouse = Warehouse.temporary(spark, inputs)
    extract.compact_ledger(warehouse)
    return warehouse.read("extract_ledger")


def audit_completed_requests(spark: SparkSession, inputs: Location) -> DataFrame:
    """Find requests marked as completed that have dates not completed in the ledger."""
    completed = _read_validated_requests(spark, inputs, (COMPLETED,))
    return request_ops.count_incomplete_dates(
        request_ops.build_work_items(
            completed, read_table(spark, inputs, "extract_ledger")
        )
    )


def _read_validated_requests(
    spark: SparkSession, inputs: Location, statuses: tuple[str, ...] = PENDING
) -> DataFrame:
    requests = read_table(spark, inputs, "requests")
    feeds = read_table(spark, inputs, "feeds")
    return request_ops.check_requests(
        request_ops.filter_feed_requests(requests, feeds, statuses)
    )


def _build_trial_extract(spark: SparkSession, inputs: Location) -> ExtractRun:
    return ExtractRun(
        Warehouse.temporary(spark, inputs),
        build_recorded_source(spark, inputs),
        RUN_TIME,
    )
