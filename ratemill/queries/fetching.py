"""Queries for source API calls and response handling."""

import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from ratemill.functions.locations import extract_file_date, extract_process_name
from ratemill.operators.ledger import failed_dates
from ratemill.operators.quotes import with_quote_summary
from ratemill.operators.replies import classify, get_latest_reply_per_outcome
from ratemill.plans import extract, load, retry
from ratemill.plans.retry import DEFAULT_POLICY, RetryingSource, RetryPolicy
from ratemill.queries import RUN_TIME, build_recorded_source
from ratemill.queries.extraction import unfinished_calls
from ratemill.schemas import CALL_KEY, COMPLETED
from ratemill.scratch import materialize
from ratemill.sources.api import HttpClient, ReplayedHttpSource
from ratemill.sources.pacing import RateLimitPolicy
from ratemill.sources.tables import Location, read_table
from ratemill.sources.warehouse import Warehouse


def classify_responses(spark: SparkSession, inputs: Location) -> DataFrame:
    """Classify each recorded response as completed or failed, with the failure reason."""
    return _read_classified_responses(spark, inputs).select(
        "response_id", *CALL_KEY, "status", "reason"
    )


def fetch_with_retry(
    spark: SparkSession, inputs: Location, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Retry the ledger's failed dates, reporting the backoff delays without sleeping."""
    dates = failed_dates(read_table(spark, inputs, "extract_ledger"))
    source = build_recorded_source(spark, inputs)
    outcomes = retry.fetch_with_retry(
        Warehouse.temporary(spark), dates, source, policy, RUN_TIME, _skip_wait
    )
    successful_response_id = when(col("status") == COMPLETED, col("response_id"))
    return outcomes.select(
        *CALL_KEY,
        "status",
        "calls",
        "wait_seconds",
        successful_response_id.alias("response_id")
    )


def retry_failed_dates(
    spark: SparkSession, inputs: Location, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Retry the ledger's failed dates, land the responses, and return the updated ledger."""
    warehouse = Warehouse.temporary(spark, inputs)
    retry.retry_failed_dates(
        warehouse, build_recorded_source(spark, inputs), RUN_TIME, policy, _skip_wait
    )
    return warehouse.read("extract_ledger")


def extract_over_http(
    spark: SparkSession, inputs: Location, policy: RetryPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Run the extract with retries, replaying recorded responses through the HTTP source; return the call audit log."""
    warehouse = Warehouse.temporary(spark, inputs)
    client = HttpClient(default_key=secrets.token_hex())
    http_source = ReplayedHttpSource(
        warehouse.read("feeds"), client, build_recorded_source(spark, inputs), RUN_TIME
    )
    extract.run_extract(
        warehouse,
        RetryingSource(warehouse, http_source, "extract", RUN_TIME, policy, _skip_wait),
        RUN_TIME,
    )
    return warehouse.read("call_audit").drop("job", "run_time")


def fetch_rate_limited(
    spark: SparkSession, inputs: Location, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Simulate the next run's calls under each feed's rate limit and throttling responses; return the attempt log."""
    feeds = read_table(spark, inputs, "feeds")
    attempt_log = build_recorded_source(spark, inputs).rehearse(
        unfinished_calls(spark, inputs), feeds, run_time, RateLimitPolicy()
    )
    return materialize(classify(attempt_log)).drop("url", "body", "error")


def land_raw_json(spark: SparkSession, inputs: Location) -> DataFrame:
    """Write successful payloads to the landing directory and return them as read by the load job."""
    warehouse = Warehouse.temporary(spark)
    extract.land_payloads(
        warehouse,
        get_latest_reply_per_outcome(_read_classified_responses(spark, inputs)),
    )
    payloads = load.read_landed_documents(warehouse).select(
        extract_process_name("filename").alias("process_name"),
        extract_file_date("filename").alias("extract_date"),
        col("data").alias("payload"),
    )
    return with_quote_summary(payloads, "payload")


def dead_letter_errors(spark: SparkSession, inputs: Location) -> DataFrame:
    """Write the latest failed response per process and date to the dead-letter directory and return its contents."""
    warehouse = Warehouse.temporary(spark)
    extract.store_error_replies(
        warehouse,
        get_latest_reply_per_outcome(_read_classified_responses(spark, inputs)),
    )
    return warehouse.read("errors")


def _read_classified_responses(spark: SparkSession, inputs: Location) -> DataFrame:
    return classify(read_table(spark, inputs, "api_responses"))


def _skip_wait(seconds: float) -> None:
    """No-op replacement for ``time.sleep``, so dry runs do not wait between attempts."""
