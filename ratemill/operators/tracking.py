"""Track the per-day outcomes and overall status of range requests."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_if,
    lit,
    size,
    try_element_at,
    when,
)

from ratemill.functions.dates import days_inclusive, timestamp_literal
from ratemill.operators.ranges import filter_invalid_requests, filter_valid_requests
from ratemill.schemas import (
    COMPLETED,
    FAILED,
    FAILURE,
    RATE_KEY,
    REQUESTED,
    SUCCESS,
    TRACKING_KEY,
)
from ratemill.sizing import fits_broadcast


def build_calls(request_days: DataFrame) -> DataFrame:
    """Return one call per process and day, since a single response covers all of a feed's currency pairs."""
    return request_days.select(
        "process_name", col("rate_date").alias("extract_date")
    ).distinct()


def with_fetched_rate(request_days: DataFrame, responses: DataFrame) -> DataFrame:
    """Add the currency pair's ``rate`` from each day's response, or an ``error_message`` if it is unavailable."""
    daily_responses = responses.select(
        "process_name",
        col("extract_date").alias("rate_date"),
        "response_id",
        (col("status") == COMPLETED).alias("completed"),
        "quotes",
    )
    error_message = (
        when(col("response_id").isNull(), "no_reply")
        .when(~col("completed"), "bad_reply")
        .when(col("rate").isNull(), "no_quote")
    )
    return (
        request_days.join(daily_responses, ["process_name", "rate_date"], "left")
        .withColumn("rate", try_element_at("quotes", concat("base", "quote")))
        .select(*request_days.columns, "rate", error_message.alias("error_message"))
    )


def build_day_outcomes(request_days: DataFrame, responses: DataFrame) -> DataFrame:
    """Apply :func:`with_fetched_rate` to the days not yet stored; stored days get a null rate and error."""
    fetched = with_fetched_rate(request_days.filter("NOT is_stored"), responses)
    return fetched.unionByName(
        request_days.filter("is_stored"), allowMissingColumns=True
    )


def extract_fetched_rates(outcomes: DataFrame, run_time: datetime) -> DataFrame:
    """Return the fetched rates, deduplicated, in the schema of the rates table."""
    rates = outcomes.filter("rate IS NOT NULL").select(*RATE_KEY, "rate").distinct()
    return rates.withColumn("updated_at", timestamp_literal(run_time))


def build_tracking_rows(outcomes: DataFrame) -> DataFrame:
    """Return a success or failure status and the error message for each request and day."""
    status = when(col("error_message").isNull(), SUCCESS).otherwise(FAILURE)
    return outcomes.select(*TRACKING_KEY, status.alias("status"), "error_message")


def summarize_request_results(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return each request's new status and day counts by outcome. Invalid requests fail with zero counts."""
    n_failed = count("error_message")
    valid_results = outcomes.groupBy("request_id").agg(
        when(n_failed == 0, COMPLETED).otherwise(FAILED).alias("status"),
        count_if("is_stored").alias("n_stored"),
        count("rate").alias("n_fetched"),
        n_failed.alias("n_failed"),
    )
    invalid_results = filter_invalid_requests(requests).select(
        "request_id", lit(FAILED).alias("status")
    )
    return valid_results.unionByName(invalid_results, allowMissingColumns=True).fillna(
        0
    )


def get_request_status_updates(requests: DataFrame, results: DataFrame) -> DataFrame:
    """Return the requests whose status differs in ``results``, updated to the new status."""
    joined = requests.join(
        results.select("request_id", col("status").alias("outcome")), "request_id"
    )
    return (
        joined.filter("status != outcome")
        .withColumn("status", col("outcome"))
        .select(*requests.columns)
    )


def compute_request_progress(tracking: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each request's progress from the tracked days within its range. Also supports streaming input.

    A day counts as succeeded if any attempt succeeded. Attempts for unknown requests or out-of-range days are
    dropped first. The state is two sets of days per request, bounded by its range regardless of retries.
    """
    ranges = filter_valid_requests(requests).select(
        "request_id", "start_date", "end_date"
    )
    attempts = tracking.join(
        broadcast(ranges) if fits_broadcast(ranges.count()) else ranges, "request_id"
    )
    n_attempted = size(collect_set("rate_date")).cast("long")
    n_succeeded = size(
        collect_set(when(col("status") == SUCCESS, col("rate_date")))
    ).cast("long")
    day_counts = (
        attempts.filter("rate_date BETWEEN start_date AND end_date")
        .groupBy(
            "request_id", days_inclusive("start_date", "end_date").alias("days_wanted")
        )
        .agg(
            n_succeeded.alias("days_succeeded"),
            (n_attempted - n_succeeded).alias("days_failed"),
        )
    )
    n_processed = col("days_succeeded") + col("days_failed")
    status = (
        when(n_processed < col("days_wanted"), REQUESTED)
        .when(col("days_failed") > 0, FAILED)
        .otherwise(COMPLETED)
    )
    return day_counts.withColumn("status", status)
