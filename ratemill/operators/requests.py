"""Validate date-list requests from the control table, schedule their API calls and update their status."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode_outer,
    floor,
    forall,
    lit,
    min_by,
    row_number,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
)

from ratemill.functions.dates import timestamp_literal, iso_date, parse_date
from ratemill.functions.documents import (
    json_type,
    with_column_evaluated_once,
    with_parsed_json,
)
from ratemill.functions.locations import landing_name, request_url
from ratemill.operators.ledger import with_ledger_status
from ratemill.schemas import CALL_KEY, COMPLETED, FAILED, PENDING, UNTRACKED


def filter_feed_requests(
    requests: DataFrame, feeds: DataFrame, statuses: Sequence[str] = PENDING
) -> DataFrame:
    """Return requests in ``statuses`` that belong to a feed; the control table is shared with other processes."""
    return requests.filter(col("status").isin(*statuses)).join(
        feeds, "process_name", "left_semi"
    )


def extract_raw_dates(
    requests: DataFrame, process_name: str, statuses: Sequence[str] = PENDING
) -> DataFrame:
    """Return one process's requests with their raw dates, or null if the dates are not an array of strings."""
    filtered = requests.filter(
        (col("process_name") == process_name) & col("status").isin(*statuses)
    )
    all_strings = forall(
        _parse_date_array("variant"), lambda element: json_type(element) == "string"
    )
    date_strings = when(all_strings, _parse_date_array("string"))
    return with_parsed_json(filtered, "additional_info").select(
        "request_id",
        "status",
        "ts_requested",
        array_size(date_strings).cast("long").alias("n_dates"),
        array_join(date_strings, ",").alias("dates"),
    )


def check_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate each request's date list, adding a ``verdict``, three counts and ``dates``.

    ``dates`` holds the distinct dates of a valid request, and is null for an invalid one. A single invalid
    element invalidates the whole request. An empty list is valid.
    """
    parsed = with_column_evaluated_once(
        with_parsed_json(requests, "additional_info"),
        "days",
        transform(_parse_date_array("string"), parse_date),
    )
    valid_dates = array_compact("days")
    n_elements = array_size("days")
    n_invalid = array_size("days") - array_size(valid_dates)
    verdict = (
        when(coalesce("additional_info", lit("")) == "", "no_info")
        .when(col("document").isNull(), "bad_json")
        .when(col("days").isNull(), "no_dates")
        .when(n_elements == 0, "empty")
        .when(n_invalid > 0, "bad_date")
        .otherwise("ok")
    )
    counts = {
        "n_elements": n_elements,
        "n_bad": n_invalid,
        "n_dates": array_size(array_distinct(valid_dates)),
    }
    return parsed.select(
        *requests.columns,
        verdict.alias("verdict"),
        *[
            coalesce(count, lit(0)).cast("long").alias(name)
            for name, count in counts.items()
        ],
        when(n_invalid == 0, array_distinct("days")).alias("dates"),
    )


def filter_invalid_requests(checked_requests: DataFrame) -> DataFrame:
    return checked_requests.filter("dates IS NULL")


def explode_request_dates(checked_requests: DataFrame) -> DataFrame:
    """Return one row per valid request and distinct date."""
    exploded = checked_requests.select(
        "request_id",
        "process_name",
        explode_outer("dates").alias("extract_date"),
        "ts_requested",
    )
    return exploded.filter("extract_date IS NOT NULL")


def build_work_items(checked_requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one work item per valid request and date, with its ``initial_status`` from the ledger."""
    work_items = with_ledger_status(explode_request_dates(checked_requests), ledger)
    return work_items.select("request_id", *CALL_KEY, "initial_status")


def unfinished_calls(checked_requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one call per process and requested date not yet completed, owned by the lowest request id."""
    requested_calls = (
        explode_request_dates(checked_requests)
        .groupBy(*CALL_KEY)
        .agg(
            F.count("*").alias("n_requests"),
            F.min("request_id").alias("owner_request_id"),
            min_by("ts_requested", "request_id").alias("ts_requested"),
        )
    )
    return with_ledger_status(requested_calls, ledger, distinct=True).filter(
        col("initial_status") != COMPLETED
    )


def schedule_calls(calls: DataFrame, feeds: DataFrame) -> DataFrame:
    """Assign each call a URL, a landing file name and a minute of the run that respects its feed's rate limit."""
    call_index = (
        row_number().over(Window.partitionBy("process_name").orderBy("extract_date"))
        - 1
    )
    rate_limit = col("calls_per_minute")
    return calls.join(feeds, "process_name").select(
        *CALL_KEY,
        "n_requests",
        "owner_request_id",
        request_url("endpoint", "extract_date").alias("url"),
        landing_name(*CALL_KEY).alias("filename"),
        when(rate_limit > 0, floor(call_index / rate_limit))
        .otherwise(0)
        .alias("call_minute"),
    )


def rollup_request_status(
    checked_requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """List each valid request's dates by status before and after the fetch, and derive the request's status.

    ``responses`` are the classified responses to :func:`unfinished_calls`; any other date was already completed.
    """
    request_dates = checked_requests.filter("dates IS NOT NULL").select(
        "request_id", "process_name", explode_outer("dates").alias("extract_date")
    )
    outcomes = request_dates.join(
        responses.select(*CALL_KEY, "initial_status", "status"), CALL_KEY, "left"
    )

    def collect_dates(status_col: str, status: str) -> Column:
        has_status = coalesce(status_col, lit(COMPLETED)) == status
        return _join_distinct_sorted(when(has_status, iso_date("extract_date")))

    date_lists = outcomes.groupBy("request_id").agg(
        collect_dates("initial_status", COMPLETED).alias("was_completed"),
        collect_dates("initial_status", FAILED).alias("was_failed"),
        collect_dates("initial_status", UNTRACKED).alias("was_untracked"),
        collect_dates("status", COMPLETED).alias("now_completed"),
        collect_dates("status", FAILED).alias("now_failed"),
    )
    return date_lists.withColumn(
        "request_status", when(col("now_failed") == "", COMPLETED).otherwise(FAILED)
    )


def failure_digest(checked_requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per request that is invalid or has a failed fetch, with the failed dates and their causes."""
    cause = (
        when(col("response_id").isNull(), "no_reply")
        .when(col("http_status").isNull(), "transport")
        .otherwise(concat(lit("http_"), col("http_status").cast("string")))
    )
    failed_calls = responses.filter(col("status") == FAILED).select(
        *CALL_KEY, cause.alias("cause")
    )
    failed_requests = (
        explode_request_dates(checked_requests)
        .join(failed_calls, CALL_KEY)
        .groupBy("request_id", "process_name")
        .agg(
            F.count("*").alias("n_failed"),
            _join_distinct_sorted(iso_date("extract_date")).alias("failed_dates"),
            _join_distinct_sorted(col("cause")).alias("causes"),
        )
    )
    invalid_requests = filter_invalid_requests(checked_requests).select(
        "request_id",
        "process_name",
        lit(0).alias("n_failed"),
        lit("").alias("failed_dates"),
        lit("invalid_request").alias("causes"),
    )
    return failed_requests.unionByName(invalid_requests)


def finalize_requests(
    requests: DataFrame, digest: DataFrame, run_time: datetime
) -> DataFrame:
    """Mark requests in ``digest`` as failed and the rest as completed, returning those whose status changes.

    ``ts_completed`` is updated only for requests that complete.
    """
    failed_requests = digest.select("request_id", lit(FAILED).alias("outcome"))
    with_outcome = requests.join(failed_requests, "request_id", "left").fillna(
        {"outcome": COMPLETED}
    )
    completed_at = when(
        col("outcome") == COMPLETED, timestamp_literal(run_time)
    ).otherwise(col("ts_completed"))
    updates = {"status": col("outcome"), "ts_completed": completed_at}
    return (
        with_outcome.filter("status != outcome")
        .withColumns(updates)
        .select(*requests.columns)
    )


def new_or_edited(filed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming date-list or range requests that are new, modified or cancelled.

    A request is cancelled by submitting it with a non-pending status while the stored row is still pending.
    """
    content = struct(
        *[name for name in filed.columns if name not in ("status", "ts_completed")]
    )
    is_pending = coalesce(col("status").isin(*PENDING), lit(False))
    existing = stored.select(
        "request_id", content.alias("known_content"), is_pending.alias("is_served")
    )
    is_changed = ~content.eqNullSafe(col("known_content")) | (
        col("is_served") & ~is_pending
    )
    # Force a sort-merge join: date lists compress so well that Spark would underestimate the broadcast size.
    return (
        filed.join(existing.hint("merge"), "request_id", "left")
        .filter(is_changed)
        .select(*filed.columns)
    )


def count_incomplete_dates(work_items: DataFrame) -> DataFrame:
    """Count the failed and untracked dates of each request that has incomplete work items."""
    status = col("initial_status")
    return (
        work_items.groupBy("request_id", "process_name")
        .agg(
            F.count("*").alias("n_dates"),
            count_if(status == FAILED).alias("n_failed"),
            count_if(status == UNTRACKED).alias("n_untracked"),
            F.min(when(status != COMPLETED, col("extract_date"))).alias(
                "first_open_date"
            ),
        )
        .filter("first_open_date IS NOT NULL")
    )


def _parse_date_array(element_type: str) -> Column:
    return try_variant_get("document", "$.dates", f"array<{element_type}>")


def _join_distinct_sorted(text: Column) -> Column:
    """Aggregate a group's distinct strings into a sorted, comma-separated list.

    Collecting is safe because each group is a single request, whose dates fit in one row.
    """
    return array_join(sort_array(collect_set(text)), ",")
