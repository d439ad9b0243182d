"""Classify a source's HTTP replies and split them into payloads and errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, transform_values, when

from ratemill.functions.documents import (
    json_number,
    quote_entries,
    is_success_response,
    with_parsed_json,
)
from ratemill.functions.locations import landing_name
from ratemill.schemas import CALL_KEY, COMPLETED, FAILED

_HTTP_OK = 200


def classify(replies: DataFrame) -> DataFrame:
    """Add ``status`` and ``reason``. A fetch counts as completed only with HTTP 200 and ``"success": true``."""
    return _add_reply_status(replies).drop("document")


def classify_responses_with_quotes(replies: DataFrame) -> DataFrame:
    """Like :func:`classify`, but add ``quotes``, a map of pair (such as ``USDMXN``) to rate for completed replies."""
    rates_by_pair = transform_values(
        quote_entries("document"), lambda _, value: json_number(value)
    )
    return (
        _add_reply_status(replies)
        .withColumn("quotes", when(col("status") == COMPLETED, rates_by_pair))
        .drop("document")
    )


def get_latest_reply_per_outcome(classified_replies: DataFrame) -> DataFrame:
    """Return the latest reply per process, date and status, with the group's reply count in ``n_replies``."""
    latest = F.max(struct("response_id", "http_status", "body", "error")).alias(
        "latest"
    )
    grouped = classified_replies.groupBy("extract_date", "process_name", "status").agg(
        latest, count("*").alias("n_replies")
    )
    return grouped.select(*CALL_KEY, "status", "latest.*", "n_replies")


def build_payload_files(replies: DataFrame) -> DataFrame:
    """Return ``filename`` and ``file_text`` for each completed reply. Expects at most one per process and date."""
    completed = replies.filter(col("status") == COMPLETED)
    return completed.select(
        landing_name(*CALL_KEY).alias("filename"), col("body").alias("file_text")
    )


def build_error_entries(replies: DataFrame) -> DataFrame:
    """Return an entry with the full error text for each failed reply. Expects at most one per process and date.

    ``n_failures`` is ``n_replies`` if the input comes from :func:`get_latest_reply_per_outcome`, and 1 otherwise.
    """
    n_failures = "n_replies" if "n_replies" in replies.columns else "1L"
    return replies.filter(col("status") == FAILED).selectExpr(
        *CALL_KEY,
        f"{n_failures} AS n_failures",
        "response_id",
        "http_status",
        "coalesce(body, error, '') AS error_text",
    )


def _add_reply_status(replies: DataFrame) -> DataFrame:
    http_status = col("http_status")
    reason = (
        when(http_status.isNull(), "transport")
        .when(http_status != _HTTP_OK, "http")
        .when(col("document").isNull(), "bad_json")
        .when(is_success_response("document"), "ok")
        .otherwise("refused")
    )
    with_reason = with_parsed_json(
        replies, when(http_status == _HTTP_OK, col("body"))
    ).withColumn("reason", reason)
    return with_reason.withColumn(
        "status", when(col("reason") == "ok", COMPLETED).otherwise(FAILED)
    )
