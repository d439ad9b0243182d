"""Trace the lineage of rates back to their source documents and requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode_outer,
    lit,
    regexp_extract,
    struct,
    when,
)

from ratemill.functions.documents import (
    json_number,
    json_type,
    quote_entries,
    is_success_response,
    with_parsed_json,
)
from ratemill.functions.locations import landing_name
from ratemill.operators.versions import get_latest_versions
from ratemill.schemas import COMPLETED, RATE_KEY
from ratemill.scratch import materialize

_DAY_KEY = ["process_name", "rate_date"]

# Captures the directory (everything before the last slash) and the file name without its extension.
_LANDING_PATH_PATTERN = r"(?s)\A(.*)/([^/]*)\.json\z"


def trace_rates(versions: DataFrame, raw: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the latest version of each rate, with ``evidence`` from the raw documents for its feed and date.

    ``no_document``  no document exists
    ``not_quoted``   no document is a successful response with a numeric or null value for the pair
    ``confirmed``    a document has this exact rate; ``confirmed_at`` is the timestamp of the latest match
    ``differs``      the documents only quote other rates

    ``request_id`` is the first request that the ledger records as completed for the date. Documents and ledger rows
    are aggregated to one row per key before the join, so frequently fetched dates do not cause skew.
    File names are parsed into the rates' key columns, so no extra join column is shuffled with the rates.
    """
    documents = _with_process_and_date(raw)
    quoted_rates = materialize(
        _get_last_quoted_times(documents, versions.select("base", "quote").distinct())
    )
    completed_entries = ledger.filter(col("status") == COMPLETED).withColumnRenamed(
        "extract_date", "rate_date"
    )
    daily_summary = (
        documents.select(*_DAY_KEY, lit(True).alias("is_document"))
        .unionByName(
            completed_entries.select(*_DAY_KEY, "request_id"), allowMissingColumns=True
        )
        .groupBy(*_DAY_KEY)
        .agg(
            count("is_document").alias("n_documents"),
            F.min("request_id").alias("request_id"),
        )
    )
    evidence = (
        when(col("n_documents") == 0, "no_document")
        .when(col("n_values").isNull(), "not_quoted")
        .when(col("confirmed_at").isNotNull(), "confirmed")
        .otherwise("differs")
    )
    return (
        get_latest_versions(versions.select(*RATE_KEY, "rate", "updated_at"))
        .join(
            quoted_rates.groupBy(*RATE_KEY)
            .agg(count("*").alias("n_values"))
            .hint("merge"),
            RATE_KEY,
            "left",
        )
        .withColumn("value", struct("rate"))
        .join(quoted_rates.hint("merge"), [*RATE_KEY, "value"], "left")
        .join(daily_summary.hint("merge"), _DAY_KEY, "left")
        .fillna({"n_documents": 0})
        .select(
            *RATE_KEY,
            "rate",
            "n_documents",
            evidence.alias("evidence"),
            "confirmed_at",
            "request_id"
        )
    )


def _with_process_and_date(raw: DataFrame) -> DataFrame:
    """Parse ``process_name`` and ``rate_date`` from the file name, keeping only exact landing path matches."""
    folder, stem = (
        regexp_extract("filename", _LANDING_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = raw.withColumns(
        {"process_name": folder, "rate_date": stem.try_cast("date")}
    )
    return parsed.filter(landing_name(*_DAY_KEY) == col("filename"))


def _get_last_quoted_times(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the latest document timestamp per rate key and quoted ``value``, limited to ``pairs``.

    ``value`` wraps the rate in a struct so that joins on it are null-safe.
    """
    entries = explode_outer(
        when(is_success_response("document"), quote_entries("document"))
    ).alias("pair", "entry")
    quotes = (
        with_parsed_json(documents, "data")
        .select(*_DAY_KEY, "last_modified", entries)
        .filter(json_type("entry").isin("number", "null"))
        .withColumn("value", struct(json_number("entry").alias("rate")))
    )
    matched_quotes = quotes.join(
        materialize(pairs.withColumn("pair", concat("base", "quote"))), "pair"
    )
    return matched_quotes.groupBy(*RATE_KEY, "value").agg(
        F.max("last_modified").alias("confirmed_at")
    )
