"""Parse files into raw JSON documents and extract rates from them.

A raw row has ``filename``, ``last_modified`` and ``data`` (the JSON text). The process name and rate date
are always derived from the filename, regardless of the document's content.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    count,
    create_map,
    explode,
    explode_outer,
    lit,
    make_valid_utf8,
    map_values,
    size,
    substring,
    transform,
    try_validate_utf8,
    try_variant_get,
    when,
)

from ratemill.functions.documents import (
    json_entries,
    json_number,
    json_type,
    quote_entries,
    is_success_response,
    with_column_evaluated_once,
    with_parsed_json,
)
from ratemill.functions.locations import extract_file_date, extract_process_name
from ratemill.operators.skew import look_up
from ratemill.schemas import FILE_KEY

# Base and quote currency codes, three uppercase letters each.
_PAIR_PATTERN = r"\A[A-Z]{6}\z"


def validate_json_files(files: DataFrame) -> DataFrame:
    """Decode each file's ``content`` into ``data`` and set ``is_json`` to whether it is strictly valid JSON."""
    parsed = with_parsed_json(files, try_validate_utf8(col("content").cast("string")))
    return parsed.select(
        *FILE_KEY,
        make_valid_utf8(col("content").cast("string")).alias("data"),
        col("document").isNotNull().alias("is_json"),
    )


def explode_quotes(raw: DataFrame) -> DataFrame:
    """Explode documents into one row per quote entry, or a single row if the whole document is rejected.

    ``reason`` is null for valid entries. ``data`` is kept for rejected rows only.
    """
    entries = with_column_evaluated_once(
        with_parsed_json(raw, "data"), "entries", quote_entries("document")
    )
    document_error = (
        when(col("rate_date").isNull(), "bad_filename")
        .when(~is_success_response("document"), "not_successful")
        .when(col("entries").isNull() | (size("entries") == 0), "no_quotes")
    )
    entry_error = when(~col("pair_key").rlike(_PAIR_PATTERN), "bad_pair").when(
        ~json_type("value").isin("number", "null"), "bad_value"
    )
    return (
        entries.withColumns(
            {
                "process_name": extract_process_name("filename"),
                "rate_date": extract_file_date("filename"),
            }
        )
        .withColumn("fault", document_error)
        .select(
            "*",
            explode_outer(when(col("fault").isNull(), col("entries"))).alias(
                "pair_key", "value"
            ),
        )
        .withColumn("reason", coalesce("fault", entry_error))
        .select(
            *FILE_KEY,
            "process_name",
            "rate_date",
            "pair_key",
            try_variant_get("value", "$", "double").alias("rate"),
            "reason",
            when(col("reason").isNotNull(), col("data")).alias("data"),
        )
    )


def get_accepted_quotes(entries: DataFrame) -> DataFrame:
    """Return the valid entries as rate versions, each with its source filename."""
    return entries.filter("reason IS NULL").select(
        "process_name",
        substring("pair_key", 1, 3).alias("base"),
        substring("pair_key", 4, 3).alias("quote"),
        "rate_date",
        "rate",
        col("last_modified").alias("updated_at"),
        "filename",
    )


def get_rejected_quotes(entries: DataFrame) -> DataFrame:
    """Return the rejected documents and entries, each with its rejection reason and the raw JSON text."""
    return entries.filter("reason IS NOT NULL").select(
        *FILE_KEY, "pair_key", "reason", "data"
    )


def with_quote_summary(documents: DataFrame, json_col: str) -> DataFrame:
    """Add ``n_quotes``, the number of quote entries in ``json_col``, and ``max_quote``, their largest numeric value."""
    values = map_values(quote_entries("document"))
    return with_parsed_json(documents, json_col).select(
        *documents.columns,
        coalesce(array_size(values), lit(0)).cast("long").alias("n_quotes"),
        array_max(transform(values, json_number)).alias("max_quote"),
    )


def with_new_flag(raw: DataFrame, previous_snapshot: DataFrame) -> DataFrame:
    """Add ``is_new``, which is true if the row's file is not in the previous snapshot of the raw table."""
    existing_files = (
        previous_snapshot.select(*FILE_KEY).distinct().withColumn("is_new", lit(False))
    )
    return look_up(raw, existing_files, FILE_KEY).fillna({"is_new": True})


def with_success_flag(raw: DataFrame) -> DataFrame:
    """Add ``success``, which is true if the document reports a successful response."""
    return with_parsed_json(raw, "data").select(
        *raw.columns, is_success_response("document").alias("success")
    )


def profile_schema_drift(raw: DataFrame) -> DataFrame:
    """Return the document count and the first and last seen times for each top-level field and JSON type.

    Documents that are not JSON objects are counted under the field name ``$``.
    """
    fields = coalesce(json_entries("document"), create_map(lit("$"), col("document")))
    return (
        with_parsed_json(raw, "data")
        .filter("document IS NOT NULL")
        .select("last_modified", explode(fields).alias("field_name", "value"))
        .groupBy("field_name", json_type("value").alias("json_type"))
        .agg(
            count("*").alias("n_documents"),
            F.min("last_modified").alias("first_seen"),
            F.max("last_modified").alias("last_seen"),
        )
    )
