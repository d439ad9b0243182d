"""Operations on the ledger, which tracks the extract status of each process and date.

The ledger should have one row per process and date, but concurrent requests may have written duplicates.
A date is completed if any of its rows is completed, regardless of which request wrote it.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, lit, struct, when

from ratemill.functions.dates import timestamp_literal
from ratemill.functions.locations import extract_file_date, extract_process_name
from ratemill.operators.merge import semi_join_batch
from ratemill.operators.skew import look_up, look_up_in_large
from ratemill.schemas import CALL_KEY, COMPLETED, FAILED, UNTRACKED

# Each fetch returns one document.
_RECORDS_PER_DATE = 1


def with_ledger_status(
    dates: DataFrame, ledger: DataFrame, *, distinct: bool = False
) -> DataFrame:
    """Add the ``initial_status`` of each process and date: completed, failed or untracked.

    Set ``distinct`` to skip skew handling when ``dates`` is known to have unique keys.
    """
    statuses = ledger.groupBy(*CALL_KEY).agg(_overall_status().alias("initial_status"))
    joined = (
        dates.join(statuses, CALL_KEY, "left")
        if distinct
        else look_up_in_large(dates, statuses, CALL_KEY)
    )
    return joined.fillna({"initial_status": UNTRACKED})


def failed_dates(ledger: DataFrame) -> DataFrame:
    """Return each process and date that was attempted but never completed."""
    statuses = ledger.groupBy(*CALL_KEY).agg(_overall_status().alias("status"))
    return statuses.filter(col("status") == FAILED).select(*CALL_KEY)


def build_ledger_inserts(
    ledger: DataFrame, responses: DataFrame, run_time: datetime
) -> DataFrame:
    """Build a row for each fetched date missing from the ledger, attributed to the request that owns the call."""
    return responses.join(
        ledger.select(*CALL_KEY).distinct(), CALL_KEY, "left_anti"
    ).select(
        col("owner_request_id").alias("request_id"),
        *CALL_KEY,
        "status",
        lit(_RECORDS_PER_DATE).cast("long").alias("record_count"),
        "ts_requested",
        when(col("status") == COMPLETED, timestamp_literal(run_time)).alias(
            "ts_completed"
        ),
    )


def build_ledger_updates(
    ledger: DataFrame, responses: DataFrame, run_time: datetime
) -> DataFrame:
    """Return all rows of each fetched date where any row's status changes, with the new status applied.

    A successful fetch also sets ``ts_completed`` to ``run_time``.
    """
    joined = ledger.join(
        responses.select(*CALL_KEY, col("status").alias("outcome")), CALL_KEY
    )
    changed_keys = joined.filter("NOT status <=> outcome").select(*CALL_KEY).distinct()
    completed_at = when(
        col("outcome") == COMPLETED, timestamp_literal(run_time)
    ).otherwise(col("ts_completed"))
    update_exprs = {"status": col("outcome"), "ts_completed": completed_at}
    return (
        look_up(joined, changed_keys, CALL_KEY, "inner")
        .withColumns(update_exprs)
        .select(*ledger.columns)
    )


def build_ledger_upserts(
    ledger: DataFrame, responses: DataFrame, run_time: datetime
) -> DataFrame:
    """Build a run's ledger upserts, keyed by process and date. Returns no rows if they are already merged."""
    matched_rows = semi_join_batch(ledger, responses, CALL_KEY)
    updates = build_ledger_updates(matched_rows, responses, run_time)
    return updates.unionByName(
        build_ledger_inserts(matched_rows, responses, run_time),
        allowMissingColumns=True,
    )


def compact(ledger: DataFrame) -> DataFrame:
    """Deduplicate to one row per process and date, owned by its first request. ``n_rows`` counts the merged rows."""
    owner = struct(
        "request_id", col("ts_requested").isNull().alias("untimed"), "ts_requested"
    )
    return (
        ledger.groupBy(*CALL_KEY)
        .agg(
            F.min(owner).alias("owner"),
            _overall_status().alias("status"),
            F.min(when(col("status") == COMPLETED, col("ts_completed"))).alias(
                "ts_completed"
            ),
            count("*").alias("n_rows"),
        )
        .select(
            "owner.request_id",
            *CALL_KEY,
            "status",
            lit(_RECORDS_PER_DATE).cast("long").alias("record_count"),
            "owner.ts_requested",
            "ts_completed",
            "n_rows",
        )
    )


def sort_ledger(ledger: DataFrame) -> DataFrame:
    """Sort by request, newest first, then by ascending extract date."""
    return ledger.orderBy(desc("request_id"), "extract_date")


def reconcile_with_raw(ledger: DataFrame, raw: DataFrame) -> DataFrame:
    """Find completed dates without a raw document, and documents without a completed date.

    Retaining raw documents is optional, so only processes with at least one document are compared.
    """
    documents = raw.select(
        extract_process_name("filename").alias("process_name"),
        extract_file_date("filename").alias("extract_date"),
    ).filter("extract_date IS NOT NULL")
    ledger_entries = look_up(
        ledger,
        documents.select("process_name").distinct(),
        ["process_name"],
        "left_semi",
    )
    finding = (
        when(col("n_documents") == 0, "missing_document")
        .when(col("n_ledger_rows") == 0, "untracked")
        .otherwise("marked_failed")
    )
    return (
        ledger_entries.select(
            *CALL_KEY, col("status").eqNullSafe(COMPLETED).alias("completed")
        )
        .unionByName(documents, allowMissingColumns=True)
        .groupBy(*CALL_KEY)
        .agg(
            count_if(col("completed").isNull()).alias("n_documents"),
            count("completed").alias("n_ledger_rows"),
            count_if("completed").alias("n_completed"),
        )
        .filter("(n_completed > 0) != (n_documents > 0)")
        .select(*CALL_KEY, finding.alias("finding"), "n_documents", "n_ledger_rows")
    )


def _overall_status() -> Column:
    return when(bool_or(col("status") == COMPLETED), COMPLETED).otherwise(FAILED)
