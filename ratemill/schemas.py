"""Table schemas, key columns and status values.

A *feed* is a configured process that fetches one document per day. A *series* is one currency pair within a
feed, and a rate is units of ``quote`` per unit of ``base``. A rate can arrive in multiple *versions*.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ratemill.currencies import WIDE_CURRENCIES, wide_column

SERIES_KEY = ["process_name", "base", "quote"]
RATE_KEY = [*SERIES_KEY, "rate_date"]
WEEKLY_KEY = [*SERIES_KEY, "curr_first_week_day"]
CALL_KEY = ["process_name", "extract_date"]
FILE_KEY = ["filename", "last_modified"]
TRACKING_KEY = ["request_id", "rate_date"]

# Status values for requests and ledger dates. A date without a ledger row is untracked.
REQUESTED = "Requested"
COMPLETED = "Completed"
FAILED = "Failed"
UNTRACKED = "Untracked"
PENDING = (REQUESTED, FAILED)

# Status values in the tracking table for range requests.
SUCCESS = "success"
FAILURE = "failure"

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE = DateType()
_TIMESTAMP = TimestampType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RATES = _table(
    process_name=_STRING,
    base=_STRING,
    quote=_STRING,
    rate_date=_DATE,
    rate=_DOUBLE,
    updated_at=_TIMESTAMP,
)

TABLES = {
    "currencies": _table(code=_STRING, wide_column=_STRING),
    "feeds": _table(
        process_name=_STRING,
        provider=_STRING,
        base=_STRING,
        quotes=ArrayType(_STRING),
        history_start=_DATE,
        endpoint=_STRING,
        calls_per_minute=_INT,
    ),
    "requests": _table(
        request_id=_LONG,
        process_name=_STRING,
        additional_info=_STRING,
        status=_STRING,
        ts_requested=_TIMESTAMP,
        ts_completed=_TIMESTAMP,
    ),
    "extract_ledger": _table(
        request_id=_LONG,
        process_name=_STRING,
        extract_date=_DATE,
        status=_STRING,
        record_count=_LONG,
        ts_requested=_TIMESTAMP,
        ts_completed=_TIMESTAMP,
    ),
    "api_responses": _table(
        response_id=_LONG,
        process_name=_STRING,
        extract_date=_DATE,
        called_at=_TIMESTAMP,
        http_status=_INT,
        body=_STRING,
        error=_STRING,
    ),
    "call_audit": _table(
        job=_STRING,
        run_time=_TIMESTAMP,
        process_name=_STRING,
        extract_date=_DATE,
        attempt=_INT,
        url=_STRING,
        http_status=_INT,
        body_bytes=_LONG,
        succeeded=BooleanType(),
    ),
    "raw_rates": _table(filename=_STRING, last_modified=_TIMESTAMP, data=_STRING),
    "rates": RATES,
    "rate_updates": RATES,
    "rates_wide": _table(
        id=_LONG,
        process_name=_STRING,
        date_val=_DATE,
        **{wide_column(code): _DOUBLE for code in WIDE_CURRENCIES},
        updated_at=_TIMESTAMP,
    ),
    "range_requests": _table(
        request_id=_STRING,
        process_name=_STRING,
        base_currency=_STRING,
        target_currency=_STRING,
        start_date=_DATE,
        end_date=_DATE,
        status=_STRING,
    ),
    "date_tracking": _table(
        request_id=_STRING, rate_date=_DATE, status=_STRING, error_message=_STRING
    ),
    "events": _table(event_id=_LONG, ts=_TIMESTAMP, value=_DOUBLE),
}
