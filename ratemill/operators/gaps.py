"""Detect missing dates in each series. A date counts as stored if it has any row, even one with a null rate.

Dates are aggregated into 64-day bitmaps to minimize the data shuffled from the rates table.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    least,
    lit,
    sha2,
    struct,
    to_json,
)

from ratemill.functions.dates import days_inclusive
from ratemill.operators.skew import look_up_in_large
from ratemill.schemas import REQUESTED, SERIES_KEY

_DAY_BLOCK_EXPR = "shiftright(unix_date(rate_date), 6)"
_DAY_BIT_EXPR = "shiftleft(1L, unix_date(rate_date) & 63)"


def with_stored_flag(days: DataFrame, versions: DataFrame) -> DataFrame:
    """Add ``is_stored``, indicating whether ``versions`` contains the row's series and ``rate_date``."""
    days_with_block = days.withColumn("block", expr(_DAY_BLOCK_EXPR))
    joined = look_up_in_large(
        days_with_block, _build_day_bitmaps(versions), [*SERIES_KEY, "block"]
    )
    return joined.selectExpr(
        *days.columns, f"coalesce(day_bits & {_DAY_BIT_EXPR} != 0, false) AS is_stored"
    )


def find_missing_ranges(
    feeds: DataFrame, versions: DataFrame, end_date: date
) -> DataFrame:
    """Find the missing date ranges of each configured pair, from its feed's ``history_start`` through ``end_date``.

    ``new_pair`` flags series that have no stored rates.
    """
    configured_series = feeds.filter(col("history_start") <= end_date).select(
        "process_name",
        "base",
        explode(array_distinct(array_compact("quotes"))).alias("quote"),
        "history_start",
    )
    # A gap lies between the end of one stored range and the start of the next. The prepended null and the
    # null that pads the shorter array represent the unbounded gaps before the first range and after the last.
    gaps = configured_series.join(
        _find_stored_ranges(versions), SERIES_KEY, "left"
    ).selectExpr(
        *SERIES_KEY,
        "history_start",
        "firsts IS NULL AS new_pair",
        "inline_outer(arrays_zip(array_prepend(lasts, date(NULL)), firsts)) AS (stored_before, stored_after)",
    )
    bounds = {
        "start_date": greatest(date_add("stored_before", 1), "history_start"),
        "end_date": least(date_sub("stored_after", 1), lit(end_date)),
    }
    n_days = days_inclusive("start_date", "end_date").alias("n_days")
    return (
        gaps.withColumns(bounds)
        .filter("start_date <= end_date")
        .select(*SERIES_KEY, *bounds, n_days, "new_pair")
    )


def build_backfill_requests(gaps: DataFrame) -> DataFrame:
    """Build one request per missing range. The ID hashes the series and range, so it is stable across runs."""
    digest = sha2(to_json(struct(*SERIES_KEY, "start_date", "end_date")), 256)
    return gaps.select(
        concat(lit("backfill-"), digest).alias("request_id"),
        "process_name",
        col("base").alias("base_currency"),
        col("quote").alias("target_currency"),
        "start_date",
        "end_date",
        lit(REQUESTED).alias("status"),
    )


def _build_day_bitmaps(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*SERIES_KEY, expr(f"{_DAY_BLOCK_EXPR} AS block")).agg(
        expr(f"bit_or({_DAY_BIT_EXPR}) AS day_bits")
    )


def _find_stored_ranges(versions: DataFrame) -> DataFrame:
    """Return each series' stored date ranges as ``firsts`` and ``lasts``. Ranges are split at block boundaries."""
    blocks = _build_day_bitmaps(versions).selectExpr(
        *SERIES_KEY,
        "block",
        "day_bits & ~shiftleft(day_bits, 1) AS lacks_day_before",
        "day_bits & ~shiftrightunsigned(day_bits, 1) AS lacks_day_after",
        "explode(sequence(0, 63)) AS position",
    )
    days = blocks.selectExpr(
        *SERIES_KEY,
        "date_from_unix_date(block * 64 + position) AS day",
        "getbit(lacks_day_before, position) = 1 AS is_first",
        "getbit(lacks_day_after, position) = 1 AS is_last",
    )
    return (
        days.filter("is_first OR is_last")
        .groupBy(*SERIES_KEY)
        .agg(
            expr("sort_array(collect_list(day) FILTER (WHERE is_first)) AS firsts"),
            expr("sort_array(collect_list(day) FILTER (WHERE is_last)) AS lasts"),
        )
    )
