"""Process requests for one currency pair over an inclusive date range. Currency codes must match exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sequence,
    try_divide,
    unix_date,
    when,
)

from ratemill.functions.changes import percent_change
from ratemill.functions.dates import (
    DAYS_PER_WEEK,
    days_inclusive,
    week_start,
    explode_date_range,
)
from ratemill.operators.merge import has_null
from ratemill.operators.skew import look_up_in_large
from ratemill.operators.versions import explode_weekdays, pack_weeks
from ratemill.schemas import PENDING, SERIES_KEY, TRACKING_KEY

_PAIR_KEY = ["process_name", "base_currency", "target_currency"]
_SERIES_COLUMN_MAPPING = {"base_currency": "base", "target_currency": "quote"}


def filter_pending_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(col("status").isin(*PENDING))


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests with a non-null feed and currency pair, and ``start_date <= end_date``."""
    return requests.filter(
        ~has_null(_PAIR_KEY) & (col("start_date") <= col("end_date"))
    )


def filter_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the invalid requests, each with the first ``reason`` that applies."""
    reason = (
        when(has_null(["process_name"]), "no_process")
        .when(has_null(["base_currency", "target_currency"]), "no_currency")
        .when(has_null(["start_date", "end_date"]), "no_date")
        .when(col("start_date") > col("end_date"), "reversed_range")
    )
    return requests.withColumn("reason", reason).filter("reason IS NOT NULL")


def explode_request_days(requests: DataFrame) -> DataFrame:
    """Explode each valid request into one row per calendar day in its range."""
    days = explode_date_range(
        filter_valid_requests(requests), "rate_date", "start_date", "end_date"
    )
    return days.select("request_id", *_PAIR_KEY, "rate_date")


def explode_series_days(requests: DataFrame) -> DataFrame:
    """Apply :func:`explode_request_days` and rename the currency columns to match the rates table."""
    return explode_request_days(requests).withColumnsRenamed(_SERIES_COLUMN_MAPPING)


def lookup_pair_rates(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Look up the latest rate version for each requested day; ``found`` is false for days that have none."""
    return _get_latest_daily_versions(
        filter_valid_requests(requests).withColumnsRenamed(_SERIES_COLUMN_MAPPING),
        versions,
    ).selectExpr(
        *TRACKING_KEY, "winner IS NOT NULL AS found", "winner.rate", "winner.updated_at"
    )


def compute_cross_rates(
    requests: DataFrame, feeds: DataFrame, versions: DataFrame
) -> DataFrame:
    """Compute the cross rate for each requested day as the ratio of its two legs against the feed's base currency."""
    feed_requests = filter_valid_requests(requests).join(
        feeds.select("process_name", "base"), "process_name"
    )
    legs = feed_requests.selectExpr(
        "*",
        "stack(2, false, base_currency, true, target_currency) AS (is_target, quote)",
    )
    leg_rate = expr(
        "CASE WHEN quote = base THEN 1 WHEN winner.rate > 0 THEN winner.rate END"
    )
    return (
        _get_latest_daily_versions(legs, versions)
        .groupBy(*TRACKING_KEY)
        .agg(
            F.max(when(~col("is_target"), leg_rate)).alias("base_leg"),
            F.max(when(col("is_target"), leg_rate)).alias("target_leg"),
        )
        .withColumn("rate", try_divide("target_leg", "base_leg"))
    )


def summarize_ranges(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Compute the first, last, maximum and average non-null rate in each request's range, and its date coverage."""
    date_with_rate = expr("if(rate IS NOT NULL, rate_date, NULL)")
    return (
        lookup_pair_rates(requests, versions)
        .groupBy("request_id")
        .agg(
            count("*").alias("days_wanted"),
            count("rate").alias("days_rated"),
            min_by("rate", date_with_rate).alias("first_val"),
            max_by("rate", date_with_rate).alias("last_val"),
            F.max("rate").alias("max_val"),
            avg("rate").alias("avg_val"),
        )
        .withColumn("prc_change", percent_change("first_val", "last_val"))
    )


def _get_latest_daily_versions(
    date_ranges: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return one row per day in each series' range, with its latest version in ``winner``, or null if there is none.

    Ranges are joined to rates by week and only then exploded into days. This keeps the join small and reduces skew
    by spreading a frequently requested series over one join key per week.
    """
    week_starts = sequence(
        unix_date(week_start("start_date")), unix_date("end_date"), lit(DAYS_PER_WEEK)
    )
    weeks = date_ranges.withColumn("monday", explode(week_starts)).withColumn(
        "first_week_day", date_from_unix_date("monday")
    )
    joined = look_up_in_large(
        weeks, pack_weeks(versions), [*SERIES_KEY, "first_week_day"]
    )
    return explode_weekdays(joined).filter("rate_date BETWEEN start_date AND end_date")


def merge_overlapping_ranges(requests: DataFrame) -> DataFrame:
    """Merge each pair's overlapping, nested and adjacent ranges into the fewest ranges that cover the same days.

    Requests are pre-aggregated to one row per start date, so the window partition of a frequently requested pair
    stays small.
    """
    ranges_by_start = (
        filter_valid_requests(requests)
        .groupBy(*_PAIR_KEY, "start_date")
        .agg(
            F.max("end_date").alias("end_date"),
            count("*").alias("n_requests"),
            F.sum(days_inclusive("start_date", "end_date")).alias("requested_days"),
        )
    )
    pair_window = Window.partitionBy(*_PAIR_KEY).orderBy("start_date")
    prev_max_end_date = F.max("end_date").over(
        pair_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges_by_start.withColumn(
            "after_gap", datediff("start_date", prev_max_end_date) > 1
        )
        .withColumn("run", count_if("after_gap").over(pair_window))
        .groupBy(*_PAIR_KEY, "run")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            days_inclusive(F.min("start_date"), F.max("end_date")).alias("n_days"),
            F.sum("n_requests").alias("n_requests"),
            F.sum("requested_days").alias("requested_days"),
        )
        .drop("run")
    )
