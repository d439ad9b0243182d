"""Operational metrics for fetching and loading: turnaround, failures, delays and coverage."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    date_format,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    regexp_replace,
    shiftright,
    size,
    translate,
    trim,
    unix_date,
    when,
    xxhash64,
)

from ratemill.functions.dates import (
    iso_date,
    month_start,
    seconds_between,
    time_slot,
    utc_date,
    utc_midnight,
    week_start,
)
from ratemill.operators.skew import aggregate_with_median, find_skewed_groups
from ratemill.schemas import (
    COMPLETED,
    FAILED,
    FAILURE,
    PENDING,
    RATE_KEY,
    REQUESTED,
    SERIES_KEY,
    SUCCESS,
)

# Failures of one feed that are at most this far apart belong to one incident.
INCIDENT_GAP_SECONDS = 300

_SECONDS_PER_HOUR = 3600
_OVERALL_LABEL = "all"


def request_turnaround(
    requests: DataFrame, feeds: DataFrame, max_group_rows: int | None = None
) -> DataFrame:
    """Return status counts, seconds to completion and the oldest open request time per feed and request month."""
    keys = ["process_name", "request_month"]
    status = col("status")
    seconds = seconds_between("ts_requested", "ts_completed")
    durations = requests.filter("ts_requested IS NOT NULL").withColumns(
        {
            "request_month": month_start(utc_date("ts_requested")),
            "seconds": when((status == COMPLETED) & (seconds >= 0), seconds),
        }
    )
    counts = {
        "n_requests": F.count("*"),
        "n_completed": count_if(status == COMPLETED),
        "n_failed": count_if(status == FAILED),
        "n_waiting": count_if(status == REQUESTED),
    }
    agg_exprs = [
        *[count.alias(name) for name, count in counts.items()],
        F.max("seconds").alias("max_seconds"),
        F.min(when(status.isin(*PENDING), col("ts_requested"))).alias("oldest_open"),
    ]
    feed_requests = durations.join(feeds, "process_name", "left_semi")
    monthly = aggregate_with_median(
        feed_requests,
        keys,
        "seconds",
        agg_exprs,
        find_skewed_groups(durations, keys, max_group_rows),
    )
    return monthly.select(
        *keys,
        *counts,
        col("median").alias("median_seconds"),
        "max_seconds",
        "oldest_open",
    )


def failure_reasons(tracking: DataFrame) -> DataFrame:
    """Count failures by normalized error message, including how many of the failed days also succeeded.

    Messages are lowercased and their numbers masked. Each request's days are packed into 64-bit bitmaps, so tasks
    hold one row per request, reason and 64-day block.
    """
    lowercased = translate(
        trim("error_message"), string.ascii_uppercase, string.ascii_lowercase
    )
    reason = when(
        trim("error_message") != "", regexp_replace(lowercased, "[0-9]+", "#")
    ).otherwise("unknown")
    epoch_day = unix_date("rate_date")
    day_mask = call_function(
        "shiftleft", lit(1).cast("long"), coalesce(epoch_day.bitwiseAND(63), lit(0))
    )
    bitmaps = (
        tracking.filter(col("status").isin(FAILURE, SUCCESS))
        .withColumns(
            {
                "block": shiftright(epoch_day, 6),
                "reason": when(col("status") == FAILURE, reason),
            }
        )
        .groupBy("request_id", "block", "reason")
        .agg(F.count("*").alias("count"), bit_or(day_mask).alias("days"))
    )
    success_bitmap = expr(
        "if(reason IS NULL AND request_id IS NOT NULL AND block IS NOT NULL, days, 0)"
    )
    return (
        bitmaps.withColumn(
            "succeeded",
            bit_or(success_bitmap).over(Window.partitionBy("request_id", "block")),
        )
        .filter("reason IS NOT NULL")
        .groupBy("reason")
        .agg(
            F.sum("count").alias("n_rows"),
            count_distinct("request_id").alias("n_requests"),
            F.sum(bit_count("days")).alias("n_days"),
            F.sum(bit_count(expr("days & succeeded"))).alias("n_recovered"),
        )
    )


def compute_arrival_delay(versions: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Compute approximate quantiles of the hours from the start of a rate's date to its arrival, by month and overall."""
    hours = seconds_between(utc_midnight("rate_date"), "updated_at") / _SECONDS_PER_HOUR
    delays = versions.select(
        month_start("rate_date").alias("month"), hours.alias("hours")
    )
    quantiles = percentile_approx("hours", [0.5, 0.9, 0.99], round(1 / rank_error))
    agg_exprs = [
        F.count("*").alias("n_rows"),
        *[
            quantiles[index].alias(f"{name}_hours")
            for index, name in enumerate(["p50", "p90", "p99"])
        ],
        F.max("hours").alias("max_hours"),
    ]
    monthly = delays.groupBy("month").agg(
        date_format("month", "yyyy-MM").alias("period"), *agg_exprs
    )
    return monthly.drop("month").unionByName(
        delays.agg(lit(_OVERALL_LABEL).alias("period"), *agg_exprs)
    )


def compute_load_coverage(versions: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct series and daily rates loaded, by week and overall.

    Uses HyperLogLog sketches with ``2 ** precision`` registers; 14 gives an error of about 0.8%.
    The overall counts come from merging the weekly sketches, so the table is read once.
    """
    weekly = versions.groupBy(week_start(utc_date("updated_at")).alias("week")).agg(
        F.count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64(*SERIES_KEY), precision).alias("series"),
        hll_sketch_agg(xxhash64(*RATE_KEY), precision).alias("daily_rates"),
    )

    def estimate_distinct(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col)).alias(f"n_{sketch_col}")

    agg_exprs = [
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        estimate_distinct("series"),
        estimate_distinct("daily_rates"),
    ]
    overall = weekly.agg(lit(_OVERALL_LABEL).alias("period"), *agg_exprs)
    return (
        weekly.groupBy(iso_date("week").alias("period"))
        .agg(*agg_exprs)
        .unionByName(overall)
    )


def aggregate_failure_bursts(
    failures: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS
) -> DataFrame:
    """Aggregate failed replies into one partial incident per feed and time bucket.

    Each bucket is ``gap_seconds`` long, so its failures always belong to the same incident.
    """
    return (
        failures.groupBy(
            "process_name", time_slot("called_at", gap_seconds).alias("slot")
        )
        .agg(
            F.min("called_at").alias("first_failure"),
            F.max("called_at").alias("last_failure"),
            F.count("*").alias("n_failures"),
            collect_set("extract_date").alias("dates"),
        )
        .drop("slot")
    )


def merge_incidents(
    partial_incidents: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS
) -> DataFrame:
    """Merge each feed's partial incidents that overlap or are at most ``gap_seconds`` apart."""
    feed_window = Window.partitionBy("process_name").orderBy("first_failure")
    prev_last_failure = F.max("last_failure").over(
        feed_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_incidents.withColumn(
            "after_lull",
            seconds_between(prev_last_failure, "first_failure") > gap_seconds,
        )
        .withColumn("incident", count_if("after_lull").over(feed_window))
        .select("*", posexplode("dates").alias("position", "extract_date"))
        .groupBy("process_name", "incident")
        .agg(
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.sum(when(col("position") == 0, col("n_failures"))).alias("n_failures"),
            collect_set("extract_date").alias("dates"),
        )
        .drop("incident")
    )


def build_incident_alerts(incidents: DataFrame) -> DataFrame:
    """Format incidents as alerts, replacing the list of affected dates with its count."""
    return incidents.withColumn("n_dates", size("dates").cast("long")).drop("dates")
