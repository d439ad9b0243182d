"""Daily time series transformations. Unless noted, the input contains only the latest version of each rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, datediff, lead

from ratemill.functions.changes import percent_change, round_measure
from ratemill.functions.dates import explode_date_range
from ratemill.operators.sequences import find_constant_runs, join_previous_period
from ratemill.schemas import RATE_KEY, SERIES_KEY


def day_over_day(rates: DataFrame) -> DataFrame:
    """Compute the rounded percent change from the previous calendar day. The first day after a gap is omitted."""
    return compute_daily_changes(
        with_previous_day(rates, SERIES_KEY, ["rate", "updated_at"])
    )


def with_previous_day(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return join_previous_period(df, keys, "rate_date", "rate_date - 1", columns)


def compute_daily_changes(rates_with_prev: DataFrame) -> DataFrame:
    """Build the day-over-day rows from rates already joined to the previous day's rates.

    The change is null if either rate is null or the previous rate is zero. ``last_update`` is the later
    of the two rates' update times.
    """
    changes = rates_with_prev.withColumn(
        "prc_change", percent_change("prev_rate", "rate")
    )
    return changes.withColumn("prc_change", round_measure("prc_change")).selectExpr(
        *SERIES_KEY,
        "prev_rate_date AS prev_date",
        "rate_date",
        "prev_rate",
        "rate",
        "prc_change",
        "greatest(prev_updated_at, updated_at) AS last_update",
    )


def daily_changes(rates: DataFrame) -> DataFrame:
    """Compute the unrounded ``change_pct`` for days where both the rate and the previous day's rate are positive."""
    rates_with_prev = with_previous_day(rates.filter("rate > 0"), SERIES_KEY, ["rate"])
    return rates_with_prev.select(
        *RATE_KEY, percent_change("prev_rate", "rate").alias("change_pct")
    )


def rolling_volatility(changes: DataFrame, window_days: int = 30) -> DataFrame:
    """Add the count and sample standard deviation of each series' daily changes over the trailing ``window_days``.

    The window orders by the date column itself, matching the output of :func:`daily_changes`, to avoid another sort.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY rate_date RANGE {window_days - 1} PRECEDING)"
    return changes.selectExpr(
        "*",
        f"count(*) {over_clause} AS n_changes",
        f"stddev_samp(change_pct) {over_clause} AS volatility",
    )


def find_stale_runs(rates: DataFrame, min_days: int = 4) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days on which a series had an identical rate."""
    runs = find_constant_runs(
        rates.filter("rate IS NOT NULL"), SERIES_KEY, "rate_date", 1, "rate"
    )
    return runs.filter(col("run_length") >= min_days).select(
        *SERIES_KEY,
        col("run_start.rate_date").alias("first_date"),
        col("rate_date").alias("last_date"),
        col("run_length").alias("n_days"),
        "rate",
    )


def forward_fill_rates(rates: DataFrame) -> DataFrame:
    """Forward-fill each series so it has a rate for every day from its first positive rate to its last date."""
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("rate_date")
    series_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positive_rates = rates.withColumn(
        "last_date", F.max("rate_date").over(series_window)
    ).filter("rate > 0")
    validity_ranges = positive_rates.select(
        *SERIES_KEY,
        "rate",
        col("rate_date").alias("source_date"),
        coalesce(date_sub(lead("rate_date").over(date_window), 1), "last_date").alias(
            "valid_until"
        ),
    )
    return explode_date_range(
        validity_ranges, "rate_date", "source_date", "valid_until"
    ).select(
        *RATE_KEY,
        "rate",
        "source_date",
        datediff("rate_date", "source_date").alias("age_days"),
    )
