"""Weekly and monthly closing, maximum and average rates, and their period-over-period changes.

Weeks start on Monday. A period's close is the rate on its latest date, even if that is null; the maximum and
the average ignore nulls. Partial periods are included.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, max_by, row_number, when

from ratemill.functions.changes import (
    diff_values,
    percent_change,
    percent_diff_values,
    percent_of,
    round_measure,
    slope_label,
)
from ratemill.functions.dates import (
    DAYS_PER_WEEK,
    timestamp_literal,
    month_start,
    utc_midnight,
    week_label,
    week_start,
)
from ratemill.operators.sequences import find_constant_runs, join_previous_period
from ratemill.operators.skew import first_per_group
from ratemill.operators.versions import (
    NEWEST_FIRST,
    WEEKDAY_COLUMNS,
    pack_weeks,
    unpack_weeks,
)
from ratemill.schemas import RATE_KEY, SERIES_KEY

Direction = Literal["strength", "rate"]

_MEASURES = ("last_val", "max_val", "avg_val")
_COMPARISON_COLUMNS = [
    f"{prefix}_{name}"
    for name in _MEASURES
    for prefix in ("curr", "prev", "diff", "percentage_diff")
]

# Sort key for a period's rows: the row with the greatest value provides the close.
_CLOSING_ORDER_EXPR = "struct(rate_date, updated_at, rate)"
_WEEKLY_CLOSE_EXPR = f"coalesce({', '.join(reversed(WEEKDAY_COLUMNS))}).rate"


def weekly_stats(weeks: DataFrame) -> DataFrame:
    """Compute the measures of each packed week (see :func:`~ratemill.operators.versions.pack_weeks`).

    Days are summed in calendar order, so the floating-point average is identical across runs.
    """
    rates = [f"{day}.rate" for day in WEEKDAY_COLUMNS]

    def count_non_null(columns: Sequence[str]) -> str:
        return " + ".join(f"bigint({column} IS NOT NULL)" for column in columns)

    return weeks.selectExpr(
        *SERIES_KEY,
        "first_week_day",
        f"{_WEEKLY_CLOSE_EXPR} AS last_val",
        f"greatest({', '.join(rates)}) AS max_val",
        f"try_divide({' + '.join(f'coalesce({rate}, 0)' for rate in rates)}, {count_non_null(rates)}) AS avg_val",
        f"least({', '.join(rates)}) AS min_val",
        f"{count_non_null(WEEKDAY_COLUMNS)} AS n_days",
        f"greatest({', '.join(f'{day}.updated_at' for day in WEEKDAY_COLUMNS)}) AS max_updated_at",
    )


def aggregate_weekly_stats(
    rates: DataFrame, keys: Sequence[str], *, repeated_dates: bool = False
) -> DataFrame:
    """Compute weekly measures for any keyed table of rates, without deduplicating its rows.

    With ``repeated_dates``, a date may have several rows, and the latest one provides the close.
    """
    closing_order = _CLOSING_ORDER_EXPR if repeated_dates else "rate_date"
    return _aggregate_period_stats(
        rates, keys, week_start("rate_date").alias("first_week_day"), closing_order
    )


def compare_weeks(
    stats: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    direction: Direction = "strength",
) -> DataFrame:
    """Compare each week's measures with the previous calendar week, omitting weeks whose previous week has no data.

    By default differences follow the *strength* of the quoted currency: they are previous minus current,
    so fewer pesos per dollar is an ``INCREASE``. With ``direction="rate"`` they follow the rate instead.
    """
    derived_cols = {
        "week_comparison_text": week_label("prev_first_week_day", "curr_first_week_day")
    }
    for name in _MEASURES:
        derived_cols[f"diff_{name}"] = _difference(
            f"prev_{name}", f"curr_{name}", direction
        )
        derived_cols[f"percentage_diff_{name}"] = percent_of(
            derived_cols[f"diff_{name}"], f"prev_{name}"
        )
    derived_cols["slope"] = slope_label(derived_cols["diff_last_val"])
    return (
        _with_previous_week(stats, keys, _MEASURES)
        .withColumnsRenamed(
            {name: f"curr_{name}" for name in ("first_week_day", *_MEASURES)}
        )
        .withColumns(derived_cols)
        .selectExpr(
            *keys,
            "week_comparison_text",
            "prev_first_week_day",
            "curr_first_week_day",
            *_COMPARISON_COLUMNS,
            "slope",
            "max_updated_at AS last_updated_run",
        )
    )


def weekly_comparison(
    versions: DataFrame, direction: Direction = "strength"
) -> DataFrame:
    """Build the full weekly comparison from all rate versions."""
    return compare_weeks(weekly_stats(pack_weeks(versions)), direction=direction)


def with_run_time(comparison: DataFrame, run_time: datetime) -> DataFrame:
    """Add the ``run_timestamp`` audit column, which records when a stored row was last written."""
    return comparison.withColumn("run_timestamp", timestamp_literal(run_time))


def weekly_report(comparison: DataFrame) -> DataFrame:
    """Format the weekly comparison for reporting by rounding the measures and dropping the audit columns."""
    rounded = comparison.withColumns(
        {name: round_measure(name) for name in _COMPARISON_COLUMNS}
    )
    return rounded.drop("last_updated_run", "run_timestamp")


def compare_months(rates: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compute each measure's percent change from the previous calendar month, positive when the rate rises."""
    stats = _aggregate_period_stats(
        rates, keys, month_start("rate_date").alias("curr_month"), "rate_date"
    )
    measure_cols = []
    for name in _MEASURES:
        change = percent_change(f"prev_{name}", name).alias(
            name.replace("val", "change_pct")
        )
        measure_cols += [col(name).alias(f"curr_{name}"), f"prev_{name}", change]
    joined = join_previous_period(
        stats, keys, "curr_month", "add_months(curr_month, -1)", _MEASURES
    )
    return joined.select(*keys, "curr_month", *measure_cols)


def with_weekly_close(weeks: DataFrame) -> DataFrame:
    """Unpack weeks into daily rates, each with its week's start date and closing rate."""
    daily_rates = unpack_weeks(
        weeks.withColumn("last_weekly_value", expr(_WEEKLY_CLOSE_EXPR))
    )
    return daily_rates.select(*RATE_KEY, "rate", "first_week_day", "last_weekly_value")


def get_consecutive_closes(versions: DataFrame) -> DataFrame:
    """Return each week's close (``last_val``) with the previous calendar week's close (``prev_last_val``).

    Closes are selected directly from all versions, which avoids deduplicating to one rate per day first.
    """
    weekly = versions.withColumn("first_week_day", week_start("rate_date"))
    closing_rows = first_per_group(
        weekly, [*SERIES_KEY, "first_week_day"], f"rate_date DESC, {NEWEST_FIRST}"
    )
    closes = closing_rows.select(
        *SERIES_KEY, "first_week_day", col("rate").alias("last_val")
    )
    return _with_previous_week(closes, SERIES_KEY, ["last_val"])


def rank_top_movers(closes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` pairs per feed and week by absolute percent change in close. Both closes must be positive."""
    percent_diff = percent_diff_values("prev_last_val", "last_val")
    rank_window = Window.partitionBy("process_name", "first_week_day").orderBy(
        F.abs(percent_diff).desc(), "base", "quote"
    )
    ranked = closes.filter("last_val > 0 AND prev_last_val > 0").select(
        "process_name",
        col("first_week_day").alias("curr_first_week_day"),
        row_number().over(rank_window).alias("place"),
        "base",
        "quote",
        "prev_last_val",
        col("last_val").alias("curr_last_val"),
        percent_diff.alias("percentage_diff_last_val"),
    )
    return ranked.filter(col("place") <= top_n)


def slope_streaks(closes: DataFrame) -> DataFrame:
    """Find runs of consecutive weeks with the same slope, with the starting and ending close of each run."""
    slopes = closes.withColumn(
        "slope", slope_label(diff_values("prev_last_val", "last_val"))
    )
    return find_constant_runs(
        slopes, SERIES_KEY, "first_week_day", DAYS_PER_WEEK, "slope", ["prev_last_val"]
    ).select(
        *SERIES_KEY,
        col("run_start.first_week_day").alias("first_week"),
        col("first_week_day").alias("last_week"),
        "slope",
        col("run_length").alias("n_weeks"),
        col("run_start.prev_last_val").alias("from_val"),
        col("last_val").alias("to_val"),
    )


def find_restated_closes(versions: DataFrame, reported_at: datetime) -> DataFrame:
    """Find weekly closes that differ from those computed from the versions known before ``reported_at``.

    ``cause`` is ``correction`` if the closing day's rate was revised, or ``late_day`` if late-arriving data moved
    the close to a later date.
    """
    cutoff = timestamp_literal(reported_at)
    closing_order = expr(_CLOSING_ORDER_EXPR)
    is_same_day = col("reported.rate_date") == col("current.rate_date")
    return (
        versions.withColumn("first_week_day", week_start("rate_date"))
        .filter(utc_midnight("first_week_day") < cutoff)
        .groupBy(*SERIES_KEY, "first_week_day")
        .agg(
            F.max(when(col("updated_at") < cutoff, closing_order)).alias("reported"),
            F.max(closing_order).alias("current"),
        )
        .filter("reported IS NOT NULL AND NOT reported.rate <=> current.rate")
        .select(
            *SERIES_KEY,
            "first_week_day",
            col("reported.rate_date").alias("reported_date"),
            col("reported.rate").alias("reported_close"),
            col("current.rate_date").alias("closing_date"),
            col("current.rate").alias("current_close"),
            when(is_same_day, "correction").otherwise("late_day").alias("cause"),
        )
    )


def _aggregate_period_stats(
    rates: DataFrame, keys: Sequence[str], period: Column, closing_order: str
) -> DataFrame:
    return rates.groupBy(*keys, period).agg(
        max_by("rate", expr(closing_order)).alias("last_val"),
        F.max("rate").alias("max_val"),
        avg("rate").alias("avg_val"),
        F.max("updated_at").alias("max_updated_at"),
    )


def _difference(previous: str, current: str, direction: Direction) -> Column:
    if direction == "strength":
        return diff_values(previous, current)
    if direction == "rate":
        return diff_values(current, previous)
    raise ValueError(f"direction must be 'strength' or 'rate', not {direction!r}")


def _with_previous_week(
    weeks: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return join_previous_period(
        weeks, keys, "first_week_day", f"first_week_day - {DAYS_PER_WEEK}", measures
    )
