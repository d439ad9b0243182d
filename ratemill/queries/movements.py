"""Day-over-day, week-over-week and month-over-month rate changes."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.operators import daily, periods
from ratemill.operators.versions import pack_weeks
from ratemill.queries import read_series_rates
from ratemill.sources.tables import Location, read_table


def day_over_day(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute each series' percent change from the previous calendar day."""
    return daily.day_over_day(read_series_rates(spark, inputs)).drop("last_update")


def weekly_last_value(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return each daily rate with the closing rate of its week."""
    return periods.with_weekly_close(pack_weeks(read_table(spark, inputs, "rates")))


def weekly_stats(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute the closing, maximum and average rate per series and week."""
    return periods.weekly_stats(pack_weeks(read_table(spark, inputs, "rates"))).drop(
        "min_val"
    )


def week_over_week(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the unrounded weekly comparison for each series, with each week's latest update timestamp."""
    return periods.weekly_comparison(read_table(spark, inputs, "rates"))


def weekly_report(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return week-over-week changes in each series' closing, maximum and average rate, rounded for display."""
    return periods.weekly_report(week_over_week(spark, inputs))


def month_over_month(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compare each series' rates by calendar month; a positive change means the rate increased."""
    return periods.compare_months(read_series_rates(spark, inputs))


def top_weekly_movers(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the five pairs with the largest change in closing rate per feed and week."""
    return periods.rank_top_movers(
        periods.get_consecutive_closes(read_table(spark, inputs, "rates"))
    )


def slope_streaks(spark: SparkSession, inputs: Location) -> DataFrame:
    """Count the consecutive weeks in which each series moved in the same direction."""
    return periods.slope_streaks(
        periods.get_consecutive_closes(read_table(spark, inputs, "rates"))
    )


def rolling_volatility(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute each series' volatility over a trailing 30-day window."""
    return daily.rolling_volatility(
        daily.daily_changes(read_series_rates(spark, inputs))
    )


def fill_rate_calendar(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return a rate for every calendar day, forward-filling the last valid rate over weekends and gaps."""
    return daily.forward_fill_rates(read_series_rates(spark, inputs))
