"""Operational metrics for requests, fetches and loads."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.operators import monitoring
from ratemill.sources.tables import Location, read_table


def request_turnaround(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return completed and open request counts and turnaround times per feed and month."""
    return monitoring.request_turnaround(
        read_table(spark, inputs, "requests"), read_table(spark, inputs, "feeds")
    )


def failure_reasons(spark: SparkSession, inputs: Location) -> DataFrame:
    """Group the tracking table's error messages by failure reason and report how often a retry succeeded."""
    return monitoring.failure_reasons(read_table(spark, inputs, "date_tracking"))


def approx_arrival_delay(spark: SparkSession, inputs: Location) -> DataFrame:
    """Estimate the arrival delay of rates and corrections, to help set freshness thresholds."""
    return monitoring.compute_arrival_delay(read_table(spark, inputs, "rates"))


def approx_load_coverage(spark: SparkSession, inputs: Location) -> DataFrame:
    """Estimate the number of series and daily rates loaded each week, to reveal partial loads and restatements."""
    return monitoring.compute_load_coverage(read_table(spark, inputs, "rates"))
