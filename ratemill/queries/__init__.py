"""Predefined reports and dry runs. Each takes a Spark session and the location of the input tables.

A report is a plain query. A dry run executes a real job in a temporary warehouse, using recorded API
responses as its source, and returns what the job wrote. The input tables are never modified.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ratemill.operators.versions import partition_rates_by_series
from ratemill.sources.api import RecordedSource
from ratemill.sources.tables import Location, read_table

# Default daily run timestamp for queries.
RUN_TIME = datetime(2025, 7, 16, tzinfo=UTC)

# Defaults for single-feed and single-currency queries.
MAIN_FEED = "usd_history"
MAIN_CURRENCY = "MXN"


def build_recorded_source(spark: SparkSession, inputs: Location) -> RecordedSource:
    return RecordedSource(read_table(spark, inputs, "api_responses"))


def read_series_rates(spark: SparkSession, inputs: Location) -> DataFrame:
    """Read the latest version of each rate, partitioned by series."""
    return partition_rates_by_series(read_table(spark, inputs, "rates"))
