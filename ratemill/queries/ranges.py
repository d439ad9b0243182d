"""Queries for currency-pair date range requests and backfills."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratemill.operators import ranges
from ratemill.plans import ranges as jobs
from ratemill.queries import RUN_TIME, build_recorded_source
from ratemill.sources.tables import Location, read_table
from ratemill.sources.warehouse import Warehouse


def expand_date_ranges(spark: SparkSession, inputs: Location) -> DataFrame:
    """Explode pending range requests into one work item per day, quarantining invalid requests."""
    pending = ranges.filter_pending_requests(_read_range_requests(spark, inputs))
    jobs.quarantine_invalid_requests(Warehouse.temporary(spark), pending)
    return ranges.explode_request_days(pending)


def merge_request_ranges(spark: SparkSession, inputs: Location) -> DataFrame:
    """Merge each pair's pending requests into the fewest date ranges, so no day is requested twice."""
    return ranges.merge_overlapping_ranges(
        ranges.filter_pending_requests(_read_range_requests(spark, inputs))
    )


def requested_pair_rates(spark: SparkSession, inputs: Location) -> DataFrame:
    """Look up the daily rates for each request, including the days that are still missing."""
    return ranges.lookup_pair_rates(
        _read_range_requests(spark, inputs), read_table(spark, inputs, "rates")
    )


def requested_cross_rates(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute the requested rates for any pair, including inverse and cross pairs, via the feed's base currency."""
    feeds = read_table(spark, inputs, "feeds")
    return ranges.compute_cross_rates(
        _read_range_requests(spark, inputs), feeds, read_table(spark, inputs, "rates")
    )


def requested_range_summary(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the opening, closing, maximum and average rate and the data coverage of each requested range."""
    return ranges.summarize_ranges(
        _read_range_requests(spark, inputs), read_table(spark, inputs, "rates")
    )


def run_range_requests(
    spark: SparkSession, inputs: Location, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Process the pending range requests and return each request's status and day counts by outcome."""
    return jobs.run_range_requests(
        Warehouse.temporary(spark, inputs),
        build_recorded_source(spark, inputs),
        run_time,
    )


def request_date_tracking(
    spark: SparkSession, inputs: Location, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Process the pending range requests through the tracking stage and return the tracking table."""
    warehouse = Warehouse.temporary(spark, inputs)
    jobs.RangeRun(warehouse, build_recorded_source(spark, inputs), run_time).run(
        stop_after="tracking"
    )
    return warehouse.read("date_tracking")


def plan_backfill(
    spark: SparkSession, inputs: Location, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Create a request for each gap in a configured pair's history and return the missing date ranges."""
    return jobs.plan_backfill(Warehouse.temporary(spark, inputs), run_time)


def run_backfill(
    spark: SparkSession, inputs: Location, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Backfill the missing days for every configured pair and return the inserted rates."""
    return jobs.run_backfill(
        Warehouse.temporary(spark, inputs),
        build_recorded_source(spark, inputs),
        run_time,
    )


def _read_range_requests(spark: SparkSession, inputs: Location) -> DataFrame:
    return read_table(spark, inputs, "range_requests")
