"""Queries for the models built on the wide source and the incrementally refreshed weekly tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ratemill.operators import incremental, wide
from ratemill.operators.versions import get_latest_versions
from ratemill.plans import models, publishing, refresh
from ratemill.queries import MAIN_CURRENCY, RUN_TIME
from ratemill.sources.tables import Location, read_validated_table, read_table
from ratemill.sources.warehouse import Warehouse

# Initial build timestamp for incremental tables in dry runs.
FIRST_BUILD = datetime(2025, 7, 1, tzinfo=UTC)


def stage_rates(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the staging view: the wide source's declared columns, validated but not transformed."""
    return models.create_staging_view(Warehouse.temporary(spark, inputs))


def unpivot_rates(spark: SparkSession, inputs: Location) -> DataFrame:
    """Unpivot the wide source to long format, with one row per cell."""
    return wide.unpivot(read_validated_table(spark, inputs, "rates_wide"))


def pivot_rates(spark: SparkSession, inputs: Location) -> DataFrame:
    """Pivot the latest USD rates to the wide source's format for consumers that expect it."""
    return wide.pivot(get_latest_versions(read_table(spark, inputs, "rates")))


def run_models(
    spark: SparkSession, inputs: Location, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build and validate all models for all currencies, and return the weekly report."""
    return models.run_models(Warehouse.temporary(spark, inputs), run_time).report


def publish_fresh_models(
    spark: SparkSession, inputs: Location, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Publish models for feeds that are not stale; return each feed's freshness status and publication summary."""
    return publishing.publish_fresh_models(
        Warehouse.temporary(spark, inputs), run_time
    ).summary


def daily_change_usdmxn(spark: SparkSession, inputs: Location) -> DataFrame:
    """Build the USD/MXN day-over-day table directly from the wide source."""
    return models.build_currency_daily(
        Warehouse.temporary(spark, inputs), MAIN_CURRENCY
    )


def weekly_comparison_usdmxn(
    spark: SparkSession, inputs: Location, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the USD/MXN weekly comparison directly from the wide source."""
    return models.build_currency_weekly(
        Warehouse.temporary(spark, inputs), MAIN_CURRENCY, run_time
    )


def refresh_weekly_usdmxn(
    spark: SparkSession,
    inputs: Location,
    first_build: datetime = FIRST_BUILD,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the USD/MXN weekly comparison as of ``first_build``, refresh it incrementally, and return it."""
    warehouse = Warehouse.temporary(spark, inputs)
    models.build_currency_weekly(
        warehouse, MAIN_CURRENCY, first_build, until=first_build
    )
    return models.build_currency_weekly(warehouse, MAIN_CURRENCY, run_time)


def changed_since_watermark(
    spark: SparkSession, inputs: Location, first_build: datetime = FIRST_BUILD
) -> DataFrame:
    """Build the weekly table as of ``first_build`` and return the versions its next refresh would process."""
    warehouse = Warehouse.temporary(spark, inputs)
    refresh.rebuild_weekly(warehouse, first_build, until=first_build)
    watermark = incremental.get_high_watermark(warehouse.read("weekly_comparison"))
    return incremental.filter_changed_since(warehouse.read("rates"), watermark)


def refresh_weekly(
    spark: SparkSession,
    inputs: Location,
    first_build: datetime = FIRST_BUILD,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the weekly table as of ``first_build``, refresh it from its high watermark, and return it."""
    warehouse = Warehouse.temporary(spark, inputs)
    refresh.refresh_weekly(warehouse, first_build, until=first_build)
    refresh.refresh_weekly(warehouse, run_time)
    return warehouse.read("weekly_comparison")


def refresh_weekly_from_changes(spark: SparkSession, inputs: Location) -> DataFrame:
    """Build the weekly table, apply ``rate_updates``, and return the upserted rows."""
    warehouse = Warehouse.temporary(spark, inputs)
    refresh.rebuild_weekly(warehouse, FIRST_BUILD)
    refresh.apply_changes(
        warehouse, read_table(spark, inputs, "rate_updates"), RUN_TIME
    )
    weekly = warehouse.read("weekly_comparison")
    return weekly.filter(weekly.run_timestamp == RUN_TIME).drop("run_timestamp")


def append_new_columns(
    spark: SparkSession, inputs: Location, first_build: datetime = FIRST_BUILD
) -> DataFrame:
    """Build the weekly stats table, refresh it with two new measures, and return it with the evolved schema."""
    warehouse = Warehouse.temporary(spark, inputs)
    measures = ["last_val", "max_val", "avg_val"]
    refresh.refresh_weekly_stats(warehouse, measures, until=first_build)
    refresh.refresh_weekly_stats(
        warehouse, [*measures, "min_val", "n_days"], since=first_build
    )
    return warehouse.read("weekly_stats")
