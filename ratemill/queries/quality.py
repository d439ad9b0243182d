"""Data quality checks, profiling and reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratemill.currencies import WIDE_CURRENCIES, wide_column
from ratemill.operators import daily, ledger, quality, quotes, wide
from ratemill.plans import checks, models
from ratemill.queries import MAIN_CURRENCY, RUN_TIME, read_series_rates
from ratemill.sources.tables import Location, read_validated_table, read_table
from ratemill.sources.warehouse import Warehouse


def run_data_checks(
    spark: SparkSession, inputs: Location, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the declared checks on the wide source and the USD/MXN weekly comparison, and return the results."""
    return models.check_currency_models(
        Warehouse.temporary(spark, inputs), MAIN_CURRENCY, run_time
    ).results


def repeated_source_values(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the duplicate IDs and dates that violate the wide source's uniqueness checks."""
    return quality.find_uniqueness_violations(
        read_table(spark, inputs, "rates_wide"), checks.SOURCE_RULES
    )


def missing_source_values(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the feeds that violate the wide source's not-null checks, with their null row counts."""
    return quality.count_null_violations(
        read_table(spark, inputs, "rates_wide"), checks.SOURCE_RULES
    )


def source_freshness(
    spark: SparkSession, inputs: Location, now: datetime = RUN_TIME
) -> DataFrame:
    """Return each feed's data age and freshness status (pass, warn or error)."""
    tables = (
        read_table(spark, inputs, name) for name in ("rates", "rates_wide", "feeds")
    )
    return checks.source_freshness(*tables, now)


def quarantine_source_rows(spark: SparkSession, inputs: Location) -> DataFrame:
    """Quarantine wide source rows that fail validation, and return their keys and violated rules."""
    warehouse = Warehouse.temporary(spark, inputs)
    checks.quarantine_source_rows(warehouse)
    return (
        warehouse.quarantine("rates_wide")
        .read()
        .drop(*map(wide_column, WIDE_CURRENCIES))
    )


def profile_wide_columns(spark: SparkSession, inputs: Location) -> DataFrame:
    """Profile each currency column to identify empty, discontinued or implausible ones."""
    return wide.profile_columns(read_validated_table(spark, inputs, "rates_wide"))


def unlisted_currencies(spark: SparkSession, inputs: Location) -> DataFrame:
    """Find quoted or requested codes missing from ``currencies``, which the wide format would silently drop."""
    currencies = read_table(spark, inputs, "currencies")
    code_columns = {
        "rates": ["base", "quote"],
        "range_requests": ["base_currency", "target_currency"],
    }
    return quality.union_check_results(
        {
            name: quality.find_unknown_currency_codes(
                read_table(spark, inputs, name), code_columns[name], currencies
            )
            for name in code_columns
        }
    )


def payload_field_drift(spark: SparkSession, inputs: Location) -> DataFrame:
    """Report schema drift in the raw documents: observed fields and types, and when each was first and last seen."""
    return quotes.profile_schema_drift(read_table(spark, inputs, "raw_rates"))


def reconcile_ledger_raw(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the dates on which the ledger and the raw table are inconsistent."""
    raw = read_table(spark, inputs, "raw_rates")
    return ledger.reconcile_with_raw(read_table(spark, inputs, "extract_ledger"), raw)


def reconcile_wide_long(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the values that differ between the wide source and the long-format rates table."""
    return wide.find_rate_mismatches(
        read_validated_table(spark, inputs, "rates_wide"),
        read_table(spark, inputs, "rates"),
    )


def stale_rate_runs(spark: SparkSession, inputs: Location) -> DataFrame:
    """Find runs of consecutive identical rates from a feed, which freshness checks cannot detect."""
    return daily.find_stale_runs(read_series_rates(spark, inputs))
