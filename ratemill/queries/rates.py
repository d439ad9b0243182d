"""Queries for parsing raw documents into rates, tracking rate versions and merging updates."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ratemill.operators import lineage, periods, quotes, versions
from ratemill.plans import retention
from ratemill.plans.load import quarantine_quotes
from ratemill.plans.rates import (
    consolidate_and_upsert,
    insert_new_rates,
    quarantine_null_keys,
)
from ratemill.queries import RUN_TIME
from ratemill.schemas import RATES
from ratemill.sources.tables import Location, read_table
from ratemill.sources.warehouse import Warehouse

EARLIER_REPORT = datetime(2025, 6, 2, tzinfo=UTC)


def parse_quotes(spark: SparkSession, inputs: Location) -> DataFrame:
    """Parse the raw documents into one rate per valid quote, with its source file."""
    return quotes.get_accepted_quotes(
        quotes.explode_quotes(read_table(spark, inputs, "raw_rates"))
    )


def reject_bad_quotes(spark: SparkSession, inputs: Location) -> DataFrame:
    """Quarantine invalid raw documents and quotes, and return them with their rejection reasons."""
    warehouse = Warehouse.temporary(spark)
    quarantine_quotes(
        warehouse, quotes.explode_quotes(read_table(spark, inputs, "raw_rates"))
    )
    return warehouse.quarantine("quotes").read().drop("data")


def latest_rate_per_date(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the latest rate and the version count for each series and date."""
    return versions.get_latest_with_counts(read_table(spark, inputs, "rates"))


def rate_revision_history(spark: SparkSession, inputs: Location) -> DataFrame:
    """Return the revision history of each daily rate, with the validity interval of each value."""
    return versions.build_revision_history(read_table(spark, inputs, "rates"))


def weekly_restatements(
    spark: SparkSession, inputs: Location, reported_at: datetime = EARLIER_REPORT
) -> DataFrame:
    """Return the weekly closes restated by late-arriving rows or corrections since ``reported_at``."""
    return periods.find_restated_closes(read_table(spark, inputs, "rates"), reported_at)


def merge_upsert(spark: SparkSession, inputs: Location) -> DataFrame:
    """Upsert ``rate_updates`` into the rates table and return it with the merge action for each key."""
    warehouse = Warehouse.temporary(spark, inputs)
    batch = quarantine_null_keys(warehouse, read_table(spark, inputs, "rate_updates"))
    return consolidate_and_upsert(warehouse.table("rates"), batch)


def insert_missing_rates(spark: SparkSession, inputs: Location) -> DataFrame:
    """Insert the ``rate_updates`` rows whose key is not yet in the rates table, and return the inserted rows."""
    warehouse = Warehouse.temporary(spark, inputs)
    batch = quarantine_null_keys(warehouse, read_table(spark, inputs, "rate_updates"))
    return insert_new_rates(warehouse.table("rates"), batch)


def archive_old_versions(
    spark: SparkSession, inputs: Location, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Archive versions superseded before the retention window; return all versions, labeled with their table."""
    warehouse = Warehouse.temporary(spark, inputs)
    archived = retention.archive_old_versions(warehouse, run_time).read()
    retained = warehouse.read("rates").selectExpr(*RATES.names, "'rates' AS stored_in")
    return retained.union(archived.selectExpr(*RATES.names, "'archive' AS stored_in"))


def trace_rate_lineage(spark: SparkSession, inputs: Location) -> DataFrame:
    """Trace the latest version of each rate back to its raw documents and the request that fetched its date."""
    return lineage.trace_rates(
        *(
            read_table(spark, inputs, name)
            for name in ("rates", "raw_rates", "extract_ledger")
        )
    )
