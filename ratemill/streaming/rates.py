"""Streaming jobs that incrementally update the daily, weekly and latest-quote tables from a stream of rates."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import DataStreamWriter

from ratemill.operators.daily import day_over_day
from ratemill.operators.incremental import recompute_daily_rows, get_changed_weeks
from ratemill.operators.versions import partition_rates_by_series
from ratemill.plans.rates import merge_versions, quarantine_null_keys
from ratemill.plans.refresh import apply_changes
from ratemill.schemas import RATE_KEY, SERIES_KEY
from ratemill.scratch import staged
from ratemill.session import run_concurrently
from ratemill.sources.warehouse import Warehouse
from ratemill.streaming.runner import for_each_batch


def refresh_weekly(warehouse: Warehouse, updates: DataFrame) -> DataStreamWriter:
    """Merge each batch into ``rates`` and refresh the weekly comparison for the affected and following weeks."""
    return for_each_batch(
        warehouse,
        "weekly_refresh",
        updates,
        lambda batch_df, _: apply_changes(warehouse, batch_df, datetime.now(UTC)),
    )


def refresh_daily(warehouse: Warehouse, updates: DataFrame) -> DataStreamWriter:
    """Merge each batch into ``rates`` and refresh ``daily_change`` for the affected and following days.

    The first batch builds ``daily_change`` from the full rates table, including previously stored rows.
    """
    rates_table = warehouse.table("rates")
    daily_table = warehouse.table("daily_change")

    def upsert_affected_days(changes_df: DataFrame) -> None:
        with staged(get_changed_weeks(changes_df)) as weeks_df:
            daily_table.upsert(
                recompute_daily_rows(rates_table.read(), changes_df, weeks_df), RATE_KEY
            )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        valid_df = quarantine_null_keys(warehouse, batch_df)
        if daily_table.exists():
            run_concurrently(
                warehouse.spark,
                lambda: merge_versions(rates_table, valid_df),
                lambda: upsert_affected_days(valid_df),
            )
        else:
            merge_versions(rates_table, valid_df)
            daily_table.replace(
                day_over_day(partition_rates_by_series(rates_table.read()))
            )

    return for_each_batch(warehouse, "daily_refresh", updates, process_batch)


def latest_quotes(warehouse: Warehouse, versions: DataFrame) -> DataStreamWriter:
    """Maintain ``latest_quotes``: the latest positive rate, last update time and row count for each series.

    Counts are held in the streaming state and written as running totals, so a replayed batch is not double-counted.
    """
    valid_quote = when(col("rate") > 0, struct("rate_date", "updated_at", "rate"))
    latest_df = (
        versions.groupBy(*SERIES_KEY)
        .agg(
            F.max(valid_quote).alias("newest"),
            F.max("updated_at").alias("last_heard"),
            count("*").alias("n_rows"),
        )
        .select(
            *SERIES_KEY,
            "newest.rate_date",
            "newest.rate",
            "newest.updated_at",
            "last_heard",
            "n_rows"
        )
    )
    table = warehouse.table("latest_quotes")
    writer = for_each_batch(
        warehouse,
        "latest_quotes",
        latest_df,
        lambda df, _: table.upsert(df, SERIES_KEY),
    )
    return writer.outputMode("update")
