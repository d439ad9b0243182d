"""Publish results to a stable location for downstream consumers."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ratemill.operators import periods, quality, wide
from ratemill.operators.merge import semi_join_batch
from ratemill.operators.quality import FreshnessThresholds
from ratemill.plans.checks import WIDE_SOURCE_FRESHNESS
from ratemill.scratch import staged
from ratemill.session import run_concurrently
from ratemill.sources.stored import StoredTable
from ratemill.sources.warehouse import Warehouse


def publish(df: DataFrame, target: str) -> None:
    """Replace the contents of ``target``. Data is written to a new subfolder, so existing readers are unaffected."""
    StoredTable(df.sparkSession, target).replace(df)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    return StoredTable(spark, target).read()


@dataclass(frozen=True)
class Publication:
    """Per-feed ``freshness`` status and published row counts, and whether the run as a whole passed."""

    summary: DataFrame
    passed: bool


def publish_fresh_models(
    warehouse: Warehouse,
    run_time: datetime,
    target: str | None = None,
    limits: FreshnessThresholds = WIDE_SOURCE_FRESHNESS,
) -> Publication:
    """Publish the daily changes and the weekly report for the wide source, excluding stale feeds.

    Output is written to ``daily_change`` and ``weekly_report`` under ``target``, which defaults to the warehouse's
    ``published`` folder. A stale feed fails the run, while a freshness warning does not.
    """
    spark = warehouse.spark
    source_df = warehouse.read("rates_wide")
    daily_path, weekly_path = (
        f"{target or f'{warehouse.root}/published'}/{name}"
        for name in ("daily_change", "weekly_report")
    )
    warehouse.table("freshness").replace(quality.freshness(source_df, run_time, limits))
    freshness_df = warehouse.read("freshness")

    fresh_rates = semi_join_batch(
        source_df, freshness_df.filter(col("status") != quality.STALE), ["process_name"]
    )
    with staged(wide.get_latest_daily_rows(fresh_rates)) as daily_rates:
        repartitioned = daily_rates.repartition(
            wide.estimate_partition_count(daily_rates), "process_name"
        )
        run_concurrently(
            spark,
            lambda: publish(wide.day_over_day(repartitioned), daily_path),
            lambda: publish(
                periods.weekly_report(wide.weekly_comparison(repartitioned)),
                weekly_path,
            ),
        )

    daily_stats = (
        read_published(spark, daily_path)
        .groupBy("process_name")
        .agg(count("*").alias("daily_rows"))
    )
    weekly_aggs = [
        count("*").alias("weekly_rows"),
        F.max("curr_first_week_day").alias("latest_week"),
    ]
    weekly_stats = (
        read_published(spark, weekly_path).groupBy("process_name").agg(*weekly_aggs)
    )
    passed = quality.all_fresh(freshness_df)
    summary = (
        freshness_df.select("process_name", col("status").alias("freshness"))
        .join(daily_stats, "process_name", "left")
        .join(weekly_stats, "process_name", "left")
        .fillna(0, ["daily_rows", "weekly_rows"])
        .withColumn("run_failed", lit(not passed))
    )
    return Publication(summary, passed)
