"""Cross-feed and cross-currency rate analysis, and currency conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratemill.currencies import USD
from ratemill.operators import conversion, market
from ratemill.operators.correlations import correlate_series
from ratemill.operators.daily import daily_changes
from ratemill.operators.triangulation import triangulate
from ratemill.queries import MAIN_CURRENCY, MAIN_FEED, read_series_rates
from ratemill.sources.tables import Location, read_table


def consensus_rates(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute the consensus rate and the spread across feeds for each pair and day."""
    return market.compute_consensus(read_table(spark, inputs, "rates"))


def off_market_rates(spark: SparkSession, inputs: Location) -> DataFrame:
    """Find outliers relative to other feeds' rates for the same pair and day, such as misplaced decimal points."""
    return market.find_off_market_rates(read_table(spark, inputs, "rates"))


def approx_change_quantiles(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute approximate quantiles of each pair's daily change across all feeds and dates."""
    return market.compute_change_quantiles(
        daily_changes(read_series_rates(spark, inputs))
    )


def currency_correlations(spark: SparkSession, inputs: Location) -> DataFrame:
    """Compute pairwise correlations of daily changes between the currencies of each feed."""
    return correlate_series(daily_changes(read_series_rates(spark, inputs)))


def triangulate_usd_rates(spark: SparkSession, inputs: Location) -> DataFrame:
    """Derive a USD rate for every currency reachable through a provider's feeds, using the shortest path of pairs."""
    triangulated = triangulate(
        read_table(spark, inputs, "rates"), read_table(spark, inputs, "feeds"), USD
    )
    return triangulated.withColumnRenamed("rate", "usd_rate")


def convert_event_values(
    spark: SparkSession,
    inputs: Location,
    process_name: str = MAIN_FEED,
    currency: str = MAIN_CURRENCY,
) -> DataFrame:
    """Convert each event's USD amount to ``currency`` using the rate known as of the event time."""
    series_key = {
        "process_name": lit(process_name),
        "base": lit(USD),
        "quote": lit(currency),
    }
    versions = read_table(spark, inputs, "rates")
    for name, value in series_key.items():
        versions = versions.filter(col(name) == value)
    events = read_table(spark, inputs, "events").withColumns(series_key)
    return conversion.with_as_of_rate(events, versions, "ts").select(
        "event_id",
        col("value").alias("value_usd"),
        "rate_date",
        "updated_at",
        "rate",
        (col("value") * col("rate")).alias(f"value_{currency.lower()}"),
    )
