"""Machine learning queries: trend fitting, forecasting, failure prediction and clustering."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from ratemill.operators import trends
from ratemill.operators.daily import daily_changes
from ratemill.operators.failure_risk import predict_failures
from ratemill.operators.periods import get_consecutive_closes
from ratemill.operators.replies import classify
from ratemill.queries import read_series_rates
from ratemill.sources.tables import Location, read_table

FIRST_FORECAST_WEEK = date(2025, 4, 7)
FIRST_PREDICTED_CALL = datetime(2025, 5, 1, tzinfo=UTC)

logger = logging.getLogger(__name__)


def fit_rate_trends(spark: SparkSession, inputs: Location) -> DataFrame:
    """Fit a trend per series and return its daily growth, goodness of fit and one-week projection."""
    return trends.fit_trends(read_series_rates(spark, inputs))


def forecast_weekly_close(
    spark: SparkSession, inputs: Location, first_week: date = FIRST_FORECAST_WEEK
) -> DataFrame:
    """Forecast closes for held-out weeks, logging the error of the model and of a naive last-close baseline."""
    forecasts = trends.forecast_closes(
        get_consecutive_closes(read_table(spark, inputs, "rates")), first_week
    )
    logger.info(
        "Median relative error over %s held-out weeks: %s for the model, %s for repeating the last close",
        *trends.compute_forecast_errors(forecasts).first(),
    )
    return forecasts


def predict_fetch_failure(
    spark: SparkSession, inputs: Location, first_call: datetime = FIRST_PREDICTED_CALL
) -> DataFrame:
    """Return the predicted failure probability and actual outcome of each held-out call."""
    classified = classify(read_table(spark, inputs, "api_responses"))
    return predict_failures(classified, read_table(spark, inputs, "feeds"), first_call)


def cluster_rate_regimes(spark: SparkSession, inputs: Location) -> DataFrame:
    """Cluster series into regimes, from pegged to floating, so each cluster can have its own thresholds."""
    return trends.cluster_regimes(
        trends.build_movement_profiles(daily_changes(read_series_rates(spark, inputs)))
    )
