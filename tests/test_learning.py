"""Tests that evaluate the ML models on held-out rows and check for target leakage."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ratemill.operators import trends
from ratemill.operators.failure_risk import predict_failures
from ratemill.operators.periods import get_consecutive_closes
from ratemill.operators.replies import classify
from ratemill.queries import learning
from ratemill.queries.statements import build_statement
from ratemill.schemas import SERIES_KEY
from ratemill.sources.tables import read_table
from tests.builders import assert_same_rows, day, moment, rows_of
from tests.comparison import assert_matches_sql


def test_every_holdout_week_has_positive_forecast(spark, inputs):
    forecasts = learning.forecast_weekly_close(spark, inputs)
    expected_sql = f"""
        SELECT process_name, base, quote, curr_first_week_day AS first_week_day,
               prev_last_val AS prev_close, curr_last_val AS actual_close
        FROM ({build_statement("week_over_week")})
        WHERE prev_close > 0 AND actual_close > 0 AND first_week_day >= DATE '2025-04-07'
    """
    assert_matches_sql(forecasts.drop("predicted_close"), inputs, expected_sql)
    assert all(
        0 < close < math.inf for (close,) in rows_of(forecasts, "predicted_close")
    )


def test_forecast_error_is_near_or_below_last_close_baseline(spark, sample):
    forecasts = learning.forecast_weekly_close(spark, sample)
    previous, actual, predicted = np.array(
        rows_of(forecasts, "prev_close", "actual_close", "predicted_close")
    ).T
    model_error, baseline_error = (
        np.median(abs(estimate / actual - 1)) for estimate in (predicted, previous)
    )
    assert model_error <= 1.1 * baseline_error
    metrics = trends.compute_forecast_errors(forecasts).first()
    assert tuple(metrics) == pytest.approx(
        (len(actual), model_error, baseline_error), rel=0.01
    )


def test_forecast_does_not_leak_current_or_future_weeks(spark, sample):
    monday = day("2025-05-05")
    versions = read_table(spark, sample, "rates")
    perturbed = versions.withColumn(
        "rate", versions.rate * when(versions.rate_date >= monday, 1.1).otherwise(1.0)
    )
    forecasts = [
        trends.forecast_closes(
            get_consecutive_closes(rates), learning.FIRST_FORECAST_WEEK
        )
        .filter(col("first_week_day") <= monday)
        .select(*SERIES_KEY, "first_week_day", "predicted_close")
        for rates in (versions, perturbed)
    ]
    assert_same_rows(*forecasts)


def test_forecast_falls_back_to_last_close_without_training_data(spark, hostile):
    forecasts = trends.forecast_closes(
        get_consecutive_closes(read_table(spark, hostile, "rates")), day("1900-01-01")
    )
    assert (
        rows_of(forecasts, "predicted_close") == rows_of(forecasts, "prev_close") != []
    )


def test_every_holdout_call_has_failure_probability(spark, inputs):
    predictions = learning.predict_fetch_failure(spark, inputs)
    expected_sql = f"""
        SELECT response_id, reason <> 'ok' AS failed FROM ({build_statement("classified_replies")})
        WHERE called_at >= TIMESTAMPTZ '2025-05-01 00:00:00+00'
    """
    assert_matches_sql(predictions.drop("p_failure"), inputs, expected_sql)
    assert all(
        0 <= probability <= 1 for (probability,) in rows_of(predictions, "p_failure")
    )


def test_failure_model_meets_minimum_auc(spark, sample):
    failed, probability = np.array(
        rows_of(learning.predict_fetch_failure(spark, sample), "failed", "p_failure")
    ).T
    auc = (
        np.sign(probability[failed == 1, None] - probability[None, failed == 0]).mean()
        + 1
    ) / 2
    assert auc >= 0.7


def test_failure_prediction_does_not_leak_current_or_future_outcomes(spark, sample):
    responses = classify(read_table(spark, sample, "api_responses"))
    feeds = read_table(spark, sample, "feeds")
    target_call = (
        responses.filter("called_at >= '2025-06-02' AND status = 'Completed'")
        .orderBy("called_at")
        .first()
    )
    is_at_or_after_target = responses.called_at >= target_call.called_at
    perturbed = responses.withColumn(
        "status", when(is_at_or_after_target, "Failed").otherwise(responses.status)
    )
    original_scores, perturbed_scores = (
        dict(
            rows_of(
                predict_failures(df, feeds, learning.FIRST_PREDICTED_CALL),
                "response_id",
                "p_failure",
            )
        )
        for df in (responses, perturbed)
    )
    assert perturbed_scores[target_call.response_id] == pytest.approx(
        original_scores[target_call.response_id]
    )


def test_failure_probability_falls_back_to_prior_without_training_data(spark, hostile):
    responses = classify(read_table(spark, hostile, "api_responses"))
    feeds = read_table(spark, hostile, "feeds")
    assert rows_of(
        predict_failures(responses, feeds, moment("1900-01-01"))
        .select("p_failure")
        .distinct()
    ) == [(0.2,)]


def test_regime_features_match_reference_sql(spark, inputs):
    expected_sql = f"""
        SELECT process_name, base, quote, count(*) AS n_changes, avg((change_pct = 0)::INT) AS flat_share,
               ln(1 + median(abs(change_pct))) AS move_size
        FROM ({build_statement("daily_changes")})
        GROUP BY ALL
        HAVING n_changes >= 10
    """
    assert_matches_sql(
        learning.cluster_rate_regimes(spark, inputs).drop("cluster"),
        inputs,
        expected_sql,
    )


def test_series_are_assigned_to_nearest_centroid(spark, sample):
    rows = np.array(
        rows_of(
            learning.cluster_rate_regimes(spark, sample),
            "flat_share",
            "move_size",
            "cluster",
        )
    )
    points, clusters = rows[:, :2], rows[:, 2]
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == clusters).mean() >= 0.99


@pytest.mark.parametrize("n_points", [0, 1, 4, 5])
def test_uses_as_many_clusters_as_distinct_points_allow(spark, n_points):
    points = [
        (0.5, i / 10) for i in range(n_points) for _ in range(500 if i == 0 else 2)
    ]
    regimes = trends.cluster_regimes(
        spark.createDataFrame(points, "flat_share double, move_size double")
    )
    assignments = rows_of(regimes.distinct())
    assert len(assignments) == n_points
    assert {cluster for *_, cluster in assignments} == set(range(min(4, n_points)))
