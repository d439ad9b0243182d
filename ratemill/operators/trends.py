"""Models for rate series: trend fitting, weekly close forecasting and regime clustering."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    hypot,
    lag,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    regr_r2,
    regr_slope,
    stddev_pop,
    struct,
    unix_date,
    when,
)

from ratemill.operators.skew import aggregate_with_median
from ratemill.schemas import SERIES_KEY
from ratemill.scratch import materialize

_FORECAST_FEATURES = ["last_return", "return_before", "drift"]

# Priors for series with little history: a 1% weekly move, and zero drift over the previous quarter.
_PRIOR_MOVE, _PRIOR_WEEKS = 0.01, 12

_REGIME_FEATURES = ["flat_share", "move_size"]
_KMEANS_STARTS = 20


def fit_trends(rates: DataFrame, min_days: int = 3, horizon_days: int = 7) -> DataFrame:
    """Fit a log-linear least-squares trend to each series' positive rates and project it ``horizon_days`` ahead."""
    epoch_day = unix_date("rate_date")
    log_rate = log("rate")
    is_constant = F.min("rate") == F.max("rate")
    slope = regr_slope(log_rate, epoch_day)
    projected = exp(
        avg(log_rate) + slope * (F.max(epoch_day) + horizon_days - avg(epoch_day))
    )
    trends = (
        rates.filter("rate > 0")
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_days"),
            F.max("rate_date").alias("last_date"),
            when(is_constant, 0.0).otherwise(slope).alias("daily_trend"),
            when(~is_constant, least(regr_r2(log_rate, epoch_day), lit(1.0))).alias(
                "r_squared"
            ),
            when(is_constant, F.max("rate"))
            .otherwise(projected)
            .alias("projected_rate"),
        )
    )
    return trends.filter(col("n_days") >= min_days)


def forecast_closes(
    closes: DataFrame, first_test_week: date, max_return: float = 0.25
) -> DataFrame:
    """Forecast each positive close from ``first_test_week`` onwards, using a model trained on earlier weeks.

    A single linear model for all series predicts a week's log return from the series' earlier returns. Errors
    are scaled by each series' typical move, so that volatile series do not dominate the fit, and there is no
    intercept, so that a pegged rate is forecast as constant. The model is used only if it beats the naive
    last-close baseline on the training weeks.

    A weekly log return beyond ``max_return`` is far more likely a misplaced decimal or an inverted quote than a
    real move, so it is set to zero in both training and forecasts. Pass ``math.inf`` to disable this.
    """
    features = materialize(_build_forecast_features(closes, max_return))
    training = features.filter(col("first_week_day") < first_test_week)
    prediction = col("prev_close")
    if not training.filter("drift != 0 AND log_return != 0").isEmpty():
        estimator = LinearRegression(
            labelCol="log_return", weightCol="weight", fitIntercept=False, regParam=1e-8
        )
        model = estimator.fit(
            training.withColumn("features", array_to_vector(array(*_FORECAST_FEATURES)))
        )
        coefficients = zip(
            _FORECAST_FEATURES, model.coefficients.toArray().tolist(), strict=True
        )
        expected_return = sum(
            col(name) * coefficient for name, coefficient in coefficients
        )
        model_prediction = prediction * exp(
            _zero_outlier_returns(expected_return, max_return)
        )
        errors = compute_forecast_errors(
            training.withColumn("predicted_close", model_prediction)
        ).first()
        if errors.model_error < errors.last_close_error:
            prediction = model_prediction
    return features.filter(col("first_week_day") >= first_test_week).select(
        *SERIES_KEY,
        "first_week_day",
        "prev_close",
        "actual_close",
        prediction.alias("predicted_close"),
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the median relative error of the forecasts and of the naive last-close baseline."""

    def median_error(prediction_col: str) -> Column:
        return percentile_approx(
            F.abs(col(prediction_col) / col("actual_close") - 1), 0.5
        )

    return forecasts.agg(
        count("*").alias("n_cases"),
        median_error("predicted_close").alias("model_error"),
        median_error("prev_close").alias("last_close_error"),
    )


def build_movement_profiles(changes: DataFrame, min_changes: int = 10) -> DataFrame:
    """Compute each series' share of unchanged days and its log-scaled median absolute change."""
    abs_changes = changes.withColumn("move", F.abs("change_pct"))
    aggs = [
        count("*").alias("n_changes"),
        (count_if(col("move") == 0) / count("*")).alias("flat_share"),
    ]
    profiles = aggregate_with_median(abs_changes, SERIES_KEY, "move", aggs).filter(
        col("n_changes") >= min_changes
    )
    return profiles.select(
        *SERIES_KEY, "n_changes", "flat_share", log1p("median").alias("move_size")
    )


def cluster_regimes(profiles: DataFrame, n_regimes: int = 4) -> DataFrame:
    """Add ``cluster``, the k-means cluster of each movement profile, numbered from least to most volatile."""
    profiles = materialize(profiles)
    centroids = sorted(
        _fit_regime_centroids(profiles, n_regimes),
        key=lambda centroid: (centroid[1], -centroid[0]),
    )
    distances = [
        struct(
            hypot(col("flat_share") - flat, col("move_size") - move),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, (flat, move) in enumerate(centroids)
    ]
    nearest_cluster = (
        array_min(array(*distances))["cluster"] if centroids else lit(None).cast("int")
    )
    return profiles.withColumn("cluster", nearest_cluster)


def _build_forecast_features(closes: DataFrame, max_return: float) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("first_week_day")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    n_preceding = count("*").over(preceding_window)

    def sum_preceding(value: Column) -> Column:
        return coalesce(F.sum(value).over(preceding_window), lit(0.0))

    mean_abs_return = (sum_preceding(F.abs("log_return")) + _PRIOR_MOVE) / (
        n_preceding + 1
    )
    return (
        closes.filter("last_val > 0 AND prev_last_val > 0")
        .withColumnsRenamed({"prev_last_val": "prev_close", "last_val": "actual_close"})
        .withColumn(
            "log_return",
            _zero_outlier_returns(log("actual_close") - log("prev_close"), max_return),
        )
        .withColumns(
            {
                "last_return": lag("log_return", 1, 0.0).over(series_window),
                "return_before": lag("log_return", 2, 0.0).over(series_window),
                "drift": sum_preceding(col("log_return"))
                / (n_preceding + _PRIOR_WEEKS),
                "weight": F.pow(mean_abs_return, -2.0),
            }
        )
    )


def _zero_outlier_returns(log_return: Column, max_return: float) -> Column:
    return when(F.abs(log_return) <= max_return, log_return).otherwise(0.0)


def _fit_regime_centroids(
    profiles: DataFrame, n_regimes: int
) -> list[tuple[float, float]]:
    """Fit k-means to the distinct profiles, weighted by series count, retrying with a new seed on empty clusters."""
    points = materialize(profiles.groupBy(*_REGIME_FEATURES).count())
    n_points, spread = points.agg(
        count("*"), hypot(*map(stddev_pop, _REGIME_FEATURES))
    ).first()
    if n_points <= n_regimes:
        return [tuple(point) for point in points.select(*_REGIME_FEATURES).collect()]
    vectors = points.withColumn("features", array_to_vector(array(*_REGIME_FEATURES)))
    for seed in range(_KMEANS_STARTS):
        estimator = KMeans(
            k=n_regimes, weightCol="count", maxIter=300, tol=spread * 1e-4, seed=seed
        )
        model = estimator.setInitMode("random" if seed else "k-means||").fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_regimes:
            return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    raise RuntimeError(
        f"k-means left a cluster empty in each of {_KMEANS_STARTS} starts"
    )
