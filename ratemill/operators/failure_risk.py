"""Predict the failure probability of API calls to improve fetch and retry scheduling."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    pmod,
    unix_date,
    weekday,
    when,
)

from ratemill.functions.dates import timestamp_literal, time_slot, utc_date
from ratemill.schemas import FAILED
from ratemill.scratch import materialize

_SATURDAY = 5
_HOURS_PER_BUCKET = 2
_N_HOUR_BUCKETS = 24 // _HOURS_PER_BUCKET
_RECENT_DAYS = 3

# Pseudo-counts for additive smoothing, which also provide the prior for a feed with no history.
_PRIOR_FAILURES, _PRIOR_SUCCESSES = 0.5, 2.0

_HISTORY_KEY = ["process_name", "for_weekend", "call_day"]
_HISTORY_FEATURES = ["feed_odds", "like_day_odds", "recent_odds"]


def predict_failures(
    classified_responses: DataFrame, feeds: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict ``p_failure`` for responses at or after ``train_before``, using logistic regression on earlier ones.

    Features use only information available before a call: its time of day, whether it requests a weekend date,
    the feed's rate limit, and the feed's failure history on previous days.
    """
    dataset = materialize(_with_features(classified_responses, feeds))
    dataset = dataset.withColumns(
        {"features": array_to_vector("features"), "label": col("failed").cast("double")}
    )
    train_df = dataset.filter(col("called_at") < timestamp_literal(train_before))
    test_df = dataset.filter(col("called_at") >= timestamp_literal(train_before))

    n_calls, n_failed = train_df.agg(count("*"), count_if("failed")).first()
    if 0 < n_failed < n_calls:
        test_df = (
            LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)
            .fit(train_df)
            .transform(test_df)
        )
        p_failure = vector_to_array(col("probability"))[1]
    else:
        p_failure = lit(
            (n_failed + _PRIOR_FAILURES)
            / (n_calls + _PRIOR_FAILURES + _PRIOR_SUCCESSES)
        )
    return test_df.select("response_id", "failed", p_failure.alias("p_failure"))


def _with_features(classified_responses: DataFrame, feeds: DataFrame) -> DataFrame:
    calls = materialize(
        classified_responses.select(
            "response_id",
            "process_name",
            "called_at",
            unix_date(utc_date("called_at")).alias("call_day"),
            (weekday("extract_date") >= _SATURDAY).alias("for_weekend"),
            (col("status") == FAILED).alias("failed"),
        )
    )
    hour_bucket = pmod(
        time_slot("called_at", _HOURS_PER_BUCKET * 3600), lit(_N_HOUR_BUCKETS)
    )
    rate_limit = col("calls_per_minute")
    features = [
        *_HISTORY_FEATURES,
        col("for_weekend").cast("double"),
        when(col("for_weekend"), col("like_day_odds")).otherwise(0.0),
        when(rate_limit > 0, 1 / rate_limit).otherwise(0.0),
        *[(hour_bucket == bucket).cast("double") for bucket in range(_N_HOUR_BUCKETS)],
    ]
    return (
        calls.join(_compute_feed_history(calls), _HISTORY_KEY)
        .join(feeds, "process_name", "left")
        .select(
            "response_id", "called_at", "failed", array(*features).alias("features")
        )
    )


def _compute_feed_history(calls: DataFrame) -> DataFrame:
    """Compute the log odds of failure over previous days. Pre-aggregating by day keeps a busy feed's window small."""

    def log_odds(keys: Sequence[str], range_start: int) -> Column:
        window = (
            Window.partitionBy(*keys).orderBy("call_day").rangeBetween(range_start, -1)
        )
        failures, successes = (
            coalesce(F.sum(name).over(window), lit(0)) for name in ("n_failed", "n_ok")
        )
        return log((failures + _PRIOR_FAILURES) / (successes + _PRIOR_SUCCESSES))

    daily_counts = calls.groupBy(*_HISTORY_KEY).agg(
        count_if("failed").alias("n_failed"), count_if(~col("failed")).alias("n_ok")
    )
    return daily_counts.select(
        *_HISTORY_KEY,
        log_odds(["process_name"], Window.unboundedPreceding).alias("feed_odds"),
        log_odds(["process_name"], -_RECENT_DAYS).alias("recent_odds"),
        log_odds(["process_name", "for_weekend"], Window.unboundedPreceding).alias(
            "like_day_odds"
        ),
    )
