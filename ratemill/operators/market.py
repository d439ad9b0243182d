"""Market-wide statistics for each currency pair, aggregated across feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from ratemill.functions.changes import diff_values, percent_change, percent_of
from ratemill.operators.skew import aggregate_with_median, find_skewed_groups, look_up
from ratemill.operators.versions import pack_weeks, unpack_weeks
from ratemill.schemas import RATE_KEY, SERIES_KEY

_PAIR_DAY_KEY = ["base", "quote", "rate_date"]


def compute_consensus(
    versions: DataFrame, max_group_rows: int | None = None
) -> DataFrame:
    """Compute the exact median, min, max and spread of the feeds' positive current rates, per pair and day."""
    positive_rates = unpack_weeks(pack_weeks(versions)).filter("rate > 0")
    agg_exprs = [
        count("*").alias("n_feeds"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    ]
    # Group size is bounded by the pair's feed count and by the day's version count. Both are cheaper to compute.
    skewed_pairs = find_skewed_groups(
        versions.select(*SERIES_KEY).distinct(), ["base", "quote"], max_group_rows
    )
    skewed_groups = (
        find_skewed_groups(
            skewed_pairs.rows_of(versions), _PAIR_DAY_KEY, max_group_rows
        )
        if skewed_pairs
        else None
    )
    return aggregate_with_median(
        positive_rates, _PAIR_DAY_KEY, "rate", agg_exprs, skewed_groups
    ).select(
        *_PAIR_DAY_KEY,
        "n_feeds",
        col("median").alias("median_rate"),
        "min_rate",
        "max_rate",
        percent_of(diff_values("max_rate", "min_rate"), "median").alias("spread_pct"),
    )


def find_off_market_rates(
    versions: DataFrame, threshold_pct: float = 5.0, min_feeds: int = 3
) -> DataFrame:
    """Find current rates that deviate more than ``threshold_pct`` from the median of at least ``min_feeds`` feeds."""
    medians = compute_consensus(versions).filter(col("n_feeds") >= min_feeds)
    deviation = percent_change("median_rate", "rate")
    return (
        look_up(unpack_weeks(pack_weeks(versions)), medians, _PAIR_DAY_KEY, "inner")
        .filter(F.abs(deviation) > threshold_pct)
        .select(
            *RATE_KEY,
            "rate",
            "n_feeds",
            "median_rate",
            deviation.alias("deviation_pct"),
        )
    )


def compute_change_quantiles(
    changes: DataFrame, rank_error: float = 0.0004
) -> DataFrame:
    """Compute the approximate 1st, 50th and 99th percentiles of each pair's daily changes across all feeds."""
    quantiles = percentile_approx(
        "change_pct", [0.01, 0.5, 0.99], round(1 / rank_error)
    )
    return changes.groupBy("base", "quote").agg(
        count("*").alias("n_changes"),
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(["p01", "p50", "p99"])
        ],
    )
