"""Tests that the skew-handling code paths return the same results as the default paths."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from ratemill import sizing
from ratemill.operators import market, monitoring, skew
from ratemill.operators.conversion import with_as_of_rate
from ratemill.operators.correlations import correlate_series
from ratemill.operators.daily import daily_changes
from ratemill.operators.triangulation import triangulate
from ratemill.operators.versions import (
    partition_rates_by_series,
    build_revision_history,
)
from ratemill.queries.statements import build_statement
from ratemill.schemas import SERIES_KEY
from ratemill.sources.tables import read_table
from tests.builders import make_df, rows_of
from tests.comparison import assert_matches_sql


@pytest.mark.usefixtures("either_join")
def test_median_is_exact_for_skewed_groups(spark):
    rng = random.Random(3)
    groups = {
        "even": [rng.lognormvariate(0, 5) for _ in range(30_000)],
        "odd": [float(value) for value in range(20_001)],
        "two_halves": [1.0] * 4000 + [9.0] * 4000,
        "mostly_null": [None] * 2000 + [1.0, 2.0, 4.0, 8.0],
        "small": [5.0, 1.0],
    }
    df = spark.createDataFrame(
        [(name, value) for name in groups for value in groups[name]],
        "name string, x double",
    )
    skewed_groups = skew.find_skewed_groups(df, ["name"], max_rows=1000)
    assert (skewed_groups.count, skewed_groups.largest) == (4, 30_000)

    non_null_values = {
        name: [value for value in values if value is not None]
        for name, values in groups.items()
    }
    expected = sorted(
        (name, statistics.median(values), max(values))
        for name, values in non_null_values.items()
    )
    assert (
        rows_of(
            skew.aggregate_with_median(df, ["name"], "x", [F.max("x")], skewed_groups)
        )
        == expected
    )


@pytest.mark.parametrize("look_up", [skew.look_up, skew.look_up_in_large])
def test_lookup_splits_hot_key_across_tasks(spark, monkeypatch, look_up):
    monkeypatch.setattr(sizing, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 10_000)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    df = session.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha1(string(id)) AS text"
    )
    joined_df = look_up(df, df.groupBy("key").count(), ["key"])
    assert sum(row["count"] for row in joined_df.collect()) == 30_000 * 30_000 + 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_consensus_with_skewed_pairs(spark, inputs):
    consensus = market.compute_consensus(
        read_table(spark, inputs, "rates"), max_group_rows=3
    )
    assert_matches_sql(consensus, inputs, build_statement("consensus_rates"))


def test_turnaround_with_skewed_feeds(spark, inputs):
    requests = read_table(spark, inputs, "requests")
    feeds = read_table(spark, inputs, "feeds")
    turnaround = monitoring.request_turnaround(requests, feeds, max_group_rows=3)
    assert_matches_sql(turnaround, inputs, build_statement("request_turnaround"))


@pytest.mark.parametrize("slot_seconds", [1, 3600])
def test_revision_history_with_skewed_rates(spark, inputs, slot_seconds):
    history = build_revision_history(
        read_table(spark, inputs, "rates"), max_group_rows=1, slot_seconds=slot_seconds
    )
    assert_matches_sql(history, inputs, build_statement("rate_revision_history"))


def test_revision_history_with_recurring_values(spark):
    rng = random.Random(5)
    timestamps = [
        f"2025-01-06 00:{rng.randrange(60):02d}:{rng.randrange(0, 60, 10):02d}"
        for _ in range(200)
    ]
    rows = [
        ("a", "USD", "MXN", "2025-01-06", rng.choice([None, 1.0, 1.0]), ts)
        for ts in timestamps
    ]
    versions = make_df(spark, "rates", rows)
    assert rows_of(build_revision_history(versions, max_group_rows=10)) == rows_of(
        build_revision_history(versions)
    )


def test_correlations_across_multiple_blocks(spark, inputs):
    changes = daily_changes(
        partition_rates_by_series(read_table(spark, inputs, "rates"))
    )
    assert_matches_sql(
        correlate_series(changes, block_size=2),
        inputs,
        build_statement("currency_correlations"),
    )


@pytest.mark.parametrize("slot_seconds", [1, 86_400])
def test_as_of_join_returns_latest_rate_available_at_lookup_time(
    spark, hostile, slot_seconds
):
    versions = read_table(spark, hostile, "rates")
    lookups = read_table(spark, hostile, "rate_updates").selectExpr(
        *SERIES_KEY, "updated_at AS asked_at"
    )
    candidates = versions.filter("rate > 0").collect()
    results = with_as_of_rate(lookups, versions, "asked_at", slot_seconds).collect()
    assert len(results) == lookups.count()
    for result in results:
        available_versions = [
            (version.rate_date, version.updated_at, version.rate)
            for version in candidates
            if version[:3] == result[:3] and version.updated_at <= result.asked_at
        ]
        assert result[-3:] == max(available_versions, default=(None, None, None))


def test_triangulation_follows_routes_of_any_length(spark):
    codes = ["USD", *[f"C{i:02d}" for i in range(1, 41)]]
    edges = [
        ("a", base, quote, "2025-01-06", 2.0, "2025-01-07")
        for base, quote in zip(codes, codes[1:], strict=False)
    ]
    disconnected_edge = ("a", "EUR", "GBP", "2025-01-06", 2.0, "2025-01-07")
    routes = triangulate(
        make_df(spark, "rates", [*edges, disconnected_edge]),
        make_df(spark, "feeds", [("a", "seller")]),
    )
    expected = [(hops, ">".join(codes[: hops + 1]), 2.0**hops) for hops in range(1, 41)]
    assert rows_of(routes, "hops", "route", "rate") == expected
