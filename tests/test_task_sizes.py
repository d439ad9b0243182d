"""Test that task size stays bounded as input grows, through more partitions or more compact rows."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from ratemill import sizing
from ratemill.operators import daily, monitoring, wide
from ratemill.operators.versions import partition_rates_by_series
from tests.builders import make_df, get_executed_plan, rows_of, count_shuffled_rows


def days(count):
    return [date(2025, 1, 6) + timedelta(days=offset) for offset in range(count)]


def max_partition_size(df):
    return max(
        size for (size,) in rows_of(df.groupBy(spark_partition_id()).count(), "count")
    )


@pytest.fixture
def task_rows(monkeypatch):
    return lambda limit: monkeypatch.setattr(sizing, "TASK_ROWS", limit, raising=False)


def test_wide_partitions_scale_with_cell_count_even_when_mostly_null(
    as_if_large, task_rows
):
    n_feeds = 3 * as_if_large.sparkContext.defaultParallelism
    task_rows(20 * 169)
    rows = [
        {"process_name": f"feed{n}", "date_val": day, "usdaed": 3.5}
        for n in range(n_feeds)
        for day in days(20)
    ]
    latest_df = wide.get_latest_daily_rows(make_df(as_if_large, "rates_wide", rows))

    assert wide.estimate_partition_count(latest_df) == n_feeds
    assert max_partition_size(latest_df) < 50
    assert rows_of(latest_df.selectExpr("cells[0]", "cells[1]")) == [(3.5, None)] * len(
        rows
    )


def test_series_partitions_scale_with_row_count_and_volatility_adds_no_sort(
    as_if_large, task_rows
):
    n_series = 40 * as_if_large.sparkContext.defaultParallelism
    task_rows(10 * 35)
    rows = [
        (f"feed{n}", "USD", "MXN", day, 17.0, "2025-07-01")
        for n in range(n_series)
        for day in days(35)
    ]
    rates_df = partition_rates_by_series(make_df(as_if_large, "rates", rows))
    changes_df = daily.daily_changes(rates_df)
    volatility_df = daily.rolling_volatility(changes_df)

    assert max_partition_size(rates_df) <= 25 * 35
    assert get_executed_plan(volatility_df).count("Sort [") == get_executed_plan(
        changes_df
    ).count("Sort [")
    expected = [(1, None), *[(min(count, 30), 0.0) for count in range(2, 35)]]
    assert (
        rows_of(
            volatility_df.filter("process_name = 'feed0'"), "n_changes", "volatility"
        )
        == expected
    )


def test_failure_reasons_compacts_request_dates_before_shuffle(as_if_large):
    dates = [date(1969, 1, 1) + timedelta(days=offset) for offset in range(1000)]
    failures = [
        ("long", day, "failure", f"HTTP {day.day}") for day in dates + dates[:10]
    ]
    successes = [("long", day, "success") for day in dates[::2]] + [
        ("other", dates[1], "success")
    ]
    null_key_rows = [
        (*key, status)
        for key in ((None, dates[0]), ("long", None))
        for status in ("failure", "success")
    ]
    reasons_df = monitoring.failure_reasons(
        make_df(as_if_large, "date_tracking", failures + successes + null_key_rows)
    )

    assert count_shuffled_rows(reasons_df) < len(dates) / 4
    assert rows_of(reasons_df) == [
        ("http #", 1010, 1, 1000, 500),
        ("unknown", 2, 1, 2, 0),
    ]
