"""Tests for period-over-period comparisons, using a series small enough to verify by hand."""

import pytest

from ratemill.operators import daily, periods, wide
from ratemill.operators.versions import get_latest_versions, partition_rates_by_series
from ratemill.queries.models import pivot_rates
from ratemill.schemas import RATE_KEY, TABLES
from ratemill.sources.tables import read_table
from tests.builders import assert_same_rows, make_df, rows_of

# Covers a year boundary, missing days, a missing week, two equal weekly closes and a trailing null.
MXN_RATES = {
    "2024-12-30": 20.0,
    "2024-12-31": 20.5,
    "2025-01-05": 20.25,
    "2025-01-06": 21.0,
    "2025-01-07": 22.0,
    "2025-01-13": 19.0,
    "2025-01-14": 20.0,
    "2025-01-20": 20.0,
    "2025-02-03": 18.0,
    "2025-02-10": 18.5,
    "2025-02-11": None,
}


@pytest.fixture(scope="module")
def peso(spark):
    return make_df(
        spark,
        "rates",
        [
            ("feed", "USD", "MXN", day, rate, "2025-03-01")
            for day, rate in MXN_RATES.items()
        ],
    )


def test_daily_change_is_positive_when_rate_rises_and_omitted_after_gap(peso):
    assert rows_of(
        daily.day_over_day(peso), "rate_date", "prev_rate", "prc_change"
    ) == [
        ("2024-12-31", 20.0, 2.5),
        ("2025-01-06", 20.25, 3.7),
        ("2025-01-07", 21.0, 4.76),
        ("2025-01-14", 19.0, 5.26),
        ("2025-02-11", 18.5, None),
    ]


def test_weekly_report_measures_quote_currency_strength(peso):
    report_rows = rows_of(periods.weekly_report(periods.weekly_comparison(peso)))
    assert [(row[3], row[-1]) for row in report_rows] == [
        ("2024-12-30/2025-01-06", "DECREASE"),
        ("2025-01-06/2025-01-13", "INCREASE"),
        ("2025-01-13/2025-01-20", "SAME"),
        ("2025-02-03/2025-02-10", "SAME"),
    ]
    assert [row[6:-1] for row in report_rows] == [
        (22.0, 20.25, -1.75, -8.64, 22.0, 20.5, -1.5, -7.32, 21.5, 20.25, -1.25, -6.17),
        (20.0, 22.0, 2.0, 9.09, 20.0, 22.0, 2.0, 9.09, 19.5, 21.5, 2.0, 9.3),
        (20.0, 20.0, 0.0, 0.0, 20.0, 20.0, 0.0, 0.0, 20.0, 19.5, -0.5, -2.56),
        (None, 18.0, None, None, 18.5, 18.0, -0.5, -2.78, 18.5, 18.0, -0.5, -2.78),
    ]


def test_weekly_comparison_supports_rate_direction(peso):
    report_df = periods.weekly_report(periods.weekly_comparison(peso, direction="rate"))
    first_week = rows_of(
        report_df,
        "curr_first_week_day",
        "diff_last_val",
        "percentage_diff_last_val",
        "slope",
    )[0]
    assert first_week == ("2025-01-06", 1.75, 8.64, "INCREASE")
    with pytest.raises(ValueError, match="direction"):
        periods.weekly_comparison(peso, direction="up")


def test_partition_rates_by_series_matches_get_latest_versions(spark, hostile):
    versions_df = read_table(spark, hostile, "rates")
    assert_same_rows(
        partition_rates_by_series(versions_df), get_latest_versions(versions_df)
    )


def test_pivot_round_trip_preserves_usd_rates_of_listed_currencies(spark, inputs):
    pivoted_df = pivot_rates(spark, inputs)
    assert pivoted_df.schema.simpleString() == TABLES["rates_wide"].simpleString()
    assert pivoted_df.groupBy("id").count().filter("count > 1 OR id IS NULL").isEmpty()

    currencies_df = (
        read_table(spark, inputs, "currencies")
        .filter("code != 'USD'")
        .selectExpr("code AS quote")
    )
    rates_df = get_latest_versions(read_table(spark, inputs, "rates")).join(
        currencies_df, "quote"
    )
    expected_df = rates_df.filter("base = 'USD' AND rate IS NOT NULL").select(
        *RATE_KEY, "rate"
    )
    assert_same_rows(wide.unpivot(pivoted_df).filter("rate IS NOT NULL"), expected_df)
