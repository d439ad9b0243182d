"""Test reports against hand-computed results covering ties, null closing rates, gaps and boundary values."""

import math

import pytest

from ratemill.cli import discover_queries
from ratemill.operators import skew
from tests.builders import payload, rows_of, make_additional_info, write_tables

QUERIES = discover_queries()
SERIES_KEY = ("process_name", "base", "quote")
FEED = ("feed", "seller", "USD", [], None, "https://rates.example", 2)


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given tables and return its rows, dropping `drop_columns` and rounding doubles."""

    def run(query_name, drop_columns=(), **tables):
        rows = rows_of(
            QUERIES[query_name](spark, write_tables(tmp_path, **tables)).drop(
                *drop_columns
            )
        )
        return [
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run


def jan(day):
    """Return the ISO date string for a day in January 2025. The 6th, 13th, 20th and 27th are Mondays."""
    return f"2025-01-{day:02d}"


def rate(day, value, updated_at="2025-05-01", quote="MXN", feed="feed"):
    return (
        feed,
        "USD",
        quote,
        jan(day) if isinstance(day, int) else day,
        value,
        updated_at,
    )


def series(rates_by_day, **kwargs):
    return [rate(day, value, **kwargs) for day, value in rates_by_day.items()]


def make_wide_row(day, updated_at=None, **rate_columns):
    return {
        "process_name": "feed",
        "date_val": day and jan(day),
        "updated_at": updated_at,
        **rate_columns,
    }


def asked(
    request_id,
    start_day,
    end_day,
    base="USD",
    target="MXN",
    status="Requested",
    feed="feed",
):
    return request_id, feed, base, target, jan(start_day), jan(end_day), status


def test_month_over_month(report):
    rates = series(
        {30: 10.0, 31: 30.0, "2025-02-01": 45.0, "2025-02-02": None, "2025-04-01": 1.0}
    )
    assert report("month_over_month", SERIES_KEY, rates=[*rates, rate(31, 29.0)]) == [
        ("2025-02-01", None, 30.0, None, 45.0, 30.0, 50.0, 45.0, 20.0, 125.0)
    ]


def test_top_weekly_movers(report):
    closes = {
        "AAA": 8.0,
        "BBB": 12.0,
        "CCC": 4.0,
        "DDD": 8.0,
        "EEE": 6.0,
        "FFF": 8.0,
        "NIL": None,
        "ZER": 0.0,
    }
    rates = [
        row
        for quote, close in closes.items()
        for row in series({12: 8.0, 13: 99.0, 14: close}, quote=quote)
    ]
    assert report(
        "top_weekly_movers",
        ["process_name", "curr_first_week_day", "base"],
        rates=rates,
    ) == [
        (1, "BBB", 8.0, 12.0, -50.0),
        (2, "CCC", 8.0, 4.0, 50.0),
        (3, "EEE", 8.0, 6.0, 25.0),
        (4, "AAA", 8.0, 8.0, 0.0),
        (5, "DDD", 8.0, 8.0, 0.0),
    ]


def test_slope_streaks(report):
    rates = series(
        {6: 5.0, 13: 4.0, 20: 3.0, 27: None, "2025-02-10": 2.0, "2025-02-17": 2.0}
    )
    assert report("slope_streaks", SERIES_KEY, rates=rates) == [
        (jan(13), jan(20), "INCREASE", 2, 5.0, 3.0),
        (jan(27), jan(27), "SAME", 1, 3.0, None),
        ("2025-02-17", "2025-02-17", "SAME", 1, 2.0, 2.0),
    ]


def test_rolling_volatility(report):
    rates = series(
        {1: 100.0, 2: 110.0, 3: 0.0, 4: 7.0, 30: 100.0, 31: 120.0, "2025-02-01": 144.0}
    )
    assert report("rolling_volatility", SERIES_KEY, rates=rates) == [
        (jan(2), 10.0, 1, None),
        (jan(31), 20.0, 2, 7.0711),
        ("2025-02-01", 20.0, 2, 0.0),
    ]


def test_fill_rate_calendar(report):
    rates = [
        *series({1: None, 2: 5.0, 4: 6.0, 5: -1.0}),
        rate(4, 0.0, "2025-06-01"),
        rate(1, 0.0, quote="EUR"),
    ]
    assert report("fill_rate_calendar", SERIES_KEY, rates=rates) == [
        (jan(2 + age), 5.0, jan(2), age) for age in range(4)
    ]


def test_stale_rate_runs(report):
    rates = series({**dict.fromkeys(range(1, 14), 2.0), 4: None})
    assert report(
        "stale_rate_runs", SERIES_KEY, rates=rates[:8] + rates[9:12] + rates[:1]
    ) == [(jan(5), jan(8), 4, 2.0)]


def test_weekly_last_value(report):
    rates = [*series({"2024-12-31": 1.0, 5: 2.0, 6: 3.0, 7: None}), rate(5, None)]
    assert report("weekly_last_value", SERIES_KEY, rates=rates) == [
        ("2024-12-31", 1.0, "2024-12-30", 2.0),
        (jan(5), 2.0, "2024-12-30", 2.0),
        (jan(6), 3.0, jan(6), None),
        (jan(7), None, jan(6), None),
    ]


def test_weekly_restatements(report):
    initial_rates = series({6: 1.0, 13: 2.0, 20: 3.0})
    late_updates = series({6: None, 14: 2.5, 21: 3.0, 27: 4.0}, updated_at="2025-06-02")
    assert report(
        "weekly_restatements", SERIES_KEY, rates=initial_rates + late_updates
    ) == [
        (jan(6), jan(6), 1.0, jan(6), None, "correction"),
        (jan(13), jan(13), 2.0, jan(14), 2.5, "late_day"),
    ]


@pytest.mark.parametrize(
    "max_group_rows", [skew.MAX_GROUP_ROWS, 1], ids=["ordinary", "crowded"]
)
def test_off_market_rates(report, monkeypatch, max_group_rows):
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", max_group_rows)
    rates_by_feed = {"a": 99.0, "b": 101.0, "c": 105.0, "d": 94.0, "e": 0.0, "f": None}
    rates = [rate(6, value, feed=feed) for feed, value in rates_by_feed.items()]
    below_min_feeds = [
        rate(7, 1.0, feed="a"),
        rate(7, 9.0, feed="b"),
        rate(7, 9.0, "2025-06-01", feed="b"),
    ]
    assert report(
        "off_market_rates", ["base", "quote"], rates=rates + below_min_feeds
    ) == [
        ("d", jan(6), 94.0, 4, 100.0, -6.0),
        ("e", jan(6), 0.0, 4, 100.0, -100.0),
    ]


def test_requested_cross_rates(report):
    rates = [*series({6: 20.0, 7: 20.0}), *series({6: 0.5, 7: 0.0}, quote="EUR")]
    requests = [
        asked("cross", 6, 7, "EUR"),
        asked("inverse", 6, 6, "MXN", "USD"),
        asked("lost", 6, 6, feed="none"),
    ]
    assert report(
        "requested_cross_rates", rates=rates, range_requests=requests, feeds=[FEED]
    ) == [
        ("cross", jan(6), 0.5, 20.0, 40.0),
        ("cross", jan(7), None, 20.0, None),
        ("inverse", jan(6), 20.0, 1.0, 0.05),
    ]


def test_requested_range_summary(report):
    rates = series({5: 0.0, 6: None, 7: 4.0, 9: 9.0, 10: 5.0, 11: None, 12: 99.0})
    requests = [
        asked("inner", 6, 11),
        asked("none", 20, 21),
        asked("reversed", 9, 7),
        asked("zero", 5, 7),
    ]
    assert report("requested_range_summary", rates=rates, range_requests=requests) == [
        ("inner", 6, 3, 4.0, 5.0, 9.0, 6.0, 25.0),
        ("none", 2, 0, None, None, None, None, None),
        ("zero", 3, 2, 0.0, 4.0, 4.0, 2.0, None),
    ]


def test_merge_request_ranges(report):
    requests = [
        asked("a", 1, 10),
        asked("b", 2, 3),
        asked("c", 11, 12),
        asked("d", 14, 14, status="Failed"),
    ]
    key_columns = ["process_name", "base_currency", "target_currency"]
    assert report(
        "merge_request_ranges",
        key_columns,
        range_requests=[*requests, asked("e", 13, 13, status="Completed")],
    ) == [
        (jan(1), jan(12), 12, 3, 14),
        (jan(14), jan(14), 1, 1, 1),
    ]


def test_failure_reasons(report):
    failures = [
        ("a", 6, " HTTP 503 "),
        ("a", 6, "http 4"),
        ("b", 6, "Http 77"),
        ("a", 7, None),
        ("b", 7, "  "),
    ]
    tracking_rows = [
        (request_id, jan(day), "failure", message)
        for request_id, day, message in [*failures, ("b", 8, "ÉCHEC\n")]
    ]
    assert report(
        "failure_reasons", date_tracking=[*tracking_rows, ("a", jan(6), "success")]
    ) == [
        ("http #", 3, 2, 2, 1),
        ("unknown", 2, 2, 2, 0),
        ("Échec\n", 1, 1, 1, 0),
    ]


def test_reconcile_ledger_raw(report):
    statuses = [(6, "Completed"), (6, "Failed"), (7, "Completed"), (8, "Failed")]
    ledger_rows = [
        *((1, "feed", jan(day), status) for day, status in statuses),
        (1, "keeps none", jan(6), "Completed"),
    ]
    raw_rows = [(f"feed/{jan(day)}.json", jan(20), "{}") for day in (6, 8, 8, 9, 32)]
    assert report(
        "reconcile_ledger_raw",
        ["process_name"],
        extract_ledger=ledger_rows,
        raw_rates=raw_rows,
    ) == [
        (jan(7), "missing_document", 0, 1),
        (jan(8), "marked_failed", 2, 1),
        (jan(9), "untracked", 1, 0),
    ]


def test_reconcile_wide_long(report):
    wide_rows = [
        make_wide_row(6, jan(7), usdmxn=20.0, usdeur=0.5, usdgbp=1.0),
        make_wide_row(6, None, usdmxn=21.0, usdjpy=150.0),
    ]
    rates_by_quote = {"MXN": 21.0, "EUR": None, "JPY": 150.0, "GBP": 1.0, "CHF": None}
    long_rows = [
        *(rate(6, value, quote=quote) for quote, value in rates_by_quote.items()),
        rate(7, 5.0),
    ]
    assert report(
        "reconcile_wide_long",
        ["process_name", "rate_date"],
        rates_wide=wide_rows,
        rates=long_rows,
    ) == [
        ("EUR", 0.5, None, "long_null"),
        ("JPY", None, 150.0, "wide_null"),
        ("MXN", 20.0, 21.0, "differs"),
    ]


def test_payload_field_drift(report):
    payloads = ['{"a": 1, "b": {"c": 1}}', '{"a": 2.5, "A": null}', "[1]", '{"a": 1,}']
    assert report(
        "payload_field_drift",
        raw_rates=[("f", jan(day), text) for day, text in enumerate(payloads, 1)],
    ) == [
        ("$", "array", 1, jan(3), jan(3)),
        ("A", "null", 1, jan(2), jan(2)),
        ("a", "number", 2, jan(1), jan(2)),
        ("b", "object", 1, jan(1), jan(1)),
    ]


def test_fit_rate_trends(report):
    doubling = {1: 1.0, 2: 2.0, 4: 8.0, 5: -1.0}
    pegged = {1: 3.0, 2: 3.0, 9: 3.0}
    too_short = {1: 1.0, 2: 2.0}
    rates = [
        *series(doubling),
        *series(pegged, quote="PAB"),
        *series(too_short, quote="EUR"),
    ]
    assert report("fit_rate_trends", ["process_name", "base"], rates=rates) == [
        ("MXN", 3, jan(4), round(math.log(2), 4), 1.0, 1024.0),
        ("PAB", 3, jan(9), 0.0, None, 3.0),
    ]


REQUESTS = {
    "feeds": [FEED],
    "requests": [
        (
            4,
            "feed",
            make_additional_info(jan(9), jan(6), jan(7), jan(7), jan(8)),
            "Requested",
        ),
        (3, "feed", make_additional_info(jan(7)), "Failed"),
        (2, "feed", make_additional_info(), "Requested"),
        (1, "feed", make_additional_info(jan(7), jan(32)), "Requested"),
    ],
    "extract_ledger": [
        (0, "feed", jan(6), "Failed"),
        (0, "feed", jan(6), "Completed"),
        (0, "feed", jan(7), "Failed"),
    ],
}


def test_plan_fetches(report):
    assert report("plan_fetches", ["process_name"], **REQUESTS) == [
        (
            jan(day),
            n_requests,
            owner_request_id,
            f"https://rates.example?date={jan(day)}",
            f"feed/{jan(day)}.json",
            minute,
        )
        for day, n_requests, owner_request_id, minute in [
            (7, 2, 3, 0),
            (8, 1, 4, 0),
            (9, 1, 4, 1),
        ]
    ]


def test_request_status_rollup(report):
    day_statuses = [(7, 200), (8, 500), (8, 200)]
    responses = [
        (i, "feed", jan(day), jan(20), status, payload())
        for i, (day, status) in enumerate(day_statuses)
    ]
    assert report("request_status_rollup", api_responses=responses, **REQUESTS) == [
        (2, "", "", "", "", "", "Completed"),
        (3, "", jan(7), "", jan(7), "", "Completed"),
        (
            4,
            jan(6),
            jan(7),
            f"{jan(8)},{jan(9)}",
            f"{jan(6)},{jan(7)}",
            f"{jan(8)},{jan(9)}",
            "Failed",
        ),
    ]


def test_profile_wide_columns(report):
    rows = [
        make_wide_row(6),
        make_wide_row(7, usdmxn=0.0),
        make_wide_row(8, usdmxn=20.0),
        make_wide_row(None, usdmxn=25.0, usdeur=1.0),
    ]
    profiles = {
        column: tuple(stats)
        for column, *stats in report("profile_wide_columns", rates_wide=rows)
    }
    assert len(profiles) == 169
    assert profiles["usdmxn"] == (1, 3, 1, 0.0, 25.0, jan(7), jan(8))
    assert profiles["usdeur"] == (3, 1, 0, 1.0, 1.0, None, None)
    assert profiles["usdjpy"] == (4, 0, 0, None, None, None, None)


def test_unlisted_currencies(report):
    rates = [rate(6, 1.0), rate(6, 1.0, quote="XQV"), rate(6, 2.0, quote="XQV")]
    requests = [
        asked("a", 6, 6, "usd", "MXN "),
        asked("b", 6, 6, "usd", None, feed=None),
    ]
    assert report(
        "unlisted_currencies",
        rates=rates,
        range_requests=requests,
        currencies=[("USD",), ("MXN",)],
    ) == [
        ("range_requests", "base_currency", "usd", 2, 1),
        ("range_requests", "target_currency", "MXN ", 1, 1),
        ("rates", "quote", "XQV", 2, 1),
    ]


def test_daily_change_usdmxn(report):
    usdmxn_rates = [(6, 0.0), (6, 800.0), (7, 799.0), (8, None), (10, 5.0), (None, 1.0)]
    assert report(
        "daily_change_usdmxn",
        ["process_name"],
        rates_wide=[make_wide_row(day, usdmxn=v) for day, v in usdmxn_rates],
    ) == [
        (jan(6), jan(7), 0.0, 799.0, None),
        (jan(6), jan(7), 800.0, 799.0, -0.13),
        (jan(7), jan(8), 799.0, None, None),
    ]
