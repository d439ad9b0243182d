"""Tests for HTTP sources and rate limiting, using a stub transport."""

import io
import threading
import time
import urllib.error
import urllib.request
from datetime import timedelta
from itertools import groupby, pairwise

import pytest

from ratemill.plans.extract import run_extract
from ratemill.plans.retry import DEFAULT_POLICY, RetryingSource, fetch_with_retry
from ratemill.queries.extraction import unfinished_calls
from ratemill.queries.fetching import fetch_rate_limited
from ratemill.schemas import CALL_KEY
from ratemill.sources.api import HttpClient, HttpSource, http_get
from ratemill.sources.pacing import (
    THROTTLE_STATUSES,
    REPLIES_PER_BATCH,
    RateLimitPolicy,
    Reply,
    call_feed,
    drain_in_threads,
    wait_until,
)
from ratemill.sources.tables import read_table
from tests.builders import read_files, moment, rows_of, make_additional_info

# Dummy access key, not a real credential.
ACCESS_KEY = "not a real/key"


def test_fetches_each_date_once_and_redacts_access_key(warehouse_with, tmp_path):
    warehouse = warehouse_with(
        feeds=[
            ("paid", "seller", "USD", [], None, "https://paid.example/daily", 6000),
            ("free", "library", "USD", [], None, "https://free.example/daily", None),
        ],
        requests=[
            (1, "paid", make_additional_info("2025-01-06", "2025-01-07"), "Requested"),
            (2, "paid", make_additional_info("2025-01-06"), "Requested"),
            (3, "free", make_additional_info("2025-01-06"), "Requested"),
        ],
    )
    call_log = tmp_path / "calls.txt"

    def transport(url, timeout_seconds):
        with call_log.open("a") as log:
            log.write(f"{url}\n")
        if "2025-01-07" in url:
            raise TimeoutError(f"no answer from {url}")
        return 200, f'{{"success": true, "asked": "{url}"}}'

    source = HttpSource(
        warehouse.read("feeds"), HttpClient({"seller": ACCESS_KEY}, transport)
    )
    run_extract(warehouse, source, moment("2025-07-16"))

    statuses = rows_of(warehouse.read("requests"), "request_id", "status")
    assert statuses == [(1, "Failed"), (2, "Completed"), (3, "Completed")]
    assert sorted(call_log.read_text().split()) == [
        "https://free.example/daily?date=2025-01-06",
        "https://paid.example/daily?date=2025-01-06&access_key=not+a+real%2Fkey",
        "https://paid.example/daily?date=2025-01-07&access_key=not+a+real%2Fkey",
    ]
    assert rows_of(warehouse.read("errors"), "error_text") == [
        (
            "TimeoutError: no answer from https://paid.example/daily?date=2025-01-07&access_key=***",
        )
    ]
    assert read_files(warehouse.landing.path)["paid/2025-01-06.json"].endswith(
        b'&access_key=***"}'
    )
    assert ACCESS_KEY not in repr(source)


def test_reported_calls_match_actual_calls_when_throttled(warehouse_with, tmp_path):
    warehouse = warehouse_with(
        feeds=[("feed", "seller", "USD", [], None, "https://busy.example", None)],
        extract_ledger=[(1, "feed", "2025-01-06", "Failed", 1)],
        requests=[
            (1, "feed", make_additional_info("2025-01-06"), "Failed"),
            (2, "feed", make_additional_info("2025-01-06"), "Requested"),
        ],
    )
    call_log = tmp_path / "calls.txt"
    run_time = moment("2025-07-16")
    waits = []

    def transport(url, timeout_seconds):
        with call_log.open("a") as log:
            log.write(f"{url}\n")
        return 503, "busy"

    source = HttpSource(warehouse.read("feeds"), HttpClient(transport=transport))
    dates = warehouse.read("extract_ledger")
    outcome = fetch_with_retry(
        warehouse, dates, source, DEFAULT_POLICY, run_time, waits.append
    )
    assert rows_of(outcome, "calls") == [(len(call_log.read_text().split()),)] == [(4,)]

    run_extract(
        warehouse,
        RetryingSource(warehouse, source, "extract", run_time, sleep=waits.append),
        run_time,
    )
    audit = rows_of(
        warehouse.read("call_audit"),
        "attempt",
        "url",
        "http_status",
        "body_bytes",
        "succeeded",
    )
    assert audit == [
        (attempt, url, 503, 4, False)
        for attempt, url in enumerate(call_log.read_text().split()[4:], 1)
    ]
    assert waits == [300, 600, 1200] * 2


def test_slow_feed_does_not_block_others_and_batch_size_is_bounded():
    last_feed_done = threading.Event()

    def slow_feed():
        yield {"others_went_ahead": last_feed_done.wait(timeout=30)}

    def last_feed():
        yield from [{}] * (3 * REPLIES_PER_BATCH)
        last_feed_done.set()

    batches = list(
        drain_in_threads(
            iter([slow_feed(), iter([{}]), iter([{}]), last_feed()]), n_threads=2
        )
    )
    assert [{"others_went_ahead": True}] in batches
    assert (max(map(len, batches)), sum(map(len, batches))) == (
        REPLIES_PER_BATCH,
        3 * REPLIES_PER_BATCH + 3,
    )


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "Too Many Requests", {}, io.BytesIO("más tarde".encode())
        )

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    assert http_get("https://rates.example", 1) == (429, "más tarde")


def test_http_get_rejects_non_http_urls():
    with pytest.raises(ValueError, match="HTTP"):
        http_get("file:///etc/hostname", 1)


def make_feed(n_calls, rate_limit):
    return {
        "process_name": "feed",
        "calls_per_minute": rate_limit,
        "calls": [{"extract_date": n} for n in range(n_calls)],
    }


def test_throttled_feed_backs_off_then_recovers():
    statuses = iter([200, 429, 503, 200, 200, 200, 200])
    log = list(
        call_feed(
            make_feed(5, 6),
            lambda *_: Reply(next(statuses)),
            RateLimitPolicy(recovery=0.5),
            wait=lambda due: due,
        )
    )
    assert [entry["called_at"] / 1e6 for entry in log] == [0, 10, 30, 70, 90, 100, 110]
    assert [entry["extract_date"] for entry in log] == [0, 1, 1, 1, 2, 3, 4]


def test_feed_without_rate_limit_backs_off_when_throttled():
    policy = RateLimitPolicy(attempts=4, max_push_back_seconds=3)
    log = list(
        call_feed(
            make_feed(1, None), lambda *_: Reply(429), policy, wait=lambda due: due
        )
    )
    assert [entry["called_at"] / 1e6 for entry in log] == [0, 1, 3, 6]
    assert [entry["is_last_attempt"] for entry in log] == [False, False, False, True]


def test_wait_until_sleeps_between_calls():
    start_time = time.monotonic()
    list(
        call_feed(
            make_feed(4, 1200), lambda *_: Reply(200), RateLimitPolicy(), wait_until
        )
    )
    assert time.monotonic() - start_time >= 0.149


def test_fetch_makes_all_calls_within_rate_limits(spark, inputs):
    log = fetch_rate_limited(spark, inputs)
    assert rows_of(log.filter("is_last_attempt"), *CALL_KEY) == rows_of(
        unfinished_calls(spark, inputs), *CALL_KEY
    )

    entries = (
        log.join(read_table(spark, inputs, "feeds"), "process_name")
        .orderBy(*CALL_KEY, "attempt")
        .collect()
    )
    assert any(entry.http_status in THROTTLE_STATUSES for entry in entries)
    for (_, rate_limit), calls in groupby(
        entries, lambda entry: (entry.process_name, entry.calls_per_minute or 0)
    ):
        min_interval = (
            timedelta(minutes=1) / rate_limit if rate_limit > 0 else timedelta(0)
        )
        for call, next_call in pairwise(calls):
            interval = next_call.called_at - call.called_at
            assert (
                interval > min_interval
                if call.http_status in THROTTLE_STATUSES
                else interval >= min_interval
            )
