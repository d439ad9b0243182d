import pytest

from ratemill.plans.ranges import plan_backfill, run_backfill, run_range_requests
from ratemill.plans.refresh import rebuild_weekly
from ratemill.sources.api import RecordedSource
from tests.builders import Stopped, moment, payload, rows_of

RUN_TIME = moment("2025-07-03")
STORED = "2025-06-29"
QUOTED = "2025-06-30"
BROKEN = "2025-07-01"
SILENT = "2025-07-02"


@pytest.fixture
def warehouse(warehouse_with):
    return warehouse_with(
        feeds=[
            (
                "feed",
                "seller",
                "USD",
                ["MXN", "EUR", "EUR"],
                STORED,
                "https://rates.example",
                None,
            )
        ],
        rates=[("feed", "USD", "MXN", STORED, None, "2025-06-30")],
        api_responses=[
            (
                1,
                "feed",
                QUOTED,
                "2025-07-01",
                200,
                payload(USDMXN=19, USDEUR="0.9", USDJPY=150),
            ),
            (2, "feed", BROKEN, "2025-07-02", 500, ""),
        ],
        range_requests=[
            ("short", "feed", "USD", "MXN", STORED, QUOTED, "Requested"),
            ("long", "feed", "USD", "MXN", QUOTED, SILENT, "Failed"),
            ("euro", "feed", "USD", "EUR", QUOTED, QUOTED, "Requested"),
            ("reversed", "feed", "USD", "MXN", SILENT, STORED, "Requested"),
            ("undated", "feed", "USD", "MXN", None, STORED, "Requested"),
            ("withdrawn", "feed", "USD", "JPY", QUOTED, QUOTED, "Cancelled"),
        ],
        date_tracking=[("long", QUOTED, "failure", "earlier try")] * 2
        + [("other", QUOTED, "success")],
    )


@pytest.fixture
def source(warehouse):
    return RecordedSource(warehouse.read("api_responses"))


def read_stored_rates(warehouse):
    return rows_of(warehouse.read("rates"), "quote", "rate_date", "rate")


@pytest.mark.parametrize("stop_at", [None, "fetched_payloads", "range_requests"])
def test_range_requests_are_processed_exactly_once_despite_interruption(
    warehouse, source, stop_before_commit, stop_at
):
    if stop_at:
        rows_before = rows_of(warehouse.read("range_requests"))
        stop_before_commit(warehouse.table(stop_at))
        with pytest.raises(Stopped):
            run_range_requests(warehouse, source, RUN_TIME)
        assert rows_of(warehouse.read("range_requests")) == rows_before

    results = rows_of(run_range_requests(warehouse, source, RUN_TIME))
    assert results == [
        ("euro", "Failed", 0, 0, 1),
        ("long", "Failed", 0, 1, 2),
        ("reversed", "Failed", 0, 0, 0),
        ("short", "Completed", 1, 1, 0),
        ("undated", "Failed", 0, 0, 0),
    ]
    expected_statuses = [result[:2] for result in results] + [
        ("withdrawn", "Cancelled")
    ]
    assert (
        rows_of(warehouse.read("range_requests"), "request_id", "status")
        == expected_statuses
    )
    assert read_stored_rates(warehouse) == [
        ("MXN", STORED, None),
        ("MXN", QUOTED, 19.0),
    ]
    assert rows_of(warehouse.read("date_tracking")) == [
        ("euro", QUOTED, "failure", "no_quote"),
        ("long", QUOTED, "success", None),
        ("long", BROKEN, "failure", "bad_reply"),
        ("long", SILENT, "failure", "no_reply"),
        ("other", QUOTED, "success", None),
        ("short", STORED, "success", None),
        ("short", QUOTED, "success", None),
    ]
    assert rows_of(warehouse.read("fetched_payloads"), "extract_date") == [(QUOTED,)]
    assert rows_of(warehouse.quarantine("range_requests").read(), "reason") == [
        ("no_date",),
        ("reversed_range",),
    ]


def test_plan_backfill_creates_one_request_per_gap(warehouse):
    for _ in range(2):
        plan_backfill(warehouse, RUN_TIME)
    backfill_requests_df = warehouse.read("range_requests").filter(
        "request_id LIKE 'backfill-%'"
    )
    assert rows_of(
        backfill_requests_df, "target_currency", "start_date", "end_date", "status"
    ) == [
        ("EUR", STORED, SILENT, "Requested"),
        ("MXN", QUOTED, SILENT, "Requested"),
    ]
    assert backfill_requests_df.select("request_id").distinct().count() == 2


def test_backfill_inserts_fetched_rates_and_records_missing_days(warehouse, source):
    assert rows_of(run_backfill(warehouse, source, RUN_TIME)) == [
        ("feed", "USD", "MXN", QUOTED, 19.0, "2025-07-03")
    ]
    assert rows_of(
        warehouse.read("missing_days"), "quote", "rate_date", "error_message"
    ) == [
        ("EUR", STORED, "no_reply"),
        ("EUR", QUOTED, "no_quote"),
        ("EUR", BROKEN, "bad_reply"),
        ("EUR", SILENT, "no_reply"),
        ("MXN", BROKEN, "bad_reply"),
        ("MXN", SILENT, "no_reply"),
    ]
    run_backfill(warehouse, source, RUN_TIME)
    assert run_backfill(warehouse, source, moment("2025-07-03 12:00")).isEmpty()
    assert read_stored_rates(warehouse) == [
        ("MXN", STORED, None),
        ("MXN", QUOTED, 19.0),
    ]


def test_backfill_updates_weekly_table(warehouse, source):
    rebuild_weekly(warehouse, RUN_TIME)
    run_backfill(warehouse, source, RUN_TIME)
    assert rows_of(
        warehouse.read("weekly_comparison"), "curr_first_week_day", "curr_last_val"
    ) == [(QUOTED, 19.0)]
