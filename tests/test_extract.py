from pathlib import Path

import pytest

from ratemill.operators.periods import weekly_comparison
from ratemill.operators.replies import classify
from ratemill.operators.versions import get_latest_versions
from ratemill.plans.daily_run import requests_to_report
from ratemill.plans.extract import (
    ExtractRun,
    compact_ledger,
    store_error_replies,
    run_daily,
    run_extract,
    take_in_requests,
    validate_requests,
)
from ratemill.plans.refresh import refresh_weekly
from ratemill.plans.retry import RetryPolicy, fetch_with_retry, retry_failed_dates
from ratemill.sources.api import RecordedSource
from ratemill.sources.warehouse import Warehouse
from tests.builders import (
    Stopped,
    assert_same_rows,
    read_files,
    make_df,
    moment,
    payload,
    put_file,
    rows_of,
    count_written_rows,
    make_additional_info,
    write_tables,
)

RUN_TIME = moment("2025-07-16")
DONE = "2025-01-06"
RETRIED = "2025-01-07"
SHARED = "2025-02-03"
REFUSED = "2025-02-04"

TABLES = {
    "feeds": [
        ("feed", "seller", "USD", ["MXN"], None, "https://rates.example/daily", None)
    ],
    "requests": [
        (
            2,
            "feed",
            make_additional_info(DONE, RETRIED, SHARED, SHARED),
            "Requested",
            "2025-06-02",
        ),
        (3, "feed", make_additional_info(SHARED, REFUSED), "Failed", "2025-07-03"),
        (
            4,
            "feed",
            make_additional_info("2025-02-30", "2025-03-03"),
            "Requested",
            None,
        ),
        (5, "feed", make_additional_info(), "Requested", "2025-07-05"),
        (6, "payroll", make_additional_info(SHARED), "Requested", "2025-05-06"),
    ],
    "extract_ledger": [
        (1, "feed", DONE, "Completed", 1, "2025-01-08", "2025-01-09"),
        (1, "feed", RETRIED, "Failed", 1, "2025-01-08"),
        (1, "payroll", SHARED, "Completed", 1),
    ],
    "api_responses": [
        (1, "feed", DONE, "2025-07-01", 200, payload(USDMXN=1)),
        (2, "feed", RETRIED, "2025-07-01", 200, payload(USDMXN=21)),
        (3, "feed", SHARED, "2025-07-01", 200, payload(USDMXN=22)),
        (4, "feed", REFUSED, "2025-07-01", 503, "Señal\nperdida"),
        (5, "feed", REFUSED, "2025-07-01", 200, payload(USDMXN=23)),
    ],
    "rates": [
        ("feed", "USD", "MXN", "2025-01-31", 20.0, "2025-02-01"),
        ("feed", "USD", "MXN", SHARED, 99.0, "2099-01-01"),
    ],
}


class FailOnCallSource:
    def fetch(self, calls, attempt=1):
        raise AssertionError("The source was called again")


@pytest.fixture
def warehouse(warehouse_with):
    return warehouse_with(**TABLES)


@pytest.fixture
def source(warehouse):
    return RecordedSource(warehouse.read("api_responses"))


def statuses(warehouse):
    return rows_of(warehouse.read("requests"), "request_id", "status", "ts_completed")


def assert_run_is_complete(warehouse):
    assert read_files(warehouse.landing.path) == {
        f"feed/{RETRIED}.json": payload(USDMXN=21).encode(),
        f"feed/{SHARED}.json": payload(USDMXN=22).encode(),
    }
    assert rows_of(warehouse.read("errors")) == [
        ("feed", REFUSED, 1, 4, 503, "Señal\nperdida")
    ]
    assert rows_of(warehouse.read("extract_ledger")) == [
        (1, "feed", DONE, "Completed", 1, "2025-01-08", "2025-01-09"),
        (1, "feed", RETRIED, "Completed", 1, "2025-01-08", "2025-07-16"),
        (1, "payroll", SHARED, "Completed", 1, None, None),
        (2, "feed", SHARED, "Completed", 1, "2025-06-02", "2025-07-16"),
        (3, "feed", REFUSED, "Failed", 1, "2025-07-03", None),
    ]
    assert statuses(warehouse) == [
        (2, "Completed", "2025-07-16"),
        (3, "Failed", None),
        (4, "Failed", None),
        (5, "Completed", "2025-07-16"),
        (6, "Requested", None),
    ]


def test_run_processes_pending_requests_and_is_idempotent(warehouse, source):
    assert run_extract(warehouse, source, RUN_TIME)
    assert_run_is_complete(warehouse)

    files_before = read_files(warehouse.root)
    replay = ExtractRun(warehouse, FailOnCallSource(), RUN_TIME)
    replay.run()
    assert rows_of(replay.failure_digest) == [
        (3, "feed", 1, REFUSED, "http_503"),
        (4, "feed", 0, "", "invalid_request"),
    ]
    assert read_files(warehouse.root) == files_before


@pytest.mark.parametrize("table", ["errors", "extract_ledger", "requests"])
def test_interrupted_run_resumes_without_refetching(
    warehouse, source, stop_before_commit, table
):
    statuses_before = statuses(warehouse)
    ledger_before = rows_of(warehouse.read("extract_ledger"))
    stop_before_commit(warehouse.table(table))
    with pytest.raises(Stopped):
        run_extract(warehouse, source, RUN_TIME)
    assert statuses(warehouse) == statuses_before
    assert (rows_of(warehouse.read("extract_ledger")) == ledger_before) == (
        table != "requests"
    )

    run_extract(warehouse, FailOnCallSource(), RUN_TIME)
    assert_run_is_complete(warehouse)


def test_request_added_during_interruption_is_deferred_to_next_run(
    spark, warehouse, source
):
    ExtractRun(warehouse, source, RUN_TIME).run(stop_after="payloads")
    warehouse.table("requests").append(
        make_df(
            spark,
            "requests",
            [(7, "feed", make_additional_info("2025-03-03"), "Requested")],
        )
    )
    run_extract(warehouse, source, RUN_TIME)
    assert statuses(warehouse)[-1] == (7, "Requested", None)


def test_new_input_requests_are_ingested_once(warehouse, source):
    run_extract(warehouse, source, RUN_TIME)
    statuses_before = statuses(warehouse)
    new_requests = [
        (7, "feed", make_additional_info(), "Requested", "2025-07-16"),
        (8, "feed", make_additional_info(), "Requested", "2025-08-01"),
    ]
    inputs = write_tables(
        Path(warehouse.inputs), requests=[*TABLES["requests"], *new_requests]
    )

    reopened_warehouse = Warehouse(warehouse.spark, warehouse.root, inputs)
    for _ in range(2):
        take_in_requests(reopened_warehouse)
    assert statuses(reopened_warehouse) == [
        *statuses_before,
        (7, "Requested", None),
        (8, "Requested", None),
    ]


@pytest.mark.usefixtures("either_join")
def test_next_run_processes_new_and_corrected_requests_and_skips_cancelled(
    warehouse, source
):
    run_extract(warehouse, source, RUN_TIME)
    completed, failed, invalid, *others = TABLES["requests"]
    edited_requests = [
        (*failed[:3], "Cancelled", failed[4]),
        (4, "feed", make_additional_info(SHARED), *invalid[3:]),
    ]
    new_requests = [
        (7, "feed", make_additional_info(DONE), "Requested", "2025-06-03"),
        (8, "feed", make_additional_info(DONE), "Requested", "2025-08-01"),
    ]
    write_tables(
        Path(warehouse.inputs),
        requests=[completed, *edited_requests, *others, *new_requests],
    )

    run_extract(warehouse, source, moment("2025-08-02"))
    assert statuses(warehouse) == [
        (2, "Completed", "2025-07-16"),
        (3, "Cancelled", None),
        (4, "Completed", "2025-08-02"),
        (5, "Completed", "2025-07-16"),
        (6, "Requested", None),
        (7, "Completed", "2025-08-02"),
        (8, "Completed", "2025-08-02"),
    ]


def test_repeated_failures_are_not_rewritten(warehouse, source):
    def get_written_row_counts():
        return [
            count_written_rows(warehouse.table(name).path)
            for name in ("extract_ledger", "requests")
        ]

    run_extract(warehouse, source, RUN_TIME)
    assert get_written_row_counts() == [3, 3]
    run_extract(warehouse, source, moment("2025-07-17"))
    assert get_written_row_counts() == [3, 3]


def test_nothing_is_written_when_no_request_is_pending(warehouse_with):
    warehouse = warehouse_with(**{**TABLES, "requests": TABLES["requests"][-1:]})
    assert not run_extract(warehouse, FailOnCallSource(), RUN_TIME)
    assert not Path(warehouse.root).exists()


def test_daily_runs_fetch_only_pending_dates_and_stop_when_complete(warehouse_with):
    warehouse = warehouse_with(**{**TABLES, "requests": TABLES["requests"][:2]})
    responses = warehouse.read("api_responses")
    assert (
        run_daily(
            warehouse, lambda day: RecordedSource(responses, used=day), RUN_TIME, days=7
        )
        == 2
    )
    assert statuses(warehouse) == [
        (2, "Completed", "2025-07-16"),
        (3, "Completed", "2025-07-17"),
    ]
    assert rows_of(
        ExtractRun(warehouse, FailOnCallSource(), moment("2025-07-17")).replies,
        "extract_date",
    ) == [(REFUSED,)]


def test_new_failure_overwrites_only_matching_error_row(spark, warehouse):
    initial_responses = [
        (1, "feed", SHARED, None, 500, "first"),
        (2, "feed", REFUSED, None, 500, "first"),
    ]
    for responses in (
        initial_responses,
        [(3, "feed", REFUSED, None, None, None, "second")],
    ):
        store_error_replies(
            warehouse, classify(make_df(spark, "api_responses", responses))
        )
    assert rows_of(warehouse.read("errors"), "extract_date", "error_text") == [
        (SHARED, "first"),
        (REFUSED, "second"),
    ]


def test_invalid_requests_are_quarantined_with_raw_text(warehouse):
    validate_requests(warehouse, RUN_TIME)
    quarantined = rows_of(
        warehouse.quarantine("requests").read(),
        "request_id",
        "additional_info",
        "verdict",
    )
    assert quarantined == [
        (4, make_additional_info("2025-02-30", "2025-03-03"), "bad_date")
    ]


def test_retries_back_off_and_are_not_repeated_on_rerun(spark, warehouse, source):
    dates = make_df(
        spark,
        "extract_ledger",
        [(1, "feed", day) for day in (SHARED, REFUSED, "2025-03-03")],
    )
    policy = RetryPolicy(max_calls=3, first_wait_seconds=10, backoff=5)
    waits = []
    for run_source in (source, FailOnCallSource()):
        outcomes = fetch_with_retry(
            warehouse, dates, run_source, policy, RUN_TIME, waits.append
        )
        assert rows_of(outcomes, "calls", "wait_seconds", "status") == [
            (1, 0, "Completed"),
            (2, 10, "Completed"),
            (3, 60, "Failed"),
        ]
    assert waits == [10, 50]


def test_retried_dates_are_landed_and_completed(warehouse, source):
    retry_failed_dates(warehouse, source, RUN_TIME)
    assert list(read_files(warehouse.landing.path)) == [f"feed/{RETRIED}.json"]
    assert rows_of(warehouse.read("extract_ledger"), "status") == [("Completed",)] * 3


def test_ledger_compaction_sorts_rows_and_is_idempotent(warehouse_with):
    rows = [(i % 5, "feed", f"2025-0{1 + i % 7}-01", "Failed", 1) for i in range(12)]
    warehouse = warehouse_with(extract_ledger=rows)
    compact_ledger(warehouse)
    compacted_df = warehouse.read("extract_ledger")
    stored_rows = rows_of(
        compacted_df,
        "_metadata.file_name",
        "_metadata.row_index",
        "request_id",
        "extract_date",
    )
    sort_keys = [(-request_id, day) for *_, request_id, day in stored_rows]
    assert sort_keys == sorted(sort_keys)
    assert len(sort_keys) == 7

    compact_ledger(warehouse)
    assert rows_of(warehouse.read("extract_ledger").drop("n_rows")) == rows_of(
        compacted_df.drop("n_rows")
    )


def test_daily_run_updates_weekly_comparison_after_interruptions(
    warehouse, source, stop_before_commit
):
    for table, run_source in (
        ("rates", source),
        ("weekly_comparison", FailOnCallSource()),
    ):
        stop_before_commit(warehouse.table(table))
        with pytest.raises(Stopped):
            requests_to_report(warehouse, run_source, RUN_TIME)
    files_before = read_files(warehouse.table("rates").path)

    requests_to_report(warehouse, FailOnCallSource(), RUN_TIME)
    assert read_files(warehouse.table("rates").path) == files_before
    assert warehouse.read("raw_rates").count() == 2
    weekly_rows = rows_of(
        warehouse.read("weekly_comparison"),
        "curr_first_week_day",
        "prev_last_val",
        "curr_last_val",
    )
    assert weekly_rows == [(SHARED, 20.0, 22.0)]


def test_daily_run_on_existing_warehouse_matches_full_rebuild(warehouse_with):
    future_rates = [
        ("other", "USD", "MXN", day, 1.0, "2099-06-01")
        for day in ("2025-01-06", "2025-01-13")
    ]
    warehouse = warehouse_with(**{**TABLES, "rates": [*TABLES["rates"], *future_rates]})
    refresh_weekly(warehouse, moment("2025-07-15"))
    put_file(
        warehouse.landing.path, "feed/2025-01-31.json", payload(USDMXN=5), "2025-01-31"
    )
    put_file(
        warehouse.landing.path, "feed/2025-01-20.json", payload(USDMXN=19), "2025-01-21"
    )

    requests_to_report(
        warehouse, RecordedSource(warehouse.read("api_responses")), RUN_TIME
    )
    latest_df = get_latest_versions(warehouse.read("rates")).filter(
        "process_name = 'feed'"
    )
    assert rows_of(latest_df, "rate_date", "rate") == [
        (RETRIED, 21.0),
        ("2025-01-20", 19.0),
        ("2025-01-31", 20.0),
        (SHARED, 22.0),
    ]
    assert_same_rows(
        warehouse.read("weekly_comparison"), weekly_comparison(warehouse.read("rates"))
    )
