"""Test that streaming jobs match batch results regardless of micro-batch splits, restarts and replays."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from ratemill.operators.daily import day_over_day
from ratemill.operators.periods import weekly_comparison
from ratemill.operators.tracking import compute_request_progress
from ratemill.operators.versions import get_latest_versions
from ratemill.plans.load import run_load
from ratemill.schemas import RATE_KEY
from ratemill.sources.stored import StoredTable
from ratemill.sources.warehouse import Warehouse
from ratemill.streaming import files, monitoring, rates
from ratemill.streaming.runner import (
    run_available_now,
    read_document_stream,
    read_table_stream,
)
from tests.builders import (
    Stopped,
    assert_same_rows,
    make_df,
    moment,
    payload,
    put_file,
    rows_of,
    write_tables,
)
from tests.hostile import AdversarialTables

TABLES = AdversarialTables(seed=11).all()


def split_into_batches(rows, n_batches=2):
    shuffled = random.Random(2).sample(rows, len(rows))
    return [shuffled[start::n_batches] for start in range(n_batches)]


@pytest.fixture
def run_batches(monkeypatch):
    """Run the stream once per batch, failing the last batch after its write to force a replay."""
    original_publish = StoredTable._publish

    def run(batches, write_batch, start_query, output_table: StoredTable):
        def publish_then_fail(table, *args):
            original_publish(table, *args)
            if table.path == output_table.path:
                monkeypatch.setattr(StoredTable, "_publish", original_publish)
                raise Stopped

        for batch_number, batch in enumerate(batches, start=1):
            write_batch(batch_number, batch)
            if batch_number == len(batches):
                monkeypatch.setattr(StoredTable, "_publish", publish_then_fail)
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    run_available_now(start_query())
            run_available_now(start_query())
        return output_table.read()

    return run


@pytest.fixture
def stream_rows(spark, tmp_path, run_batches):
    def run(warehouse, job, source_table, batches, output_table):
        source_dir = tmp_path / "watched"
        return run_batches(
            batches,
            lambda batch_number, batch: write_tables(
                source_dir / str(batch_number), **{source_table: batch}
            ),
            lambda: job(
                warehouse, read_table_stream(spark, str(source_dir), source_table)
            ),
            warehouse.table(output_table),
        )

    return run


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (files.ingest_raw, ["raw_rates"]),
        (files.load_rates, ["rates", "quarantine/quotes"]),
    ],
)
def test_file_stream_matches_batch_load(
    spark, warehouse_with, run_batches, tmp_path, job, tables
):
    warehouse = warehouse_with()
    documents = list(
        {
            filename: (filename, mtime, text)
            for filename, mtime, text in TABLES["raw_rates"]
        }.values()
    )

    edge_paths = [
        "_feed/2025-01-06.json",
        ".feed/2025-01-06.json",
        "feed/_a.json",
        "feed/.b.json",
        "feed/06 10:00.json",
    ]
    documents += [
        (path, moment("2025-01-07"), payload(USDMXN=1)) for path in edge_paths
    ]
    first_batch, second_batch = split_into_batches(
        [*documents, ("feed/empty.json", moment("2025-01-07"), "")]
    )
    first_batch.append(
        ("feed/2025-01-06.json", moment("2025-01-07"), payload(USDMXN=20))
    )
    second_batch.append(
        ("feed/2025-01-06.json", moment("2025-01-08"), payload(USDMXN=25))
    )
    batch_warehouse = Warehouse(
        spark, str(tmp_path / "batch"), landing_path=warehouse.landing.path
    )

    def write_and_batch_load(_, new_files):
        for filename, mtime, text in new_files:
            put_file(warehouse.landing.path, filename, text, mtime.isoformat())
        run_load(batch_warehouse)

    def start_query():
        return job(warehouse, read_document_stream(warehouse.landing))

    run_batches(
        [first_batch, second_batch],
        write_and_batch_load,
        start_query,
        warehouse.table(tables[0]),
    )

    assert rows_of(
        batch_warehouse.read("rates").filter("process_name = 'feed'"), "rate"
    ) == [(20.0,), (25.0,)]
    for table in tables:
        assert_same_rows(warehouse.read(table), batch_warehouse.read(table))
    assert_same_rows(
        warehouse.quarantine("files").read(), batch_warehouse.quarantine("files").read()
    )


def test_stream_starts_with_empty_landing_zone(warehouse_with):
    warehouse = warehouse_with()
    run_available_now(
        files.ingest_raw(warehouse, read_document_stream(warehouse.landing))
    )
    assert warehouse.read("raw_rates").isEmpty()


def test_refresh_weekly_matches_full_rebuild(spark, warehouse_with, stream_rows):
    warehouse = warehouse_with(rates=TABLES["rates"])
    updates = TABLES["rate_updates"]
    weekly_df = stream_rows(
        warehouse,
        rates.refresh_weekly,
        "rate_updates",
        split_into_batches(updates),
        "weekly_comparison",
    )

    versions_df = make_df(spark, "rates", TABLES["rates"] + updates)
    valid_df = versions_df.dropna(subset=RATE_KEY)
    assert_same_rows(weekly_df, weekly_comparison(valid_df))
    assert_same_rows(warehouse.read("rates").distinct(), valid_df.distinct())
    assert_same_rows(
        warehouse.quarantine("rate_updates").read().distinct(),
        versions_df.subtract(valid_df),
    )


def test_refresh_daily_matches_full_rebuild(spark, warehouse_with, stream_rows):
    daily_df = stream_rows(
        warehouse_with(),
        rates.refresh_daily,
        "rates",
        split_into_batches(TABLES["rates"], 3),
        "daily_change",
    )
    assert_same_rows(
        daily_df,
        day_over_day(get_latest_versions(make_df(spark, "rates", TABLES["rates"]))),
    )


def test_refresh_daily_includes_preexisting_rates(spark, warehouse_with, stream_rows):
    existing_rows, *batches = split_into_batches(TABLES["rates"])
    daily_df = stream_rows(
        warehouse_with(rates=existing_rows),
        rates.refresh_daily,
        "rates",
        batches,
        "daily_change",
    )
    assert_same_rows(
        daily_df,
        day_over_day(get_latest_versions(make_df(spark, "rates", TABLES["rates"]))),
    )


def test_latest_quotes_keeps_latest_valid_rate_and_counts_rows_exactly_once(
    warehouse_with, stream_rows
):
    latest_row = ("a", "USD", "MXN", "2025-01-07", 21.0, "2025-01-08")
    correction = ("a", "USD", "MXN", "2025-01-06", 25.0, "2025-03-01")
    invalid_rows = [
        ("a", "USD", quote, "2025-01-08", 0.0, "2025-01-09") for quote in ("EUR", "MXN")
    ]
    batches = [[latest_row, invalid_rows[0]], [correction, latest_row, invalid_rows[1]]]
    assert rows_of(
        stream_rows(
            warehouse_with(), rates.latest_quotes, "rates", batches, "latest_quotes"
        )
    ) == [
        ("a", "USD", "EUR", None, None, None, "2025-01-09", 1),
        (*latest_row, "2025-03-01", 4),
    ]


def test_request_progress_matches_batch_result(spark, warehouse_with, stream_rows):
    warehouse = warehouse_with(range_requests=TABLES["range_requests"])
    tracking_rows = TABLES["date_tracking"]
    actual_df = stream_rows(
        warehouse,
        monitoring.request_progress,
        "date_tracking",
        split_into_batches(tracking_rows),
        "request_progress",
    )
    expected_df = compute_request_progress(
        make_df(spark, "date_tracking", tracking_rows), warehouse.read("range_requests")
    )
    assert_same_rows(actual_df, expected_df)


def test_late_failure_merges_incidents_across_month_boundary(
    warehouse_with, stream_rows
):
    def make_response(called_at, day="2025-01-06", status=500):
        return 0, "feed", day, called_at, status, payload()

    batches = [
        [
            make_response("2024-12-05 10:00"),
            make_response("2025-01-31 23:53"),
            make_response("2025-02-01 00:03", "2025-01-07"),
        ],
        [
            make_response("2025-02-01 00:06", status=200),
            make_response("2025-02-01 00:08:00.000001"),
        ],
        [make_response("2025-01-31 23:58"), make_response("2025-01-31 23:58")],
    ]
    incidents_df = stream_rows(
        warehouse_with(),
        monitoring.failure_alerts,
        "api_responses",
        batches,
        "failure_incidents",
    )
    assert rows_of(
        incidents_df.selectExpr(
            "first_failure", "last_failure", "n_failures", "size(dates)"
        )
    ) == [
        ("2024-12-05 10:00:00", "2024-12-05 10:00:00", 1, 1),
        ("2025-01-31 23:53:00", "2025-02-01 00:03:00", 4, 2),
        ("2025-02-01 00:08:00.000001", "2025-02-01 00:08:00.000001", 1, 1),
    ]
