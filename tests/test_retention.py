"""Tests for archiving superseded versions and tracing current rates back to their source documents."""

import pytest

from ratemill.operators.lineage import trace_rates
from ratemill.plans.retention import archive_old_versions
from tests.builders import Stopped, read_files, make_df, moment, payload, rows_of

RUN_TIME = moment("2025-07-16")


def version(rate, updated_at, quote="MXN", day="2025-01-06"):
    return "feed", "USD", quote, day, rate, updated_at


@pytest.mark.parametrize("stopped_at", ["rates_archive", "rates"])
def test_superseded_versions_are_archived_exactly_once_despite_interruption(
    spark, warehouse_with, stop_before_commit, stopped_at
):
    oldest = version(20.0, "2025-01-07")
    at_cutoff = version(None, "2025-07-01")
    recent = version(22.0, "2025-07-02")
    warehouse = warehouse_with(
        rates=[oldest, oldest, at_cutoff, at_cutoff, recent, recent]
    )
    input_files = read_files(warehouse.inputs)
    stop_before_commit(warehouse.table(stopped_at))
    with pytest.raises(Stopped):
        archive_old_versions(warehouse, RUN_TIME)
    assert warehouse.read("rates").count() == 6

    late_arriving = version(19.0, "2025-02-01")
    warehouse.table("rates").append(make_df(spark, "rates", [late_arriving]))
    archive = archive_old_versions(warehouse, RUN_TIME)
    assert rows_of(warehouse.read("rates")) == [at_cutoff, recent, recent]
    assert rows_of(archive.read().drop("move_id")) == [
        at_cutoff,
        late_arriving,
        oldest,
        oldest,
    ]
    assert not warehouse.table("rates").superseded_folders()

    warehouse_files = read_files(warehouse.root)
    archive_old_versions(warehouse, RUN_TIME)
    assert (read_files(warehouse.root), read_files(warehouse.inputs)) == (
        warehouse_files,
        input_files,
    )


def test_trace_rates_classifies_each_evidence_type(spark):
    rate_by_quote = {"CHF": 1.0, "EUR": None, "JPY": 150.0, "MXN": 21.0}
    rate_rows = [
        *(version(rate, "2025-01-09", quote) for quote, rate in rate_by_quote.items()),
        version(5.0, "2025-01-08"),
    ]
    raw_rows = [
        (
            "feed/2025-01-06.json",
            "2025-01-07",
            payload(USDMXN=21, USDEUR=None, USDJPY="150", USDCHF=2),
        ),
        ("feed/2025-01-06.json", "2025-01-08", payload(USDMXN=21.0)),
        (
            "feed/2025-01-06.json",
            "2025-01-09",
            '{"success": false, "quotes": {"USDMXN": 21, "USDJPY": 150}}',
        ),
    ]
    ledger_rows = [
        (request_id, "feed", "2025-01-06", status)
        for request_id, status in enumerate(["Failed", *["Completed"] * 2])
    ]
    no_document_row = version(1.0, "2025-01-09", day="2025-01-07")
    tables = {
        "rates": [*rate_rows, no_document_row],
        "raw_rates": raw_rows,
        "extract_ledger": ledger_rows,
    }
    lineage_df = trace_rates(
        *(make_df(spark, name, rows) for name, rows in tables.items())
    )
    assert rows_of(lineage_df.drop("process_name", "base")) == [
        ("CHF", "2025-01-06", 1.0, 3, "differs", None, 1),
        ("EUR", "2025-01-06", None, 3, "confirmed", "2025-01-07", 1),
        ("JPY", "2025-01-06", 150.0, 3, "not_quoted", None, 1),
        ("MXN", "2025-01-06", 21.0, 3, "confirmed", "2025-01-08", 1),
        ("MXN", "2025-01-07", 1.0, 0, "no_document", None, None),
    ]
