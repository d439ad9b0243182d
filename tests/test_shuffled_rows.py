"""Tests that jobs updating part of a large table do not shuffle the unaffected rows."""

from datetime import date, timedelta

from ratemill.operators import merge
from ratemill.operators import requests as request_ops
from ratemill.operators.daily import day_over_day
from ratemill.operators.incremental import recompute_daily_rows, get_changed_weeks
from ratemill.operators.lineage import trace_rates
from ratemill.operators.versions import build_override_versions, filter_new_versions
from ratemill.plans.extract import take_in_requests
from ratemill.sources.stored import StoredTable
from ratemill.sources.warehouse import Warehouse
from tests.builders import (
    assert_same_rows,
    make_df,
    payload,
    rows_of,
    count_shuffled_rows,
    make_additional_info,
    write_tables,
)


def requests(ids, status="Requested", day="2025-01-06"):
    return [
        (request_id, "feed", make_additional_info(day), status) for request_id in ids
    ]


def test_read_does_not_shuffle_rows_unaffected_by_upserts(as_if_large, tmp_path):
    table = StoredTable(
        as_if_large,
        str(tmp_path),
        origin=make_df(as_if_large, "requests", requests(range(2000))),
    )
    table.upsert(
        make_df(as_if_large, "requests", requests(range(20), "Failed")), ["request_id"]
    )
    table.upsert(
        make_df(as_if_large, "requests", requests(range(10), "Completed")),
        ["request_id"],
    )

    assert count_shuffled_rows(table.read()) < 300
    expected_statuses = ["Completed"] * 10 + ["Failed"] * 10 + ["Requested"] * 1980
    assert rows_of(table.read(), "request_id", "status") == list(
        enumerate(expected_statuses)
    )


def test_anti_join_with_saturated_prefilter_keeps_unmatched_null_and_duplicate_keys(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(merge, "SIEVE_ROWS", 1)
    target_df = make_df(
        as_if_large, "requests", requests([None, *range(200), *range(200)])
    )
    batch_df = make_df(as_if_large, "requests", requests([None, *range(40), 7]))
    unmatched_df = merge.anti_join_batch(
        target_df, batch_df, ["request_id"], reread=True
    )
    assert [key for (key,) in rows_of(unmatched_df, "request_id")] == [
        None,
        *sorted([*range(40, 200)] * 2),
    ]


def test_ingestion_compares_only_upserted_requests_with_input(
    as_if_large, tmp_path, monkeypatch
):
    inputs = write_tables(tmp_path / "inputs", requests=requests(range(2000)))
    warehouse = Warehouse(as_if_large, str(tmp_path / "warehouse"), inputs)
    warehouse.table("requests").upsert(
        make_df(as_if_large, "requests", requests(range(3), "Failed")), ["request_id"]
    )
    submitted_rows = (
        requests([0], day="2025-01-07")
        + requests([1], "Cancelled")
        + requests(range(2, 2001))
    )
    write_tables(tmp_path / "inputs", requests=submitted_rows)
    original_new_or_edited = request_ops.new_or_edited
    shuffled_row_counts = []

    def spy_new_or_edited(submitted_df, stored_df):
        shuffled_row_counts.append(
            count_shuffled_rows(original_new_or_edited(submitted_df, stored_df))
        )
        return original_new_or_edited(submitted_df, stored_df)

    monkeypatch.setattr(request_ops, "new_or_edited", spy_new_or_edited)
    take_in_requests(warehouse, ["requests"])

    assert shuffled_row_counts[0] < 100
    expected_statuses = ["Requested", "Cancelled", "Failed"] + ["Requested"] * 1998
    assert rows_of(warehouse.read("requests"), "request_id", "status") == list(
        enumerate(expected_statuses)
    )


def versions(feed, n_days, rate=17.0, updated_at="2025-07-01"):
    return [
        (feed, "USD", "MXN", date(2020, 1, 6) + timedelta(days=n), rate + n, updated_at)
        for n in range(n_days)
    ]


def test_filter_new_versions_avoids_full_shuffle_of_large_batch(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(merge, "SIEVE_ROWS", 4)
    old_rows = versions("feed", 1400)
    new_rows = versions("feed", 1400, updated_at="2025-07-02")
    stored_df = make_df(as_if_large, "rates", old_rows)
    batch_df = make_df(as_if_large, "rates", new_rows)

    assert (
        count_shuffled_rows(filter_new_versions(batch_df, stored_df))
        < len(new_rows) / 2
    )
    assert_same_rows(filter_new_versions(batch_df, stored_df), batch_df)
    assert_same_rows(
        filter_new_versions(
            make_df(as_if_large, "rates", new_rows + old_rows[:700]), stored_df
        ),
        batch_df,
    )


def test_daily_recompute_shuffles_rows_grouped_by_week_and_ignores_prefilter_false_positives(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(merge, "SIEVE_ROWS", 1)
    changes_df = make_df(as_if_large, "rates", versions("feed", 1400))
    stored_df = make_df(as_if_large, "rates", versions("unchanged", 70))
    recomputed_df = recompute_daily_rows(
        stored_df, changes_df, get_changed_weeks(changes_df).localCheckpoint()
    )

    assert count_shuffled_rows(recomputed_df) < 700
    assert_same_rows(recomputed_df, day_over_day(changes_df))


def test_build_override_versions_does_not_shuffle_every_restatement(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(merge, "SIEVE_ROWS", 1)
    restated_rows = [
        row for rate in range(1000) for row in versions("feed", 2, float(rate))
    ]
    stored_df = make_df(as_if_large, "rates", restated_rows + versions("other", 100))
    fetched_rows = [
        ("feed", "USD", "MXN", day, 999.0, "2025-07-16")
        for day in ("2020-01-06", "2020-01-07", "2020-01-08")
    ]
    overrides_df = build_override_versions(
        make_df(as_if_large, "rates", fetched_rows), stored_df
    )

    assert count_shuffled_rows(overrides_df) < len(restated_rows) / 4
    assert rows_of(overrides_df) == fetched_rows[1:]


def test_trace_rates_shuffles_each_rate_at_most_three_times_and_matches_exact_filenames(
    as_if_large,
):
    rate_rows = versions("team/feed", 1000)
    filenames = [
        "team/feed/2020-01-06.json",
        "team/feed/2020-01-07.json",
        "team/feed/2020-1-8.json",
        "2020-01-08.json",
    ]
    raw_df = make_df(
        as_if_large,
        "raw_rates",
        [(name, "2025-07-01", payload(USDMXN=17.0)) for name in filenames],
    )
    ledger_df = make_df(
        as_if_large, "extract_ledger", [(5, "team/feed", "2020-01-08", "Completed")]
    )
    lineage_df = trace_rates(
        make_df(as_if_large, "rates", rate_rows), raw_df, ledger_df
    )

    assert count_shuffled_rows(lineage_df) < 3.1 * len(rate_rows)
    assert rows_of(
        lineage_df, "rate_date", "n_documents", "evidence", "confirmed_at", "request_id"
    )[:3] == [
        ("2020-01-06", 1, "confirmed", "2025-07-01", None),
        ("2020-01-07", 1, "differs", None, None),
        ("2020-01-08", 0, "no_document", None, 5),
    ]
