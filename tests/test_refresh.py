"""Tests that an incrementally refreshed weekly table always matches a full rebuild."""

import pytest

from ratemill.operators.incremental import INITIAL_WATERMARK, get_high_watermark
from ratemill.operators.periods import weekly_comparison
from ratemill.plans.models import build_currency_weekly, run_models
from ratemill.plans.refresh import (
    apply_changes,
    rebuild_weekly,
    refresh_weekly,
    refresh_weekly_stats,
)
from ratemill.schemas import RATE_KEY
from ratemill.sources.warehouse import Warehouse
from tests.builders import (
    Stopped,
    assert_same_rows,
    make_df,
    moment,
    rows_of,
    count_written_rows,
)

FIRST_RUN = moment("2025-07-01")
SECOND_RUN = moment("2025-07-16")
MONDAYS = ["2025-01-20", "2025-01-27", "2025-02-03", "2025-02-10", "2025-02-17"]


def make_mxn_row(day, rate, updated_at):
    return "feed", "USD", "MXN", day, rate, updated_at


@pytest.fixture
def warehouse(warehouse_with):
    warehouse = warehouse_with(rates=[make_mxn_row(day, 20.0, day) for day in MONDAYS])
    refresh_weekly(warehouse, FIRST_RUN)
    return warehouse


def weekly(warehouse):
    columns = ["curr_first_week_day", "prev_avg_val", "curr_avg_val", "run_timestamp"]
    return rows_of(warehouse.read("weekly_comparison"), *columns)


def test_late_arriving_rate_affects_only_its_week_and_the_next(
    spark, warehouse, stop_before_commit
):
    assert get_high_watermark(warehouse.read("weekly_comparison")) == moment(
        MONDAYS[-1]
    )
    warehouse.table("rates").append(
        make_df(spark, "rates", [make_mxn_row("2025-02-01", 22.0, MONDAYS[-1])])
    )

    rows_before = weekly(warehouse)
    stop_before_commit(warehouse.table("weekly_comparison"))
    with pytest.raises(Stopped):
        refresh_weekly(warehouse, SECOND_RUN)
    assert weekly(warehouse) == rows_before

    for _ in range(2):
        refresh_weekly(warehouse, SECOND_RUN)
        assert weekly(warehouse) == [
            ("2025-01-27", 20.0, 21.0, "2025-07-16"),
            ("2025-02-03", 21.0, 20.0, "2025-07-16"),
            ("2025-02-10", 20.0, 20.0, "2025-07-01"),
            ("2025-02-17", 20.0, 20.0, "2025-07-16"),
        ]


def test_empty_table_has_initial_watermark(warehouse):
    assert (
        get_high_watermark(warehouse.read("weekly_comparison").filter("false"))
        == INITIAL_WATERMARK
    )


@pytest.mark.usefixtures("either_join")
def test_incremental_refresh_and_out_of_order_batches_match_full_rebuild(
    spark, hostile, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), hostile)
    versions_df = warehouse.read("rates")
    updates_df = warehouse.read("rate_updates")
    rebuild_weekly(warehouse, FIRST_RUN, until=moment("2025-06-02"))
    refresh_weekly(warehouse, FIRST_RUN)
    assert_same_rows(
        warehouse.read("weekly_comparison"), weekly_comparison(versions_df)
    )

    for batch_df in (updates_df.filter("month(rate_date) = 6"), updates_df, updates_df):
        apply_changes(warehouse, batch_df, SECOND_RUN)
        expected_df = weekly_comparison(
            versions_df.unionByName(batch_df.dropna(subset=RATE_KEY))
        )
        assert_same_rows(warehouse.read("weekly_comparison"), expected_df)


def test_new_measure_is_null_for_unrefreshed_weeks(warehouse):
    refresh_weekly_stats(warehouse, ["last_val"])
    refresh_weekly_stats(warehouse, ["n_days", "last_val"], since=moment(MONDAYS[-1]))
    stats_df = warehouse.read("weekly_stats")
    assert stats_df.columns[-2:] == ["last_val", "n_days"]
    assert [row[-2:] for row in rows_of(stats_df)] == [(20.0, None)] * 4 + [(20.0, 1)]


def test_correction_writes_only_two_affected_weekly_rows(spark, warehouse):
    table = warehouse.table("weekly_comparison")
    count_before = count_written_rows(table.path)
    apply_changes(
        warehouse,
        make_df(spark, "rate_updates", [make_mxn_row(MONDAYS[1], 22.0, "2025-03-01")]),
        SECOND_RUN,
    )
    assert count_written_rows(table.path) - count_before == 2
    assert count_written_rows(warehouse.table("rates").path) == 1


def make_wide_mxn_row(day, rate, updated_at):
    return {
        "process_name": "feed",
        "date_val": day,
        "usdmxn": rate,
        "updated_at": updated_at,
    }


@pytest.mark.parametrize("incremental", [False, True])
def test_weekly_model_includes_wide_row_with_null_updated_at(
    spark, warehouse_with, incremental
):
    warehouse = warehouse_with(
        rates_wide=[make_wide_mxn_row(day, 20.0, day) for day in MONDAYS]
    )
    run_models(warehouse, FIRST_RUN)
    warehouse.table("rates_wide").append(
        make_df(spark, "rates_wide", [make_wide_mxn_row("2025-01-28", 30.0, None)])
    )
    report_df = run_models(warehouse, SECOND_RUN, incremental).report.filter(
        "quote = 'MXN'"
    )
    assert [
        close for _, close in rows_of(report_df, "curr_first_week_day", "curr_last_val")
    ] == [30.0, 20.0, 20.0, 20.0]


def test_currency_weekly_table_stays_sorted_by_week_after_refresh(
    spark, warehouse_with
):
    warehouse = warehouse_with(
        rates_wide=[make_wide_mxn_row(day, 20.0, day) for day in reversed(MONDAYS)]
    )
    for run_time in (FIRST_RUN, SECOND_RUN):
        weekly_df = build_currency_weekly(warehouse, "MXN", run_time)
        rows_in_file_order = rows_of(
            weekly_df,
            "_metadata.file_path",
            "_metadata.row_index",
            "curr_first_week_day",
        )
        assert [week for *_, week in rows_in_file_order] == MONDAYS[1:]
        warehouse.table("rates_wide").append(
            make_df(
                spark,
                "rates_wide",
                [make_wide_mxn_row("2025-01-21", 30.0, "2025-03-01")],
            )
        )
