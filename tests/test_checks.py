"""Tests for the model run on the wide source table and its data quality checks."""

import pytest

from ratemill.operators import quality
from ratemill.operators.daily import day_over_day
from ratemill.operators.quality import NOT_NULL, ColumnRule
from ratemill.operators.versions import get_latest_versions
from ratemill.operators.wide import unpivot
from ratemill.plans import checks
from ratemill.plans.models import run_models
from ratemill.sources.tables import SchemaMismatchError
from ratemill.sources.warehouse import Warehouse
from tests.builders import assert_same_rows, make_df, moment, rows_of

NOW = moment("2025-07-16")


def test_freshness_thresholds_are_exclusive(spark):
    timestamps = [
        "2025-07-17",
        "2025-07-12 23:59:59.5",
        "2025-07-12 23:59:59",
        "2025-07-09",
        "2025-07-08 23:59:59",
        None,
    ]
    df = make_df(
        spark,
        "rates",
        [{"process_name": str(n), "updated_at": ts} for n, ts in enumerate(timestamps)],
    )
    freshness_df = quality.freshness(
        df,
        NOW,
        checks.WIDE_SOURCE_FRESHNESS,
        expected=make_df(spark, "feeds", [("silent",)]),
    )
    assert [status for *_, status in rows_of(freshness_df)] == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
        "error",
        "error",
    ]


def test_failed_check_does_not_stop_remaining_checks(spark, warehouse_with):
    warehouse = warehouse_with()
    tables = {
        "listed": make_df(
            spark, "currencies", [("A", None), ("A", None), ("A", "x"), ("B", "y")]
        )
    }
    report = checks.run_checks(
        warehouse,
        tables,
        [ColumnRule("listed", "code"), ColumnRule("listed", "wide_column")],
    )
    assert rows_of(report.results.drop("table_name")) == [
        ("code", "not_null", 4, 0, True),
        ("code", "unique", 4, 1, False),
        ("wide_column", "not_null", 4, 2, False),
        ("wide_column", "unique", 4, 0, True),
    ]
    assert not report.passed
    assert checks.run_checks(
        warehouse, tables, [ColumnRule("listed", "code", (NOT_NULL,))]
    ).passed


def test_column_rule_rejects_unknown_check():
    with pytest.raises(ValueError, match="positive"):
        ColumnRule("rates", "rate", ("positive",))


def test_union_of_quarantined_and_clean_rows_equals_source(spark, hostile, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), hostile)
    checks.quarantine_source_rows(warehouse)
    clean_df = warehouse.read("clean_rates_wide")
    union_df = clean_df.unionByName(
        warehouse.quarantine("rates_wide").read(), allowMissingColumns=True
    )
    assert_same_rows(union_df, warehouse.read("rates_wide"))
    assert checks.run_checks(
        warehouse, {"rates_wide": clean_df}, checks.SOURCE_RULES
    ).passed


def test_model_run_creates_tables_views_and_check_results(spark, hostile, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), hostile)
    run = run_models(warehouse, NOW)

    long_rates = get_latest_versions(
        unpivot(spark.table("staged_rates_wide")).filter("rate_date IS NOT NULL")
    )
    assert_same_rows(warehouse.read("wide_daily_change"), day_over_day(long_rates))
    assert rows_of(
        warehouse.read("wide_weekly_comparison").select("run_timestamp").distinct()
    ) == [("2025-07-16",)]
    assert spark.table("wide_weekly_report").count() == run.report.count() > 0
    outcomes = run.checks.results.select("table_name", "passed").distinct()
    assert rows_of(outcomes) == [("rates_wide", False), ("weekly", True)]
    assert run.freshness.count() == 2


def test_incremental_model_run_merges_only_changed_weeks(spark, warehouse_with):
    def make_row(day, rate, updated_at):
        return {
            "process_name": "feed",
            "date_val": day,
            "usdmxn": rate,
            "updated_at": updated_at,
        }

    mondays = ["2025-01-20", "2025-01-27", "2025-02-03", "2025-02-10", "2025-02-17"]
    warehouse = warehouse_with(rates_wide=[make_row(day, 20.0, day) for day in mondays])
    run_models(warehouse, moment("2025-03-01"))
    warehouse.table("rates_wide").append(
        make_df(spark, "rates_wide", [make_row("2025-01-27", 22.0, "2025-07-01")])
    )
    run_models(warehouse, NOW, incremental=True)

    merged_df = warehouse.read("wide_weekly_comparison")
    assert rows_of(
        merged_df.filter("quote = 'MXN'"),
        "curr_first_week_day",
        "diff_last_val",
        "run_timestamp",
    ) == [
        ("2025-01-27", -2.0, "2025-07-16"),
        ("2025-02-03", 2.0, "2025-07-16"),
        ("2025-02-10", 0.0, "2025-03-01"),
        ("2025-02-17", 0.0, "2025-07-16"),
    ]
    run_models(warehouse, NOW)
    assert_same_rows(
        merged_df, warehouse.read("wide_weekly_comparison").drop("run_timestamp")
    )


def test_model_run_rejects_source_with_missing_currency_column(spark, tmp_path):
    make_df(spark, "rates_wide", []).drop("usdmxn").write.parquet(
        str(tmp_path / "rates_wide.parquet")
    )
    with pytest.raises(SchemaMismatchError, match="usdmxn is missing"):
        run_models(Warehouse(spark, str(tmp_path / "warehouse"), str(tmp_path)), NOW)
