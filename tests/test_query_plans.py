"""Tests that the reports' physical plans scale to large tables."""

import re

import pytest

from ratemill import sizing
from ratemill.cli import discover_queries
from ratemill.operators.incremental import recompute_weekly_rows, get_changed_weeks
from ratemill.operators.versions import upsert_rates
from ratemill.queries import build_recorded_source
from ratemill.sources.tables import read_table
from tests.builders import get_executed_plan

QUERIES = discover_queries()

# Maximum number of shuffles per report when no table is small enough to broadcast.
SHUFFLE_BUDGETS = {
    "classify_responses": 0,
    "parse_quotes": 0,
    "pending_requests": 0,
    "unpivot_rates": 0,
    "latest_rate_per_date": 1,
    "payload_field_drift": 1,
    "rate_revision_history": 1,
    "weekly_last_value": 1,
    "weekly_restatements": 1,
    "weekly_stats": 1,
    "consensus_rates": 2,
    "day_over_day": 2,
    "fill_rate_calendar": 2,
    "fit_rate_trends": 2,
    "merge_request_ranges": 2,
    "month_over_month": 2,
    "requested_pair_rates": 2,
    "rolling_volatility": 2,
    "slope_streaks": 2,
    "stale_rate_runs": 2,
    "weekly_report": 2,
    "requested_range_summary": 3,
    "top_weekly_movers": 3,
    "lookup_date_status": 4,
    "plan_fetches": 6,
}


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture(scope="module")
def plan_of(session, sample):
    return lambda name: get_executed_plan(QUERIES[name](session, sample))


@pytest.mark.parametrize(("name", "budget"), SHUFFLE_BUDGETS.items())
def test_report_plan_is_distributed_jvm_only_and_within_shuffle_budget(
    plan_of, monkeypatch, name, budget
):
    monkeypatch.setattr(sizing, "ONE_TASK_BYTES", 0)
    plan = plan_of(name)
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Broadcast|Python|InArrow", plan
    )
    assert plan.count("Exchange ") <= budget


@pytest.mark.parametrize(
    "name", ["weekly_report", "day_over_day", "slope_streaks", "latest_rate_per_date"]
)
def test_versions_are_partially_aggregated_before_first_shuffle(plan_of, name):
    pre_shuffle_plan = plan_of(name).rpartition("Exchange ")[2]
    assert re.search(r"partial_max|WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_filters_are_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(process_name,usd_history\).*In\(status",
        plan_of("pending_requests"),
    )


def test_unused_columns_are_pruned(plan_of):
    assert "usdmxn" not in plan_of("source_freshness")
    assert "additional_info" not in plan_of("request_turnaround")


def test_refresh_filters_versions_before_aggregation_even_for_large_batches(
    session, sample, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(sizing, "ONE_TASK_BYTES", 0)
    changed_weeks_df = get_changed_weeks(read_table(session, sample, "rate_updates"))
    plan = get_executed_plan(
        recompute_weekly_rows(read_table(session, sample, "rates"), changed_weeks_df)
    )
    pre_aggregation_plan = plan.partition("/rates.parquet")[0].rpartition(
        "partial_max(struct"
    )[2]
    assert re.search(
        "SortMergeJoin.*Exchange .*BroadcastHashJoin.*LeftSemi",
        pre_aggregation_plan,
        re.DOTALL,
    )


def test_upsert_scans_and_shuffles_target_once(session, sample):
    plan = get_executed_plan(
        upsert_rates(
            read_table(session, sample, "rates"),
            read_table(session, sample, "rate_updates"),
        )
    )
    assert (plan.count("/rates.parquet"), plan.count("Exchange ")) == (1, 1)


def test_recorded_responses_are_semi_joined_to_calls_before_ranking(session, sample):
    plan = get_executed_plan(
        build_recorded_source(session, sample).fetch(
            QUERIES["unfinished_calls"](session, sample)
        )
    )
    assert (
        "LeftSemi"
        in plan.partition("/api_responses.parquet")[0].rpartition("WindowGroupLimit")[2]
    )
