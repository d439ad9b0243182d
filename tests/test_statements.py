"""Tests that every query with an equivalent SQL statement returns the same result as that statement."""

import pytest

from ratemill.cli import discover_queries
from ratemill.queries.statements import SQL_FOLDER, build_statement
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if (SQL_FOLDER / f"{name}.sql").exists()]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_statement(spark, inputs, name):
    assert_matches_sql(QUERIES[name](spark, inputs), inputs, build_statement(name))


@pytest.mark.parametrize(
    "name",
    [
        "weekly_restatements",
        "request_turnaround",
        "convert_event_values",
        "plan_backfill",
    ],
)
def test_results_do_not_depend_on_session_settings(spark, hostile, name):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert_matches_sql(QUERIES[name](session, hostile), hostile, build_statement(name))
