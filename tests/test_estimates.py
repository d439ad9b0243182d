"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from ratemill.queries.market import approx_change_quantiles
from ratemill.queries.monitoring import approx_arrival_delay, approx_load_coverage
from ratemill.queries.statements import build_statement
from tests.builders import rows_of
from tests.comparison import run_sql


def query_exact_rows(inputs, sql):
    return sorted(tuple(row.values()) for row in run_sql(inputs, sql).to_pylist())


def assert_near_quantiles(estimates, sorted_values, probabilities, rank_error):
    tolerance = rank_error * len(sorted_values) + 1
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank, "the estimate is not an observed value"
        assert (
            min_rank - tolerance
            <= probability * len(sorted_values)
            <= max_rank + tolerance
        )


def test_change_quantiles(spark, inputs):
    sql = f"SELECT base, quote, list(change_pct ORDER BY change_pct) FROM ({build_statement('daily_changes')}) GROUP BY ALL"
    approx_rows = rows_of(approx_change_quantiles(spark, inputs))
    for row, (*pair, changes) in zip(
        approx_rows, query_exact_rows(inputs, sql), strict=True
    ):
        assert row[:3] == (*pair, len(changes))
        assert_near_quantiles(row[3:], changes, [0.01, 0.5, 0.99], 0.001)


def test_arrival_delay(spark, inputs):
    sql = """
        SELECT coalesce(month, 'all'), list(hours ORDER BY hours)
        FROM (
            SELECT strftime(rate_date, '%Y-%m') AS month,
                   (epoch_us(updated_at) - epoch_us(rate_date)) / 1e6 / 3600 AS hours
            FROM rates
        )
        GROUP BY ROLLUP (month)
    """
    for row, (period, hours) in zip(
        rows_of(approx_arrival_delay(spark, inputs)),
        query_exact_rows(inputs, sql),
        strict=True,
    ):
        assert (*row[:2], row[-1]) == (period, len(hours), hours[-1])
        assert_near_quantiles(row[2:5], hours, [0.5, 0.9, 0.99], 0.005)


def test_load_coverage(spark, inputs):
    sql = """
        SELECT coalesce(week::VARCHAR, 'all'), count(*),
               count(DISTINCT (process_name, base, quote)), count(DISTINCT (process_name, base, quote, rate_date))
        FROM (SELECT *, date_trunc('week', updated_at)::DATE AS week FROM rates)
        GROUP BY ROLLUP (week)
    """
    for row, exact_row in zip(
        rows_of(approx_load_coverage(spark, inputs)),
        query_exact_rows(inputs, sql),
        strict=True,
    ):
        assert row[:2] == exact_row[:2]
        for estimate, count in zip(row[2:], exact_row[2:], strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)
