"""Tests comparing sketch-based reports with exact counts and ranks."""

from __future__ import annotations

import pytest

from loanlake.plain_sql import build_statement
from loanlake.plans import reports
from tests.compare import rows_of, run_sql


@pytest.fixture(params=["awkward_dir", "sample_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def keyed(result, num_key_columns: int) -> dict:
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows_of(result)}


def is_near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def is_approx_quantile(estimate: int, values: list[int], probability: float) -> bool:
    below = sum(v < estimate for v in values)
    at_or_below = sum(v <= estimate for v in values)
    size = len(values)
    return (
        below < at_or_below
        and below <= (probability + 0.01) * size
        and at_or_below >= (probability - 0.01) * size
    )


def test_approx_branch_reach(spark, data_dir):
    sql = f"""
        SELECT branch_id, period, count(*), count(DISTINCT listed_agent), count(DISTINCT loan_id),
            count(DISTINCT customer_id)
        FROM (
            SELECT *, unnest([strftime(call_date, '%Y-%m'), 'ALL']) AS period
            FROM ({build_statement("branch_calls")}) WHERE call_date IS NOT NULL
        ) GROUP BY 1, 2"""
    exact = keyed(run_sql(data_dir, sql), 2)
    estimated = keyed(reports.approx_branch_reach(spark, data_dir), 2)
    assert estimated.keys() == exact.keys()
    for key, (calls, *estimates) in estimated.items():
        assert calls == exact[key][0] and all(map(is_near, estimates, exact[key][1:]))


def test_approx_rolling_reach(spark, data_dir):
    sql = f"""
        SELECT name, day, count(*), count(DISTINCT customer_id)
        FROM (
            SELECT *, made_at::DATE + unnest(range(30))::INTEGER AS day
            FROM (SELECT *, unnest([channel, 'all']) AS name FROM ({build_statement("contacts_made")}))
        ) WHERE customer_id IS NOT NULL AND year(day) = 2025 GROUP BY 1, 2"""
    exact = keyed(run_sql(data_dir, sql), 2)
    estimated = keyed(reports.approx_rolling_reach(spark, data_dir), 2)
    assert len(estimated) == 4 * 181
    for key, (contacts, customers) in estimated.items():
        exact_contacts, exact_customers = exact.get(key, (0, 0))
        assert contacts == exact_contacts and is_near(customers, exact_customers)


def test_approx_call_duration(spark, data_dir):
    sql = f"""
        SELECT branch_id, list(call_duration_sec) FROM ({build_statement("branch_calls")})
        WHERE call_status = 'COMPLETED' GROUP BY 1"""
    exact = keyed(run_sql(data_dir, sql), 1)
    estimated = keyed(reports.approx_call_duration(spark, data_dir), 1)
    assert estimated.keys() == exact.keys()
    for key, (calls, *quantiles, max_duration) in estimated.items():
        [durations] = exact[key]
        assert (calls, max_duration) == (len(durations), max(durations))
        assert all(
            is_approx_quantile(q, durations, p)
            for q, p in zip(quantiles, (0.5, 0.9, 0.99))
        )


def test_approx_load_lag(spark, data_dir):
    sql = f"""
        SELECT table_name, updated_at::DATE, list(floor(micros / 1000000))
        FROM (
            SELECT table_name, updated_at,
                epoch_us(min(etl_loaded_at)) - epoch_us(updated_at) AS micros
            FROM ({build_statement("bronze_rows")}) GROUP BY table_name, id, updated_at
        ) GROUP BY 1, 2"""
    exact = keyed(run_sql(data_dir, sql), 2)
    estimated = keyed(reports.approx_load_lag(spark, data_dir), 2)
    assert estimated.keys() == exact.keys()
    for key, (change_count, late_count, median, p95, max_lag) in estimated.items():
        [lags] = exact[key]
        assert (change_count, late_count, max_lag) == (
            len(lags),
            sum(lag > 900 for lag in lags),
            max(lags),
        )
        assert is_approx_quantile(median, lags, 0.5) and is_approx_quantile(
            p95, lags, 0.95
        )
