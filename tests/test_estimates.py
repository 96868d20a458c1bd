"""Tests that compare sketch-based approximations with exact results."""

from __future__ import annotations

import math

import pytest

from martwright.reports import queries
from tests.support import run_sql_spec


@pytest.mark.parametrize(
    ("query", "exact_name", "estimate"),
    [
        (queries.approx_distinct_buyers, "exact_distinct_buyers", "buyers"),
        (
            queries.approx_rolling_active_customers,
            "exact_rolling_active_customers",
            "active_28d",
        ),
    ],
)
def test_approx_distinct_counts_are_within_tolerance(
    spark, data_dir, query, exact_name, estimate
):
    def index_by_group(rows: list[dict]) -> dict[tuple, int]:
        return {
            tuple(value for name, value in row.items() if name != estimate): row[
                estimate
            ]
            for row in rows
        }

    approx_counts = index_by_group(query(spark, data_dir).toArrow().to_pylist())
    exact_counts = index_by_group(run_sql_spec(exact_name, data_dir).to_pylist())
    assert approx_counts.keys() == exact_counts.keys()
    errors = [
        (abs(approx_counts[group] - exact_count), exact_count)
        for group, exact_count in exact_counts.items()
    ]
    assert all(error <= max(0.15 * exact_count, 3) for error, exact_count in errors)
    assert sum(
        error <= max(0.05 * exact_count, 2) for error, exact_count in errors
    ) >= 0.99 * len(errors)
    assert min(approx_counts.values()) >= 1


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    groups = run_sql_spec("sorted_order_values", data_dir).to_pylist()
    values_by_group = {
        (group["store_id"], group["quarter_start"]): group["order_values"]
        for group in groups
    }
    rows = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert len(rows) == len(values_by_group)
    for row in rows:
        values = values_by_group[row.store_id, row.quarter_start]
        assert row.order_count == len(values)
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = math.floor((quantile - 0.002) * len(values))
            max_rank = math.ceil((quantile + 0.002) * len(values)) + 1
            assert estimate in values[max(min_rank - 1, 0) : max_rank]
