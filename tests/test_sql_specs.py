"""Queries that can be expressed in SQL must return exactly the same rows as their SQL specs."""

from __future__ import annotations

import pytest

from martwright.cli import discover_queries
from martwright.sql_specs import has_spec
from tests.support import assert_same_rows, get_sample_data_dir, run_sql_spec

QUERIES = discover_queries()
QUERIES_WITH_SPECS = [name for name in QUERIES if has_spec(name)]


@pytest.mark.parametrize(
    "name",
    [
        "ingest_quarantine",
        "fct_sales",
        "fct_inventory_daily",
        "revenue_margin_by_period",
        "frequent_product_sets",
    ],
)
def test_query_matches_sql_spec_on_sample_data(spark, name):
    assert_same_rows(
        QUERIES[name](spark, get_sample_data_dir("sf0.01")),
        run_sql_spec(name, get_sample_data_dir("sf0.01")),
    )
