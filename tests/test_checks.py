"""Tests that each data quality check detects invalid rows and handles nulls and boundary values."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from martwright.errors import ChecksFailedError
from martwright.operators import checks
from martwright.quality import suite
from martwright.quality.gate import run_checks
from martwright.quality.reconciliation import current_version_counts
from martwright.runtime.frames import create_local_df
from tests.support import collect_sorted_tuples


@pytest.fixture
def tables(spark):
    child_rows = [
        ("a", 0),
        ("a", 1),
        ("a", 5),
        ("x", 6),
        ("x", -1),
        ("y", None),
        (None, 2),
        (None, 2),
    ]
    return {
        "child": create_local_df(spark, child_rows, "id string, amount int"),
        "parent": create_local_df(spark, [("a",), ("a",), (None,)], "id string"),
    }


EXPECTED_FAILURE_COUNTS = {
    checks.Unique("child", "id"): 2,
    checks.NotNull("child", "id"): 2,
    checks.AcceptedValues("child", "id", ("a",)): 2,
    checks.Relationships("child", "id", parent="parent"): 3,
    checks.AcceptedRange("child", "amount", above=0): 2,
    checks.Between("child", "amount", 1, 5): 3,
    checks.RowCountsMatch("child", None, source="parent"): 1,
    checks.Relationships("parent", "id", parent="child"): 0,
}


def test_run_checks_persists_all_results_and_reports_failures(warehouse, tables):
    for run_id in ("monday", "monday", "tuesday"):
        report = run_checks(
            list(EXPECTED_FAILURE_COUNTS), tables, warehouse.check_results, run_id
        )
    expected = sorted(
        (check.model, check.name, count, count == 0)
        for check, count in EXPECTED_FAILURE_COUNTS.items()
    )
    assert (
        collect_sorted_tuples(
            report.results, "model", "check_name", "failures", "passed"
        )
        == expected
    )
    assert warehouse.check_results.read().count() == 2 * len(EXPECTED_FAILURE_COUNTS)
    assert not report.passed
    with pytest.raises(ChecksFailedError, match="between child.amount: 3"):
        report.raise_if_failed()


def test_enforce_raises_only_on_violations(tables):
    checks.Relationships("parent", "id", parent="child").enforce(tables)
    with pytest.raises(ChecksFailedError, match="occurrences"):
        checks.Unique("parent", "id").enforce(tables)


@pytest.mark.parametrize(
    ("fact", "passes"),
    [(["10.01"], True), (["10.02"], False), (["9.98"], False), ([], True)],
)
def test_revenue_reconciliation_has_one_cent_tolerance(spark, fact, passes):
    totals_by_table = {"raw_order_items": ["4.00", "6.00"], "fct_sales": fact}
    schema = "line_total decimal(12,2)"
    tables = {
        name: create_local_df(spark, zip(map(Decimal, totals)), schema)
        for name, totals in totals_by_table.items()
    }
    assert suite.REVENUE_MATCHES.violations(tables).isEmpty() == passes


def test_current_version_check_fails_only_on_multiple_current_rows(spark):
    versions = [
        ("one", True, None),
        ("none", False, None),
        ("two", True, None),
        ("two", True, None),
    ]
    dim_df = create_local_df(
        spark,
        versions,
        "customer_id string, is_current boolean, valid_to timestamp_ntz",
    )
    assert collect_sorted_tuples(
        suite.ONE_CURRENT_VERSION.violations({"dim_customer": dim_df})
    ) == [("two", 2)]
    assert collect_sorted_tuples(
        current_version_counts(dim_df), "customer_id", "failed"
    ) == [("none", False), ("two", True)]


def test_suite_has_expected_check_counts_by_type():
    assert Counter(check.name for check in suite.ALL_CHECKS) == {
        "not_null": 19,
        "unique": 13,
        "relationships": 9,
        "accepted_values": 3,
        "between": 3,
        "accepted_range": 2,
        "one_current_version": 1,
        "reconcile_row_count": 1,
        "reconcile_revenue": 1,
    }


def test_select_checks_filters_by_group_model_or_type():
    selectors = (None, ["staging"], ["marts", "reconcile_revenue"], ["dim_date"])
    assert [len(suite.select_checks(names)) for names in selectors] == [52, 24, 26, 2]
    with pytest.raises(ValueError, match="mart"):
        suite.select_checks(["mart"])
