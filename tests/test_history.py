"""Tests for each state transition in the SCD Type 2 history."""

from __future__ import annotations

import pytest

from martwright.errors import DuplicateKeyError, StaleExtractError
from martwright.operators.history import update_history
from martwright.sources.feeds import CUSTOMERS
from tests.builders import make_raw_df
from tests.support import Stopped, stopping_before_publishing, collect_sorted_tuples

ABSENT = object()
RUN_DAYS = (10, 20, 30)

# Customer ID -> (`updated_at` day in each of three extracts, expected (valid_from, valid_to) days).
HISTORY_SCENARIOS = {
    "unchanged": ([1, 1, 1], [(1, None)]),
    "changed twice": ([1, 11, 21], [(1, 11), (11, 21), (21, None)]),
    "time goes back": ([5, 2, 4], [(5, None)]),
    "time goes back, then on": ([5, 2, 6], [(5, 6), (6, None)]),
    "time is lost": ([1, None, 21], [(1, 21), (21, None)]),
    "opened without a time": ([None, 11, 21], [(None, None)]),
    "joins late": ([ABSENT, ABSENT, 21], [(21, None)]),
    "deleted": ([1, ABSENT, ABSENT], [(1, 20)]),
    "changed, then deleted": ([1, 11, ABSENT], [(1, 11), (11, 30)]),
    "returns as before": ([1, ABSENT, 1], [(1, None), (1, 20)]),
}


def make_customer_extracts(spark, *runs: int):
    return make_raw_df(
        spark,
        CUSTOMERS,
        *(
            {
                "customer_id": customer_id,
                "city": f"city in run {run}",
                "updated_at": update_days[run] and f"2026-01-{update_days[run]:02}",
                "_ingested_at": f"2026-01-{RUN_DAYS[run]}",
            }
            for customer_id, (update_days, _) in HISTORY_SCENARIOS.items()
            for run in runs
            if update_days[run] is not ABSENT
        ),
    )


def assert_history_matches_scenarios(history) -> None:
    versions_df = (
        history.read()
        .selectExpr("customer_id", "day(valid_from)", "day(valid_to)")
        .toDF("id", "start", "end")
    )
    assert collect_sorted_tuples(versions_df) == [
        (customer_id, *interval)
        for customer_id in sorted(HISTORY_SCENARIOS)
        for interval in HISTORY_SCENARIOS[customer_id][1]
    ]
    assert collect_sorted_tuples(
        history.read().filter("customer_id = 'unchanged'"), "city"
    ) == [("city in run 0",)]


@pytest.mark.parametrize(
    "steps", [[(2, 0, 1)], [(0,), (1,), (2,)], [(0,), (0, 1, 2), (2,)]]
)
def test_history_is_independent_of_extract_batching_and_replays(
    spark, warehouse, steps
):
    for runs in steps:
        update_history(
            warehouse.customers_snapshot,
            make_customer_extracts(spark, *runs),
            "customer_id",
        )
    assert_history_matches_scenarios(warehouse.customers_snapshot)


def test_interrupted_run_leaves_history_unchanged(spark, warehouse):
    history = warehouse.customers_snapshot
    update_history(history, make_customer_extracts(spark, 0), "customer_id")
    original_rows = collect_sorted_tuples(history.read())
    with stopping_before_publishing("customers_snapshot"), pytest.raises(Stopped):
        update_history(history, make_customer_extracts(spark, 1, 2), "customer_id")
    assert collect_sorted_tuples(history.read()) == original_rows
    update_history(history, make_customer_extracts(spark, 1, 2), "customer_id")
    assert_history_matches_scenarios(history)


def test_rejects_duplicate_keys_within_extract(spark, warehouse):
    with pytest.raises(DuplicateKeyError):
        update_history(
            warehouse.customers_snapshot,
            make_customer_extracts(spark, 0, 0),
            "customer_id",
        )


def test_rejects_stale_extract(spark, warehouse):
    history = warehouse.customers_snapshot
    update_history(history, make_customer_extracts(spark, 2), "customer_id")
    original_rows = collect_sorted_tuples(history.read())
    with pytest.raises(StaleExtractError, match="batch 2026-01-20"):
        update_history(history, make_customer_extracts(spark, 1, 2), "customer_id")
    assert collect_sorted_tuples(history.read()) == original_rows
