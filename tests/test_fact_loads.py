"""Tests for watermark-based incremental fact loads and the jobs that merge late-arriving data."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from martwright.models.calendar import Calendar
from martwright.models.catalog import Models, PublishedModels
from martwright.models.facts import INVENTORY_KEY, SALES_KEY
from martwright.models.intermediate import enrich_lines
from martwright.plans.build import (
    build_dim_date,
    build_star_schema,
    merge_late_arrivals,
)
from martwright.plans.fact_loads import (
    BY_MONTH,
    high_water_mark,
    load_fact,
    repair_sales_keys,
)
from martwright.runtime.frames import create_local_df
from martwright.sources.warehouse import Warehouse
from tests.builders import make_raw_tables
from tests.support import assert_same_rows, collect_sorted_tuples


def make_sales_models(spark, *timestamps: str) -> Models:
    """Build models with one single-line order per timestamp, using the timestamp as both order and line ID."""
    orders = [{"order_id": ts, "order_date": ts} for ts in timestamps]
    items = [{"order_item_id": ts, "order_id": ts} for ts in timestamps]
    return Models(spark, make_raw_tables(spark, orders=orders, order_items=items))


@pytest.mark.parametrize(
    ("stored", "mark"),
    [
        ([20260630, 20260701], date(2026, 7, 1)),
        ([20240229, 20271231, 20610505], date(2024, 2, 29)),
        ([20000101, 20271231], date(2026, 1, 1)),
        ([], date(2026, 1, 1)),
    ],
)
def test_watermark_ignores_dates_outside_calendar(spark, warehouse, stored, mark):
    warehouse.fct_sales.replace(
        create_local_df(spark, zip(stored), "date_key int"), BY_MONTH.expression
    )
    assert high_water_mark(warehouse.fct_sales) == mark


@pytest.mark.parametrize(
    ("period", "partitions"),
    [("month", ["20260700"]), ("day", ["20260704", "20260705"])],
)
def test_rows_at_or_before_watermark_midnight_require_full_refresh(
    spark, warehouse, period, partitions
):
    loaded_ts = "2026-07-05 20:00"
    previous_day_ts = "2026-07-04 23:00"
    midnight_ts = "2026-07-05 00:00"
    morning_ts = "2026-07-05 09:00"
    full_models = make_sales_models(
        spark, loaded_ts, previous_day_ts, midnight_ts, morning_ts
    )
    load_fact(
        warehouse.fct_sales,
        SALES_KEY,
        make_sales_models(spark, loaded_ts).sales_after,
        partition_by=period,
    )
    load_fact(warehouse.fct_sales, SALES_KEY, full_models.sales_after)
    assert collect_sorted_tuples(warehouse.fct_sales.read(), "order_item_id") == [
        (morning_ts,),
        (loaded_ts,),
    ]
    load_fact(
        warehouse.fct_sales, SALES_KEY, full_models.sales_after, full_refresh=True
    )
    assert warehouse.fct_sales.read().count() == 4
    assert warehouse.fct_sales.partitions() == partitions


def test_calendar_persists_across_rebuilds(warehouse):
    calendar = Calendar(
        date(2030, 1, 1), date(2030, 1, 31), fallback_mark=date(2029, 12, 31)
    )
    build_dim_date(warehouse, calendar)
    build_dim_date(warehouse)
    assert PublishedModels(warehouse).calendar == calendar
    assert warehouse.dim_date.read().count() == 31


def test_load_is_idempotent_for_same_run_id(spark, warehouse):
    models = Models(
        spark,
        make_raw_tables(spark, inventory_snapshots=[{"snapshot_date": "2061-01-01"}]),
    )
    for _ in range(2):
        load_fact(
            warehouse.fct_inventory_daily,
            INVENTORY_KEY,
            models.inventory_after,
            run_id="tonight",
        )
    assert warehouse.fct_inventory_daily.read().count() == 1


def test_merge_late_arrivals_matches_full_build(spark, tmp_path):
    late_timestamps = {"_ingested_at": "2026-07-20", "updated_at": "2026-07-19"}
    raw_tables = make_raw_tables(
        spark,
        customers=[{}],
        stores=[{}],
        products=[{"unit_cost": "4.00", **late_timestamps}],
        orders=[
            {},
            {"order_id": "O2", "order_date": "2026-06-15 10:00"},
            {"order_status": "refunded", "order_date": "2026-06-01", **late_timestamps},
        ],
        order_items=[
            {},
            {"order_item_id": "L2", "order_id": "O2"},
            {"order_item_id": "L3", "order_id": "O2", **late_timestamps},
            {
                "line_total": "99.00",
                "_ingested_at": "2026-07-20",
                "updated_at": "2026-01-01",
            },
        ],
        inventory_snapshots=[
            {"quantity_on_hand": 5},
            {"store_id": "unknown", "snapshot_date": "2062-01-01"},
            {"quantity_on_hand": 2, **late_timestamps},
            {"store_id": "S2", "quantity_on_hand": 7},
            {
                "store_id": "S2",
                "quantity_on_hand": 99,
                "_ingested_at": "2026-07-20",
                "updated_at": "2026-01-01",
            },
        ],
    )
    build_star_schema(
        Warehouse(spark, str(tmp_path), raw_tables.loaded_before(date(2026, 7, 10))),
        intermediates=False,
    )
    warehouse = Warehouse(spark, str(tmp_path), raw_tables)
    assert build_star_schema(warehouse, intermediates=False).fct_sales.count() == 2

    published_models = PublishedModels(warehouse)
    full_models = Models(spark, raw_tables)
    for _ in range(2):
        merge_late_arrivals(warehouse, date(2026, 7, 10))
        assert_same_rows(published_models.fct_sales, full_models.fct_sales)
        assert_same_rows(
            published_models.fct_inventory_daily, full_models.fct_inventory_daily
        )
    assert repair_sales_keys(warehouse.fct_sales, published_models).isEmpty()


def test_merge_late_arrivals_before_first_build_loads_all_rows(spark, warehouse):
    items = [{}, {"order_item_id": "L2", "_ingested_at": "2026-07-20"}]
    merge_late_arrivals(
        warehouse.over(make_raw_tables(spark, orders=[{}], order_items=items)),
        date(2026, 7, 10),
    )
    assert collect_sorted_tuples(warehouse.fct_sales.read(), "order_item_id") == [
        ("L1",),
        ("L2",),
    ]


@pytest.mark.parametrize(("formula", "share"), [("ratio", 0.6), ("as_written", 9.6)])
def test_margin_formula_is_configurable(spark, formula, share):
    raw_tables = make_raw_tables(
        spark,
        products=[{"unit_cost": "2.00"}],
        orders=[{}],
        order_items=[{"quantity": 2}],
    )
    models = Models(spark, raw_tables)
    line = enrich_lines(models.order_lines, models.dim_product, formula).first()
    assert (line.gross_margin_amount, line.gross_margin_pct) == (
        Decimal("6.00"),
        pytest.approx(share),
    )
