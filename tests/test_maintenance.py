"""Test catalog registration, retention, rollback and PII erasure. All personal data is synthetic."""

from __future__ import annotations

import json
import re
import shutil
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest

from martwright.models.catalog import Models, PublishedModels
from martwright.plans import maintenance, queries
from martwright.plans.build import build_dim_customer, build_star_schema, publish_names
from martwright.runtime.frames import create_local_df
from martwright.sources import feeds
from martwright.sources.warehouse import QUARANTINE_SCHEMA, Warehouse
from tests.builders import make_raw_df, make_raw_row, write_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    connect_duckdb,
    run_sql_spec,
    stopping_before_publishing,
    collect_sorted_tuples,
)
from tests.test_scale import get_query_plan

BAD_BATCH_VALUES = {
    "_batch_id": "bad",
    "_ingested_at": "2026-07-09",
    "updated_at": "2026-07-08",
}
ROWS_BY_FEED = {
    feeds.ORDERS: [
        {},
        {"order_date": "2026-07-05", **BAD_BATCH_VALUES},
        {"order_id": "O2", **BAD_BATCH_VALUES},
    ],
    feeds.ORDER_ITEMS: [
        {},
        {"order_item_id": "L2", "order_id": "O2"},
        {"quantity": 9, **BAD_BATCH_VALUES},
    ],
    feeds.INVENTORY_SNAPSHOTS: [
        {"quantity_on_hand": 5},
        {"quantity_on_hand": 1, **BAD_BATCH_VALUES},
        {"store_id": "S2", **BAD_BATCH_VALUES},
    ],
}


@pytest.fixture
def adopting(warehouse, tmp_path) -> Warehouse:
    tables = {
        feed.raw_table: [make_raw_row(feed, row) for row in rows]
        for feed, rows in ROWS_BY_FEED.items()
    }
    warehouse.adopt_raw_tables(write_tables(tmp_path / "outside", tables))
    return warehouse


def test_catalog_reflects_new_loads_and_date_filter_prunes_partitions(spark, adopting):
    build_star_schema(adopting, intermediates=False)
    adopting.raw_table(feeds.ORDERS).append(
        make_raw_df(spark, feeds.ORDERS, {"order_id": "O3", "order_status": "new"})
    )
    assert_same_rows(
        spark.table("staging.stg_orders"), PublishedModels(adopting)["stg_orders"]
    )
    assert_same_rows(
        spark.table("analytics.fct_sales"), PublishedModels(adopting).fct_sales
    )
    for fact_df in (spark.table("analytics.fct_sales"), adopting.fct_sales.read()):
        filtered_df = fact_df.filter("date_key > 20260704")
        assert collect_sorted_tuples(filtered_df, "order_item_id") == [("L1",)]
        assert re.search(r"PartitionFilters: .*20260704", get_query_plan(filtered_df))


def test_interrupted_catalog_update_serves_previous_version_until_republished(
    spark, warehouse
):
    def count_tables() -> int:
        return spark.sql("SHOW TABLES IN analytics LIKE 'dim_store*'").count()

    warehouse.dim_store.replace(spark.range(1))
    publish_names(warehouse)
    spark.sql(
        "CREATE OR REPLACE VIEW analytics.dim_store__files_of_an_analyst AS SELECT 1"
    )
    initial_table_count = count_tables()
    with patch(
        "martwright.sources.names._add_partitions", side_effect=Stopped
    ), pytest.raises(Stopped):
        warehouse.dim_store.replace(spark.range(2))
    assert spark.table("analytics.dim_store").count() == 1
    publish_names(warehouse)
    assert spark.table("analytics.dim_store").count() == 2
    assert count_tables() == initial_table_count
    spark.sql("DROP VIEW analytics.dim_store__files_of_an_analyst")


def test_cleanup_removes_only_expired_directories_written_by_current_process(
    spark, warehouse, tmp_path
):
    spark.range(5).write.parquet(str(tmp_path / "outside"))
    warehouse.dim_store.adopt(str(tmp_path / "outside"), "id long")
    for table in (warehouse.dim_store, warehouse.raw_table(feeds.STORES)):
        for row_count in (1, 2):
            table.replace(spark.range(row_count))
    previous_run_warehouse = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "copy"))
    )

    assert maintenance.clean_up(warehouse) == {"dim_store": (0, [])}
    assert maintenance.clean_up(warehouse, timedelta(0))["dim_store"].bytes_freed > 0
    assert maintenance.clean_up(warehouse, timedelta(0)) == {"dim_store": (0, [])}
    assert (
        warehouse.dim_store.read().count()
        == warehouse.dim_store.read_all_files().count()
        == 2
    )
    assert warehouse.raw_table(feeds.STORES).read_all_files().count() == 3
    assert spark.read.parquet(str(tmp_path / "outside")).count() == 5

    bytes_freed, skipped_dirs = maintenance.clean_up(
        previous_run_warehouse, timedelta(0)
    )["dim_store"]
    assert (
        bytes_freed,
        len(skipped_dirs),
        previous_run_warehouse.dim_store.read_all_files().count(),
    ) == (0, 1, 3)


def test_interrupted_rollback_matches_full_build_after_retry(spark, adopting, tmp_path):
    models = build_star_schema(adopting, names=False)
    with stopping_before_publishing("order_items"), pytest.raises(Stopped):
        maintenance.roll_back_batches(adopting, ["bad"])
    maintenance.roll_back_batches(adopting, ["bad"])
    assert collect_sorted_tuples(
        models.fct_sales, "order_item_id", "date_key", "quantity"
    ) == [("L1", 20260701, 1)]
    assert collect_sorted_tuples(models.fct_inventory_daily, "quantity_on_hand") == [
        (5,)
    ]
    assert_same_rows(
        models.int_order_items_enriched,
        Models(spark, adopting.raw()).int_order_items_enriched,
    )
    assert [adopting.raw()[feed].count() for feed in ROWS_BY_FEED] == [1, 2, 1]
    assert spark.read.parquet(str(tmp_path / "outside/raw_orders.parquet")).count() == 3


def test_rollback_changes_match_diff_between_full_builds(spark, data_dir):
    loads_sql = " UNION ALL ".join(
        f"SELECT _batch_id, _ingested_at FROM {feed.raw_table}" for feed in ROWS_BY_FEED
    )
    bad_batches_sql = f"SELECT DISTINCT _batch_id FROM ({loads_sql}) WHERE _ingested_at::DATE BETWEEN '2026-07-02' AND '2026-07-16'"
    valid_batch_filter = f"_batch_id NOT IN {[batch_id for (batch_id,) in connect_duckdb(data_dir).sql(bad_batches_sql).fetchall()]}"
    expected = []
    for model, key in (
        ("fct_sales", "sales_key"),
        ("fct_inventory_daily", "inventory_key"),
    ):
        builds = run_sql_spec(model, data_dir), run_sql_spec(
            model,
            data_dir,
            **{feed.raw_table: valid_batch_filter for feed in ROWS_BY_FEED},
        )
        rows_before, rows_after = (
            {row[key]: row for row in build.to_pylist()} for build in builds
        )
        for row_key in rows_before | rows_after:
            old_row = rows_before.get(row_key, {})
            new_row = rows_after.get(row_key, {})
            action = ("RESTATED" if old_row else "ADDED") if new_row else "DELETED"
            change = {"model": model, "row_key": row_key, "action": action}
            for suffix, row in (("before", old_row), ("after", new_row)):
                change[f"quantity_{suffix}"] = row.get(
                    "quantity", row.get("quantity_on_hand")
                )
                change |= {
                    f"{column}_{suffix}": row.get(column)
                    for column in ("date_key", "line_total")
                }
            expected += [change] * (old_row != new_row)
    assert expected
    assert_same_rows(
        queries.rollback_batches(
            spark, data_dir, (date(2026, 7, 2), date(2026, 7, 16))
        ),
        expected,
    )


def test_pii_erasure_recovers_from_interruption_and_leaves_no_copy_in_storage(
    spark, warehouse, tmp_path
):
    deleted_customer = {
        "customer_id": "C2",
        "first_name": "Ivo",
        "email": "ivo@shop.example",
        "city": "Quay",
    }
    extracts_df = make_raw_df(
        spark, feeds.CUSTOMERS, {}, deleted_customer, {"_ingested_at": "2026-07-09"}
    )
    warehouse.raw_table(feeds.CUSTOMERS).append(extracts_df)
    records = [
        json.dumps({"customer_id": "C2", "first_name": "Ivo", "email": None}),
        json.dumps(
            {"customer_id": "\xa0", "first_name": "Ivo", "email": "ivo@shop.example"}
        ),
        json.dumps(
            {"customer_id": None, "first_name": "Ann", "email": "ann@shop.example"}
        ),
        "{broken",
    ]
    rejected_rows = [
        (rejected_id, "b", "customers.csv", "", record, "", None)
        for rejected_id, record in enumerate(records)
    ]
    warehouse.quarantine.append(
        create_local_df(spark, rejected_rows, QUARANTINE_SCHEMA)
    )
    build_dim_customer(warehouse)
    keys_and_cities = collect_sorted_tuples(
        warehouse.dim_customer.read(), "customer_key", "city"
    )

    with stopping_before_publishing("customers_snapshot"), pytest.raises(Stopped):
        maintenance.erase_deleted_customer_pii(warehouse)
    assert maintenance.erase_deleted_customer_pii(warehouse) == []
    files = sorted(Path(tmp_path).rglob("*.parquet"))
    assert (
        maintenance.erase_deleted_customer_pii(warehouse) == []
        and sorted(Path(tmp_path).rglob("*.parquet")) == files
    )

    expected_customers = [("C1", None, "ann@shop.example"), ("C2", "ERASED", "ERASED")]
    expected_quarantine = [
        (None, None, None),
        (None, "Ann", expected_customers[0][2]),
        ("C2", "ERASED", None),
        ("\xa0", *expected_customers[1][1:]),
    ]
    expected = [
        (table, *row)
        for table in ("customers_snapshot", "dim_customer", "raw_customers")
        for row in expected_customers
    ]
    stored_pii = collect_sorted_tuples(
        maintenance.list_stored_pii(warehouse),
        "table_name",
        "customer_id",
        "first_name",
        "email",
    )
    second_extract_row = ("raw_customers", *expected_customers[0])
    assert stored_pii == sorted([*expected, second_extract_row]) + [
        ("rejected_records", *row) for row in expected_quarantine
    ]
    assert (
        collect_sorted_tuples(warehouse.dim_customer.read(), "customer_key", "city")
        == keys_and_cities
    )
    assert "Ivo" not in str(
        spark.read.parquet(*map(str, files), mergeSchema=True).collect()
    )
