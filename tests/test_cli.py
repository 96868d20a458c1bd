"""End-to-end CLI tests using two nightly batches of synthetic retail data."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest

from martwright.cli import main
from martwright.models.catalog import PublishedModels
from martwright.sources.warehouse import Warehouse
from tests.support import Stopped, stopping_before_publishing, collect_sorted_tuples


def write_nightly_batch(batch_dir: Path, day: int, tier: str) -> str:
    # The next incremental run does not reprocess midnight orders, so they keep their original surrogate keys.
    timestamp = f"2026-07-0{day} 00:00:00"
    files = {
        "customers": f"customer_id,email,signup_date,loyalty_tier,updated_at\nC1,a@b.example,2025-01-01,{tier},{timestamp}",
        "products": f"product_id,sku,category,unit_cost,unit_price\nP{day},K{day},Toys,4.00,10.00",
        "stores": f"store_id,store_name,store_type,region\nS{day},Quay,online,North",
        "orders": f"order_id,customer_id,store_id,order_date,order_status\nO{day},C1,S1,{timestamp},completed",
        "order_items": f"order_item_id,order_id,product_id,quantity,line_total\nL{day},O{day},P1,1,10.00",
        "inventory_snapshots": f"snapshot_date,store_id,product_id,quantity_on_hand\n2026-07-0{day},S1,P1,3",
    }
    batch_dir.mkdir()
    for name, content in files.items():
        (batch_dir / f"{name}.csv").write_text(content)
    return str(batch_dir)


def test_two_daily_runs_end_to_end(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    warehouse = Warehouse(spark, root)
    assert main(["daily", root, write_nightly_batch(tmp_path / "1", 1, "bronze")]) == 0
    assert collect_sorted_tuples(
        warehouse.check_results.read().groupBy("passed").count()
    ) == [(True, 52)]

    second_run_args = [
        "daily",
        root,
        write_nightly_batch(tmp_path / "2", 2, "gold"),
        "--batch-id",
        "second",
    ]
    with stopping_before_publishing("fct_sales"), pytest.raises(Stopped):
        main(second_run_args)
    # Staging now contains a duplicate customer, so one check fails.
    assert main(second_run_args) == 1
    assert main(["check", root, "--checks", "fct_sales", "one_current_version"]) == 0

    models = PublishedModels(warehouse)
    joined_df = models.fct_sales.join(models.dim_customer, "customer_key")
    versions = collect_sorted_tuples(
        joined_df, "order_item_id", "loyalty_tier", "is_current"
    )
    assert versions == [("L1", "BRONZE", False), ("L2", "GOLD", True)]
    assert models.fct_inventory_daily.count() == 2
    assert spark.sql("SELECT * FROM stg_orders").count() == 2

    assert (
        main(
            [
                "query",
                "revenue_margin_by_period",
                root,
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted_tuples(report_df) == [
        ("FY2026-Q3", "North", "Toys", 2, 2, 2, Decimal("20.00"), Decimal("12.00"), 0.6)
    ]

    query = "SELECT count(*) AS files, (SELECT sum(line_total) FROM fct_sales) AS revenue FROM ingestion_run_log"
    assert main(["sql", root, query, "--output", str(tmp_path / "answer")]) == 0
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [
        (12, 20)
    ]


def test_load_fails_on_missing_file(spark, tmp_path):
    assert (
        main(
            ["load", str(tmp_path / "warehouse"), str(tmp_path), "--only", "stores.csv"]
        )
        == 1
    )
