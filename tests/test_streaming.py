"""Streaming output must not depend on micro-batch boundaries or on where a job is interrupted."""

from __future__ import annotations

import os
from datetime import timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from martwright.errors import MartwrightError
from martwright.ingest.audit_trail import stored_rows_by_file
from martwright.operators.dedupe import greatest_per_key
from martwright.plans.build import update_customer_history
from martwright.sources.raw import RawTables
from martwright.streaming.alerts import OrphanLineAlerts, ReorderAlerts
from martwright.streaming.backfill import backfill
from martwright.streaming.customers import CustomerHistory
from martwright.streaming.files import FeedLoader
from martwright.streaming.job import StreamingJob, append_epoch
from martwright.streaming.sales import HourlyOrderCounts, SalesLines, StoreDailyRevenue
from tests.builders import make_raw_row, write_table
from tests.support import (
    Stopped,
    assert_same_rows,
    run_sql_spec,
    stopping_before_publishing,
    collect_sorted_tuples,
)

ARRIVAL_COUNTER = count()


def land_rows(job: StreamingJob, **rows_by_feed: list[dict]) -> None:
    for feed in job.feeds:
        if rows := rows_by_feed.get(feed.name):
            path = Path(
                job.landing, feed.name, str(next(ARRIVAL_COUNTER)), "rows.parquet"
            )
            write_table(
                path, feed.raw_schema, [make_raw_row(feed, row) for row in rows]
            )


def land_and_run(job: StreamingJob, **rows_by_feed: list[dict]) -> None:
    land_rows(job, **rows_by_feed)
    job.start().awaitTermination()


def make_row_for_day(day: int, **overrides) -> dict:
    return {
        "_ingested_at": f"2026-07-{day:02}",
        "updated_at": f"2026-07-{day:02}",
        **overrides,
    }


@pytest.mark.parametrize(
    ("kind", "name"),
    [
        (SalesLines, "stream_sales_upsert"),
        (StoreDailyRevenue, "stream_store_daily_revenue"),
        (HourlyOrderCounts, "stream_hourly_order_counts"),
        (CustomerHistory, "customers_snapshot"),
        (ReorderAlerts, "stream_reorder_alerts"),
        (OrphanLineAlerts, "stream_orphan_line_alerts"),
    ],
)
def test_output_is_unchanged_by_smaller_batches_and_replayed_epochs(
    spark, warehouse, tmp_path, awkward_data, kind, name
):
    failed_epochs = set()

    class FailOncePerEpochJob(kind):
        """Job that fails once per epoch, after the write but before Spark commits it, then restarts."""

        def apply(self, batch, epoch):
            super().apply(batch, epoch)
            if epoch not in failed_epochs:
                failed_epochs.add(epoch)
                raise Stopped

        def start(self, interval=None):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                super().start().awaitTermination()
            return super().start()

    job = FailOncePerEpochJob(warehouse, str(tmp_path / "landing"))
    backfill(job, RawTables.from_folder(spark, awkward_data), steps=3)
    assert failed_epochs == {0, 1, 2}
    assert_same_rows(
        job.output.read().drop("opened_at"), run_sql_spec(name, awkward_data)
    )


def test_old_epochs_are_compacted_without_losing_or_duplicating_rows(spark, warehouse):
    table = warehouse.table("streaming", "log")
    for epoch in (0, 1, 2, 3, 3, 4):
        append_epoch(table, spark.range(epoch, epoch + 1), epoch, fold_every=3)
    assert collect_sorted_tuples(table.read()) == [(epoch,) for epoch in range(5)]
    assert table.partitions() == ["3", "4", "before-3"]


def test_sales_line_is_published_only_while_it_has_matching_order(warehouse, tmp_path):
    job = SalesLines(warehouse, str(tmp_path / "landing"))
    land_and_run(job, order_items=[make_row_for_day(5)])
    assert job.output.read().isEmpty()
    land_and_run(
        job,
        orders=[make_row_for_day(6)],
        order_items=[make_row_for_day(6, quantity=9, updated_at="2026-07-01")],
    )
    assert collect_sorted_tuples(job.output.read(), "order_id", "quantity") == [
        ("O1", 1)
    ]
    land_and_run(job, order_items=[make_row_for_day(7, order_id="O2")])
    assert job.output.read().isEmpty()


def test_refund_retracts_daily_revenue(warehouse, tmp_path):
    job = StoreDailyRevenue(warehouse, str(tmp_path / "landing"))
    land_and_run(
        job,
        orders=[make_row_for_day(5, store_id=None)],
        order_items=[make_row_for_day(5)],
    )
    assert collect_sorted_tuples(
        job.output.read(), "store_id", "order_count", "revenue"
    ) == [(None, 1, 10)]
    land_and_run(job, orders=[make_row_for_day(6, order_status="REFUNDED")])
    assert job.output.read().isEmpty()


def test_failure_between_alert_and_state_writes_does_not_duplicate_alerts(
    warehouse, tmp_path
):
    def make_snapshot(
        day: int, on_hand: int | None, snapshot_day: int | None = None
    ) -> dict:
        quantities = {
            "quantity_on_hand": on_hand,
            "quantity_reserved": 0,
            "reorder_point": 5,
        }
        return make_row_for_day(
            day, snapshot_date=f"2026-07-{snapshot_day or day:02}", **quantities
        )

    job = ReorderAlerts(warehouse, str(tmp_path / "landing"))
    land_rows(
        job,
        inventory_snapshots=[
            make_snapshot(2, 9),
            make_snapshot(3, 4),
            make_snapshot(4, None),
        ],
    )
    with stopping_before_publishing("reorder_alerts_shelves"), pytest.raises(
        StreamingQueryException
    ):
        job.start().awaitTermination()
    land_and_run(
        job,
        inventory_snapshots=[
            make_snapshot(5, 9, snapshot_day=1),
            make_snapshot(6, 3),
            make_snapshot(7, 5),
        ],
    )
    assert collect_sorted_tuples(
        job.output.read(), "quantity_available", "alert_event"
    ) == [(4, "RAISED"), (5, "CLEARED")]


def test_orphan_alert_is_raised_only_when_order_misses_deadline(warehouse, tmp_path):
    job = OrphanLineAlerts(warehouse, str(tmp_path / "landing"))
    land_and_run(
        job,
        order_items=[
            make_row_for_day(1, order_item_id=order_id, order_id=order_id)
            for order_id in ("in time", "late", "never")
        ],
    )
    land_and_run(job, orders=[make_row_for_day(3, order_id="in time")])
    assert job.output.read().isEmpty()
    land_and_run(job, orders=[make_row_for_day(4, order_id="late")])
    assert collect_sorted_tuples(job.output.read(), "order_id") == [
        ("late",),
        ("never",),
    ]


def test_running_loader_ingests_old_and_empty_files(warehouse, tmp_path):
    def land_file(
        batch_id: str, name: str, content: str, mtime: int | None = None
    ) -> None:
        (tmp_path / "upload").write_text(content)
        if mtime:
            os.utime(tmp_path / "upload", (mtime, mtime))
        Path(job.landing, batch_id).mkdir(parents=True, exist_ok=True)
        (tmp_path / "upload").rename(Path(job.landing, batch_id, name))

    job = FeedLoader(warehouse, str(tmp_path / "landing"))
    query = job.start("100 milliseconds")
    try:
        land_file("b1", "stores.csv", "store_id,store_name\nS1,Quay\nS1,Quay\n")
        land_file("b1", "notes.txt", "no feed")
        query.processAllAvailable()
        land_file("b2", "stores.csv", "store_id,store_name\nS1,Quay\n", mtime=1_000_000)
        query.processAllAvailable()
        land_file("b2", "orders.csv", "")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        stored_rows_by_file(warehouse),
        "batch_id",
        "source_file",
        "status",
        "log_rows",
        "raw_rows",
    ) == [
        ("b1", "stores.csv", "PARTIAL", 1, 1),
        ("b2", "orders.csv", "FAILED", 1, 0),
        ("b2", "stores.csv", "SUCCESS", 1, 1),
    ]


def test_extracts_in_same_trigger_are_applied_in_arrival_order(warehouse, tmp_path):
    landing_dir = tmp_path / "landing 100%"
    for mtime, (batch_id, customer_ids) in enumerate(
        {"batch_f0": ["C1"], "batch_0a": ["C1", "C2"]}.items(), 10**9
    ):
        path = landing_dir / batch_id / "customers.csv"
        path.parent.mkdir(parents=True)
        records = (
            f"{customer_id},a@b.example,2025-01-01" for customer_id in customer_ids
        )
        path.write_text("\n".join(["customer_id,email,signup_date", *records]))
        os.utime(path, (mtime, mtime))
    FeedLoader(warehouse, str(landing_dir)).start().awaitTermination()
    update_customer_history(warehouse)
    history = collect_sorted_tuples(
        warehouse.customers_snapshot.read(),
        "customer_id",
        "opened_batch_id",
        "valid_to",
    )
    assert history == [("C1", "batch_f0", None), ("C2", "batch_0a", None)]


def test_backlog_is_processed_in_bounded_micro_batches(warehouse, tmp_path):
    job = HourlyOrderCounts(
        warehouse, str(tmp_path / "landing"), max_bytes_per_trigger=1
    )
    for i in range(3):
        land_rows(job, orders=[make_row_for_day(5, order_id=f"O{i}")])
    query = job.start()
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    job.clean_up(timedelta(0))
    assert (
        collect_sorted_tuples(job.output.read(), "order_count")
        == collect_sorted_tuples(job.output.read_all_files(), "order_count")
        == [(3,)]
    )
    with pytest.raises(MartwrightError, match="whole arrivals"):
        CustomerHistory(warehouse, job.landing, max_bytes_per_trigger=1)


def test_compaction_keeps_only_latest_state(spark, warehouse):
    table = warehouse.table("streaming", "log")
    get_latest_records = partial(greatest_per_key, key=["id"], by=["epoch"])
    for epoch in (0, 1, 2, 3, 4, 4):
        append_epoch(
            table,
            spark.range(1).selectExpr("id", f"{epoch} AS epoch"),
            epoch,
            fold_every=2,
            compact=get_latest_records,
        )
    assert collect_sorted_tuples(table.read(), "epoch") == [(3,), (4,)]
