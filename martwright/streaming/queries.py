"""Run each streaming job on the tables in `data_dir`, restarting it partway through, and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.ingest.audit_trail import stored_rows_by_file
from martwright.ingest.inbox import Inbox
from martwright.runtime.scratch import create_scratch_dir, scratch_scope
from martwright.sources.warehouse import Warehouse, open_raw
from martwright.streaming.alerts import OrphanLineAlerts, ReorderAlerts
from martwright.streaming.backfill import backfill, land_batches
from martwright.streaming.customers import CustomerHistory
from martwright.streaming.files import FeedLoader
from martwright.streaming.job import StreamingJob
from martwright.streaming.sales import HourlyOrderCounts, SalesLines, StoreDailyRevenue


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending files as they land and return the stored row counts per file."""
    warehouse = Warehouse.scratch(spark)
    with scratch_scope(spark):
        job = FeedLoader(warehouse, create_scratch_dir(spark, "landing"))
        batches = Inbox.from_folder(spark, data_dir).unpack()
        midpoint = len(batches) // 2
        land_batches(job, batches[:midpoint])
        land_batches(job, batches[midpoint:])
    return stored_rows_by_file(warehouse).drop("log_rows")


def stream_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current sales lines, joined from separate order and order line streams."""
    return _run_backfill(spark, data_dir, SalesLines)


def stream_store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed-order revenue per store and day, net of later refunds and corrections."""
    return _run_backfill(spark, data_dir, StoreDailyRevenue)


def stream_hourly_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders and delivered rows per store and hour."""
    return _run_backfill(spark, data_dir, HourlyOrderCounts)


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history, updated incrementally from each extract."""
    history_df = _run_backfill(spark, data_dir, CustomerHistory)
    output_columns = [
        "customer_id",
        "opened_batch_id",
        "email",
        "city",
        "loyalty_tier",
        "valid_from",
        "valid_to",
    ]
    return history_df.select(
        *output_columns, col("valid_to").isNull().alias("is_current")
    )


def stream_reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event for each time a store's stock of a product fell below its reorder point or recovered."""
    return _run_backfill(spark, data_dir, ReorderAlerts)


def stream_orphan_line_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines whose order did not arrive within 48 hours."""
    return _run_backfill(spark, data_dir, OrphanLineAlerts)


def _run_backfill(
    spark: SparkSession, data_dir: str, kind: type[StreamingJob]
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    with scratch_scope(spark):
        job = kind(warehouse, create_scratch_dir(spark, "landing"))
        backfill(job, open_raw(spark, data_dir))
    return job.output.read()
