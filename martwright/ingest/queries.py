"""Queries that load the inbox in `data_dir` into a scratch warehouse and return the results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.csv import align_to_header
from martwright.ingest import preflight
from martwright.ingest.audit_trail import (
    RUN_LOG_SCHEMA,
    log_outcomes,
    stored_rows_by_file,
)
from martwright.ingest.deliveries import Delivery, ReceivedFiles
from martwright.ingest.inbox import Inbox
from martwright.ingest.loader import load_batches, store_deliveries
from martwright.runtime.scratch import scratch_scope
from martwright.sources import feeds
from martwright.sources.feeds import FEED_BY_FILE_NAME, FEEDS, Feed
from martwright.sources.warehouse import QUARANTINE_SCHEMA, Warehouse


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending batches and return the run log: one row per batch and feed, even for missing files."""
    run_log_df = _load_inbox(spark, data_dir).run_log.read_or_empty(RUN_LOG_SCHEMA)
    return run_log_df.drop("run_log_id", "started_at", "finished_at")


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending batches and return each rejected record in full, with its validation errors."""
    rejected_df = _load_inbox(spark, data_dir).quarantine.read_or_empty(
        f"{QUARANTINE_SCHEMA}, record_no bigint"
    )
    return rejected_df.select(
        "batch_id",
        "source_file",
        "record_no",
        "target_table",
        "raw_record",
        "validation_error",
    )


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending customer extracts and return the typed raw table."""
    return _load_feed(spark, data_dir, feeds.CUSTOMERS)


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending new and changed products and return the typed raw table."""
    return _load_feed(spark, data_dir, feeds.PRODUCTS)


def ingest_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending new and changed stores and return the typed raw table."""
    return _load_feed(spark, data_dir, feeds.STORES)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending order headers and return the typed raw table."""
    return _load_feed(spark, data_dir, feeds.ORDERS)


def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending order lines and return the typed raw table."""
    return _load_feed(spark, data_dir, feeds.ORDER_ITEMS)


def ingest_inventory_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending inventory snapshots, including duplicates, and return the typed raw table."""
    return _load_feed(spark, data_dir, feeds.INVENTORY_SNAPSHOTS)


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: interrupt a load, rerun it twice and return the stored row counts per file.

    The interruption is the worst case: the first batch's order lines are written to the raw and
    quarantine tables, but not yet recorded in the run log.
    """
    warehouse = Warehouse.scratch(spark)
    with scratch_scope(spark):
        batches = Inbox.from_folder(spark, data_dir).unpack(FEED_BY_FILE_NAME)
        if batches:
            started_feeds = FEEDS[: FEEDS.index(feeds.ORDER_ITEMS) + 1]
            *outcomes_to_log, _ = store_deliveries(
                warehouse, [Delivery(batches[0], feed) for feed in started_feeds]
            )
            log_outcomes(warehouse, outcomes_to_log)
        load_batches(warehouse, batches)
        load_batches(warehouse, batches)
    return stored_rows_by_file(warehouse).drop("rows_read")


def csv_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse pending files into sequentially numbered records, with string fields aligned to each file's header."""
    received = _read_inbox(spark, data_dir)
    field_values = align_to_header(col("fields"), col("header")).alias("field_values")
    return received.records(received.files).select(
        "batch_id", "source_file", "record_no", field_values
    )


def validation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load and return each pending file's read, valid and rejected counts, status and message."""
    return preflight.dry_run(_read_inbox(spark, data_dir))


def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each pending file's header and report how many lines an invalid header affects."""
    return preflight.check_headers(Inbox.from_folder(spark, data_dir))


def feed_type_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that would cause a pending file to fail with a type error."""
    return preflight.find_type_errors(_read_inbox(spark, data_dir))


def _read_inbox(spark: SparkSession, data_dir: str) -> ReceivedFiles:
    batches = Inbox.from_folder(spark, data_dir).unpack(FEED_BY_FILE_NAME)
    return ReceivedFiles(
        spark, [Delivery(batch, feed) for batch in batches for feed in FEEDS]
    )


def _load_inbox(
    spark: SparkSession, data_dir: str, only: Sequence[str] = tuple(FEED_BY_FILE_NAME)
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    with scratch_scope(spark):
        load_batches(warehouse, Inbox.from_folder(spark, data_dir).unpack(only), only)
    return warehouse


def _load_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return _load_inbox(spark, data_dir, [feed.file_name]).raw()[feed]
