"""Audit queries for the raw and quarantine tables in `data_dir`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.audit import changes, loads, pricing, profile, rejects
from martwright.models.catalog import open_models
from martwright.plans.build import build_dim_customer
from martwright.runtime.frames import union_all
from martwright.runtime.scratch import create_scratch_dir
from martwright.runtime.session import run_concurrently
from martwright.sources import feeds
from martwright.sources.csv_writer import read_exported_csv, write_csv
from martwright.sources.warehouse import Warehouse, open_quarantine, open_raw


def load_audit_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows read, loaded and rejected by each past load."""
    return loads.rebuild_run_log(
        open_raw(spark, data_dir), open_quarantine(spark, data_dir)
    )


def feed_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival lag distribution, in days, for orders and inventory snapshots."""
    raw = open_raw(spark, data_dir)
    return loads.compute_arrival_lag(raw.orders, raw.inventory_snapshots)


def redelivered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partial and full redeliveries of orders, order lines and inventory snapshots by batch."""
    raw = open_raw(spark, data_dir)
    incremental = (feeds.ORDERS, feeds.ORDER_ITEMS, feeds.INVENTORY_SNAPSHOTS)
    return union_all(
        run_concurrently(
            spark,
            [partial(loads.redeliveries, raw[feed], feed) for feed in incremental],
        )
    )


def quarantine_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rejection reasons by feed and month."""
    return rejects.summarise_reject_reasons(open_quarantine(spark, data_dir))


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected records have a match in the raw tables and which are still missing."""
    return rejects.check_recovery_status(
        open_quarantine(spark, data_dir), open_raw(spark, data_dir)
    )


def customer_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes between consecutive customer extracts, including those that SCD history misses."""
    return changes.diff_extracts(open_raw(spark, data_dir).customers, feeds.CUSTOMERS)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise order status transition counts and durations."""
    return changes.status_transitions(open_raw(spark, data_dir).orders)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and padding in each of the 56 feed columns."""
    return profile.column_profile(open_raw(spark, data_dir))


def store_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an order volume anomaly score for each store and day."""
    models = open_models(spark, data_dir)
    return profile.score_volume_anomalies(models.orders, models.calendar)


def line_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprice each raw order line using the discount rule and report its validation status."""
    return pricing.reprice_lines(open_raw(spark, data_dir).order_items)


def margin_formula_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the correct and legacy margin ratios for each order line."""
    return pricing.compare_margin_formulas(
        open_models(spark, data_dir).int_order_items_enriched
    )


def pii_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the customer dimension and report the PII tags in its stored schema."""
    warehouse = Warehouse.scratch(spark, data_dir)
    build_dim_customer(warehouse)
    return profile.personal_data_inventory(warehouse.dim_customer.read())


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the customer extracts as CSV partitioned by batch, then read them back."""
    export_dir = f"{create_scratch_dir(spark, 'export')}/{feeds.CUSTOMERS.name}"
    customers_df = open_raw(spark, data_dir).customers
    export_df = customers_df.select(
        col("_batch_id").alias("batch_id"), *feeds.CUSTOMERS.columns
    )
    write_csv(export_df, export_dir, folder_per="batch_id")
    return read_exported_csv(
        spark, export_dir, f"{feeds.CUSTOMERS.schema}, batch_id string"
    ).select(*export_df.columns)
