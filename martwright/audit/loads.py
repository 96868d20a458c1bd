"""Audit past loads for row counts, arrival lag and redelivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, datediff, lit, when

from martwright.functions.dates import as_date
from martwright.functions.money import safe_divide
from martwright.ingest.audit_trail import PARTIAL, SUCCESS
from martwright.models.staging import SNAPSHOT_GRAIN
from martwright.operators.dedupe import min_per_key
from martwright.operators.joins import lookup
from martwright.runtime.frames import union_all
from martwright.runtime.scratch import materialize
from martwright.sources import feeds
from martwright.sources.raw import RawTables


def rebuild_run_log(raw: RawTables, quarantine: DataFrame) -> DataFrame:
    """Reconstruct the row counts of each past load from the raw and quarantine tables."""
    loaded_dfs = [
        raw[feed].select("_batch_id", "_source_file", "_ingested_at", lit(True))
        for feed in feeds.FEEDS
    ]
    rejected_df = quarantine.select(
        "batch_id", "source_file", "rejected_at", lit(False)
    )
    rows_df = union_all(
        df.toDF("batch_id", "source_file", "written_at", "is_loaded")
        for df in [*loaded_dfs, rejected_df]
    )
    rows_rejected = count_if(~col("is_loaded"))
    return rows_df.groupBy("batch_id", "source_file").agg(
        count("*").alias("rows_read"),
        count_if("is_loaded").alias("rows_loaded"),
        rows_rejected.alias("rows_rejected"),
        safe_divide(rows_rejected, count("*")).alias("reject_rate"),
        when(rows_rejected > 0, PARTIAL).otherwise(SUCCESS).alias("status"),
        F.max("written_at").alias("last_write_at"),
    )


def compute_arrival_lag(raw_orders: DataFrame, raw_snapshots: DataFrame) -> DataFrame:
    """Return the distribution of days from business date to first ingestion, for sizing a lookback window."""
    first_orders_df = min_per_key(
        raw_orders, ["order_id"], ["_ingested_at", "_batch_id"]
    )
    first_snapshots_df = raw_snapshots.groupBy(*SNAPSHOT_GRAIN).agg(
        F.min("_ingested_at").alias("_ingested_at")
    )

    def compute_lag_days(
        feed: feeds.Feed, first_arrivals_df: DataFrame, business_date_col: str
    ) -> DataFrame:
        lag = datediff(as_date("_ingested_at"), as_date(business_date_col))
        return first_arrivals_df.select(
            lit(feed.name).alias("feed"), lag.alias("lag_days")
        )

    histogram_df = (
        compute_lag_days(feeds.ORDERS, first_orders_df, "order_date")
        .union(
            compute_lag_days(
                feeds.INVENTORY_SNAPSHOTS, first_snapshots_df, "snapshot_date"
            )
        )
        .groupBy("feed", "lag_days")
        .agg(count("*").alias("records"))
    )
    # These windows process one row per distinct lag, not one per record.
    feed_window = Window.partitionBy("feed")
    share = F.sum("records").over(feed_window.orderBy("lag_days")) / F.sum(
        "records"
    ).over(feed_window)
    return histogram_df.withColumn("cumulative_share", share)


def redeliveries(raw_rows: DataFrame, feed: feeds.Feed) -> DataFrame:
    """Count the rows in each batch that exactly duplicate a row from an earlier batch."""
    batches_df = materialize(
        raw_rows.groupBy("_batch_id").agg(
            F.min("_ingested_at").alias("started_at"), count("*").alias("row_count")
        )
    )
    # The loader enforces unique keys within a batch, so only keyless feeds need duplicates counted.
    if feed.key:
        counts_df = raw_rows.withColumn("copies", lit(1))
    else:
        counts_df = raw_rows.groupBy(*feed.columns, "_batch_id").agg(
            count("*").alias("copies")
        )
    timestamped_df = lookup(
        counts_df, batches_df.drop("row_count"), "_batch_id", "inner"
    )
    first_arrivals_df = min_per_key(
        timestamped_df, list(feed.columns), ["started_at", "_batch_id"]
    )
    new_counts_df = first_arrivals_df.groupBy("_batch_id").agg(
        F.sum("copies").alias("new_rows")
    )
    return batches_df.join(new_counts_df, "_batch_id", "left").select(
        lit(feed.name).alias("feed"),
        col("_batch_id").alias("batch_id"),
        "row_count",
        (col("row_count") - coalesce("new_rows", lit(0))).alias("repeated_rows"),
        col("new_rows").isNull().alias("is_full_repeat"),
    )
