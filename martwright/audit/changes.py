"""Audit record changes between batches against the assumptions of the incremental jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lead,
    struct,
    when,
)

from martwright.functions.dates import hours_between
from martwright.models.staging import RECENCY_COLUMNS, clean_feed
from martwright.operators.history import extracts_to_df, list_extracts
from martwright.operators.joins import lookup
from martwright.sources import feeds

DIFF_KINDS = ("added", "removed", "changed", "touched", "silently_changed", "unchanged")


def diff_extracts(raw_rows: DataFrame, feed: feeds.Feed) -> DataFrame:
    """Compare each full extract with the previous one and count records by change type.

    SCD history detects changes from `updated_at` alone, so it creates a redundant version for every
    `touched` record and misses every `silently_changed` one.
    """
    extracts_df = extracts_to_df(raw_rows.sparkSession, list_extracts(raw_rows))
    values = struct(*(name for name in feed.columns if name != "updated_at"))
    key_window = Window.partitionBy(feed.key).orderBy("_run")
    run = col("_run")

    values_changed = ~values.eqNullSafe(lag(values).over(key_window))
    is_newer = col("updated_at") > lag("updated_at").over(key_window)
    change_type = (
        when(~lag(run).over(key_window).eqNullSafe(run - 1), "added")
        .when(values_changed & is_newer, "changed")
        .when(is_newer, "touched")
        .when(values_changed, "silently_changed")
        .otherwise("unchanged")
    )
    next_change_type = when(~lead(run).over(key_window).eqNullSafe(run + 1), "removed")
    events = array(
        struct(run, "kind"),
        struct((run + 1).alias("_run"), col("next_kind").alias("kind")),
    )
    counts_df = (
        lookup(clean_feed(raw_rows, feed), extracts_df, "_batch_id", "inner")
        .select(run, change_type.alias("kind"), next_change_type.alias("next_kind"))
        .select(inline(events))
        .groupBy("_run")
        .agg(*(count_if(col("kind") == name).alias(name) for name in DIFF_KINDS))
    )
    return counts_df.join(extracts_df, "_run").select(
        col("_batch_id").alias("batch_id"), *DIFF_KINDS
    )


def status_transitions(raw_orders: DataFrame) -> DataFrame:
    """Summarise order status transition counts and durations. The high-water mark assumes statuses never change."""
    order_window = Window.partitionBy("order_id").orderBy(*RECENCY_COLUMNS)
    transitions_df = (
        clean_feed(raw_orders, feeds.ORDERS)
        .filter(col("updated_at").isNotNull())
        .select(
            "order_id",
            lag("order_status").over(order_window).alias("from_status"),
            col("order_status").alias("to_status"),
            hours_between(lag("updated_at").over(order_window), "updated_at").alias(
                "hours"
            ),
        )
    )
    return (
        transitions_df.filter(
            col("hours").isNotNull() & ~col("from_status").eqNullSafe(col("to_status"))
        )
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("transitions"),
            count_distinct("order_id").alias("order_count"),
            avg("hours").alias("mean_hours"),
            F.max("hours").alias("max_hours"),
        )
    )
