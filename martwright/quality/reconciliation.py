"""Reconcile the sales fact with its source, reporting exact differences in line counts and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from martwright.functions.money import sum_money
from martwright.functions.text import json_field
from martwright.models.staging import get_latest_records
from martwright.operators.joins import lookup
from martwright.runtime.frames import union_all
from martwright.sources import feeds


def reconcile_raw_to_fact(
    raw_items: DataFrame, raw_orders: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Break down raw line counts and revenue by batch and load outcome (`fate`).

    A line is `SUPERSEDED` if a later version exists. Otherwise it is `IN_FACT`, or excluded because its
    order was rejected (`ORDER_QUARANTINED`) or never received (`ORDER_MISSING`).
    """
    quarantined_orders = quarantine.filter(col("source_file") == feeds.ORDERS.file_name)
    known_orders = (
        raw_orders.select("order_id", lit(True).alias("is_loaded"))
        .union(
            quarantined_orders.select(
                json_field("raw_record", lit("order_id")), lit(False)
            )
        )
        .groupBy("order_id")
        .agg(
            when(bool_or("is_loaded"), "IN_FACT")
            .otherwise("ORDER_QUARANTINED")
            .alias("fate")
        )
    )

    def summarize(df: DataFrame) -> DataFrame:
        by_batch = df.groupBy(col("_batch_id").alias("batch_id"), "fate")
        return by_batch.agg(
            count("*").alias("line_count"), F.sum("line_total").alias("revenue")
        )

    # Compute superseded totals as all lines minus the latest ones, to avoid shuffling the superseded lines.
    raw_totals = summarize(raw_items.withColumn("fate", lit("SUPERSEDED")))
    latest = lookup(
        get_latest_records(raw_items, feeds.ORDER_ITEMS), known_orders, "order_id"
    )
    entry = struct("fate", "line_count", "revenue")
    offset = struct(
        lit("SUPERSEDED").alias("fate"),
        *((-col(name)).alias(name) for name in ("line_count", "revenue")),
    )
    adjustments = summarize(latest.fillna({"fate": "ORDER_MISSING"})).select(
        "batch_id", inline(array(entry, offset))
    )
    return (
        union_all([raw_totals, adjustments])
        .groupBy("batch_id", "fate")
        .agg(
            F.sum("line_count").alias("line_count"),
            sum_money("revenue").alias("revenue"),
        )
        .filter(col("line_count") > 0)
    )


def incremental_gaps_by_day(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Return the days on which an incrementally loaded sales fact has missing or stale lines."""
    row_values = struct("date_key", "order_status", "quantity", "line_total")
    stored = col("stored")
    revenue_gap = coalesce("line_total", lit(0)) - coalesce(
        stored["line_total"], lit(0)
    )
    return (
        full.join(
            incremental.select("order_item_id", row_values.alias("stored")),
            "order_item_id",
            "left",
        )
        .groupBy("date_key")
        .agg(
            count("*").alias("full_lines"),
            count_if(stored.isNull()).alias("missing_lines"),
            count_if(stored.isNotNull() & ~stored.eqNullSafe(row_values)).alias(
                "stale_lines"
            ),
            sum_money(revenue_gap).alias("revenue_gap"),
        )
        .filter(col("missing_lines") + col("stale_lines") > 0)
    )


def current_version_counts(dim_customer: DataFrame) -> DataFrame:
    """Return customers without exactly one current row. Only multiple current rows count as a failure."""
    return (
        dim_customer.groupBy("customer_id")
        .agg(
            count_if("is_current").alias("current_row_count"),
            count("*").alias("version_count"),
            F.max("valid_to").alias("last_valid_to"),
        )
        .filter(col("current_row_count") != 1)
        .withColumn("failed", col("current_row_count") > 1)
    )
