"""Maintain sales tables from separate order and line streams with late, duplicate and out-of-order records.

A line may wait indefinitely for its order, and an order may change months later. A stream-stream join
would have to hold both feeds in full in its state store, so the jobs that join them log them to Parquet
instead. A micro-batch scans those logs with a Bloom filter, and shuffles and rewrites only the affected data.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from martwright.functions.dates import date_key, as_date, hour_start, month_start
from martwright.functions.money import sum_money
from martwright.models.facts import SALES_KEY
from martwright.models.intermediate import join_orders, narrow_to_orders
from martwright.models.staging import newest
from martwright.operators.joins import lookup
from martwright.operators.merge import Partitioning, merge_into
from martwright.operators.sieve import bloom_semi_join, bloom_prefilter
from martwright.plans.fact_loads import BY_DAY, affected_by
from martwright.runtime.scratch import materialize
from martwright.runtime.session import run_concurrently
from martwright.runtime.sizes import input_bytes, is_large
from martwright.sources.feeds import ORDER_ITEMS, ORDERS, Feed
from martwright.sources.raw import RawTables
from martwright.streaming.job import (
    EPOCH_METADATA_KEY,
    StreamingJob,
    append_epoch,
    is_epoch_committed,
    select_feed_rows,
)

STORE_DAY_KEY = ("store_id", "order_day")
# Once a micro-batch reaches this fraction of the logs, finding the affected rows costs more than joining the full logs.
BULK_THRESHOLD_RATIO = 0.4


class OrderLineJob(StreamingJob):
    """Base class for jobs that log every incoming order and line with its `_epoch` before processing it."""

    feeds = (ORDER_ITEMS, ORDERS)

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        def append_to_log(feed: Feed) -> None:
            feed_df = select_feed_rows(batch_df, feed).withColumn(
                "_epoch", lit(epoch).cast("bigint")
            )
            append_epoch(self.state(feed.name), feed_df, epoch)

        run_concurrently(
            self.spark, [partial(append_to_log, feed) for feed in self.feeds]
        )
        full_tables = RawTables(lambda feed: self.state(feed.name).read())
        batch_tables = RawTables(lambda feed: self.state(feed.name).read([str(epoch)]))
        self.update(full_tables, batch_tables, epoch)

    @abstractmethod
    def update(
        self, full_tables: RawTables, batch_tables: RawTables, epoch: int
    ) -> None:
        """Update the output from all rows received so far (`full_tables`) and this epoch's rows (`batch_tables`)."""

    def is_bulk(self, full_tables: RawTables, batch_tables: RawTables) -> bool:
        """Return whether the micro-batch is large both in absolute size and relative to all data received."""
        batch_bytes, total_bytes = (
            sum(input_bytes(tables[feed]) for feed in self.feeds)
            for tables in (batch_tables, full_tables)
        )
        return batch_bytes >= BULK_THRESHOLD_RATIO * total_bytes and any(
            is_large(batch_tables[feed]) for feed in self.feeds
        )


class SalesLines(OrderLineJob):
    """Upsert one row per line whose order has arrived, joining the latest versions of the line and order."""

    name = "sales_lines"

    def update(
        self, full_tables: RawTables, batch_tables: RawTables, epoch: int
    ) -> None:
        # The first epoch often contains the entire backlog and has no earlier rows to look up.
        affected_tables = (
            affected_by(full_tables, batch_tables)
            if epoch and not self.is_bulk(full_tables, batch_tables)
            else full_tables
        )
        items_df, orders_df = (
            newest(affected_tables[feed].drop("_epoch"), feed) for feed in self.feeds
        )
        lines_df = join_orders(items_df, orders_df, "left").select(
            "order_item_id",
            "order_id",
            "product_id",
            "customer_id",
            "store_id",
            date_key("order_date").alias("date_key"),
            "order_status",
            "quantity",
            "line_total",
        )
        # A correction can reassign a stored line to an order that has not arrived. The line is removed until it does.
        merge_into(
            self.output, lines_df, SALES_KEY, BY_DAY, keep=col("date_key").isNotNull()
        )


class StoreDailyRevenue(OrderLineJob):
    """Maintain completed-order revenue per store and day, net of refunds and corrections.

    Each epoch subtracts the affected orders' previous contribution and adds their current one.
    If a backlog makes up a large fraction of the logs, a full recompute is cheaper.
    """

    name = "store_daily_revenue"

    def update(
        self, full_tables: RawTables, batch_tables: RawTables, epoch: int
    ) -> None:
        if is_epoch_committed(self.output, epoch):
            return
        if epoch and not self.is_bulk(full_tables, batch_tables):
            totals_df = self._adjusted_totals(full_tables, batch_tables, epoch)
        else:
            totals_df = self._fresh_totals(full_tables, epoch)
        merge_into(
            self.output,
            totals_df,
            STORE_DAY_KEY,
            Partitioning("order_day", month_start),
            nulls_match=True,
            keep=col("line_count") > 0,
            notes={EPOCH_METADATA_KEY: epoch},
        )

    def _fresh_totals(self, full_tables: RawTables, epoch: int) -> DataFrame:
        """Recompute all totals. Existing store-days with no sales get zeros, so the merge deletes them."""
        totals_df = self._contribution(
            full_tables.order_items, full_tables.orders, epoch
        )
        if not self.output.exists():
            return totals_df
        zero_measures = dict.fromkeys(("order_count", "line_count", "revenue"), lit(0))
        return self._summed(
            totals_df.unionByName(self.output.read().withColumns(zero_measures))
        )

    def _adjusted_totals(
        self, full_tables: RawTables, batch_tables: RawTables, epoch: int
    ) -> DataFrame:
        """Incrementally compute new totals for the store-days affected by the micro-batch."""
        affected_lines_df = bloom_semi_join(
            full_tables.order_items, batch_tables.order_items, "order_item_id"
        )
        affected_order_ids_df = affected_lines_df.select("order_id").union(
            batch_tables.orders.select("order_id")
        )
        items_df, orders_df = narrow_to_orders(
            full_tables.order_items, full_tables.orders, affected_order_ids_df
        )

        current_df, previous_df = (
            self._contribution(items_df, orders_df, max_epoch)
            for max_epoch in (epoch, epoch - 1)
        )
        retractions_df = previous_df.withColumns(
            {name: -col(name) for name in ("order_count", "line_count", "revenue")}
        )
        deltas_df = materialize(self._summed(current_df.unionByName(retractions_df)))
        if not self.output.exists():
            return deltas_df
        affected_keys_df = deltas_df.select(*STORE_DAY_KEY)
        candidates_df = bloom_prefilter(
            self.output.read(), affected_keys_df, STORE_DAY_KEY
        )
        existing_df = lookup(
            candidates_df,
            affected_keys_df,
            STORE_DAY_KEY,
            "left_semi",
            nulls_match=True,
        )
        return self._summed(existing_df.unionByName(deltas_df))

    @staticmethod
    def _summed(partial_totals_df: DataFrame) -> DataFrame:
        count_sums = (F.sum(name).alias(name) for name in ("order_count", "line_count"))
        return partial_totals_df.groupBy(*STORE_DAY_KEY).agg(
            *count_sums, sum_money("revenue").alias("revenue")
        )

    @staticmethod
    def _contribution(
        items_df: DataFrame, orders_df: DataFrame, max_epoch: int
    ) -> DataFrame:
        def get_latest_records(df: DataFrame, feed: Feed) -> DataFrame:
            return newest(df.filter(col("_epoch") <= max_epoch).drop("_epoch"), feed)

        return (
            join_orders(
                get_latest_records(items_df, ORDER_ITEMS),
                get_latest_records(orders_df, ORDERS),
            )
            .filter(col("order_status") == "COMPLETED")
            .groupBy("store_id", as_date("order_date").alias("order_day"))
            .agg(
                count_distinct("order_id").alias("order_count"),
                count("*").alias("line_count"),
                sum_money("line_total").alias("revenue"),
            )
        )


class HourlyOrderCounts(StreamingJob):
    """Count orders per store and clock hour, deduplicating redelivered orders.

    Counts are held in Spark's state store, and each micro-batch upserts those that changed.
    """

    name = "hourly_order_counts"
    feeds = (ORDERS,)
    output_mode = "update"

    def source(self) -> DataFrame:
        window_start = hour_start("order_date").alias("window_start")
        orders_df = self.arrivals(ORDERS).select("store_id", window_start, "order_id")
        deduplicated_df = orders_df.dropDuplicates().withColumn("is_first", lit(True))
        return (
            deduplicated_df.unionByName(orders_df.withColumn("is_first", lit(False)))
            .groupBy("store_id", "window_start")
            .agg(
                count_if("is_first").alias("order_count"),
                count_if(~col("is_first")).alias("delivered_rows"),
            )
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        monthly_partitioning = Partitioning("window_start", month_start)
        merge_into(
            self.output,
            batch_df,
            ["store_id", "window_start"],
            monthly_partitioning,
            nulls_match=True,
        )
