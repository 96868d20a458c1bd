"""Streaming alert jobs. Both jobs expect input in `_ingested_at` order.

Each epoch appends its alerts to its own partition and then commits its state. If the job stops between
the two writes, the replay starts from the previous state and overwrites the same alerts.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    struct,
    timestamp_add,
    when,
)

from martwright.functions.dates import timestamp_ntz_literal
from martwright.models.intermediate import with_availability
from martwright.models.staging import SNAPSHOT_RECENCY_COLUMNS, STORE_PRODUCT_KEY
from martwright.operators.dedupe import greatest_per_key
from martwright.operators.joins import lookup
from martwright.operators.sieve import bloom_semi_join
from martwright.runtime.scratch import materialize
from martwright.sources.feeds import INVENTORY_SNAPSHOTS, ORDER_ITEMS, ORDERS
from martwright.streaming.job import (
    EPOCH_METADATA_KEY,
    StreamingJob,
    append_epoch,
    is_epoch_committed,
    select_feed_rows,
)

MAX_INGESTED_AT_METADATA_KEY = "clock"


class ReorderAlerts(StreamingJob):
    """Raise an alert when a store's stock of a product falls below its reorder point; clear it on recovery.

    State is a log of the latest snapshots. Each epoch looks up and appends only the store-product keys in its batch.
    """

    name = "reorder_alerts"
    feeds = (INVENTORY_SNAPSHOTS,)
    needs_whole_arrivals = True
    epochs_per_compaction = 10

    def source(self) -> DataFrame:
        return self.arrivals(INVENTORY_SNAPSHOTS)

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        state_table = self.state("shelves")
        previous_state_df = None
        get_latest_state = partial(
            greatest_per_key, key=STORE_PRODUCT_KEY, by=["_epoch"]
        )
        if state_table.exists():
            previous_state_df = get_latest_state(
                bloom_semi_join(
                    state_table.read().filter(col("_epoch") < epoch),
                    batch_df,
                    STORE_PRODUCT_KEY,
                )
            ).drop("_epoch")
        timeline_df = materialize(build_inventory_timeline(batch_df, previous_state_df))
        alerts_df = timeline_df.filter("has_changed").select(
            *STORE_PRODUCT_KEY,
            col("_ingested_at").alias("changed_at"),
            when(col("is_alerted"), "RAISED").otherwise("CLEARED").alias("alert_event"),
            "snapshot_date",
            col("quantity_available").cast("bigint"),
            col("reorder_point").cast("bigint"),
        )
        append_epoch(self.output, alerts_df, epoch)
        latest_df = timeline_df.filter("is_latest").select(
            *STORE_PRODUCT_KEY, "snapshot_date", *SNAPSHOT_RECENCY_COLUMNS, "is_alerted"
        )
        new_state_df = latest_df.withColumn("_epoch", lit(epoch).cast("bigint"))
        append_epoch(
            state_table,
            new_state_df,
            epoch,
            self.epochs_per_compaction,
            compact=get_latest_state,
        )


def build_inventory_timeline(
    snapshots_df: DataFrame, previous_state_df: DataFrame | None
) -> DataFrame:
    """Return successive effective snapshots and alert states per store and product, starting from `previous_state_df`.

    Late-arriving snapshots for an earlier date are dropped, and a null quantity leaves the alert state unchanged.
    Snapshots are deduplicated before the shuffle, so each key has at most one row per ingestion time.
    """
    ordering_columns = ["snapshot_date", *SNAPSHOT_RECENCY_COLUMNS]
    df = greatest_per_key(
        snapshots_df.select(*STORE_PRODUCT_KEY, *ordering_columns),
        [*STORE_PRODUCT_KEY, "_ingested_at"],
        ordering_columns,
    )
    df = df.withColumn("was_alerted", lit(None).cast("boolean"))
    if previous_state_df is not None:
        df = previous_state_df.withColumnRenamed(
            "is_alerted", "was_alerted"
        ).unionByName(df)

    is_new = col("was_alerted").isNull()
    arrival_window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(
        is_new, "_ingested_at"
    )
    cumulative_window = arrival_window.rowsBetween(Window.unboundedPreceding, 0)
    last_alert_state = last(
        coalesce("was_alerted", "is_below_reorder_point"), ignorenulls=True
    ).over(cumulative_window)
    return (
        with_availability(df)
        .withColumn(
            "stands",
            struct(*ordering_columns).eqNullSafe(
                F.max(struct(*ordering_columns)).over(cumulative_window)
            ),
        )
        .filter("stands")
        .withColumn("is_alerted", coalesce(last_alert_state, lit(False)))
        .withColumns(
            {
                "has_changed": is_new
                & (
                    col("is_alerted")
                    != lag("is_alerted", default=False).over(arrival_window)
                ),
                "is_latest": lead("_ingested_at").over(arrival_window).isNull(),
            }
        )
    )


class OrphanLineAlerts(StreamingJob):
    """Report each order line whose order has not arrived within 48 hours of the line's ingestion.

    The current time is the maximum `_ingested_at` seen on either feed, so a replay produces the same
    alerts as the original run. An order that arrives after the deadline does not retract the alert.
    """

    name = "orphan_line_alerts"
    feeds = (ORDER_ITEMS, ORDERS)
    needs_whole_arrivals = True
    grace_hours = 48

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        pending_table = self.state("waiting")
        orders_table = self.state("orders")
        if is_epoch_committed(pending_table, epoch):
            return
        append_epoch(
            orders_table,
            select_feed_rows(batch_df, ORDERS).select("order_id", "_ingested_at"),
            epoch,
        )
        (batch_max,) = batch_df.agg(
            F.max(coalesce(*(f"{feed.name}._ingested_at" for feed in self.feeds)))
        ).first()
        max_ingested_at = max(
            batch_max or datetime.min,
            datetime.fromisoformat(
                pending_table.note(
                    MAX_INGESTED_AT_METADATA_KEY, datetime.min.isoformat()
                )
            ),
        )

        new_lines_df = select_feed_rows(batch_df, ORDER_ITEMS).select(
            "order_item_id",
            col("_batch_id").alias("batch_id"),
            "order_id",
            timestamp_add("HOUR", lit(self.grace_hours), "_ingested_at").alias(
                "deadline"
            ),
            "line_total",
        )
        lines_df = materialize(
            pending_table.read_or_empty(new_lines_df.schema).unionByName(new_lines_df)
        )
        matching_orders_df = bloom_semi_join(orders_table.read(), lines_df, "order_id")
        first_seen_df = matching_orders_df.groupBy("order_id").agg(
            F.min("_ingested_at").alias("seen")
        )
        is_on_time = col("seen") <= col("deadline")
        unmatched_df = materialize(
            lookup(lines_df, first_seen_df, "order_id", "left_anti", where=is_on_time)
        )

        is_overdue = col("deadline") < timestamp_ntz_literal(max_ingested_at)
        append_epoch(self.output, unmatched_df.filter(is_overdue), epoch)
        pending_table.replace(
            unmatched_df.filter(~is_overdue),
            notes={
                EPOCH_METADATA_KEY: epoch,
                MAX_INGESTED_AT_METADATA_KEY: max_ingested_at.isoformat(),
            },
        )
