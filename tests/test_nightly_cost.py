"""Test that shuffle and write volumes for a fixed-size nightly load stay roughly constant as history grows."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from martwright.models.catalog import Models
from martwright.models.facts import SALES_KEY
from martwright.plans.fact_loads import load_fact
from martwright.sources.feeds import LINEAGE_COLUMNS, Feed
from martwright.sources.raw import RawTables
from martwright.sources.warehouse import Warehouse
from martwright.streaming.alerts import OrphanLineAlerts, ReorderAlerts
from martwright.streaming.sales import SalesLines, StoreDailyRevenue
from tests.support import IOMetrics, rows_moved, settings

ROWS_PER_DAY = 200
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_raw_tables(
    spark: SparkSession, first_day: int, last_day: int
) -> RawTables:
    """Generate single-line orders and an equal number of inventory snapshots for new store-product pairs.

    ``first_day`` and ``last_day`` are inclusive day offsets from 2026-07-01.
    """
    timestamp_expr = f"timestamp_ntz'2026-07-01 12:00' + make_dt_interval(floor(id / {ROWS_PER_DAY}))"
    column_exprs = dict.fromkeys(
        ["order_date", "snapshot_date", "updated_at", "_ingested_at", "_batch_id"],
        timestamp_expr,
    )
    column_exprs |= dict.fromkeys(["order_id", "order_item_id", "product_id"], "id") | {
        "order_status": "'COMPLETED'"
    }

    def generate_feed_df(feed: Feed) -> DataFrame:
        column_types = {
            name: column_type.spark_type for name, column_type in feed.columns.items()
        } | LINEAGE_COLUMNS
        if feed.name in ("customers", "products", "stores"):
            return spark.read.schema(feed.raw_schema).parquet()
        ids_df = spark.range(
            first_day * ROWS_PER_DAY, (last_day + 1) * ROWS_PER_DAY, numPartitions=2
        )
        return ids_df.select(
            *(
                expr(column_exprs.get(name, "1")).cast(spark_type).alias(name)
                for name, spark_type in column_types.items()
            )
        )

    return RawTables(generate_feed_df)


def assert_independent_of_history(
    measure_nightly_load: Callable[[int], IOMetrics],
) -> None:
    short_history_metrics = measure_nightly_load(10)
    long_history_metrics = measure_nightly_load(30)
    assert 0 < long_history_metrics.shuffled <= 1.05 * short_history_metrics.shuffled
    assert 0 < long_history_metrics.written <= 1.05 * short_history_metrics.written


def test_nightly_sales_load_cost_is_independent_of_history(spark):
    def measure_nightly_load(history_days: int) -> IOMetrics:
        fact_table = Warehouse.scratch(spark).fct_sales
        load_fact(
            fact_table,
            SALES_KEY,
            Models(spark, generate_raw_tables(spark, -history_days, -1)).sales_after,
        )
        with settings(spark, NO_BROADCAST_CONF), rows_moved(spark) as metrics:
            load_fact(
                fact_table,
                SALES_KEY,
                Models(spark, generate_raw_tables(spark, -history_days, 0)).sales_after,
            )
        assert fact_table.read().count() == (history_days + 1) * ROWS_PER_DAY
        return metrics

    assert_independent_of_history(measure_nightly_load)


@pytest.mark.parametrize(
    "kind", [SalesLines, StoreDailyRevenue, ReorderAlerts, OrphanLineAlerts]
)
def test_micro_batch_cost_is_independent_of_history(spark, tmp_path: Path, kind):
    class InstrumentedJob(kind):
        def apply(self, batch_df: DataFrame, epoch_id: int) -> None:
            with rows_moved(spark) as self.moved:
                super().apply(batch_df, epoch_id)

    def measure_nightly_load(history_days: int) -> IOMetrics:
        job = InstrumentedJob(
            Warehouse.scratch(spark), str(tmp_path / str(history_days))
        )
        for batch_index, raw in enumerate(
            (
                generate_raw_tables(spark, -history_days, -1),
                generate_raw_tables(spark, 0, 0),
            )
        ):
            for feed in job.feeds:
                raw[feed].write.parquet(f"{job.landing}/{feed.name}/{batch_index}")
            with settings(spark, NO_BROADCAST_CONF):
                job.start().awaitTermination()
        return job.moved

    assert_independent_of_history(measure_nightly_load)
