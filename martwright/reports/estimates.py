"""Approximate distinct counts and quantiles using mergeable sketches.

Exact results would shuffle every customer or order once per grouping. Sketches are built map-side,
have a fixed size regardless of skew, and are then merged for subtotals and windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
    xxhash64,
)

from martwright.functions.dates import as_date, month_start, quarter_start
from martwright.functions.money import sum_money
from martwright.operators.joins import lookup

# 2**13 registers: 8 KB per sketch and a standard error of about 1.2%.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def distinct_buyers(
    sales: DataFrame, dim_store: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Estimate distinct buyers over a cube of month, region and category.

    `rolled_up` is the grouping ID, a bitmask of rolled-up columns: 4 for month, 2 for region, 1 for category.
    """
    group_cols = ["month_start", "region", "category"]
    lines = lookup(sales, dim_store.select("store_id", "region"), "store_id")
    lines = lookup(lines, dim_product.select("product_id", "category"), "product_id")
    return (
        lines.withColumn("month_start", month_start("order_date"))
        .groupBy(*group_cols)
        .agg(count("*").alias("line_count"), _customer_sketch().alias("sketch"))
        .cube(*group_cols)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
        .select("rolled_up", *group_cols, "line_count", "buyers")
    )


def rolling_active_customers(orders: DataFrame) -> DataFrame:
    """Estimate distinct customers over a trailing 28-day window for each store and day with orders."""
    trailing_window = (
        Window.partitionBy("store_id")
        .orderBy(unix_date("order_day"))
        .rangeBetween(-27, 0)
    )
    return (
        orders.groupBy("store_id", as_date("order_date").alias("order_day"))
        .agg(count("*").alias("order_count"), _customer_sketch().alias("sketch"))
        .withColumn(
            "active_28d",
            hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)),
        )
        .drop("sketch")
    )


def order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of order value by store and quarter."""
    return (
        sales.groupBy(
            "store_id", quarter_start("order_date").alias("quarter_start"), "order_id"
        )
        .agg(sum_money("line_total").alias("value"))
        .groupBy("store_id", "quarter_start")
        .agg(
            count("*").alias("order_count"),
            percentile_approx(
                "value", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def _customer_sketch() -> Column:
    """Build a HyperLogLog sketch of customer IDs, hashed first because the sketch skips empty strings."""
    return hll_sketch_agg(xxhash64("customer_id"), SKETCH_BITS)
