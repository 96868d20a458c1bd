"""Inventory reports on stock levels, stockouts and reorder alerts.

`snapshots` always has one stock count per day, store and product, so a window partitioned by store
and product contains at most one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    unix_date,
    when,
)

from martwright.functions.dates import as_date, month_start
from martwright.functions.money import MONEY_TOTAL, safe_divide, sum_money, sum_units
from martwright.models.calendar import CALENDAR, Calendar
from martwright.models.staging import SNAPSHOT_GRAIN, STORE_PRODUCT_KEY
from martwright.operators.dedupe import greatest_per_key
from martwright.operators.joins import lookup, semi_join
from martwright.operators.series import forward_fill
from martwright.runtime.scratch import materialize


def reorder_alerts(snapshots: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return active products whose latest snapshot is below the reorder point, with the date they fell below it."""
    snapshot_date = col("snapshot_date")
    is_flagged = col("is_below_reorder_point").eqNullSafe(True)
    last_unflagged = F.max(when(~is_flagged, snapshot_date)).over(
        Window.partitionBy(*STORE_PRODUCT_KEY)
    )
    available, reorder_point = (
        max_by(name, snapshot_date).cast("bigint")
        for name in ("quantity_available", "reorder_point")
    )
    alerts = (
        snapshots.withColumn("last_unflagged", last_unflagged)
        .filter(
            col("last_unflagged").isNull() | (snapshot_date > col("last_unflagged"))
        )
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            F.max(snapshot_date).alias("snapshot_date"),
            available.alias("quantity_available"),
            reorder_point.alias("reorder_point"),
            (reorder_point - available).alias("shortfall"),
            F.min(snapshot_date).alias("below_since"),
        )
    )
    return semi_join(alerts, dim_product.filter("is_active"), "product_id")


def stockout_episodes(snapshots: DataFrame) -> DataFrame:
    """Return each run of consecutive out-of-stock days and the reason it ended."""
    snapshot_date = col("snapshot_date")
    available = col("quantity_available")
    window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(snapshot_date)
    next_date = lead(snapshot_date).over(window)
    end_reason = (
        when(next_date.isNull(), "OPEN")
        .when(
            (datediff(next_date, snapshot_date) == 1)
            & (lead(available).over(window) > 0),
            "RESTOCK",
        )
        .otherwise("GAP")
    )
    return (
        snapshots.withColumn("ending", end_reason)
        .filter(available <= 0)
        # Gaps and islands: date minus row number is constant across consecutive days.
        .withColumn("episode", unix_date(snapshot_date) - row_number().over(window))
        .groupBy(*STORE_PRODUCT_KEY, "episode")
        .agg(
            F.min(snapshot_date).alias("start_date"),
            F.max(snapshot_date).alias("end_date"),
            count("*").cast("int").alias("days_out"),
            max_by("ending", snapshot_date).alias("ended_by"),
        )
        .drop("episode")
    )


def days_of_supply(snapshots: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute days of supply from the latest available stock and sales in the 28 days ending on its snapshot date."""
    lookback_days = 28
    stock_levels = snapshots.select(
        *STORE_PRODUCT_KEY, "snapshot_date", "quantity_available"
    )
    latest_stock = materialize(
        greatest_per_key(stock_levels, STORE_PRODUCT_KEY, ["snapshot_date"])
    )
    (min_date,) = latest_stock.agg(F.min("snapshot_date")).first()
    recent_sales = sales.filter(
        datediff(lit(min_date).cast("date"), as_date("order_date")) < lookback_days
    )
    daily_sales = recent_sales.groupBy(
        *STORE_PRODUCT_KEY, as_date("order_date").alias("sold_on")
    ).agg(sum_units("quantity").alias("units"))
    units = col("units_28d")
    return (
        lookup(
            latest_stock,
            daily_sales,
            STORE_PRODUCT_KEY,
            where=datediff("snapshot_date", "sold_on").between(0, lookback_days - 1),
        )
        .groupBy(
            *STORE_PRODUCT_KEY,
            "snapshot_date",
            col("quantity_available").cast("bigint").alias("quantity_available"),
        )
        .agg(sum_units("units").alias("units_28d"))
        .withColumn(
            "days_of_supply",
            when(
                units > 0, safe_divide(col("quantity_available") * lookback_days, units)
            ),
        )
    )


def shrinkage(
    snapshots: DataFrame, sales: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Compute monthly shrinkage and receipts, using only days that also have a snapshot for the previous day."""
    snapshot_date = col("snapshot_date")
    on_hand = col("quantity_on_hand").cast("bigint")
    discrepancy = col("gap")
    window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy(snapshot_date)
    decrease = when(
        datediff(snapshot_date, lag(snapshot_date).over(window)) == 1,
        lag(on_hand).over(window) - on_hand,
    )
    daily_changes = materialize(
        snapshots.select(
            *STORE_PRODUCT_KEY, snapshot_date, decrease.alias("fall")
        ).dropna(subset="fall")
    )
    min_date, max_date = (
        lit(bound).cast("date")
        for bound in daily_changes.agg(
            F.min(snapshot_date), F.max(snapshot_date)
        ).first()
    )
    period_sales = sales.withColumn("snapshot_date", as_date("order_date")).filter(
        snapshot_date.between(min_date, max_date)
    )
    daily_sales = period_sales.groupBy(*SNAPSHOT_GRAIN).agg(
        sum_units("quantity").alias("sold")
    )
    monthly_totals = (
        daily_changes.join(daily_sales, list(SNAPSHOT_GRAIN), "left")
        .withColumn("gap", col("fall") - coalesce("sold", lit(0)))
        .groupBy(month_start(snapshot_date).alias("month_start"), *STORE_PRODUCT_KEY)
        .agg(
            count("*").cast("int").alias("days_compared"),
            sum_units("sold").alias("units_sold"),
            sum_units(when(discrepancy > 0, discrepancy)).alias("units_lost"),
            sum_units(when(discrepancy < 0, -discrepancy)).alias("units_received"),
        )
    )
    with_cost = lookup(
        monthly_totals, dim_product.select("product_id", "unit_cost"), "product_id"
    )
    loss_value = (col("units_lost") * col("unit_cost")).cast(MONEY_TOTAL)
    return with_cost.select(*monthly_totals.columns, loss_value.alias("loss_value"))


def fill_gaps(snapshots: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Build a complete daily series by forward-filling missing days with the last known stock count."""
    valid_snapshots = snapshots.filter(
        calendar.covers("snapshot_date") & col("quantity_on_hand").isNotNull()
    ).select(
        *STORE_PRODUCT_KEY,
        col("snapshot_date").alias("counted_on"),
        col("quantity_on_hand").cast("bigint"),
        col("quantity_available").cast("bigint"),
    )
    return forward_fill(
        valid_snapshots, STORE_PRODUCT_KEY, "counted_on", "calendar_date"
    ).select(
        *STORE_PRODUCT_KEY,
        "calendar_date",
        "counted_on",
        "quantity_on_hand",
        "quantity_available",
        (col("counted_on") < col("calendar_date")).alias("is_carried"),
    )


def month_end_value(
    snapshots: DataFrame, dim_store: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Value closing stock at current cost. Stock is not additive over time, so use each month's last snapshot."""
    valid_snapshots = snapshots.filter(col("quantity_on_hand").isNotNull()).withColumn(
        "month_start", month_start("snapshot_date")
    )
    positions = greatest_per_key(
        valid_snapshots, [*STORE_PRODUCT_KEY, "month_start"], ["snapshot_date"]
    )
    positions = lookup(positions, dim_store.select("store_id", "region"), "store_id")
    positions = lookup(
        positions,
        dim_product.select("product_id", "category", "unit_cost"),
        "product_id",
    )
    return positions.groupBy("month_start", "region", "category").agg(
        count("*").alias("positions"),
        sum_units("quantity_on_hand").alias("units_on_hand"),
        sum_money(col("quantity_on_hand") * col("unit_cost")).alias("stock_value"),
        count_if(col("unit_cost").isNull()).alias("uncosted_positions"),
    )
