"""Customer reports: purchase activity, RFM scores, cohort retention and loyalty tier migration.

The walk-in account is a heavily skewed key, so every report aggregates a customer's order lines
before applying any window or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asc,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lit,
    months_between,
    nullifzero,
    row_number,
    when,
)

from martwright.functions.dates import as_date, month_start
from martwright.functions.money import sum_money
from martwright.models.calendar import CALENDAR, Calendar
from martwright.models.staging import LOYALTY_TIERS
from martwright.operators.dedupe import greatest_per_key
from martwright.operators.joins import lookup, lookup_as_of
from martwright.operators.ranking import with_running_totals
from martwright.runtime.scratch import materialize

SCORE_BANDS = 5
RUN_ORDER = ("opened_at", "opened_batch_id")


def customer_activity(sales: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return each customer's order count, revenue, and days from their last purchase to the latest sale overall."""
    totals = materialize(
        sales.filter(calendar.covers("order_date"))
        .groupBy("customer_id")
        .agg(
            F.max(as_date("order_date")).alias("last_day"),
            count_distinct("order_id").alias("order_count"),
            sum_money("line_total").alias("revenue"),
        )
    )
    (latest_sale_date,) = totals.agg(F.max("last_day")).first()
    recency = datediff(lit(latest_sale_date).cast("date"), "last_day")
    return totals.select(
        "customer_id", recency.alias("recency_days"), "order_count", "revenue"
    )


def rfm_scores(activity: DataFrame) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by the share of customers who rank lower.

    Only the distinct values of each metric are ranked, so ties share a score and add no ranking cost.
    """
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_count"),
        "m_score": col("revenue"),
    }
    metrics_df = activity.withColumns(
        {score: metric.cast("decimal(38,2)") for score, metric in metrics.items()}
    )
    value_counts = (
        metrics_df.unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    ranked = with_running_totals(
        value_counts, [asc("merit")], {"no_better": col("count")}, within=["score"]
    )
    band = expr(
        f"1 + {SCORE_BANDS} * (no_better - count) div {max(activity.count(), 1)}"
    ).cast("int")

    # Collect each band's lower bound (at most 15 values) so scores can be assigned without a join.
    lower_bounds = (
        ranked.groupBy("score", band.alias("band"))
        .agg(F.min("merit").alias("merit"))
        .collect()
    )
    scores = {}
    for score in metrics:
        eligible_bands = [
            when(col(score) >= row.merit, row.band)
            for row in lower_bounds
            if row.score == score
        ]
        scores[score] = array_max(array(lit(1), *eligible_bands))
    return metrics_df.withColumns(scores)


def cohort_retention(sales: DataFrame, calendar: Calendar = CALENDAR) -> DataFrame:
    """Return monthly active customers, retention and revenue for each first-purchase-month cohort."""
    months_since = months_between("month", "cohort_month").cast("int")
    return (
        sales.filter(calendar.covers("order_date"))
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("line_total").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            count("*").alias("active_customers"), sum_money("revenue").alias("revenue")
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "revenue",
        )
    )


def sales_by_tier(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate monthly sales by loyalty tier at order time and by the current tier that the fact references.

    A customer who was deleted and re-created may have overlapping versions; the most recently opened is used.
    """
    orders = sales.groupBy("order_id", "customer_id", "order_date").agg(
        count("*").alias("line_count"), F.sum("line_total").alias("revenue")
    )
    tiers = materialize(
        history.select(
            "customer_id", "loyalty_tier", "valid_from", "valid_to", *RUN_ORDER
        )
    )
    tier_history = tiers.withColumnRenamed("loyalty_tier", "tier_then")
    current_tiers = tiers.filter(col("valid_to").isNull()).select(
        "customer_id", col("loyalty_tier").alias("tier_now")
    )
    enriched = greatest_per_key(
        lookup_as_of(orders, tier_history, "customer_id", at="order_date"),
        ["order_id"],
        RUN_ORDER,
    )
    return (
        lookup(enriched, current_tiers, "customer_id")
        .groupBy(
            month_start("order_date").alias("month_start"), "tier_then", "tier_now"
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            count("*").alias("order_count"),
            sum_money("revenue").alias("revenue"),
        )
    )


def tier_migration(history: DataFrame) -> DataFrame:
    """Count loyalty tier changes between consecutive customer versions, by month."""
    version_window = Window.partitionBy("customer_id").orderBy(*RUN_ORDER)
    transitions = history.select(
        "customer_id",
        month_start("valid_from").alias("month_start"),
        lag("loyalty_tier").over(version_window).alias("from_tier"),
        col("loyalty_tier").alias("to_tier"),
        row_number().over(version_window).alias("version_no"),
    )
    from_level, to_level = (
        nullifzero(array_position(lit(list(LOYALTY_TIERS)), col(tier)))
        for tier in ("from_tier", "to_tier")
    )
    direction = (
        when(to_level > from_level, "UP")
        .when(to_level < from_level, "DOWN")
        .otherwise("OTHER")
    )
    return (
        transitions.filter(
            (col("version_no") > 1) & ~col("from_tier").eqNullSafe(col("to_tier"))
        )
        .groupBy("month_start", "from_tier", "to_tier", direction.alias("direction"))
        .agg(
            count("*").alias("moves"), count_distinct("customer_id").alias("customers")
        )
    )
