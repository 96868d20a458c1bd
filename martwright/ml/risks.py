"""Stockout, churn and refund risk models.

Each model trains on data before a cutoff date and scores the period that follows. The actual label is
returned with each probability, so a run on historical dates doubles as a backtest.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    trim,
    unix_date,
    when,
)

from martwright.functions.dates import as_date
from martwright.ml.classifier import with_predicted_probability
from martwright.models.calendar import CALENDAR, Calendar
from martwright.models.staging import SNAPSHOT_GRAIN, STORE_PRODUCT_KEY
from martwright.operators.joins import lookup
from martwright.runtime.scratch import materialize

# Number of hash buckets for categorical features such as payment method and product category.
CODE_FEATURES = 1024


def predict_stockout_risk(
    snapshots: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """Predict the probability of a stockout within the horizon for each in-stock snapshot on or after `cutoff`."""
    day = col("snapshot_date")
    available = col("quantity_available").cast("double")
    window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("day_no")
    history_window = window.rangeBetween(Window.unboundedPreceding, 0)

    # Exclude restock days, which mask the outflow, and out-of-stock days, which have none.
    depletion_rate = (lag(available).over(window) - available) / (
        col("day_no") - lag("day_no").over(window)
    )
    outflow = when(
        (depletion_rate >= 0) & (lag(available).over(window) > 0), depletion_rate
    )
    days_of_cover = available / (
        coalesce(avg("outflow").over(history_window), lit(0)) + 0.1
    )
    reorder_cover = col("reorder_point") / (
        coalesce(avg("outflow").over(history_window), lit(0)) + 0.1
    )
    last_sufficient_stock_day = F.max(
        when(~col("is_below_reorder_point"), col("day_no"))
    ).over(history_window)
    features = {
        "stock": _clamped_log1p(available),
        "cover": _clamped_log1p(days_of_cover),
        "shortfall": greatest(1 - days_of_cover / horizon_days, lit(0)),
        "near_shortfall": greatest(1 - days_of_cover / (2 * horizon_days), lit(0)),
        "reorder_cover": _clamped_log1p(reorder_cover),
        "days_waiting": _clamped_log1p(col("day_no") - last_sufficient_stock_day),
        "share_empty": sqrt(avg((available <= 0).cast("int")).over(history_window)),
    }
    features_df = materialize(
        snapshots.filter(available.isNotNull())
        .withColumn("day_no", unix_date(day))
        .withColumn("outflow", outflow)
        .withColumns(
            {
                **features,
                "ran_out": F.min(available).over(window.rangeBetween(1, horizon_days))
                <= 0,
            }
        )
        .filter((available > 0) & col("ran_out").isNotNull())
        .select(*SNAPSHOT_GRAIN, *features, "ran_out")
    )
    train_df = features_df.filter(day < cutoff - timedelta(horizon_days))
    output_col = "stockout_probability"
    scored = with_predicted_probability(
        features_df.filter(day >= cutoff),
        train_df,
        list(features),
        "ran_out",
        output_col,
    )
    return scored.select(*SNAPSHOT_GRAIN, output_col, "ran_out")


def predict_churn_risk(
    orders: DataFrame,
    cutoff: date,
    horizon_days: int = 90,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Predict the probability of no orders within the horizon for each customer who ordered before `cutoff`.

    The model trains on features as of one horizon earlier, so all training labels are known by the cutoff.
    """
    day = col("day")
    daily_orders = materialize(
        orders.groupBy("customer_id", as_date("order_date").alias("day"))
        .count()
        .filter(day >= calendar.first_day)
    )

    def build_features(as_of: date) -> DataFrame:
        age_days = when(day < as_of, datediff(lit(as_of), day))
        order_count = F.sum(when(age_days.isNotNull(), col("count")))
        return (
            daily_orders.groupBy("customer_id")
            .agg(
                log(F.min(age_days)).alias("recency"),
                # Use a rate rather than a count so the feature is comparable across history lengths.
                log(order_count / (F.max(age_days) + horizon_days / 3)).alias(
                    "order_rate"
                ),
                _clamped_log1p(
                    F.sum(when(age_days <= horizon_days, col("count")))
                ).alias("recent_orders"),
                _clamped_log1p(F.min(age_days) * order_count / F.max(age_days)).alias(
                    "orders_overdue"
                ),
                (
                    count_if((day >= as_of) & (day < as_of + timedelta(horizon_days)))
                    == 0
                ).alias("churned"),
            )
            .filter(col("recency").isNotNull())
        )

    features = ["recency", "order_rate", "recent_orders", "orders_overdue"]
    train_df = build_features(cutoff - timedelta(horizon_days))
    scored = with_predicted_probability(
        build_features(cutoff), train_df, features, "churned", "churn_probability"
    )
    return scored.select("customer_id", "churn_probability", "churned")


def predict_refund_risk(
    lines: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    cutoff: date,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Predict refund probability from time-of-sale features for completed or refunded orders on or after `cutoff`."""
    settled_lines = lines.filter(
        col("order_status").isin("COMPLETED", "REFUNDED")
        & calendar.covers("order_date")
    )
    category_token = concat(
        lit("category="), pmod(F.hash("category"), lit(CODE_FEATURES)).cast("string")
    )
    orders = (
        lookup(
            settled_lines, dim_product.select("product_id", "category"), "product_id"
        )
        .groupBy("order_id", "store_id", "payment_method", "order_date", "order_status")
        .agg(
            _clamped_log1p(F.sum("line_total")).alias("value"),
            _clamped_log1p(count("*")).alias("lines"),
            collect_set(category_token).alias("categories"),
        )
    )
    tokens = array(
        *(
            concat_ws("=", lit(name), trim(name))
            for name in ("payment_method", "store_type")
        )
    )
    features_df = materialize(
        lookup(orders, dim_store.select("store_id", "store_type"), "store_id").select(
            "order_id",
            "value",
            "lines",
            concat(tokens, "categories").alias("codes"),
            (as_date("order_date") < cutoff).alias("is_training"),
            (col("order_status") == "REFUNDED").alias("refunded"),
        )
    )
    hashed_df = HashingTF(
        inputCol="codes", outputCol="coded", numFeatures=CODE_FEATURES, binary=True
    ).transform(features_df)
    train_df = hashed_df.filter("is_training")
    test_df = hashed_df.filter(~col("is_training"))
    scored = with_predicted_probability(
        test_df, train_df, ["value", "lines", "coded"], "refunded", "refund_probability"
    )
    return scored.select("order_id", "refund_probability", "refunded")


def _clamped_log1p(value: Column) -> Column:
    """Return ln(1 + value), treating null and negative values as 0."""
    return log1p(greatest(value.cast("double"), lit(0.0)))
