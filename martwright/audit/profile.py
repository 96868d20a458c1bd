"""Data profiling: column statistics, daily volume anomalies and PII."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    length,
    lit,
    percentile,
    struct,
    weekday,
    when,
)
from pyspark.sql.types import StringType

from martwright.functions.dates import as_date
from martwright.functions.text import strip_padding
from martwright.models.calendar import CALENDAR, Calendar
from martwright.models.dimensions import PII_TAG
from martwright.operators.series import fill_missing_days
from martwright.runtime.frames import create_local_df, union_all
from martwright.sources.feeds import FEEDS
from martwright.sources.raw import RawTables


def column_profile(raw: RawTables) -> DataFrame:
    """Compute null, exact distinct and padded value counts for every feed column. Each column is read once."""
    column_groups = defaultdict(list)
    for feed in FEEDS:
        for name, field_type in feed.columns.items():
            column_groups[feed, field_type.spark_type].append(name)
    stats_df = union_all(
        _profile_same_type_columns(raw[feed], feed.raw_table, names)
        for (feed, _), names in column_groups.items()
    )
    # Empty tables produce no statistics, but their columns must still be reported.
    columns_df = create_local_df(
        stats_df.sparkSession,
        [
            (feed.raw_table, name, dtype == "string")
            for (feed, dtype), names in column_groups.items()
            for name in names
        ],
        "table_name string, column_name string, is_text boolean",
    )
    return (
        columns_df.join(stats_df, ["table_name", "column_name"], "left")
        .fillna(0, ["row_count", "null_count", "distinct_count", "padded_count"])
        .withColumn("padded_count", when(col("is_text"), col("padded_count")))
        .drop("is_text")
    )


def _profile_same_type_columns(
    df: DataFrame, table_name: str, names: list[str]
) -> DataFrame:
    """Profile columns of the same type together to avoid casting values to strings."""
    value, frequency = col("value"), col("count")
    text = (
        value
        if df.schema[names[0]].dataType == StringType()
        else lit(None).cast("string")
    )
    return (
        df.unpivot([], names, "column_name", "value")
        .groupBy("column_name", value)
        .count()
        .groupBy(lit(table_name).alias("table_name"), "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.sum(when(text != strip_padding(text), frequency)).alias("padded_count"),
            F.max(length(text)).alias("max_length"),
        )
    )


def score_volume_anomalies(
    orders: DataFrame, calendar: Calendar = CALENDAR, threshold: float = 5
) -> DataFrame:
    """Score each store's daily order count against its median for that weekday. Low outliers often mean a broken feed.

    Uses the median and median absolute deviation (MAD) because outliers would distort a mean.
    """
    daily_counts_df = (
        orders.filter(col("store_id").isNotNull() & calendar.covers("order_date"))
        .groupBy("store_id", as_date("order_date").alias("order_day"))
        .agg(count("*").alias("order_count"))
    )
    weekday_window = Window.partitionBy("store_id", weekday("order_day"))
    deviation = col("order_count") - col("usual_orders")
    return (
        fill_missing_days(daily_counts_df, "store_id", "order_day")
        .fillna({"order_count": 0})
        .withColumn("usual_orders", percentile("order_count", 0.5).over(weekday_window))
        .withColumn("spread", percentile(F.abs(deviation), 0.5).over(weekday_window))
        .withColumn("score", deviation / greatest("spread", lit(1.0)))
        .withColumn("is_anomaly", F.abs("score") > threshold)
    )


def personal_data_inventory(
    df: DataFrame, subject_id_col: str = "customer_id"
) -> DataFrame:
    """Return each column's PII tag, non-null row count and number of customers with a value."""
    subject_counts_df = df.groupBy(col(subject_id_col).alias("_subject")).agg(
        *(count(name).alias(name) for name in df.columns)
    )
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.metadata.get(PII_TAG)).cast("string").alias("pii_class"),
            coalesce(F.sum(field.name), lit(0)).alias("filled_rows"),
            count_if(col(field.name) > 0).alias("customers"),
        )
        for field in df.schema
    ]
    return subject_counts_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )
