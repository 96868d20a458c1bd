"""Daily time series. Each series has one row per day, so its window size is bounded by the date range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_sub, explode, lead, lit, sequence

from martwright.runtime.scratch import materialize


def fill_missing_days(
    daily_df: DataFrame,
    series_key: str,
    day_column: str,
    all_series: DataFrame | None = None,
) -> DataFrame:
    """Fill date gaps so that every series has a row for each day in the table's overall date range.

    Added rows have null values. `all_series` may include series that have no rows in `daily_df`.
    """
    daily_df = materialize(daily_df)
    min_date, max_date = daily_df.agg(F.min(day_column), F.max(day_column)).first()
    date_range = sequence(lit(min_date).cast("date"), lit(max_date).cast("date"))
    keys_df = (
        (daily_df if all_series is None else all_series).select(series_key).distinct()
    )
    # The key set is so small that, without repartitioning, Spark would build the whole date spine in one task.
    spine_df = keys_df.repartition(
        daily_df.sparkSession.sparkContext.defaultParallelism
    ).withColumn(day_column, explode(date_range))
    return spine_df.join(daily_df, [series_key, day_column], "left")


def forward_fill(
    df: DataFrame, series_key: Sequence[str], observed_on_column: str, day_column: str
) -> DataFrame:
    """Forward-fill each observation daily until the next one in its series, or through the table's latest date."""
    df = materialize(df)
    (max_date,) = df.agg(F.max(observed_on_column)).first()
    next_date = lead(observed_on_column).over(
        Window.partitionBy(*series_key).orderBy(observed_on_column)
    )
    return (
        df.withColumn(
            "_until", coalesce(date_sub(next_date, 1), lit(max_date).cast("date"))
        )
        .withColumn(day_column, explode(sequence(observed_on_column, "_until")))
        .drop("_until")
    )
