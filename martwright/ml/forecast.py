"""Forecast daily units per store and category."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, explode, get, lit, sequence

from martwright.functions.dates import as_date
from martwright.functions.money import sum_units
from martwright.models.calendar import CALENDAR, Calendar
from martwright.operators.joins import lookup, semi_join
from martwright.runtime.scratch import materialize

SERIES_KEY = ["store_id", "category"]

# Exponential decay half-lives, in days, for the chain-wide sales level and each series' share of it.
LEVEL_HALF_LIFE = 21
SHARE_HALF_LIFE = 120


def forecast_daily_units(
    sales: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    first_day: date,
    horizon_days: int = 28,
    calendar: Calendar = CALENDAR,
) -> DataFrame:
    """Forecast each series from `first_day` using only earlier data, and return forecasts alongside actuals.

    Individual series are too sparse to model on their own, so this is a top-down forecast: the product of
    the chain's recent sales level, its day-of-week seasonality and the series' long-run share.
    """
    valid_sales = sales.filter(
        col("quantity").between(1, 100) & (as_date("order_date") >= calendar.first_day)
    )
    categories = dim_product.filter(col("category").isNotNull()).select(
        "product_id", "category"
    )
    daily_sales = (
        lookup(valid_sales, categories, "product_id", "inner")
        .groupBy(*SERIES_KEY, as_date("order_date").alias("day"))
        .agg(sum_units("quantity").alias("units"))
    )
    daily_sales = materialize(semi_join(daily_sales, dim_store, "store_id"))
    history = daily_sales.filter(col("day") < first_day)

    units_by_day = dict(history.groupBy("day").agg(F.sum("units")).collect())
    weekday_forecast = lit(_forecast_chain_units(units_by_day, first_day))
    weighted_total = sum(
        units * 0.5 ** ((first_day - day).days / SHARE_HALF_LIFE)
        for day, units in units_by_day.items()
    )
    weighted_units = col("units") * F.pow(
        0.5, datediff(lit(first_day), "day") / SHARE_HALF_LIFE
    )
    return (
        history.groupBy(*SERIES_KEY)
        .agg((F.sum(weighted_units) / weighted_total).alias("share"))
        .withColumn(
            "day",
            explode(
                sequence(lit(first_day), lit(first_day + timedelta(horizon_days - 1)))
            ),
        )
        .join(daily_sales, [*SERIES_KEY, "day"], "left")
        .select(
            *SERIES_KEY,
            col("day").alias("forecast_date"),
            (col("share") * get(weekday_forecast, F.weekday("day"))).alias(
                "forecast_units"
            ),
            coalesce("units", lit(0)).alias("actual_units"),
        )
    )


def _forecast_chain_units(
    units_by_day: dict[date, int], first_day: date
) -> list[float]:
    """Forecast chain-wide units for each day of the week (Monday first) from daily totals."""
    lags = range(1, (first_day - min(units_by_day, default=first_day)).days + 1)
    days = [first_day - timedelta(lag) for lag in lags]
    weekday_means = []
    for weekday in range(7):
        totals = [units_by_day.get(day, 0) for day in days if day.weekday() == weekday]
        weekday_means.append(
            sum(totals) / len(totals)
            if totals
            else sum(units_by_day.values()) / max(len(days), 1)
        )
    weights = [0.5 ** (lag / LEVEL_HALF_LIFE) for lag in lags]
    weighted_actual = sum(
        weight * units_by_day.get(day, 0) for weight, day in zip(weights, days)
    )
    weighted_baseline = sum(
        weight * weekday_means[day.weekday()] for weight, day in zip(weights, days)
    )
    return [
        mean * weighted_actual / weighted_baseline if weighted_baseline else 0.0
        for mean in weekday_means
    ]
