"""Backtest each model on `data_dir`: train on data before a cutoff date and predict the period that follows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.ml import forecast, risks
from martwright.ml.recommend import recommend
from martwright.ml.segments import segment_customers
from martwright.models.catalog import open_models
from martwright.reports.customers import customer_activity


def demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2026, 7, 4)
) -> DataFrame:
    """Forecast four weeks of daily units per store and category, alongside actuals."""
    models = open_models(spark, data_dir)
    return forecast.forecast_daily_units(
        models.sales,
        models.dim_product,
        models.dim_store,
        first_day,
        calendar=models.calendar,
    )


def stockout_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 7, 1)
) -> DataFrame:
    """Predict the probability of a stockout within a week for each store and stocked product."""
    return risks.predict_stockout_risk(
        open_models(spark, data_dir).stock_counts, cutoff
    )


def customer_churn_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 5, 1)
) -> DataFrame:
    """Predict the probability that each customer places no order in the next 90 days."""
    models = open_models(spark, data_dir)
    return risks.predict_churn_risk(models.orders, cutoff, calendar=models.calendar)


def refund_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 5, 1)
) -> DataFrame:
    """Predict each order's refund probability as of the time of sale."""
    models = open_models(spark, data_dir)
    return risks.predict_refund_risk(
        models.order_lines,
        models.dim_product,
        models.dim_store,
        cutoff,
        models.calendar,
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each purchasing customer to one of five segments by recency, frequency and monetary value (RFM)."""
    models = open_models(spark, data_dir)
    return segment_customers(customer_activity(models.sales, models.calendar))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 6, 1)
) -> DataFrame:
    """Recommend the top ten active products that each customer has not yet purchased, in rank order."""
    models = open_models(spark, data_dir)
    return recommend(models.sales, models.dim_product, cutoff, calendar=models.calendar)
