"""Report entry points. `data_dir` is either a built warehouse or a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.models.catalog import open_models
from martwright.reports import customers, estimates, inventory, sales
from martwright.sources.warehouse import Warehouse


def revenue_margin_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and gross margin on completed orders by fiscal period, region and category."""
    models = open_models(spark, data_dir)
    return sales.revenue_and_margin(
        models.sales, models.dim_date, models.dim_store, models.dim_product
    )


def sales_product_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sales with subtotals for each product hierarchy level, and return the table."""
    models = open_models(spark, data_dir)
    report_table = Warehouse.scratch(spark).table("reporting", "sales_product_rollup")
    report_table.replace(sales.product_rollup(models.sales, models.dim_product))
    return report_table.read()


def store_daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per store, with rolling 7-day, quarter-to-date and prior-year metrics."""
    models = open_models(spark, data_dir)
    return sales.store_trend(models.sales, models.dim_store, models.calendar)


def top_products_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue for each store and month."""
    models = open_models(spark, data_dir)
    return sales.top_selling_products(models.sales, models.dim_product)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every product sold and classify it as A, B or C by cumulative share of revenue."""
    return sales.abc_classes(open_models(spark, data_dir).sales)


def order_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation and refund rates by month, sales channel and payment method."""
    models = open_models(spark, data_dir)
    return sales.outcome_rates(models.orders, models.dim_store)


def margin_at_historical_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's margin at current cost and at the cost as of the order date."""
    models = open_models(spark, data_dir)
    return sales.margin_at_historical_cost(
        models.int_order_items_enriched, models.raw.products
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress units per order line on discount rate for each subcategory."""
    models = open_models(spark, data_dir)
    return sales.discount_response(models.sales, models.dim_product)


def dim_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the date dimension with the number of orders placed on that day."""
    models = open_models(spark, data_dir)
    return sales.orders_by_calendar_day(models.orders, models.dim_date)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores for each customer with a purchase."""
    models = open_models(spark, data_dir)
    return customers.rfm_scores(
        customers.customer_activity(models.sales, models.calendar)
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and spend for cohorts defined by first-purchase month."""
    models = open_models(spark, data_dir)
    return customers.cohort_retention(models.sales, models.calendar)


def sales_by_tier_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales by loyalty tier at order time and current tier."""
    models = open_models(spark, data_dir)
    return customers.sales_by_tier(models.sales, models.customers_snapshot)


def loyalty_tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loyalty tier transitions by month."""
    return customers.tier_migration(open_models(spark, data_dir).customers_snapshot)


def reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's active products below the reorder point, with the date they fell below it."""
    models = open_models(spark, data_dir)
    return inventory.reorder_alerts(models.stock_counts, models.dim_product)


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive out-of-stock days by store and product."""
    return inventory.stockout_episodes(open_models(spark, data_dir).stock_counts)


def inventory_days_of_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days of supply of available stock for each store and product."""
    models = open_models(spark, data_dir)
    return inventory.days_of_supply(models.stock_counts, models.sales)


def inventory_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory shrinkage and its cost by month, store and product."""
    models = open_models(spark, data_dir)
    return inventory.shrinkage(models.stock_counts, models.sales, models.dim_product)


def inventory_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily stock series with missing days forward-filled from the last known count."""
    models = open_models(spark, data_dir)
    return inventory.fill_gaps(models.stock_counts, models.calendar)


def month_end_inventory_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing stock valued at current cost by month, region and category."""
    models = open_models(spark, data_dir)
    return inventory.month_end_value(
        models.stock_counts, models.dim_store, models.dim_product
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over a cube of month, region and category."""
    models = open_models(spark, data_dir)
    return estimates.distinct_buyers(models.sales, models.dim_store, models.dim_product)


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's distinct customers over a trailing 28-day window."""
    return estimates.rolling_active_customers(open_models(spark, data_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value by store and quarter."""
    return estimates.order_value_quantiles(open_models(spark, data_dir).sales)
