"""Revenue and margin by period, store and product.

`sales` always contains the line items of completed orders. An unmatched store, product or date yields
null attributes, and nulls form their own group so that totals reconcile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    grouping_id,
    lag,
    lead,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    when,
)

from martwright.functions.dates import date_key, as_date, month_start, quarter_start
from martwright.functions.money import (
    MONEY_TOTAL,
    gross_margin,
    safe_divide,
    sum_money,
    sum_units,
)
from martwright.models.calendar import CALENDAR, Calendar
from martwright.models.intermediate import with_margin
from martwright.models.staging import ORDER_STATUSES, RECENCY_COLUMNS
from martwright.operators.dedupe import top_per_key
from martwright.operators.joins import lookup, lookup_as_of, semi_join
from martwright.operators.ranking import with_running_totals
from martwright.operators.series import fill_missing_days
from martwright.runtime.scratch import materialize

# Fifty-two weeks, so that a day is compared with the same weekday.
DAYS_TO_PRIOR_YEAR = 364


def revenue_and_margin(
    sales: DataFrame, dim_date: DataFrame, dim_store: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Aggregate revenue and margin by fiscal period, region and category.

    The margin ratio excludes revenue from lines without a cost, which would understate it.
    """
    lines = lookup(
        sales.withColumn("date_key", date_key("order_date")), dim_date, "date_key"
    )
    lines = lookup(lines, dim_store.select("store_id", "region"), "store_id")
    margin = sum_money("gross_margin_amount")
    costed_revenue = F.sum(
        when(col("gross_margin_amount").isNotNull(), col("line_total"))
    )
    return (
        _with_product_attributes(lines, dim_product, "category")
        .groupBy("fiscal_period", "region", "category")
        .agg(
            count("*").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            sum_units("quantity").alias("units"),
            sum_money("line_total").alias("revenue"),
            margin.alias("gross_margin"),
            safe_divide(margin, costed_revenue).alias("margin_ratio"),
        )
    )


def product_rollup(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Roll up monthly sales with subtotals; `depth` is the row's level in the product hierarchy.

    A distinct count under a rollup would shuffle every line once per level. Instead, each order's first
    leaf under each hierarchy node is flagged, which makes order counts additive across leaves.
    Amounts are aggregated directly at leaf level, so no task holds per-order partial sums.
    """
    hierarchy = ["category", "subcategory", "brand"]
    grouping_sets = [
        ["month_start", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    leaf_cols = grouping_sets[-1]
    amount_aliases = {
        "discount_amount": "discounts",
        "line_total": "revenue",
        "gross_margin_amount": "gross_margin",
    }
    sum_exprs = [
        sum_units("units").alias("units"),
        *(sum_money(name).alias(name) for name in amount_aliases.values()),
    ]

    order_window = Window.partitionBy("order_id").orderBy(*hierarchy)
    first_leaf_flags = {
        f"orders_{depth}": ~lag(struct(*group_cols))
        .over(order_window)
        .eqNullSafe(struct(*group_cols))
        for depth, group_cols in enumerate(grouping_sets)
    }
    lines = materialize(
        _with_product_attributes(sales, dim_product, *hierarchy)
        .withColumnsRenamed({"quantity": "units", **amount_aliases})
        .select(
            "order_id",
            month_start("order_date").alias("month_start"),
            *hierarchy,
            "units",
            *amount_aliases.values(),
        )
    )
    order_leaves = (
        lines.select("order_id", *leaf_cols).distinct().withColumns(first_leaf_flags)
    )
    order_counts = order_leaves.groupBy(*leaf_cols).agg(
        *(count_if(name).alias(name) for name in first_leaf_flags)
    )
    leaf_totals = (
        lines.groupBy(*leaf_cols)
        .agg(*sum_exprs)
        .unionByName(order_counts, allowMissingColumns=True)
    )
    depth = len(hierarchy) - bit_count(grouping_id())
    return (
        leaf_totals.groupingSets(grouping_sets, *leaf_cols)
        .agg(
            depth.alias("depth"),
            get(array(*map(F.sum, first_leaf_flags)), depth).alias("order_count"),
            *sum_exprs,
        )
        .select(
            "month_start",
            "depth",
            *hierarchy,
            "order_count",
            "units",
            *amount_aliases.values(),
        )
    )


def store_trend(
    sales: DataFrame, dim_store: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Return gap-filled daily revenue per known store, with rolling 7-day, quarter-to-date and prior-year metrics."""
    daily_sales = (
        sales.filter(calendar.covers("order_date"))
        .groupBy("store_id", as_date("order_date").alias("calendar_date"))
        .agg(
            count_distinct("order_id").alias("order_count"),
            sum_money("line_total").alias("revenue"),
        )
    )
    store_window = Window.partitionBy("store_id").orderBy("calendar_date")
    quarter_window = Window.partitionBy(
        "store_id", quarter_start("calendar_date")
    ).orderBy("calendar_date")
    return (
        fill_missing_days(
            semi_join(daily_sales, dim_store, "store_id"),
            "store_id",
            "calendar_date",
            all_series=dim_store,
        )
        .fillna(0, ["order_count", "revenue"])
        .withColumns(
            {
                "revenue_7d": F.sum("revenue").over(store_window.rowsBetween(-6, 0)),
                "revenue_qtd": F.sum("revenue").over(quarter_window),
                "revenue_prior_year": lag("revenue", DAYS_TO_PRIOR_YEAR).over(
                    store_window
                ),
            }
        )
    )


def top_selling_products(
    sales: DataFrame, dim_product: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top N products by revenue for each store and month, breaking ties by lowest product ID."""
    partition_cols = ["month_start", "store_id"]
    totals = (
        sales.filter(col("store_id").isNotNull())
        .groupBy(
            month_start("order_date").alias("month_start"), "store_id", "product_id"
        )
        .agg(
            sum_units("quantity").alias("units"),
            sum_money("line_total").alias("revenue"),
        )
    )
    top_products = top_per_key(
        totals,
        partition_cols,
        [desc("revenue"), asc("product_id")],
        top_n,
        "sales_rank",
    )
    with_names = lookup(
        top_products, dim_product.select("product_id", "product_name"), "product_id"
    )
    return with_names.select(
        *partition_cols, "sales_rank", "product_id", "product_name", "units", "revenue"
    )


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products by cumulative revenue: by default, A is the first 80%, B the next 15% and C the rest."""
    revenue = col("revenue")
    running_total = col("running")
    product_totals = materialize(
        sales.groupBy("product_id").agg(sum_money("line_total").alias("revenue"))
    )
    total = lit(product_totals.filter(revenue > 0).agg(F.sum(revenue)).first()[0]).cast(
        MONEY_TOTAL
    )
    ranked = with_running_totals(
        product_totals,
        [revenue.desc(), asc("product_id")],
        {"sales_rank": lit(1), "running": revenue},
    )
    scaled_prior_total = (running_total - revenue) * 100
    abc_class = (
        when(revenue <= 0, "C")
        .when(scaled_prior_total < total * a_percent, "A")
        .when(scaled_prior_total < total * b_percent, "B")
        .otherwise("C")
    )
    cumulative_share = when(revenue > 0, safe_divide(running_total, total)).alias(
        "cumulative_share"
    )
    return ranked.select(
        "product_id",
        revenue,
        "sales_rank",
        cumulative_share,
        abc_class.alias("abc_class"),
    )


def outcome_rates(orders: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Compute cancellation and refund rates by month, sales channel and payment method."""
    status_counts = {
        status: count_if(col("order_status") == status) for status in ORDER_STATUSES
    }
    return (
        lookup(orders, dim_store.select("store_id", "store_type"), "store_id")
        .groupBy(
            month_start("order_date").alias("month_start"),
            "store_type",
            "payment_method",
        )
        .agg(
            count("*").alias("order_count"),
            *(
                count_expr.alias(status.lower())
                for status, count_expr in status_counts.items()
            ),
            (count("*") - sum(status_counts.values())).alias("other_status"),
            safe_divide(status_counts["CANCELLED"], count("*")).alias("cancel_rate"),
            safe_divide(
                status_counts["REFUNDED"],
                status_counts["COMPLETED"] + status_counts["REFUNDED"],
            ).alias("refund_rate"),
        )
    )


def margin_at_historical_cost(
    enriched_lines: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Restate each line's margin using the cost as of the order date instead of the current cost."""
    version_window = Window.partitionBy("product_id").orderBy(*RECENCY_COLUMNS)
    cost_history = raw_products.filter(col("updated_at").isNotNull()).select(
        "product_id",
        col("unit_cost").alias("cost_then"),
        col("updated_at").alias("valid_from"),
        lead("updated_at").over(version_window).alias("valid_to"),
    )
    return lookup_as_of(
        enriched_lines, cost_history, "product_id", at="order_date"
    ).select(
        "order_item_id",
        "product_id",
        "order_date",
        col("unit_cost").alias("cost_now"),
        col("gross_margin_amount").alias("margin_now"),
        "cost_then",
        col("valid_from").alias("cost_since"),
        gross_margin("line_total", "cost_then", "quantity").alias("margin_then"),
    )


def discount_response(sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Fit a least-squares regression of line quantity on discount rate for each subcategory."""
    valid_lines = sales.filter(
        (col("quantity") > 0)
        & (col("unit_price") > 0)
        & col("discount_amount").isNotNull()
    )
    # Whole cents are exact as doubles, so equal discount rates produce identical quotients.
    discount_rate = safe_divide(
        col("discount_amount") * 100, col("unit_price") * col("quantity") * 100
    )
    has_variance = F.min("depth") < F.max("depth")
    return (
        lookup(
            valid_lines,
            dim_product.select("product_id", "category", "subcategory"),
            "product_id",
        )
        .withColumn("depth", discount_rate)
        .groupBy("category", "subcategory")
        .agg(
            count("*").alias("line_count"),
            avg("depth").alias("mean_depth"),
            when(has_variance, regr_slope("quantity", "depth")).alias("slope"),
            when(has_variance, regr_intercept("quantity", "depth")).alias("intercept"),
        )
    )


def orders_by_calendar_day(orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return the full date dimension with daily order counts, to show which dates have orders."""
    daily_counts = orders.groupBy(date_key("order_date").alias("date_key")).agg(
        count("*").alias("order_count")
    )
    return dim_date.join(daily_counts, "date_key", "left").fillna({"order_count": 0})


def _with_product_attributes(
    lines: DataFrame, dim_product: DataFrame, *attributes: str
) -> DataFrame:
    """Join product attributes and unit cost in a single lookup, then add the margin."""
    products = dim_product.select("product_id", "unit_cost", *attributes)
    return with_margin(lookup(lines.drop("unit_cost"), products, "product_id"))
