"""Enrich order lines with order attributes and margin, and inventory snapshots with availability."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from martwright.functions.money import gross_margin, margin_ratio, safe_divide
from martwright.operators.joins import lookup, lookup_skewed
from martwright.operators.sieve import bloom_semi_join, bloom_prefilter
from martwright.runtime.scratch import materialize

MarginFormula = Literal["ratio", "as_written"]

ENRICHED_LINE_COLUMNS = (
    "order_item_id",
    "order_id",
    "product_id",
    "customer_id",
    "store_id",
    "order_date",
    "order_status",
    "payment_method",
    "quantity",
    "unit_price",
    "discount_amount",
    "line_total",
    "unit_cost",
    "gross_margin_amount",
    "gross_margin_pct",
)


def join_orders(items: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Join each line to its order. By default, lines with no matching order are dropped."""
    return lookup(items.drop("updated_at"), orders.drop("updated_at"), "order_id", how)


def narrow_to_orders(
    raw_items: DataFrame, raw_orders: DataFrame, target_orders: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter both raw tables to the rows needed to resolve the latest lines of `target_orders`.

    A predicate cannot be pushed below deduplication, because a correction may change the filtered
    value. This therefore keeps every version of the target orders, and every version of any line
    that ever referenced one. All other history is dropped at scan time and is never shuffled.
    """
    order_ids = materialize(target_orders.select("order_id").distinct())
    item_ids = materialize(
        bloom_semi_join(raw_items, order_ids, "order_id").select("order_item_id")
    )
    return _filter_raw_by_ids(raw_items, item_ids), _filter_raw_by_ids(
        raw_orders, order_ids
    )


def _filter_raw_by_ids(raw_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter raw rows to the given ids.

    An id appears once per batch, so there is no skew: a plain join suffices and deduplication reuses its shuffle.
    """
    return bloom_prefilter(raw_df, ids, ids.columns).join(ids, ids.columns, "left_semi")


def legacy_margin() -> Column:
    """Return the margin used in legacy reports, whose formula lacked parentheses: total - (cost / total)."""
    return col("line_total").cast("double") - safe_divide(
        col("unit_cost") * col("quantity"), "line_total"
    )


def with_margin(lines: DataFrame, formula: MarginFormula = "ratio") -> DataFrame:
    """Add gross margin columns to lines that have a `unit_cost`."""
    input_cols = ("line_total", "unit_cost", "quantity")
    margin_pct = {"ratio": margin_ratio(*input_cols), "as_written": legacy_margin()}[
        formula
    ]
    return lines.withColumns(
        {
            "gross_margin_amount": gross_margin(*input_cols),
            "gross_margin_pct": margin_pct,
        }
    )


def enrich_lines(
    lines: DataFrame, products: DataFrame, formula: MarginFormula = "ratio"
) -> DataFrame:
    """Add the current product cost and margin to each line. Both are null for unmatched products."""
    with_cost = lookup(lines, products.select("product_id", "unit_cost"), "product_id")
    return with_margin(with_cost, formula).select(*ENRICHED_LINE_COLUMNS)


def enrich_items(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    usage: DataFrame | None = None,
) -> DataFrame:
    """Like `enrich_lines`, but look up cost before joining to orders. See `lookup_skewed` for `usage`."""
    with_cost = lookup_skewed(
        items, products.select("product_id", "unit_cost"), "product_id", usage
    )
    return with_margin(join_orders(with_cost, orders)).select(*ENRICHED_LINE_COLUMNS)


def recost_lines(
    enriched: DataFrame, products: DataFrame, usage: DataFrame | None = None
) -> DataFrame:
    """Update cost and margin on the enriched lines for `products`, leaving other lines unchanged."""
    new_costs = products.select(
        "product_id", col("unit_cost").alias("new_cost"), lit(True).alias("is_recosted")
    )
    unit_cost = when(col("is_recosted"), col("new_cost")).otherwise(col("unit_cost"))
    with_cost = lookup_skewed(enriched, new_costs, "product_id", usage).withColumn(
        "unit_cost", unit_cost
    )
    return with_margin(with_cost).select(*ENRICHED_LINE_COLUMNS)


def with_availability(snapshots: DataFrame) -> DataFrame:
    """Add the unreserved quantity, which may be negative, and flag whether it is below the reorder point."""
    available = col("quantity_on_hand") - col("quantity_reserved")
    return snapshots.withColumns(
        {
            "quantity_available": available,
            "is_below_reorder_point": available < col("reorder_point"),
        }
    )


def enrich_inventory_snapshots(snapshots: DataFrame) -> DataFrame:
    """Build the intermediate inventory model by adding availability to each snapshot."""
    return with_availability(snapshots).select(
        "snapshot_date",
        "store_id",
        "product_id",
        "quantity_on_hand",
        "quantity_reserved",
        "quantity_available",
        "reorder_point",
        "is_below_reorder_point",
    )
