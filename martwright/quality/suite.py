"""The warehouse's suite of 52 data quality checks."""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal

from martwright.models.staging import (
    LOYALTY_TIERS,
    ORDER_STATUSES,
    STORE_TYPES,
    view_name,
)
from martwright.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    Between,
    Check,
    NotNull,
    OneCurrentVersion,
    Relationships,
    RevenueMatches,
    RowCountsMatch,
    Unique,
)
from martwright.sources.feeds import FEEDS


def identifying(model: str, *columns: str) -> list[Check]:
    """Return a unique check and a not-null check for each column."""
    return [
        check_type(model, column)
        for column in columns
        for check_type in (Unique, NotNull)
    ]


STAGING_CHECKS = (
    *(
        check
        for feed in FEEDS
        if feed.key
        for check in identifying(view_name(feed), feed.key)
    ),
    NotNull("stg_customers", "email"),
    NotNull("stg_orders", "customer_id"),
    NotNull("stg_order_items", "order_id"),
    NotNull("stg_order_items", "product_id"),
    Relationships("stg_orders", "customer_id", parent="stg_customers"),
    Relationships("stg_order_items", "order_id", parent="stg_orders"),
    Relationships("stg_order_items", "product_id", parent="stg_products"),
    Relationships("stg_inventory_snapshots", "store_id", parent="stg_stores"),
    Relationships("stg_inventory_snapshots", "product_id", parent="stg_products"),
    AcceptedValues("stg_customers", "loyalty_tier", LOYALTY_TIERS),
    AcceptedValues("stg_stores", "store_type", STORE_TYPES),
    AcceptedValues("stg_orders", "order_status", ORDER_STATUSES),
    AcceptedRange("stg_products", "unit_price", above=0),
    AcceptedRange("stg_order_items", "quantity", above=0),
)

MART_CHECKS = (
    *identifying("dim_date", "date_key"),
    *identifying("dim_customer", "customer_key"),
    *identifying("dim_product", "product_key", "product_id"),
    *identifying("dim_store", "store_key", "store_id"),
    *identifying("fct_sales", "sales_key", "order_item_id"),
    NotNull("dim_customer", "customer_id"),
    NotNull("fct_sales", "date_key"),
    Relationships("fct_sales", "date_key", parent="dim_date"),
    Relationships("fct_sales", "customer_key", parent="dim_customer"),
    Relationships("fct_sales", "product_key", parent="dim_product"),
    Relationships("fct_sales", "store_key", parent="dim_store"),
    Between("fct_sales", "quantity", 1, 100),
    Between("fct_sales", "line_total", 0, 100_000),
    Between("fct_sales", "gross_margin_pct", 0, 1),
)

ONE_CURRENT_VERSION = OneCurrentVersion("dim_customer", None, key="customer_id")
ROW_COUNTS_MATCH = RowCountsMatch("fct_sales", None, source="raw_order_items")
REVENUE_MATCHES = RevenueMatches(
    "fct_sales",
    None,
    source="raw_order_items",
    amount="line_total",
    tolerance=Decimal("0.01"),
)

ALL_CHECKS = (
    *STAGING_CHECKS,
    *MART_CHECKS,
    ONE_CURRENT_VERSION,
    ROW_COUNTS_MATCH,
    REVENUE_MATCHES,
)

GROUPS = {"staging": STAGING_CHECKS, "marts": MART_CHECKS}
SELECTORS = (
    *GROUPS,
    *sorted({label for check in ALL_CHECKS for label in (check.model, check.name)}),
)


def select_checks(selectors: Collection[str] | None) -> list[Check]:
    """Return the checks matching any of the given groups, models or check types, or all checks if none is given."""
    if not selectors:
        return list(ALL_CHECKS)
    if unknown := set(selectors).difference(SELECTORS):
        raise ValueError(f"no checks are known by the names {sorted(unknown)}")
    group_checks = [
        check for selector in selectors for check in GROUPS.get(selector, ())
    ]
    return [
        check
        for check in ALL_CHECKS
        if check in group_checks or check.model in selectors or check.name in selectors
    ]
