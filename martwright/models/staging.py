"""Staging: clean the string columns of the raw tables and deduplicate to the latest record per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.operators.dedupe import greatest_of_few_repeats, greatest_per_key
from martwright.sources import feeds
from martwright.sources.feeds import LINEAGE_COLUMNS, Feed

# Per-column cleaning rules, written in SQL so they can also be used in view definitions. Codes are upper-cased
# but not trimmed, so data quality checks still catch padded values. `trim` removes spaces only. A flag is
# true only for the string `true` (case-insensitive); `1`, `yes` and padded values are false.
NAME = "trim({})"
EMAIL = "lower(trim({}))"
CODE = "upper({})"
FLAG = "upper({}) = 'TRUE'"
CLEANING_RULES = {
    feeds.CUSTOMERS: {
        "first_name": NAME,
        "last_name": NAME,
        "email": EMAIL,
        "loyalty_tier": CODE,
    },
    feeds.PRODUCTS: {"product_name": NAME, "is_active": FLAG},
    feeds.STORES: {"store_name": NAME, "store_type": CODE},
    feeds.ORDERS: {"order_status": CODE, "payment_method": CODE, "currency": CODE},
    feeds.ORDER_ITEMS: {},
    feeds.INVENTORY_SNAPSHOTS: {},
}

# Accepted values for business codes. Loyalty tiers are ordered from lowest to highest.
LOYALTY_TIERS = ("BRONZE", "SILVER", "GOLD", "PLATINUM")
STORE_TYPES = ("ONLINE", "PHYSICAL")
ORDER_STATUSES = ("COMPLETED", "CANCELLED", "REFUNDED", "PENDING")

# Deduplication order: the latest version of a record sorts highest on these columns. Duplicate
# inventory snapshots can share both timestamps, so their quantities act as tie-breakers.
RECENCY_COLUMNS = ("updated_at", "_ingested_at", "_batch_id")
SNAPSHOT_RECENCY_COLUMNS = (
    "updated_at",
    "_ingested_at",
    "quantity_on_hand",
    "quantity_reserved",
    "reorder_point",
)

# Feeds in which most records have no duplicates.
LOW_DUPLICATE_FEEDS = (feeds.ORDERS, feeds.ORDER_ITEMS)

# Composite keys for a store-product pair and for its daily inventory snapshot.
STORE_PRODUCT_KEY = ("store_id", "product_id")
SNAPSHOT_GRAIN = ("snapshot_date", *STORE_PRODUCT_KEY)


def view_name(feed: Feed) -> str:
    return f"stg_{feed.name}"


def clean_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Apply the feed's cleaning rules, preserving lineage columns."""
    return raw_df.withColumns(
        {name: expr(rule.format(name)) for name, rule in CLEANING_RULES[feed].items()}
    )


def build_staging_model(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Clean the raw rows from all batches and drop lineage columns, without deduplicating."""
    return clean_feed(raw_df, feed).drop(*LINEAGE_COLUMNS)


def staging_sql(raw_table: str, feed: Feed) -> str:
    """Return the SQL query that defines the staging model over `raw_table`."""
    columns = (
        CLEANING_RULES[feed].get(name, "{}").format(name) + f" AS {name}"
        for name in feed.columns
    )
    return f"SELECT {', '.join(columns)} FROM {raw_table}"


def get_latest_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest raw row per key. Raw tables are append-only, so corrections and duplicates accumulate."""
    key_cols, order_cols = (
        ([feed.key], RECENCY_COLUMNS)
        if feed.key
        else (SNAPSHOT_GRAIN, SNAPSHOT_RECENCY_COLUMNS)
    )
    deduplicate = (
        greatest_of_few_repeats if feed in LOW_DUPLICATE_FEEDS else greatest_per_key
    )
    return deduplicate(raw_df, key_cols, order_cols)


def newest(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the staging model deduplicated to the latest version of each record."""
    return build_staging_model(get_latest_records(raw_df, feed), feed)
