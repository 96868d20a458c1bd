"""The sales and inventory fact tables.

Every id is looked up in its dimension, so a missing dimension row produces a null surrogate key. As
strings, the keys make up most of a row and do not compress. Facts are therefore joined in a compact
form, and their keys are expanded only after the last shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    unhex,
    when,
)

from martwright.functions.dates import date_key
from martwright.functions.keys import surrogate_key
from martwright.models.intermediate import join_orders, with_margin
from martwright.models.staging import SNAPSHOT_GRAIN
from martwright.operators.joins import lookup_skewed, semi_join
from martwright.runtime.sizes import is_large
from martwright.sources.raw import RawTables
from martwright.sources.table import PARTITION_COLUMN

SALES_COLUMNS = (
    "sales_key",
    "order_item_id",
    "order_id",
    "date_key",
    "customer_key",
    "product_key",
    "store_key",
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
SALES_KEY = ("order_item_id",)
INVENTORY_KEY = ("date_key", "store_key", "product_key")
# Uniquely identifies an inventory row even when an unmatched store or product has a null key.
INVENTORY_ROW_KEY = ("date_key", "inventory_key")

# When a dimension lookup fails, the sales row retains the unmatched id so the key can be backfilled.
UNMATCHED_ID_COLUMNS = {
    entity: f"_unmatched_{entity}_id" for entity in ("customer", "product", "store")
}


def current_customer_keys(dim_customer: DataFrame) -> DataFrame:
    return dim_customer.filter("is_current").select("customer_id", "customer_key")


def build_compact_sales(
    items: DataFrame,
    orders: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    usage: RawTables | None = None,
) -> DataFrame:
    """Build one row per order line of any status, using the customer version and cost current at load time.

    Customer and store lookups run before orders fan out to lines, and the product lookup runs before
    the order join widens the lines. For `usage`, see `lookup_skewed`.
    """
    raw_items, raw_orders = (usage.order_items, usage.orders) if usage else (None, None)
    orders = orders.withColumn("date_key", date_key("order_date")).drop("order_date")
    orders = lookup_skewed(
        orders, _compact_customer_keys(dim_customer), "customer_id", raw_orders
    )
    orders = _lookup_dimension(orders, dim_store, "store").withColumn(
        "customer_id", _unmatched_id("customer")
    )
    return join_orders(
        _lookup_dimension(items, dim_product, "product", "unit_cost", usage=raw_items),
        orders,
    )


def build_compact_sales_from_enriched(
    lines: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
) -> DataFrame:
    """Build the same rows as `build_compact_sales` from stored enriched lines that are as fresh as the dimensions."""
    lines = lines.withColumn("date_key", date_key("order_date"))
    # A non-null cost implies a matched product, so these lines can skip the product lookup.
    with_cost = lines.filter(isnotnull("unit_cost")).withColumn(
        "product_is_known", lit(True)
    )
    with_product = with_cost.unionByName(
        _lookup_dimension(lines.filter(isnull("unit_cost")), dim_product, "product")
    )
    with_customer = lookup_skewed(
        with_product, _compact_customer_keys(dim_customer), "customer_id", lines
    )
    return _lookup_dimension(with_customer, dim_store, "store").withColumn(
        "customer_id", _unmatched_id("customer")
    )


def sales_fact(compact: DataFrame) -> DataFrame:
    """Add surrogate keys and margin columns to the output of `build_compact_sales`."""
    keys = {
        "sales_key": surrogate_key(*SALES_KEY),
        "customer_key": lower(F.hex("customer_key")),
        "product_key": _surrogate_key_if_matched("product"),
        "store_key": _surrogate_key_if_matched("store"),
    }
    unmatched_cols = (
        _unmatched_id(entity).alias(name)
        for entity, name in UNMATCHED_ID_COLUMNS.items()
    )
    partition_cols = [PARTITION_COLUMN] if PARTITION_COLUMN in compact.columns else []
    return (
        with_margin(compact)
        .withColumns(keys)
        .select(*SALES_COLUMNS, *unmatched_cols, *partition_cols)
    )


def backfill_sales_keys(
    fct_sales: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
) -> DataFrame:
    """Backfill null keys from the current dimensions and return only the updated rows, with a `keys_filled` count.

    Rows whose product key is backfilled also get the product's cost and a margin.
    """
    dimensions = {
        "customer": current_customer_keys(dim_customer),
        "product": dim_product.select(
            "product_id", "product_key", col("unit_cost").alias("found_cost")
        ),
        "store": dim_store.select("store_id", "store_key"),
    }
    unmatched_df = fct_sales.dropna(
        how="all", subset=list(UNMATCHED_ID_COLUMNS.values())
    )
    df = unmatched_df.withColumn("keys_filled", lit(0))
    for entity, unmatched_id in UNMATCHED_ID_COLUMNS.items():
        key = f"{entity}_key"
        dimension = dimensions[entity].withColumnsRenamed(
            {f"{entity}_id": unmatched_id, key: "found_key"}
        )
        if is_large(fct_sales):
            # Few missing ids will match, so prefilter the dimension to avoid shuffling the much wider fact rows.
            dimension = semi_join(dimension, unmatched_df, unmatched_id)
        is_matched = col("found_key").isNotNull()
        updates = {
            key: coalesce(key, "found_key"),
            unmatched_id: when(~is_matched, col(unmatched_id)),
            "keys_filled": col("keys_filled") + is_matched.cast("int"),
        }
        df = (
            lookup_skewed(df, dimension, unmatched_id, unmatched_df)
            .withColumns(updates)
            .drop("found_key")
        )
    backfilled_df = df.filter(col("keys_filled") > 0).withColumn(
        "unit_cost", coalesce("found_cost", "unit_cost")
    )
    return with_margin(backfilled_df).drop("found_cost")


def build_compact_inventory(
    snapshots: DataFrame,
    dim_product: DataFrame,
    dim_store: DataFrame,
    usage: DataFrame | None = None,
) -> DataFrame:
    """Build one row per day, store and product from snapshots unique at that grain. See `lookup_skewed` for `usage`."""
    joined = _lookup_dimension(
        _lookup_dimension(snapshots, dim_store, "store"),
        dim_product,
        "product",
        usage=usage,
    )
    return joined.withColumn("date_key", date_key("snapshot_date"))


def inventory_fact(compact: DataFrame) -> DataFrame:
    """Add surrogate keys to the output of `build_compact_inventory`."""
    return compact.select(
        surrogate_key(*SNAPSHOT_GRAIN).alias("inventory_key"),
        "date_key",
        _surrogate_key_if_matched("store").alias("store_key"),
        _surrogate_key_if_matched("product").alias("product_key"),
        *compact.drop(
            *SNAPSHOT_GRAIN, "date_key", "store_is_known", "product_is_known"
        ).columns,
    )


def _compact_customer_keys(dim_customer: DataFrame) -> DataFrame:
    return current_customer_keys(dim_customer).withColumn(
        "customer_key", unhex("customer_key")
    )


def _lookup_dimension(
    df: DataFrame,
    dimension: DataFrame,
    entity: str,
    *columns: str,
    usage: DataFrame | None = None,
) -> DataFrame:
    lookup_df = dimension.select(
        f"{entity}_id", lit(True).alias(f"{entity}_is_known"), *columns
    )
    return lookup_skewed(df, lookup_df, f"{entity}_id", usage)


def _surrogate_key_if_matched(entity: str) -> Column:
    """Derive an SCD Type 1 surrogate key from the id alone, or null if the lookup found no match."""
    return when(col(f"{entity}_is_known"), surrogate_key(f"{entity}_id"))


def _unmatched_id(entity: str) -> Column:
    return when(col(f"{entity}_key").isNull(), col(f"{entity}_id"))
