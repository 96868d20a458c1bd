"""Definitions of the retail chain's six source feeds: schemas, required columns and keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from martwright.functions.casts import (
    DATE,
    MONEY,
    QUANTITY,
    TIMESTAMP,
    FieldType,
    TextType,
)

# Lineage columns that the loader adds to every raw row: ingestion time, source file and batch ID.
LINEAGE_COLUMNS = {
    "_ingested_at": "timestamp_ntz",
    "_source_file": "string",
    "_batch_id": "string",
}


@dataclass(frozen=True, eq=False)
class Feed:
    """The schema and constraints of a feed's files.

    `required` columns must be present in the header and populated in every record. `key`, if set,
    must be unique within a file.
    """

    name: str
    columns: Mapping[str, FieldType]
    required: tuple[str, ...]
    key: str | None

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def target_table(self) -> str:
        """The raw table's name as recorded in the audit tables."""
        return f"RAW.{self.name.upper()}"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {field_type.spark_type}"
            for name, field_type in self.columns.items()
        )

    @property
    def raw_schema(self) -> str:
        return ", ".join(
            [
                self.schema,
                *(
                    f"{name} {spark_type}"
                    for name, spark_type in LINEAGE_COLUMNS.items()
                ),
            ]
        )


CUSTOMERS = Feed(
    name="customers",
    columns={
        "customer_id": TextType(20),
        "first_name": TextType(100),
        "last_name": TextType(100),
        "email": TextType(255),
        "phone": TextType(50),
        "address_line1": TextType(255),
        "city": TextType(100),
        "state": TextType(50),
        "postal_code": TextType(20),
        "country": TextType(50),
        "loyalty_tier": TextType(20),
        "signup_date": DATE,
        "updated_at": TIMESTAMP,
    },
    required=("customer_id", "email", "signup_date"),
    key="customer_id",
)

PRODUCTS = Feed(
    name="products",
    columns={
        "product_id": TextType(20),
        "sku": TextType(50),
        "product_name": TextType(255),
        "category": TextType(100),
        "subcategory": TextType(100),
        "brand": TextType(100),
        "unit_cost": MONEY,
        "unit_price": MONEY,
        "is_active": TextType(10),
        "created_at": TIMESTAMP,
        "updated_at": TIMESTAMP,
    },
    required=("product_id", "sku", "unit_price"),
    key="product_id",
)

STORES = Feed(
    name="stores",
    columns={
        "store_id": TextType(20),
        "store_name": TextType(255),
        "store_type": TextType(20),
        "region": TextType(50),
        "city": TextType(100),
        "state": TextType(50),
        "country": TextType(50),
        "open_date": DATE,
        "updated_at": TIMESTAMP,
    },
    required=("store_id", "store_name"),
    key="store_id",
)

ORDERS = Feed(
    name="orders",
    columns={
        "order_id": TextType(20),
        "customer_id": TextType(20),
        "store_id": TextType(20),
        "order_date": TIMESTAMP,
        "order_status": TextType(20),
        "payment_method": TextType(30),
        "currency": TextType(10),
        "updated_at": TIMESTAMP,
    },
    required=("order_id", "customer_id", "order_date"),
    key="order_id",
)

ORDER_ITEMS = Feed(
    name="order_items",
    columns={
        "order_item_id": TextType(20),
        "order_id": TextType(20),
        "product_id": TextType(20),
        "quantity": QUANTITY,
        "unit_price": MONEY,
        "discount_amount": MONEY,
        "line_total": MONEY,
        "updated_at": TIMESTAMP,
    },
    required=("order_item_id", "order_id", "product_id", "quantity"),
    key="order_item_id",
)

INVENTORY_SNAPSHOTS = Feed(
    name="inventory_snapshots",
    columns={
        "snapshot_date": DATE,
        "store_id": TextType(20),
        "product_id": TextType(20),
        "quantity_on_hand": QUANTITY,
        "quantity_reserved": QUANTITY,
        "reorder_point": QUANTITY,
        "updated_at": TIMESTAMP,
    },
    required=("snapshot_date", "store_id", "product_id"),
    key=None,
)

FEEDS = (CUSTOMERS, PRODUCTS, STORES, ORDERS, ORDER_ITEMS, INVENTORY_SNAPSHOTS)
FEED_BY_FILE_NAME = {feed.file_name: feed for feed in FEEDS}
