"""The customer, product and store dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.functions.dates import timestamp_text
from martwright.functions.keys import surrogate_key

# Column metadata key for PII, and the classification of each PII column in the customer dimension.
PII_TAG = "PII_CLASSIFICATION"
PII_COLUMN_TYPES = {
    "first_name": "NAME",
    "last_name": "NAME",
    "email": "EMAIL",
    "phone": "PHONE",
}


def build_customer_dimension(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per customer version. PII columns are tagged but not masked."""
    dimension = history.select(
        surrogate_key("customer_id", timestamp_text("valid_from")).alias(
            "customer_key"
        ),
        "*",
        col("valid_to").isNull().alias("is_current"),
    ).drop("address_line1", "postal_code", "updated_at", "opened_batch_id", "opened_at")
    for name, pii_type in PII_COLUMN_TYPES.items():
        dimension = dimension.withMetadata(name, {PII_TAG: pii_type})
    return dimension


def build_product_dimension(products: DataFrame) -> DataFrame:
    """Build an SCD Type 1 dimension with one row per product, including inactive products."""
    return products.select(surrogate_key("product_id").alias("product_key"), "*").drop(
        "created_at", "updated_at"
    )


def build_store_dimension(stores: DataFrame) -> DataFrame:
    """Build an SCD Type 1 dimension with one row per store."""
    return stores.select(surrogate_key("store_id").alias("store_key"), "*").drop(
        "updated_at"
    )
