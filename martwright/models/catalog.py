"""Look up models by name, either derived lazily from the raw tables or read from a built warehouse."""

from __future__ import annotations

from datetime import date
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.dates import timestamp_ntz_literal
from martwright.models import dimensions, facts, intermediate, staging
from martwright.models.calendar import (
    CALENDAR,
    CALENDAR_METADATA_KEY,
    Calendar,
    build_date_dimension,
)
from martwright.operators.history import apply_extracts, list_extracts
from martwright.sources import feeds
from martwright.sources.raw import RawTables
from martwright.sources.warehouse import Warehouse, open_raw

LAYERS = {
    "staging": tuple(staging.view_name(feed) for feed in feeds.FEEDS),
    "intermediate": ("int_order_items_enriched", "int_inventory_enriched"),
    "snapshots": ("customers_snapshot",),
    "analytics": (
        "dim_customer",
        "dim_product",
        "dim_store",
        "dim_date",
        "fct_sales",
        "fct_inventory_daily",
    ),
}


class Models:
    """Models as lazy query plans over the raw tables. Each model opens only the tables it needs."""

    def __init__(
        self, spark: SparkSession, raw: RawTables, calendar: Calendar = CALENDAR
    ):
        self.spark = spark
        self.raw = raw
        self.calendar = calendar

    def __getitem__(self, name: str) -> DataFrame:
        """Return a raw table or model by the name used in data quality checks."""
        for feed in feeds.FEEDS:
            if name == feed.raw_table:
                return self.raw[feed]
            if name == staging.view_name(feed):
                return staging.build_staging_model(self.raw[feed], feed)
        if any(name in names for names in LAYERS.values()):
            return getattr(self, name)
        raise KeyError(name)

    def create_views(self) -> None:
        """Register every raw table and model as a temporary view for `spark.sql`."""
        for name in chain((feed.raw_table for feed in feeds.FEEDS), *LAYERS.values()):
            self[name].createOrReplaceTempView(name)

    def newest(self, feed: feeds.Feed) -> DataFrame:
        return staging.newest(self.raw[feed], feed)

    @property
    def orders(self) -> DataFrame:
        """The latest version of each order."""
        return self.newest(feeds.ORDERS)

    @property
    def order_lines(self) -> DataFrame:
        """The latest version of each line, joined to its order. Cheaper than enriched lines, which look up cost."""
        return self.order_lines_after(None)

    @property
    def sales(self) -> DataFrame:
        """The lines of completed orders."""
        return self.order_lines.filter(col("order_status") == "COMPLETED")

    @property
    def stock_counts(self) -> DataFrame:
        """The latest inventory snapshot per day, store and product, with availability."""
        return self._stock_counts_after(None)

    @property
    def int_order_items_enriched(self) -> DataFrame:
        return intermediate.enrich_lines(self.order_lines, self.newest(feeds.PRODUCTS))

    @property
    def int_inventory_enriched(self) -> DataFrame:
        return intermediate.enrich_inventory_snapshots(self.raw.inventory_snapshots)

    @cached_property
    def customers_snapshot(self) -> DataFrame:
        extracts = staging.clean_feed(self.raw.customers, feeds.CUSTOMERS)
        return apply_extracts(extracts, feeds.CUSTOMERS.key, list_extracts(extracts))

    @property
    def dim_customer(self) -> DataFrame:
        return dimensions.build_customer_dimension(self.customers_snapshot)

    @property
    def dim_product(self) -> DataFrame:
        return dimensions.build_product_dimension(self.newest(feeds.PRODUCTS))

    @property
    def dim_store(self) -> DataFrame:
        return dimensions.build_store_dimension(self.newest(feeds.STORES))

    @property
    def dim_date(self) -> DataFrame:
        return build_date_dimension(self.calendar.spine(self.spark))

    @property
    def fct_sales(self) -> DataFrame:
        return self.sales_after(None).select(*facts.SALES_COLUMNS)

    @property
    def fct_inventory_daily(self) -> DataFrame:
        return self.inventory_after(None)

    def order_lines_after(self, watermark: date | None) -> DataFrame:
        """Return lines ordered strictly after 00:00 on the `watermark` date, or all lines if it is None."""
        return intermediate.join_orders(*self._items_and_orders_after(watermark))

    def sales_after(self, watermark: date | None) -> DataFrame:
        """Return sales fact rows for the lines selected by `order_lines_after`."""
        return facts.sales_fact(self._compact_sales_after(watermark))

    def compact_sales_after(self, watermark: date | None) -> DataFrame:
        """Return compact sales rows. A large full load runs Spark jobs to detect hot product and customer keys."""
        return self._compact_sales_after(
            watermark, self.raw if watermark is None else None
        )

    def inventory_after(self, watermark: date | None) -> DataFrame:
        """Return inventory fact rows dated strictly after `watermark`, or all rows if it is None."""
        return facts.inventory_fact(self._compact_inventory_after(watermark))

    def compact_inventory_after(self, watermark: date | None) -> DataFrame:
        """Return compact inventory rows. A large full load runs Spark jobs to detect hot product keys."""
        return self._compact_inventory_after(
            watermark, self.raw.inventory_snapshots if watermark is None else None
        )

    def _compact_sales_after(
        self, watermark: date | None, usage: RawTables | None = None
    ) -> DataFrame:
        items, orders = self._items_and_orders_after(watermark)
        return facts.build_compact_sales(
            items, orders, self.dim_customer, self.dim_product, self.dim_store, usage
        )

    def _compact_inventory_after(
        self, watermark: date | None, usage: DataFrame | None = None
    ) -> DataFrame:
        return facts.build_compact_inventory(
            self._stock_counts_after(watermark), self.dim_product, self.dim_store, usage
        )

    def _items_and_orders_after(
        self, watermark: date | None
    ) -> tuple[DataFrame, DataFrame]:
        if watermark is None:
            return self.newest(feeds.ORDER_ITEMS), self.orders
        is_recent = col("order_date") > timestamp_ntz_literal(watermark)
        recent_orders = self.raw.orders.filter(is_recent)
        items, orders = intermediate.narrow_to_orders(
            self.raw.order_items, self.raw.orders, recent_orders
        )
        return staging.newest(items, feeds.ORDER_ITEMS), staging.newest(
            orders, feeds.ORDERS
        ).filter(is_recent)

    def _stock_counts_after(self, watermark: date | None) -> DataFrame:
        snapshots = intermediate.enrich_inventory_snapshots(
            self.newest(feeds.INVENTORY_SNAPSHOTS)
        )
        return (
            snapshots
            if watermark is None
            else snapshots.filter(col("snapshot_date") > watermark)
        )


class PublishedModels(Models):
    """Models read from a warehouse. New fact rows get their keys from the stored dimensions."""

    def __init__(self, warehouse: Warehouse):
        calendar = Calendar.from_json(
            warehouse.dim_date.note(CALENDAR_METADATA_KEY, {})
        )
        super().__init__(warehouse.spark, warehouse.raw(), calendar)
        self.warehouse = warehouse

    @property
    def order_lines(self) -> DataFrame:
        table = self.warehouse.int_order_items_enriched
        return table.read() if table.exists() else super().order_lines

    @property
    def int_order_items_enriched(self) -> DataFrame:
        table = self.warehouse.int_order_items_enriched
        return table.read() if table.exists() else super().int_order_items_enriched

    @property
    def int_inventory_enriched(self) -> DataFrame:
        table = self.warehouse.int_inventory_enriched
        return table.read() if table.exists() else super().int_inventory_enriched

    @property
    def customers_snapshot(self) -> DataFrame:
        return self.warehouse.customers_snapshot.read()

    @property
    def dim_customer(self) -> DataFrame:
        return self.warehouse.dim_customer.read()

    @property
    def dim_product(self) -> DataFrame:
        return self.warehouse.dim_product.read()

    @property
    def dim_store(self) -> DataFrame:
        return self.warehouse.dim_store.read()

    @property
    def dim_date(self) -> DataFrame:
        return self.warehouse.dim_date.read()

    @property
    def fct_sales(self) -> DataFrame:
        return self.warehouse.fct_sales.read().drop(
            *facts.UNMATCHED_ID_COLUMNS.values()
        )

    @property
    def fct_inventory_daily(self) -> DataFrame:
        return self.warehouse.fct_inventory_daily.read()


class EnrichedModels(PublishedModels):
    """Published models with freshly built dimensions and enriched lines. Sales are loaded from those lines."""

    def compact_sales_after(self, watermark: date | None) -> DataFrame:
        table = self.warehouse.int_order_items_enriched
        if watermark is None:
            lines = table.read_in_slices()
        else:
            # Drop lines with a null merge key: they never match, so every merge would insert them again.
            lines = (
                table.read()
                .filter(col("order_date") > timestamp_ntz_literal(watermark))
                .dropna(subset=list(facts.SALES_KEY))
            )
        return facts.build_compact_sales_from_enriched(
            lines, self.dim_customer, self.dim_product, self.dim_store
        )


def open_models(spark: SparkSession, location: str) -> Models:
    """Return the published models if `location` holds a built warehouse, otherwise derive them from raw tables."""
    warehouse = Warehouse(spark, location)
    if warehouse.fct_sales.exists():
        return PublishedModels(warehouse)
    return Models(spark, open_raw(spark, location))
