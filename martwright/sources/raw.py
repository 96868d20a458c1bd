"""Access to the six raw tables, independent of their storage location."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.dates import timestamp_ntz_literal
from martwright.sources import feeds
from martwright.sources.feeds import Feed


class RawTables:
    """The full history of ingested rows for each feed. Tables are opened lazily on first access."""

    def __init__(self, open_table: Callable[[Feed], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> RawTables:
        """Read `raw_<feed>.parquet` files or directories with the feeds' declared schemas."""
        return cls(
            lambda feed: spark.read.schema(feed.raw_schema).parquet(
                f"{data_dir}/{feed.raw_table}.parquet"
            )
        )

    def __getitem__(self, feed: Feed) -> DataFrame:
        return self._open_table(feed)

    def loaded_before(self, cutoff: date | datetime) -> RawTables:
        """Return a point-in-time view of the tables, with only the rows ingested before `cutoff`."""
        return RawTables(
            lambda feed: self[feed].filter(
                col("_ingested_at") < timestamp_ntz_literal(cutoff)
            )
        )

    def loaded_since(self, cutoff: date | datetime) -> RawTables:
        """Return the tables filtered to rows ingested at or after `cutoff`."""
        return RawTables(
            lambda feed: self[feed].filter(
                col("_ingested_at") >= timestamp_ntz_literal(cutoff)
            )
        )

    def replacing(self, target_feed: Feed, df: DataFrame) -> RawTables:
        """Return a copy with the table for `target_feed` replaced by `df`."""
        return RawTables(lambda feed: df if feed is target_feed else self[feed])

    @property
    def customers(self) -> DataFrame:
        return self[feeds.CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[feeds.PRODUCTS]

    @property
    def stores(self) -> DataFrame:
        return self[feeds.STORES]

    @property
    def orders(self) -> DataFrame:
        return self[feeds.ORDERS]

    @property
    def order_items(self) -> DataFrame:
        return self[feeds.ORDER_ITEMS]

    @property
    def inventory_snapshots(self) -> DataFrame:
        return self[feeds.INVENTORY_SNAPSHOTS]
