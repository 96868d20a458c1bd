"""Warehouse layout: one directory per layer, and one published table per model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.runtime.files import HadoopFileSystem
from martwright.runtime.scratch import create_scratch_dir
from martwright.sources.feeds import FEEDS, Feed
from martwright.sources.names import name_table, get_registered_version
from martwright.sources.raw import RawTables
from martwright.sources.table import Table

DERIVED_LAYERS = (
    "intermediate",
    "snapshots",
    "analytics",
    "streaming",
    "streaming_state",
)
QUARANTINE_SCHEMA = (
    "rejected_id bigint, batch_id string, source_file string, target_table string, "
    "raw_record string, validation_error string, rejected_at timestamp_ntz"
)


class Warehouse:
    """Access to all tables under `root`. Creating an instance does not read or write any data.

    If `external_raw` is given, models are built from those raw tables, which the loader does not manage.
    """

    def __init__(
        self, spark: SparkSession, root: str, external_raw: RawTables | None = None
    ):
        self.spark = spark
        self.root = HadoopFileSystem(spark).qualified(root)
        self._outside_raw = external_raw

        self.run_log = self.table("audit", "ingestion_run_log")
        self.quarantine = self.table("audit", "rejected_records")
        self.check_results = self.table("audit", "check_results")

        self.int_order_items_enriched = self.table(
            "intermediate", "int_order_items_enriched"
        )
        self.int_inventory_enriched = self.table(
            "intermediate", "int_inventory_enriched"
        )
        self.customers_snapshot = self.table("snapshots", "customers_snapshot")

        self.dim_customer = self.table("analytics", "dim_customer")
        self.dim_product = self.table("analytics", "dim_product")
        self.dim_store = self.table("analytics", "dim_store")
        self.dim_date = self.table("analytics", "dim_date")
        self.fct_sales = self.table("analytics", "fct_sales")
        self.fct_inventory_daily = self.table("analytics", "fct_inventory_daily")

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str | None = None) -> Warehouse:
        """Create an empty, application-scoped temporary warehouse that reads its raw tables from `data_dir`."""
        external_raw = open_raw(spark, data_dir) if data_dir else None
        return cls(spark, create_scratch_dir(spark, "warehouse"), external_raw)

    def over(self, raw: RawTables) -> Warehouse:
        """Return a warehouse with the same root that builds its models from `raw`."""
        return Warehouse(self.spark, self.root, raw)

    def table(self, layer: str, name: str) -> Table:
        """Return a table by layer and name. Once it is registered as `layer.name`, each commit refreshes its catalog view."""

        def refresh_catalog_view(table: Table) -> None:
            if get_registered_version(table, f"{layer}.{name}") is not None:
                name_table(table, f"{layer}.{name}")

        return Table(self.spark, f"{self.root}/{layer}/{name}", refresh_catalog_view)

    def derived_tables(self) -> list[Table]:
        """List the tables derived from other tables: those in every layer except raw and audit."""
        fs = HadoopFileSystem(self.spark)
        folders = (
            (layer, folder)
            for layer in DERIVED_LAYERS
            for folder in fs.folders(f"{self.root}/{layer}")
        )
        return [self.table(layer, folder.name) for layer, folder in folders]

    @property
    def keeps_raw(self) -> bool:
        return self._outside_raw is None

    def raw_table(self, feed: Feed) -> Table:
        return self.table("raw", feed.name)

    def raw(self) -> RawTables:
        """Return the raw tables. The table of a feed that has never been loaded is empty."""
        return self._outside_raw or RawTables(
            lambda feed: self.raw_table(feed).read_or_empty(feed.raw_schema)
        )

    def adopt_raw_tables(self, data_dir: str) -> None:
        """Bootstrap the raw layer from existing `raw_<feed>.parquet` data without modifying it."""
        for feed in FEEDS:
            self.raw_table(feed).adopt(
                f"{data_dir}/{feed.raw_table}.parquet", feed.raw_schema
            )

    def checkpoint_location(self, stream_name: str) -> str:
        """Return a stream's checkpoint path. It is stored alongside the tables, as neither is usable without the other."""
        return f"{self.root}/checkpoints/{stream_name}"


def is_warehouse(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a warehouse root with a raw layer, rather than a plain directory of tables."""
    return HadoopFileSystem(spark).exists(f"{location}/raw")


def open_raw(spark: SparkSession, location: str) -> RawTables:
    """Open the raw tables of a warehouse, or the `raw_<feed>.parquet` tables in a plain directory."""
    return (
        Warehouse(spark, location).raw()
        if is_warehouse(spark, location)
        else RawTables.from_folder(spark, location)
    )


def open_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Read the quarantine table of a warehouse, or `rejected_records.parquet` in a plain directory."""
    if is_warehouse(spark, location):
        return Warehouse(spark, location).quarantine.read_or_empty(QUARANTINE_SCHEMA)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(
        f"{location}/rejected_records.parquet"
    )
