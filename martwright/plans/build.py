"""Publish the models to a warehouse in dependency order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from martwright.models import dimensions, facts, staging
from martwright.models.calendar import (
    CALENDAR_METADATA_KEY,
    Calendar,
    build_date_dimension,
)
from martwright.models.catalog import LAYERS, EnrichedModels, Models, PublishedModels
from martwright.operators.history import update_history
from martwright.operators.merge import merge_into
from martwright.plans.enriched_lines import refresh_enriched_lines
from martwright.plans.fact_loads import (
    changed_since,
    load_inventory,
    load_sales,
    get_partitioning,
    repair_sales_keys,
)
from martwright.runtime.frames import union_all
from martwright.runtime.scratch import scratch_scope
from martwright.runtime.session import run_concurrently
from martwright.sources import feeds
from martwright.sources.names import (
    create_namespace,
    name_table,
    get_registered_version,
)
from martwright.sources.raw import RawTables
from martwright.sources.warehouse import Warehouse


def publish_staging_view(raw: RawTables, feed: feeds.Feed) -> DataFrame:
    """Register a staging model as the temporary view `stg_<feed>`. No data is written."""
    view_name = staging.view_name(feed)
    staging.build_staging_model(raw[feed], feed).createOrReplaceTempView(view_name)
    return raw[feed].sparkSession.table(view_name)


def publish_names(warehouse: Warehouse) -> list[str]:
    """Register each raw table and model in the session catalog as `<layer>.<name>`, and return those names.

    The entries reflect later writes by any session using that catalog. Staging views read from the raw tables.
    Entries left stale by an interrupted job or an external write are refreshed here.
    A catalog exposes one warehouse at a time.
    """
    spark = warehouse.spark
    layers = {"raw": [feed.name for feed in feeds.FEEDS], **LAYERS}
    for layer in layers:
        # Dropping a namespace deletes its directory, so keep it separate from the layer's data.
        create_namespace(spark, layer, f"{warehouse.root}/namespaces/{layer}")
    for feed in feeds.FEEDS:
        if not warehouse.raw_table(feed).exists():
            warehouse.raw_table(feed).replace(warehouse.raw()[feed], col("_batch_id"))
    tables = {
        f"{layer}.{name}": warehouse.table(layer, name)
        for layer, names in layers.items()
        for name in names
    }
    latest_versions = {name: table.version_number() for name, table in tables.items()}
    stale_names = [
        name
        for name, table in tables.items()
        if latest_versions[name]
        and get_registered_version(table, name) != latest_versions[name]
    ]
    run_concurrently(
        spark, [partial(name_table, tables[name], name) for name in stale_names]
    )
    for feed in feeds.FEEDS:
        query = staging.staging_sql(f"raw.{feed.name}", feed)
        spark.sql(
            f"CREATE OR REPLACE VIEW staging.{staging.view_name(feed)} AS {query}"
        )
    return list(tables)


def update_customer_history(warehouse: Warehouse) -> None:
    """Apply new customer extracts. History is never rebuilt, since old extracts may have been purged from raw."""
    extracts_df = staging.clean_feed(warehouse.raw().customers, feeds.CUSTOMERS)
    update_history(warehouse.customers_snapshot, extracts_df, feeds.CUSTOMERS.key)


def build_dim_customer(warehouse: Warehouse) -> None:
    update_customer_history(warehouse)
    warehouse.dim_customer.replace(
        dimensions.build_customer_dimension(warehouse.customers_snapshot.read())
    )


def build_dim_product(warehouse: Warehouse) -> None:
    warehouse.dim_product.replace(_models_from_raw(warehouse).dim_product)


def build_dim_store(warehouse: Warehouse) -> None:
    warehouse.dim_store.replace(_models_from_raw(warehouse).dim_store)


def build_dim_date(warehouse: Warehouse, calendar: Calendar | None = None) -> None:
    """Rebuild the date dimension. If given, `calendar` is persisted for all later jobs and reports."""
    calendar = calendar or PublishedModels(warehouse).calendar
    dim_date_df = build_date_dimension(calendar.spine(warehouse.spark))
    warehouse.dim_date.replace(
        dim_date_df, notes={CALENDAR_METADATA_KEY: calendar.to_json()}
    )


def build_dimensions(warehouse: Warehouse, calendar: Calendar | None = None) -> None:
    """Update the customer history and overwrite all four dimensions."""
    steps = [
        build_dim_customer,
        build_dim_product,
        build_dim_store,
        partial(build_dim_date, calendar=calendar),
    ]
    run_concurrently(warehouse.spark, [partial(step, warehouse) for step in steps])


def build_enriched_lines(warehouse: Warehouse, full_refresh: bool = False) -> None:
    refresh_enriched_lines(
        warehouse.int_order_items_enriched, warehouse.raw(), full_refresh
    )


def build_enriched_counts(warehouse: Warehouse) -> None:
    warehouse.int_inventory_enriched.replace(
        _models_from_raw(warehouse).int_inventory_enriched
    )


def build_star_schema(
    warehouse: Warehouse,
    *,
    full_refresh: bool = False,
    intermediates: bool = True,
    partition_by: str | None = None,
    calendar: Calendar | None = None,
    run_id: str | None = None,
    stock_key: Sequence[str] = facts.INVENTORY_KEY,
    names: bool = True,
) -> PublishedModels:
    """Refresh every model from the raw tables.

    Dimensions are overwritten. Facts are loaded incrementally from their high-water marks, or rebuilt on
    `full_refresh`. The intermediate tables serve analysts and reports, and let the sales load skip a join. They
    are rewritten in full, so for a very large warehouse consider passing `intermediates=False` to avoid
    materializing them. Once they exist they are always refreshed, so that reports do not go stale. A warehouse
    with its own raw tables is then registered in the session catalog, unless `names` is false.
    """
    for feed in feeds.FEEDS:
        publish_staging_view(warehouse.raw(), feed)
    build_dimensions(warehouse, calendar)

    models = PublishedModels(warehouse)
    options = dict(
        full_refresh=full_refresh,
        partition_by=partition_by,
        calendar=models.calendar,
        run_id=run_id,
    )

    def enrich_and_load_sales() -> None:
        build_enriched_lines(warehouse, full_refresh)
        load_sales(warehouse.fct_sales, EnrichedModels(warehouse), **options)

    steps = [
        partial(
            load_inventory, warehouse.fct_inventory_daily, models, stock_key, **options
        )
    ]
    if intermediates or warehouse.int_order_items_enriched.exists():
        steps += [enrich_and_load_sales, partial(build_enriched_counts, warehouse)]
    else:
        steps.append(partial(load_sales, warehouse.fct_sales, models, **options))
    run_concurrently(warehouse.spark, steps)
    if names and warehouse.keeps_raw:
        publish_names(warehouse)
    return models


def merge_late_arrivals(warehouse: Warehouse, since: date | datetime) -> None:
    """Merge all data ingested at or after `since` into both facts, and backfill keys that now resolve.

    This picks up the late-arriving order lines, status changes and recounts that the high-water mark skips.
    Inventory rows are matched on `inventory_key`, so those with an unknown store or product are not duplicated.
    """
    # Merging advances the high-water marks, so run the incremental load first to avoid skipping rows.
    build_star_schema(warehouse, intermediates=False, stock_key=facts.INVENTORY_ROW_KEY)
    with scratch_scope(warehouse.spark):
        changed_models = PublishedModels(
            warehouse.over(changed_since(warehouse.raw(), since))
        )
        sales_table = warehouse.fct_sales
        inventory_table = warehouse.fct_inventory_daily
        repair_sales_keys(
            sales_table, changed_models, along_with=changed_models.sales_after(None)
        )
        merge_into(
            inventory_table,
            changed_models.inventory_after(None),
            facts.INVENTORY_ROW_KEY,
            get_partitioning(inventory_table),
        )


def compute_control_totals(models: Models) -> DataFrame:
    """Return each model's row count, plus its total revenue and on-hand quantity where applicable."""

    def aggregate_model(layer: str, name: str) -> DataFrame:
        df = models[name]
        totals = {
            "line_total_sum": ("line_total", "decimal(38,2)"),
            "on_hand_sum": ("quantity_on_hand", "bigint"),
        }
        return df.agg(
            lit(name).alias("model"),
            lit(layer).alias("layer"),
            count("*").alias("row_count"),
            *(
                (F.sum(column) if column in df.columns else lit(None))
                .cast(dtype)
                .alias(total_name)
                for total_name, (column, dtype) in totals.items()
            ),
        )

    return union_all(
        aggregate_model(layer, name)
        for layer, names in LAYERS.items()
        for name in names
    )


def _models_from_raw(warehouse: Warehouse) -> Models:
    return Models(warehouse.spark, warehouse.raw())
