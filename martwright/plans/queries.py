"""Build models from the raw tables in `data_dir` into a scratch warehouse and return the published results.

The incremental jobs replay history: each run sees only the rows ingested before it started. Those runs
are weeks apart, so their facts are partitioned by month, rather than by day as in a nightly warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from martwright.functions.dates import date_key, as_date
from martwright.ingest.inbox import Inbox
from martwright.models.catalog import Models, PublishedModels
from martwright.models.facts import INVENTORY_KEY, SALES_COLUMNS, SALES_KEY
from martwright.operators.history import reset_history
from martwright.operators.merge import merge_into
from martwright.plans import build, maintenance
from martwright.plans.daily import summarize_facts_by_day, run_daily
from martwright.plans.fact_loads import (
    changed_since,
    load_fact,
    load_inventory,
    load_sales,
    get_partitioning,
    repair_sales_keys,
)
from martwright.quality.reconciliation import incremental_gaps_by_day
from martwright.runtime.frames import create_local_df, union_all
from martwright.runtime.session import run_concurrently
from martwright.sources import feeds
from martwright.sources.raw import RawTables
from martwright.sources.table import Table
from martwright.sources.warehouse import Warehouse, open_quarantine, open_raw

# Default start dates of the replayed runs. A final run sees all the data.
FIRST_RUN = date(2026, 7, 2)
SECOND_RUN = date(2026, 7, 17)
EARLIER_RUNS = (FIRST_RUN, SECOND_RUN)
ROLLBACK_DAYS = (date(2026, 7, 10), date(2026, 7, 12))

_load_fact = partial(load_fact, partition_by="month")
_load_sales = partial(load_sales, partition_by="month")
_load_inventory = partial(load_inventory, partition_by="month")
_build_all = partial(build.build_star_schema, partition_by="month", names=False)


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all customer rows with trimmed names, a lower-case email and an upper-case tier."""
    return _staging_view(spark, data_dir, feeds.CUSTOMERS)


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product rows with a trimmed name and a boolean active flag."""
    return _staging_view(spark, data_dir, feeds.PRODUCTS)


def stg_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all store rows with a trimmed name and an upper-case type."""
    return _staging_view(spark, data_dir, feeds.STORES)


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order rows with upper-case status, payment method and currency."""
    return _staging_view(spark, data_dir, feeds.ORDERS)


def stg_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with exact amounts. Totals come from the source and are not recomputed."""
    return _staging_view(spark, data_dir, feeds.ORDER_ITEMS)


def stg_inventory_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inventory snapshots with exact quantities."""
    return _staging_view(spark, data_dir, feeds.INVENTORY_SNAPSHOTS)


def customers_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history from all extracts, with one row per version."""
    return _build_models(
        spark, data_dir, build.update_customer_history
    ).customers_snapshot.drop("opened_at")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with a surrogate key and a current flag for each stored version."""
    return _build_models(spark, data_dir, build.build_dim_customer).dim_customer


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the latest record for each product."""
    return _build_models(spark, data_dir, build.build_dim_product).dim_product


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension from the latest record for each store."""
    return _build_models(spark, data_dir, build.build_dim_store).dim_store


def int_order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order line with its order, current product cost and gross margin."""
    return _build_models(
        spark, data_dir, build.build_enriched_lines
    ).int_order_items_enriched


def int_inventory_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each inventory snapshot, including recounts, with availability and a reorder flag."""
    return _build_models(
        spark, data_dir, build.build_enriched_counts
    ).int_inventory_enriched


def fct_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer history and dimensions, then run a full refresh of the sales fact."""
    models = _build_models(
        spark,
        data_dir,
        build.build_dim_customer,
        build.build_dim_product,
        build.build_dim_store,
    )
    _load_sales(models.warehouse.fct_sales, models, full_refresh=True)
    return models.fct_sales


def fct_inventory_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product and store dimensions, then run a full refresh of the inventory fact."""
    models = _build_models(
        spark, data_dir, build.build_dim_product, build.build_dim_store
    )
    _load_inventory(models.warehouse.fct_inventory_daily, models, full_refresh=True)
    return models.fct_inventory_daily


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 15 models from scratch and return their control totals."""
    return build.compute_control_totals(_build_all(Warehouse.scratch(spark, data_dir)))


def feeds_to_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, run the daily job on the pending files, and summarize the facts by day."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt_raw_tables(data_dir)
    batches, _ = run_concurrently(
        spark,
        [
            partial(Inbox.from_folder(spark, data_dir).unpack, feeds.FEED_BY_FILE_NAME),
            partial(_build_all, warehouse, intermediates=False),
        ],
    )
    run_daily(warehouse, batches, intermediates=False, names=False)
    return summarize_facts_by_day(PublishedModels(warehouse))


def fct_sales_incremental(
    spark: SparkSession, data_dir: str, starts: Sequence[date] = EARLIER_RUNS
) -> DataFrame:
    """Load the sales fact in three runs, with the last two merging only lines after the watermark."""
    fact = Warehouse.scratch(spark).fct_sales
    for run in _runs(spark, data_dir, *starts):
        _load_sales(fact, run)
    return fact.read().select(*SALES_COLUMNS)


def fct_inventory_incremental(
    spark: SparkSession, data_dir: str, starts: Sequence[date] = EARLIER_RUNS
) -> DataFrame:
    """Load the inventory fact in three runs, with the last two merging only dates after the watermark."""
    fact = Warehouse.scratch(spark).fct_inventory_daily
    for run in _runs(spark, data_dir, *starts):
        _load_inventory(fact, run)
    return fact.read()


def fct_sales_schema_change(
    spark: SparkSession, data_dir: str, built_on: date = FIRST_RUN
) -> DataFrame:
    """Load a sales fact whose model replaces `payment_method` with `currency` between two runs."""
    fact = Warehouse.scratch(spark).fct_sales
    previous, current = _runs(spark, data_dir, built_on)
    _load_fact(
        fact,
        SALES_KEY,
        partial(
            _sales_without_dimension_keys, previous, ["line_total", "payment_method"]
        ),
    )
    _load_fact(
        fact,
        SALES_KEY,
        partial(_sales_without_dimension_keys, current, ["line_total", "currency"]),
    )
    return fact.read()


def watermark_missed_sales(
    spark: SparkSession, data_dir: str, starts: Sequence[date] = EARLIER_RUNS
) -> DataFrame:
    """Report the lines and revenue per day that three incremental runs miss compared with a full refresh."""
    fact = Warehouse.scratch(spark).fct_sales
    measures = ["order_status", "quantity", "line_total"]
    runs = _runs(spark, data_dir, *starts)
    for run in runs:
        _load_fact(
            fact, SALES_KEY, partial(_sales_without_dimension_keys, run, measures)
        )
    return incremental_gaps_by_day(
        _sales_without_dimension_keys(runs[-1], measures), fact.read()
    )


def merge_sales_changes(
    spark: SparkSession, data_dir: str, built_on: date = FIRST_RUN
) -> DataFrame:
    """Upsert late lines, corrections and status changes for any date, labelling each row with its merge action."""
    fact = Warehouse.scratch(spark).fct_sales
    columns = ["order_id", "order_status", "quantity", "line_total"]
    previous, current = _runs(spark, data_dir, built_on)
    _load_fact(
        fact, SALES_KEY, partial(_sales_without_dimension_keys, previous, columns)
    )
    changes = _sales_without_dimension_keys(
        Models(spark, changed_since(current.raw, built_on)), columns
    )
    merged = _merge_with_actions(fact, changes, SALES_KEY)
    return merged.select(
        "order_item_id", "order_id", "date_key", *columns[1:], "merge_action"
    )


def merge_inventory_recounts(
    spark: SparkSession, data_dir: str, built_on: date = FIRST_RUN
) -> DataFrame:
    """Upsert late snapshots and recounts on date, store and product, labelling each row with its merge action."""
    fact = Warehouse.scratch(spark).fct_inventory_daily
    raw = open_raw(spark, data_dir)
    initial_models, late_models = (
        Models(
            spark, raw.replacing(feeds.INVENTORY_SNAPSHOTS, subset.inventory_snapshots)
        )
        for subset in (raw.loaded_before(built_on), raw.loaded_since(built_on))
    )
    _load_inventory(fact, initial_models)
    return _merge_with_actions(fact, late_models.fct_inventory_daily, INVENTORY_KEY)


def repair_late_dimension_keys(
    spark: SparkSession, data_dir: str, built_on: date = SECOND_RUN
) -> DataFrame:
    """Backfill keys for late-arriving customers, products and stores, and return the repaired sales rows."""
    fact = Warehouse.scratch(spark).fct_sales
    previous, current = _runs(spark, data_dir, built_on)
    _load_sales(fact, previous)
    keys = ["order_item_id", "date_key", "customer_key", "product_key", "store_key"]
    margins = ["unit_cost", "gross_margin_amount", "gross_margin_pct"]
    return repair_sales_keys(fact, current).select(*keys, *margins, "keys_filled")


def catch_up_late_rows(
    spark: SparkSession, data_dir: str, built_on: date = SECOND_RUN
) -> DataFrame:
    """Merge all rows that arrived after the initial build, then summarize both facts by day."""
    warehouse = Warehouse.scratch(spark, data_dir)
    _build_all(
        warehouse.over(warehouse.raw().loaded_before(built_on)), intermediates=False
    )
    build.merge_late_arrivals(warehouse, built_on)
    return summarize_facts_by_day(PublishedModels(warehouse))


def publish_model_catalog(
    spark: SparkSession, data_dir: str, built_on: date = SECOND_RUN
) -> DataFrame:
    """Return the SQL row count of each catalog entry after a build, an additional load and a rebuild."""
    warehouse = Warehouse.scratch(spark)
    raw = open_raw(spark, data_dir)
    _write_raw_tables(warehouse, raw.loaded_before(built_on))
    _build_all(warehouse)
    names = build.publish_names(warehouse)
    count_query = " UNION ALL ".join(
        f"SELECT '{name}', count(*) FROM {name}" for name in names
    )
    build_counts = dict(spark.sql(count_query).collect())
    _write_raw_tables(warehouse, raw.loaded_since(built_on))
    load_counts = dict(spark.sql(count_query).collect())
    reset_history(warehouse.customers_snapshot)
    _build_all(warehouse, full_refresh=True)
    rebuild_counts = dict(spark.sql(count_query).collect())
    schema = "qualified_name string, rows_after_build bigint, rows_after_load bigint, rows_after_rebuild bigint"
    return create_local_df(
        spark,
        [(n, build_counts[n], load_counts[n], rebuild_counts[n]) for n in names],
        schema,
    )


def warehouse_retention(
    spark: SparkSession, data_dir: str, starts: Sequence[date] = EARLIER_RUNS
) -> DataFrame:
    """Report totals and storage per model after three builds and two cleanups, with 7-day and then zero retention."""
    warehouse = Warehouse.scratch(spark, data_dir)
    for run in _runs(spark, data_dir, *starts):
        # A replayed run may see a partial extract, which the next run must reprocess in full.
        if warehouse.customers_snapshot.exists():
            reset_history(warehouse.customers_snapshot)
        _build_all(warehouse.over(run.raw))
    cleanup_7d, cleanup_0d = (
        maintenance.clean_up(warehouse, timedelta(days)) for days in (7, 0)
    )
    storage_stats = [
        (
            table.name,
            table.read_all_files().count(),
            cleanup_7d[table.name].bytes_freed,
            cleanup_0d[table.name].bytes_freed,
        )
        for table in warehouse.derived_tables()
    ]
    schema = "model string, rows_in_storage bigint, bytes_freed_in_grace bigint, bytes_freed bigint"
    totals = (
        build.compute_control_totals(PublishedModels(warehouse))
        .filter(col("layer") != "staging")
        .drop("layer")
    )
    return totals.join(create_local_df(spark, storage_stats, schema), "model")


def rollback_batches(
    spark: SparkSession, data_dir: str, days: tuple[date, date] = ROLLBACK_DAYS
) -> DataFrame:
    """Roll back all batches ingested in a date range and return the deleted, added and restated fact rows."""
    warehouse = Warehouse.scratch(spark)
    raw = open_raw(spark, data_dir)
    _write_raw_tables(warehouse, raw)
    models = _build_all(warehouse, intermediates=False)
    measures = {
        "fct_sales": (col("quantity"), col("line_total")),
        "fct_inventory_daily": (
            col("quantity_on_hand"),
            lit(None).cast("decimal(12,2)"),
        ),
    }
    facts_before = {name: models[name] for name in measures}
    paths_before = {
        name: warehouse.table("analytics", name).locations().own for name in measures
    }
    loads = union_all(
        raw[feed].select("_batch_id", "_ingested_at") for feed in maintenance.FACT_FEEDS
    )
    bad_batches = (
        loads.filter(as_date("_ingested_at").between(*days))
        .select("_batch_id")
        .distinct()
        .collect()
    )
    maintenance.roll_back_batches(warehouse, [batch_id for (batch_id,) in bad_batches])

    def diff_fact(name: str, key: str) -> DataFrame:
        output_columns = dict(
            zip(
                ("date_key", "quantity", "line_total"),
                (col("date_key"), *measures[name]),
            )
        )
        fact = warehouse.table("analytics", name)
        # Published directories are immutable, so a partition with an unchanged path has unchanged rows.
        rewritten = {
            partition
            for partition, _ in paths_before[name].items()
            ^ fact.locations().own.items()
        }
        is_rewritten = get_partitioning(fact).expression.isin(sorted(rewritten))
        old, new = (
            df.filter(is_rewritten) for df in (facts_before[name], models[name])
        )
        return maintenance.diff_rows(old, new, key, output_columns).select(
            lit(name).alias("model"), "*"
        )

    return diff_fact("fct_sales", "sales_key").union(
        diff_fact("fct_inventory_daily", "inventory_key")
    )


def erase_departed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase deleted customers' PII and return what remains in the raw, history, dimension and quarantine tables."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw_table(feeds.CUSTOMERS).replace(
        open_raw(spark, data_dir).customers, col("_batch_id")
    )
    warehouse.quarantine.replace(
        open_quarantine(spark, data_dir), concat(lit("past-"), "source_file")
    )
    build.build_dim_customer(warehouse)
    maintenance.erase_deleted_customer_pii(warehouse)
    return maintenance.list_stored_pii(warehouse)


def _write_raw_tables(warehouse: Warehouse, raw: RawTables) -> None:
    run_concurrently(
        warehouse.spark,
        [partial(warehouse.raw_table(feed).append, raw[feed]) for feed in feeds.FEEDS],
    )


def _staging_view(spark: SparkSession, data_dir: str, feed: feeds.Feed) -> DataFrame:
    return build.publish_staging_view(open_raw(spark, data_dir), feed)


def _build_models(
    spark: SparkSession, data_dir: str, *steps: Callable[[Warehouse], None]
) -> PublishedModels:
    warehouse = Warehouse.scratch(spark, data_dir)
    run_concurrently(spark, [partial(step, warehouse) for step in steps])
    return PublishedModels(warehouse)


def _runs(spark: SparkSession, data_dir: str, *starts: date) -> list[Models]:
    """Return the models as of each start date, followed by the current models."""
    raw = open_raw(spark, data_dir)
    return [
        *(Models(spark, raw.loaded_before(start)) for start in starts),
        Models(spark, raw),
    ]


def _sales_without_dimension_keys(
    models: Models, columns: list[str], mark: date | None = None
) -> DataFrame:
    """Return sales rows without dimension keys, avoiding the dimension lookups."""
    return models.order_lines_after(mark).select(
        *SALES_KEY, date_key("order_date").alias("date_key"), *columns
    )


def _merge_with_actions(
    fact: Table, changes: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    merge_into(fact, changes, key, get_partitioning(fact), action_column="merge_action")
    return fact.read().fillna({"merge_action": "KEPT"})
