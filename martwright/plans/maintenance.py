"""Warehouse maintenance jobs: batch rollback, PII erasure and cleanup of unreferenced storage."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    exists,
    isnotnull,
    isnull,
    lit,
    map_values,
    struct,
    to_json,
    transform_values,
    when,
    xxhash64,
)

from martwright.functions.dates import date_key, utc_now
from martwright.functions.keys import surrogate_key
from martwright.functions.text import is_blank, json_fields
from martwright.models.catalog import PublishedModels
from martwright.models.facts import SALES_KEY, INVENTORY_ROW_KEY
from martwright.models.staging import SNAPSHOT_GRAIN
from martwright.operators.joins import lookup, semi_join
from martwright.operators.merge import merge_into
from martwright.operators.sieve import bloom_semi_join
from martwright.plans.build import build_enriched_counts, build_enriched_lines
from martwright.plans.fact_loads import get_partitioning
from martwright.runtime.frames import union_all
from martwright.runtime.scratch import materialize, scratch_scope
from martwright.runtime.session import run_concurrently
from martwright.sources import feeds
from martwright.sources.raw import RawTables
from martwright.sources.table import CleanupResult, Table
from martwright.sources.warehouse import Warehouse

FACT_FEEDS = (feeds.ORDERS, feeds.ORDER_ITEMS, feeds.INVENTORY_SNAPSHOTS)
PII_COLUMNS = ("first_name", "last_name", "email", "phone", "address_line1")
ERASED = "ERASED"


def clean_up(
    warehouse: Warehouse, retention: timedelta = timedelta(days=7)
) -> dict[str, CleanupResult]:
    """Delete model and streaming table data unreferenced for longer than `retention`. Return results by table name.

    Only directories written by this process are deleted; those from earlier runs are listed for manual removal.
    Raw, audit and external data are not affected. Run this between writes. It is safe to interrupt and rerun.
    """
    cutoff = utc_now() - retention
    return {table.name: table.clean_up(cutoff) for table in warehouse.derived_tables()}


def withdraw_batches(
    warehouse: Warehouse, feed: feeds.Feed, batch_ids: Collection[str]
) -> None:
    """Delete the given batches from one raw table without updating any other table."""
    is_bad = col("_batch_id").isin(*batch_ids)
    warehouse.raw_table(feed).rewrite(
        lambda df: df.filter(is_bad), lambda df: df.filter(~is_bad)
    )


def roll_back_batches(warehouse: Warehouse, batch_ids: Collection[str]) -> None:
    """Roll back batches of orders, order items and inventory snapshots, and restate the affected fact rows.

    Rows revert to their previous version, or are deleted if none remains. Raw rows are deleted last because they
    identify what to restate, so rerunning completes an interrupted rollback. Dimensions are not modified.
    """
    raw = warehouse.raw()
    is_bad = col("_batch_id").isin(*batch_ids)
    bad = RawTables(lambda feed: raw[feed].filter(is_bad))
    remaining = RawTables(
        lambda feed: raw[feed].filter(~is_bad) if feed in FACT_FEEDS else raw[feed]
    )
    steps = [
        partial(restate, warehouse, bad, remaining)
        for restate in (_restate_sales, _restate_inventory)
    ]
    if warehouse.int_order_items_enriched.exists():
        steps += [
            partial(build, warehouse.over(remaining))
            for build in (build_enriched_lines, build_enriched_counts)
        ]
    with scratch_scope(warehouse.spark):
        run_concurrently(warehouse.spark, steps)
    run_concurrently(
        warehouse.spark,
        [partial(withdraw_batches, warehouse, feed, batch_ids) for feed in FACT_FEEDS],
    )


def _restate_sales(warehouse: Warehouse, bad: RawTables, remaining: RawTables) -> None:
    child_items = bloom_semi_join(remaining.order_items, bad.orders, "order_id")
    affected_keys = materialize(
        child_items.select(*SALES_KEY)
        .union(bad.order_items.select(*SALES_KEY))
        .distinct()
    )
    items = materialize(
        bloom_semi_join(remaining.order_items, affected_keys, SALES_KEY)
    )
    orders = bloom_semi_join(remaining.orders, items, "order_id")
    filtered_raw = remaining.replacing(feeds.ORDER_ITEMS, items).replacing(
        feeds.ORDERS, orders
    )
    restated = PublishedModels(warehouse.over(filtered_raw)).sales_after(None)
    merge_into(
        warehouse.fct_sales,
        restated,
        SALES_KEY,
        get_partitioning(warehouse.fct_sales),
        withdrawn=affected_keys,
    )


def _restate_inventory(
    warehouse: Warehouse, bad: RawTables, remaining: RawTables
) -> None:
    fact = warehouse.fct_inventory_daily
    bad_snapshots = bad.inventory_snapshots
    snapshots = bloom_semi_join(
        remaining.inventory_snapshots, bad_snapshots, SNAPSHOT_GRAIN
    )
    models = PublishedModels(
        warehouse.over(remaining.replacing(feeds.INVENTORY_SNAPSHOTS, snapshots))
    )
    affected_keys = bad_snapshots.select(
        date_key("snapshot_date"), surrogate_key(*SNAPSHOT_GRAIN)
    ).toDF(*INVENTORY_ROW_KEY)
    merge_into(
        fact,
        models.inventory_after(None),
        INVENTORY_ROW_KEY,
        get_partitioning(fact),
        withdrawn=affected_keys,
    )


def diff_rows(
    before: DataFrame, after: DataFrame, key: str, output_columns: dict[str, Column]
) -> DataFrame:
    """Return each `row_key` that was DELETED, ADDED or RESTATED in any column, with `output_columns` for both sides."""

    def project_side(df: DataFrame, side: str) -> DataFrame:
        values = (
            value.alias(f"{name}_{side}") for name, value in output_columns.items()
        )
        return df.select(
            col(key).alias("row_key"), struct(*before.columns).alias(side), *values
        )

    before, after = _drop_common_rows(before, after)
    old, new = col("before"), col("after")
    action = (
        when(new.isNull(), "DELETED").when(old.isNull(), "ADDED").otherwise("RESTATED")
    )
    diff = (
        project_side(before, "before")
        .join(project_side(after, "after"), "row_key", "full")
        .filter(~old.eqNullSafe(new))
    )
    columns = (
        f"{name}_{side}" for name in output_columns for side in ("before", "after")
    )
    return diff.select("row_key", action.alias("action"), *columns)


def _drop_common_rows(before: DataFrame, after: DataFrame) -> list[DataFrame]:
    """Return both DataFrames without their common rows. Only a 128-bit hash of each common row is shuffled."""
    # xxhash64 ignores nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in before.columns for expr in (isnull(name), col(name))
    ]
    hashes = {f"_digest_{seed}": xxhash64(lit(seed), *hash_inputs) for seed in (1, 2)}
    hashed_dfs = [df.withColumns(hashes) for df in (before, after)]
    signed = union_all(
        df.select(*hashes, lit(sign).alias("sign"))
        for df, sign in zip(hashed_dfs, (-1, 1))
    )
    unmatched = materialize(
        signed.groupBy(*hashes)
        .agg(F.sum("sign").alias("sign"))
        .filter(col("sign") != 0)
    )
    return [
        bloom_semi_join(df, unmatched, list(hashes)).drop(*hashes) for df in hashed_dfs
    ]


def erase_deleted_customer_pii(warehouse: Warehouse) -> Sequence[str]:
    """Overwrite the PII of customers with no current version in every table that stores it.

    Keys are preserved so facts still join. Old copies written by this process are deleted immediately. Returns
    the other locations that still contain the PII (directories from earlier runs and external data) for manual
    removal. Quarantined records without an ID are matched by email, so the raw table is erased last. Rerunning
    completes an interrupted erasure.
    """
    raw = warehouse.raw_table(feeds.CUSTOMERS)
    tables = (
        warehouse.quarantine,
        warehouse.dim_customer,
        warehouse.customers_snapshot,
        raw,
    )
    external_before = _external_locations(tables)
    with scratch_scope(warehouse.spark):
        customers = (
            warehouse.dim_customer.read()
            .groupBy("customer_id")
            .agg(bool_or("is_current").alias("stays"))
        )
        deleted_ids = materialize(
            customers.filter(~col("stays")).select(
                "customer_id", lit(True).alias("_departed")
            )
        )
        _erase_quarantine_pii(
            warehouse.quarantine, deleted_ids, warehouse.raw().customers
        )
        for table in tables[1:]:
            _erase_columns(table, deleted_ids)
    skipped_paths = [
        path for table in tables for path in table.clean_up(utc_now()).left
    ]
    return [*skipped_paths, *sorted(external_before - _external_locations(tables))]


def list_stored_pii(warehouse: Warehouse) -> DataFrame:
    """Return every stored row that may contain customer PII, for auditing an erasure."""
    columns = ("customer_id", *PII_COLUMNS)
    rejects = warehouse.quarantine.read().filter(
        col("source_file") == feeds.CUSTOMERS.file_name
    )
    tables = {
        "raw_customers": warehouse.raw().customers,
        "customers_snapshot": warehouse.customers_snapshot.read(),
        "dim_customer": warehouse.dim_customer.read(),
        "rejected_records": rejects.select(
            *(json_fields("raw_record")[name].alias(name) for name in columns)
        ),
    }
    labelled_dfs = (
        df.withColumn("table_name", lit(name)) for name, df in tables.items()
    )
    return union_all(labelled_dfs, allow_missing_columns=True).select(
        "table_name", *columns
    )


def _external_locations(tables: Sequence[Table]) -> set[str]:
    return {
        location for table in tables for location in table.locations().adopted.values()
    }


def _erase_columns(table: Table, deleted_ids: DataFrame) -> None:
    columns = [name for name in table.schema().names if name in PII_COLUMNS]
    erased = {
        name: when(col("_departed") & isnotnull(name), ERASED).otherwise(col(name))
        for name in columns
    }
    has_pii = exists(array(*columns), lambda value: value != ERASED)
    table.rewrite(
        lambda df: semi_join(df.filter(has_pii), deleted_ids, "customer_id"),
        lambda df: lookup(df, deleted_ids, "customer_id")
        .withColumns(erased)
        .drop("_departed"),
    )


def _erase_quarantine_pii(
    quarantine: Table, deleted_ids: DataFrame, raw_customers: DataFrame
) -> None:
    emails = (
        semi_join(
            raw_customers.filter(col("email") != ERASED), deleted_ids, "customer_id"
        )
        .select("email")
        .distinct()
    )
    deleted_keys = deleted_ids.select(
        concat(lit("id "), "customer_id").alias("_mark"), "_departed"
    ).union(emails.select(concat(lit("email "), "email"), lit(True)))
    record = when(
        col("source_file") == feeds.CUSTOMERS.file_name, json_fields("raw_record")
    )
    email_key = concat(lit("email "), record["email"])
    id_key = concat(lit("id "), record["customer_id"])
    join_key = when(is_blank(record["customer_id"]), email_key).otherwise(id_key)
    erased = transform_values(
        record,
        lambda name, value: when(
            name.isin(*PII_COLUMNS) & value.isNotNull(), ERASED
        ).otherwise(value),
    )
    needs_erasure = col("_departed") & (map_values(erased) != map_values(record))
    updated_record = when(needs_erasure, to_json(erased)).otherwise(col("raw_record"))

    def flag_deleted_customers(df: DataFrame) -> DataFrame:
        return lookup(df.withColumn("_mark", join_key), deleted_keys, "_mark")

    quarantine.rewrite(
        lambda df: flag_deleted_customers(df).filter(needs_erasure),
        lambda df: flag_deleted_customers(df)
        .withColumn("raw_record", updated_record)
        .select(*df.columns),
    )
