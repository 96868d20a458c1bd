"""Refresh the enriched order lines incrementally, with the same result as a full rebuild.

A large table stores a fingerprint of its raw source rows in its metadata. If those rows are unchanged and all
others were ingested later, only the lines affected by the new rows are joined. The rest are copied and updated
to the current product cost. Any other change, such as a deleted or backdated batch, triggers a full rebuild.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from martwright.models import staging
from martwright.models.facts import SALES_KEY
from martwright.models.intermediate import (
    ENRICHED_LINE_COLUMNS,
    enrich_items,
    recost_lines,
)
from martwright.operators.joins import anti_join
from martwright.operators.sieve import BloomFilter, bloom_semi_join
from martwright.plans.fact_loads import affected_by
from martwright.runtime.scratch import scratch_scope
from martwright.runtime.session import run_concurrently
from martwright.runtime.sizes import is_large
from martwright.sources import feeds
from martwright.sources.raw import RawTables
from martwright.sources.table import Table

SOURCE_FEEDS = (feeds.ORDER_ITEMS, feeds.ORDERS, feeds.PRODUCTS)
SOURCES_METADATA_KEY = "built_from"
# Above this fraction of new raw rows, finding the affected lines costs more than a full rebuild.
MAX_NEW_ROW_FRACTION = 0.25


class TableFingerprint(NamedTuple):
    """A raw table's latest ingestion time, row count and checksum of all values."""

    loaded_until: str | None = None
    rows: int = 0
    digest: str | None = None


def refresh_enriched_lines(
    table: Table, raw: RawTables, full_refresh: bool = False
) -> None:
    """Overwrite `table` with the enriched order lines for `raw`, reusing existing rows where possible."""
    with scratch_scope(table.spark):
        if not is_large(raw.order_items):
            table.replace(_build_enriched_lines(raw))
            return
        source_metadata = table.note(SOURCES_METADATA_KEY, {})
        before = {
            feed: TableFingerprint(*source_metadata.get(feed.name, ()))
            for feed in SOURCE_FEEDS
        }
        comparisons = [
            partial(_fingerprint_and_compare, raw[feed], feed.key, before[feed])
            for feed in SOURCE_FEEDS
        ]
        current, append_only_flags = zip(*run_concurrently(table.spark, comparisons))
        previous_count, current_count = (
            sum(fp.rows for fp in fingerprints)
            for fingerprints in (before.values(), current)
        )
        is_reusable = (
            source_metadata
            and all(append_only_flags)
            and tuple(table.schema().names) == ENRICHED_LINE_COLUMNS
        )
        if (
            is_reusable
            and not full_refresh
            and current_count - previous_count <= MAX_NEW_ROW_FRACTION * current_count
        ):
            lines_df = _apply_incremental_changes(
                table.read(),
                raw,
                RawTables(lambda feed: raw[feed].filter(_is_new(before[feed]))),
            )
        else:
            lines_df = _build_enriched_lines(raw, usage=raw.order_items)
        table.replace(
            lines_df,
            notes={
                SOURCES_METADATA_KEY: {
                    feed.name: list(fp) for feed, fp in zip(SOURCE_FEEDS, current)
                }
            },
        )


def _build_enriched_lines(raw: RawTables, usage: DataFrame | None = None) -> DataFrame:
    items_df, orders_df, products_df = (
        staging.newest(raw[feed], feed) for feed in SOURCE_FEEDS
    )
    return enrich_items(items_df, orders_df, products_df, usage)


def _apply_incremental_changes(
    existing_df: DataFrame, raw: RawTables, new_raw: RawTables
) -> DataFrame:
    affected_raw = affected_by(raw, new_raw)
    bloom = BloomFilter(affected_raw.order_items, SALES_KEY)
    unaffected_df = bloom.stopped(existing_df).unionByName(
        anti_join(bloom.passed(existing_df), affected_raw.order_items, SALES_KEY)
    )
    changed_products_df = staging.newest(
        bloom_semi_join(raw.products, new_raw.products, "product_id"), feeds.PRODUCTS
    )
    return recost_lines(
        unaffected_df, changed_products_df, usage=existing_df
    ).unionByName(_build_enriched_lines(affected_raw))


def _is_new(before: TableFingerprint) -> Column:
    return coalesce(
        col("_ingested_at") > lit(before.loaded_until).cast("timestamp_ntz"), lit(False)
    )


def _fingerprint_and_compare(
    raw_rows: DataFrame, key: str, before: TableFingerprint
) -> tuple[TableFingerprint, bool]:
    """Return the current fingerprint, and whether changes since `before` are append-only and no key is null."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr for name in raw_rows.columns for expr in (isnull(name), col(name))
    ]

    def build_fingerprint(condition: Column) -> Column:
        max_ingested_at = F.max(when(condition, col("_ingested_at")))
        digest = F.sum(when(condition, col("_digest")))
        return struct(
            max_ingested_at.cast("string"), count_if(condition), digest.cast("string")
        )

    hashed_df = raw_rows.withColumn(
        "_digest", xxhash64(*hash_inputs).cast("decimal(20,0)")
    )
    current_fp, old_rows_fp, null_key_count = hashed_df.agg(
        build_fingerprint(lit(True)),
        build_fingerprint(~_is_new(before)),
        count_if(isnull(key)),
    ).first()
    return (
        TableFingerprint(*current_fp),
        TableFingerprint(*old_rows_fp) == before and not null_key_count,
    )
