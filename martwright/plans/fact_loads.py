"""Incremental loads and backfills for the fact tables.

The incremental load reads only rows after the high-water mark, so it misses late-arriving rows and
changes to earlier days. The backfill jobs here merge those without a full refresh.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from martwright.functions.dates import from_date_key, to_date_key
from martwright.models import facts, staging
from martwright.models.calendar import CALENDAR, Calendar
from martwright.models.catalog import Models
from martwright.operators.joins import lookup, anti_join
from martwright.operators.merge import Partitioning, merge_into
from martwright.operators.sieve import bloom_semi_join, bloom_prefilter
from martwright.runtime.scratch import materialize, scratch_scope
from martwright.runtime.sizes import is_large
from martwright.sources import feeds
from martwright.sources.raw import RawTables
from martwright.sources.table import PARTITION_COLUMN, Table, repartition_for_write

# A merge rewrites whole partitions, so facts are partitioned by day. Monthly partitions suit small or rarely
# loaded tables. In both cases the partition value is a date key: the day itself, or day 0 of the month.
BY_MONTH = Partitioning("date_key", lambda key: key - key % 100)
BY_DAY = Partitioning("date_key")
PARTITIONINGS = {"month": BY_MONTH, "day": BY_DAY}

LAST_RUN_METADATA_KEY = "last_run"
PARTITIONING_METADATA_KEY = "partitioned_by"


def high_water_mark(fact: Table, calendar: Calendar = CALENDAR) -> date:
    """Return the fact table's latest date within the calendar range.

    Only two partitions are read. One is not enough, as the last may be entirely out of range if the calendar
    ends mid-month.
    """
    first_key = to_date_key(calendar.first_day)
    last_key = to_date_key(calendar.last_day)
    candidate_partitions = sorted(
        (
            name
            for name in fact.partitions()
            if name.isdigit() and int(name) <= last_key
        ),
        key=int,
    )
    in_range_df = fact.read(candidate_partitions[-2:]).filter(
        col("date_key").between(first_key, last_key)
    )
    (max_date_key,) = in_range_df.agg(F.max("date_key")).first()
    return (
        calendar.fallback_mark if max_date_key is None else from_date_key(max_date_key)
    )


def get_partitioning(fact: Table) -> Partitioning:
    """Return the partition spec recorded at the fact table's last full build."""
    return PARTITIONINGS[fact.note(PARTITIONING_METADATA_KEY, "month")]


def load_fact(
    fact: Table,
    key: Sequence[str],
    rows_after: Callable[[date | None], DataFrame],
    *,
    full_refresh: bool = False,
    partition_by: str | None = None,
    calendar: Calendar = CALENDAR,
    run_id: str | None = None,
    complete: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge rows after the high-water mark, or build the table in full if it is new or `full_refresh` is set.

    `partition_by` ("month" or "day") takes effect on a full build and is persisted for later loads.
    Passing a `run_id` makes retries idempotent. This matters for rows dated beyond the calendar with a
    null in their key, which are reloaded on every run and never match an existing row.
    `complete` converts rows to their final schema after the last shuffle, and must preserve the partition column.
    """
    if full_refresh or not fact.exists():
        granularity = partition_by or fact.note(PARTITIONING_METADATA_KEY, "day")
        metadata = {
            **PARTITIONINGS[granularity].notes,
            LAST_RUN_METADATA_KEY: run_id,
            PARTITIONING_METADATA_KEY: granularity,
        }
        with scratch_scope(fact.spark):
            fact.replace(
                complete(_apply_write_layout(rows_after(None), granularity)),
                PARTITIONINGS[granularity].expression,
                metadata,
            )
    elif run_id is None or run_id != fact.note(LAST_RUN_METADATA_KEY):
        with scratch_scope(fact.spark):
            changes_df = complete(rows_after(high_water_mark(fact, calendar)))
            merge_into(
                fact,
                changes_df,
                key,
                get_partitioning(fact),
                notes={LAST_RUN_METADATA_KEY: run_id},
            )


def load_sales(fact: Table, models: Models, **options) -> None:
    """Load the sales fact with `load_fact`, using compact rows to reduce shuffle size."""
    load_fact(
        fact,
        facts.SALES_KEY,
        models.compact_sales_after,
        complete=facts.sales_fact,
        **options,
    )


def load_inventory(
    fact: Table, models: Models, key: Sequence[str] = facts.INVENTORY_KEY, **options
) -> None:
    """Load the inventory fact with `load_fact`, using compact rows to reduce shuffle size."""
    load_fact(
        fact,
        key,
        models.compact_inventory_after,
        complete=facts.inventory_fact,
        **options,
    )


def _apply_write_layout(df: DataFrame, granularity: str) -> DataFrame:
    """Distribute rows for a partitioned write.

    Large builds are sorted here, while rows are still compact, and get the partition column only after the last
    shuffle. Monthly partitions are few, so that shuffle is skipped and each task writes one file per partition.
    """
    partitioning = PARTITIONINGS[granularity]
    if not is_large(df):
        return repartition_for_write(df, partitioning.expression)
    distributed_df = (
        df if granularity == "month" else df.hint("rebalance", partitioning.column)
    )
    return distributed_df.withColumn(
        PARTITION_COLUMN, partitioning.expression
    ).sortWithinPartitions(PARTITION_COLUMN)


def affected_by(raw: RawTables, recent_raw: RawTables) -> RawTables:
    """Filter `raw` so that models built on it contain only the rows affected by `recent_raw`, regardless of date.

    An order line is affected if it or its order was ingested recently, and a day's inventory if it has a recent
    snapshot. Deduplication still considers every version of a record, since the recent one may be a stale copy.
    """

    def get_affected_items() -> DataFrame:
        recent_orders_df = recent_raw.orders.select(
            "order_id", lit(True).alias("order_is_recent")
        ).distinct()
        candidates_df = materialize(
            bloom_semi_join(raw.order_items, recent_raw.orders, "order_id")
            .select("order_item_id", lit(False).alias("line_is_recent"))
            .union(recent_raw.order_items.select("order_item_id", lit(True)))
            .groupBy("order_item_id")
            .agg(bool_or("line_is_recent").alias("line_is_recent"))
        )
        versions_df = bloom_prefilter(
            raw.order_items, candidates_df, "order_item_id"
        ).join(candidates_df, "order_item_id")
        latest_df = lookup(
            staging.get_latest_records(versions_df, feeds.ORDER_ITEMS),
            recent_orders_df,
            "order_id",
        )
        # A line may have moved from the recent order to one that has not changed.
        return latest_df.filter(col("line_is_recent") | col("order_is_recent")).select(
            *raw.order_items.columns
        )

    def filter_feed(feed: feeds.Feed) -> DataFrame:
        if feed is feeds.ORDER_ITEMS:
            return materialize(get_affected_items())
        if feed is feeds.ORDERS:
            return bloom_semi_join(raw.orders, affected_raw.order_items, "order_id")
        if feed is feeds.INVENTORY_SNAPSHOTS:
            return bloom_semi_join(raw[feed], recent_raw[feed], staging.SNAPSHOT_GRAIN)
        return raw[feed]

    affected_raw = RawTables(filter_feed)
    return affected_raw


def changed_since(raw: RawTables, since: date | datetime) -> RawTables:
    """Filter `raw` to the records affected by data ingested at or after `since`."""
    return affected_by(raw, raw.loaded_since(since))


def repair_sales_keys(
    fact: Table, models: Models, along_with: DataFrame | None = None
) -> DataFrame:
    """Backfill null dimension keys in the sales fact for late-arriving customers, products and stores.

    Returns the repaired rows with `keys_filled`. Rerunning the repair is a no-op. Sales rows passed as `along_with`
    are included in the same merge to avoid rewriting a partition twice; the rows they replace need no repair.
    """
    repaired_df = facts.backfill_sales_keys(
        fact.read(), models.dim_customer, models.dim_product, models.dim_store
    )
    if along_with is not None:
        along_with = materialize(along_with)
        repaired_df = anti_join(repaired_df, along_with, facts.SALES_KEY)
    repaired_df = materialize(repaired_df)
    changes_df = repaired_df.drop("keys_filled")
    if along_with is not None and along_with.dtypes == changes_df.dtypes:
        changes_df = changes_df.unionByName(along_with)
    elif along_with is not None:
        # The schemas differ, so merge separately to preserve stored values of columns removed from the model.
        merge_into(fact, along_with, facts.SALES_KEY, get_partitioning(fact))
    merge_into(fact, changes_df, facts.SALES_KEY, get_partitioning(fact))
    return repaired_df
