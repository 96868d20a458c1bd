"""Build SCD Type 2 history from successive full extracts of a source table.

Each `_batch_id` in the input is one extract, applied at its latest `_ingested_at`:

* a key without an open version gets a new one, valid from its `updated_at`;
* a later `updated_at` closes the open version at that time and opens the next;
* an equal, earlier or null `updated_at` is ignored, even if other columns changed;
* a key missing from the extract is treated as deleted, and its version closes at the extract's time.

Any number of extracts are applied in a single shuffle by key. A key has at most one row per
extract, so window partitions do not grow with the size of the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    when,
)

from martwright.errors import StaleExtractError
from martwright.operators.joins import lookup
from martwright.operators.merge import require_unique
from martwright.operators.sieve import BloomFilter
from martwright.runtime.frames import create_local_df, union_all
from martwright.runtime.session import run_concurrently
from martwright.runtime.sizes import is_large
from martwright.sources.feeds import LINEAGE_COLUMNS
from martwright.sources.table import PARTITION_COLUMN, Table

VERSION_COLUMNS = ("valid_from", "valid_to", "opened_batch_id", "opened_at")
OPEN_PARTITION = "open"
APPLIED_BATCHES_METADATA_KEY = "applied_batches"
LATEST_EXTRACT_METADATA_KEY = "latest_extract_at"


class Extract(NamedTuple):
    """One full extract. Instances sort in the order they are applied."""

    run_time: datetime
    batch_id: str


def list_extracts(df: DataFrame) -> list[Extract]:
    """Return the extracts in `df`, oldest first."""
    batches = df.groupBy("_batch_id").agg(F.max("_ingested_at")).collect()
    return sorted(Extract(run_time, batch_id) for batch_id, run_time in batches)


def extracts_to_df(spark: SparkSession, extracts: Sequence[Extract]) -> DataFrame:
    """Convert the extracts to a DataFrame, numbered from 1 in `_run`."""
    rows = [
        (run_number, *extract) for run_number, extract in enumerate(extracts, start=1)
    ]
    return create_local_df(
        spark, rows, "_run int, _run_time timestamp_ntz, _batch_id string"
    )


def apply_extracts(
    df: DataFrame,
    key: str,
    extracts: Sequence[Extract],
    open_versions: DataFrame | None = None,
    updated_at: str = "updated_at",
) -> DataFrame:
    """Return the versions created by the extracts, plus `open_versions`, closed where superseded or deleted."""
    runs = extracts_to_df(df.sparkSession, extracts)
    data_cols = [name for name in df.columns if name not in LINEAGE_COLUMNS]
    records = lookup(df, runs, "_batch_id", "inner").select(
        *data_cols,
        col("_batch_id").alias("opened_batch_id"),
        col("_run_time").alias("opened_at"),
        "_run",
    )
    if open_versions is not None:
        existing = open_versions.drop("valid_from", "valid_to").withColumn(
            "_run", lit(0)
        )
        records = records.unionByName(existing, allowMissingColumns=True)

    # Gaps and islands: `_stay` identifies an island of consecutive extracts that all contain the key.
    island_id = col("_run") - row_number().over(Window.partitionBy(key).orderBy("_run"))
    island_window = Window.partitionBy(key, "_stay").orderBy("_run")
    full_island_window = island_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_valid_from = when(
        first(updated_at).over(island_window).isNotNull(),
        F.max(updated_at).over(
            island_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    versions = (
        records.withColumn("_stay", island_id)
        .withColumns(
            {
                "_opens": (row_number().over(island_window) == 1)
                | (col(updated_at) > prev_valid_from),
                "_absent_in": F.max("_run").over(full_island_window) + 1,
            }
        )
        .filter("_opens")
        .withColumn("_replaced_at", lead(updated_at).over(island_window))
    )
    deletion_times = runs.select(
        col("_run").alias("_absent_in"), col("_run_time").alias("_deleted_at")
    )
    passthrough_cols = [
        name for name in records.columns if name not in (*VERSION_COLUMNS, "_run")
    ]
    return (
        lookup(versions, deletion_times, "_absent_in")
        .withColumns(
            {
                "valid_from": col(updated_at),
                "valid_to": coalesce("_replaced_at", "_deleted_at"),
            }
        )
        .select(*passthrough_cols, *VERSION_COLUMNS)
    )


def reset_history(history: Table) -> None:
    """Clear all versions and applied batch IDs. Only safe while the source still contains every extract."""
    history.replace(history.read([]), lit(OPEN_PARTITION))


def update_history(
    history: Table, df: DataFrame, key: str, updated_at: str = "updated_at"
) -> None:
    """Update the history table with the extracts in `df` that have not been applied yet.

    Only open versions are read and rewritten; closed versions are immutable. The applied batch IDs
    are committed with the rows, so an interrupted or repeated run never loses or duplicates a version.
    An extract older than one already applied is rejected, as it would mark keys added since then as deleted.
    """
    applied_ids = history.note(APPLIED_BATCHES_METADATA_KEY, [])
    pending = df.filter(~col("_batch_id").isin(applied_ids))
    extracts, _ = run_concurrently(
        history.spark,
        [
            lambda: list_extracts(pending),
            lambda: require_unique(pending, ["_batch_id", key]),
        ],
    )
    table_exists = history.exists()
    if table_exists and not extracts:
        return
    watermark = datetime.fromisoformat(
        history.note(LATEST_EXTRACT_METADATA_KEY, datetime.min.isoformat())
    )
    if extracts and extracts[0].run_time < watermark:
        raise StaleExtractError(
            f"extract {extracts[0].batch_id} of {extracts[0].run_time} is older than the one of {watermark} "
            f"that {history.name} already holds; withdraw that batch"
        )
    open_versions = history.read([OPEN_PARTITION]) if table_exists else None
    applied_ids = applied_ids + [extract.batch_id for extract in extracts]
    partition = when(col("valid_to").isNull(), OPEN_PARTITION).otherwise(
        f"closed-{len(applied_ids)}"
    )
    versions = apply_extracts(pending, key, extracts, open_versions, updated_at)
    if is_large(pending):
        pruned = _prune_unused_values(pending, versions, key, updated_at)
        # There are only two table partitions, so each task writes its own file to both.
        versions = apply_extracts(
            pruned, key, extracts, open_versions, updated_at
        ).withColumn(PARTITION_COLUMN, partition)
    history.replace_partitions(
        versions,
        partition_by=partition,
        cleared=[OPEN_PARTITION],
        notes={
            APPLIED_BATCHES_METADATA_KEY: applied_ids,
            LATEST_EXTRACT_METADATA_KEY: (
                extracts[-1].run_time if extracts else watermark
            ).isoformat(),
        },
    )


def _prune_unused_values(
    df: DataFrame, versions: DataFrame, key: str, updated_at: str
) -> DataFrame:
    """Reduce shuffle size by nulling out the payload columns of rows that do not open a version.

    Most rows open no version, and the key, `updated_at` and batch ID are enough to determine which do.
    """
    version_filter = BloomFilter(
        versions.select(key, col("opened_batch_id").alias("_batch_id")),
        [key, "_batch_id"],
    )
    keyed_rows = df.filter(isnotnull(key))
    null_key_rows = df.filter(isnull(key))
    unchanged_rows = version_filter.stopped(keyed_rows).select(
        key, updated_at, "_batch_id"
    )
    return union_all(
        [version_filter.passed(keyed_rows), null_key_rows, unchanged_rows],
        allow_missing_columns=True,
    )
