"""Keyed upserts, on DataFrames and on stored tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from martwright.errors import DuplicateKeyError
from martwright.operators.dedupe import find_duplicate_keys
from martwright.operators.joins import lookup
from martwright.operators.sieve import BloomFilter, bloom_prefilter
from martwright.runtime.scratch import materialize, scratch_scope
from martwright.runtime.session import run_concurrently
from martwright.runtime.sizes import is_large
from martwright.sources.table import (
    NULL_PARTITION,
    PARTITION_COLUMN,
    PARTITION_COLUMN_METADATA_KEY,
    CommitMetadata,
    Table,
    repartition_for_write,
)

# A large merge that affects at most this many partitions skips a shuffle: each task writes one file per partition.
FEW_PARTITIONS_THRESHOLD = 32


class Partitioning(NamedTuple):
    """A table's partition spec: the values of `column`, optionally transformed by `naming`."""

    column: str
    naming: Callable[[Column], Column] | None = None

    @property
    def expression(self) -> Column:
        partition_value = (
            self.naming(col(self.column)) if self.naming else col(self.column)
        )
        return coalesce(partition_value.cast("string"), lit(NULL_PARTITION))

    @property
    def notes(self) -> CommitMetadata:
        """Commit metadata for a table whose partitions all follow this spec."""
        return {PARTITION_COLUMN_METADATA_KEY: None if self.naming else self.column}


def require_unique(
    df: DataFrame, key: Sequence[str], nulls_match: bool = False
) -> None:
    """Raise `DuplicateKeyError` if `df` has duplicates on `key`."""
    duplicate = find_duplicate_keys(df, key, nulls_match).first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"several incoming rows have one key, for example {duplicate.asDict()}"
        )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: Sequence[str],
    *,
    nulls_match: bool = False,
    action_column: str | None = None,
) -> DataFrame:
    """Update target rows that match a source row on `key`, and insert unmatched source rows.

    A key containing a null never matches unless `nulls_match` is set. Schema evolution is additive:
    new columns are null on unchanged rows, and columns missing from `source_df` keep their target
    values on updated rows. Shared columns keep their target type. If given, `action_column` labels
    each source row `UPDATED` or `INSERTED`.
    """
    unchanged_df = lookup(
        target_df, source_df.select(*key), key, "left_anti", nulls_match=nulls_match
    )

    target_types = dict(target_df.dtypes)
    columns_to_cast = [
        name
        for name, dtype in source_df.dtypes
        if target_types.get(name, dtype) != dtype
    ]
    source_df = source_df.withColumns(
        {name: col(name).cast(target_types[name]) for name in columns_to_cast}
    )
    target_only_columns = [
        name
        for name in target_df.columns
        if name not in source_df.columns and name != action_column
    ]
    if target_only_columns or action_column:
        target_values_df = target_df.select(
            *key, *target_only_columns, lit("UPDATED").alias("_action")
        )
        source_df = lookup(source_df, target_values_df, key, nulls_match=nulls_match)
    if action_column:
        source_df = source_df.withColumn(
            action_column, coalesce("_action", lit("INSERTED"))
        )
    return unchanged_df.unionByName(source_df.drop("_action"), allowMissingColumns=True)


def merge_into(
    table: Table,
    source_df: DataFrame,
    key: Sequence[str],
    partitioning: Partitioning,
    *,
    nulls_match: bool = False,
    keep: Column | None = None,
    withdrawn: DataFrame | None = None,
    action_column: str | None = None,
    notes: CommitMetadata | None = None,
) -> None:
    """Upsert `source_df` into a stored table, rewriting only the affected partitions.

    The table is created if it does not exist. Merged rows that fail the `keep` predicate are dropped, so a source
    row can act as a delete. Target rows with a key in `withdrawn` are also deleted, unless the source reinserts
    them. The commit is atomic, so an interrupted merge can be retried.

    If the affected partitions are large, only rows that may match a source key are shuffled. The rest are copied.
    """
    with scratch_scope(table.spark):
        source_df = materialize(source_df)
        table_exists = table.exists()
        keys_df = (
            source_df.select(*key)
            if withdrawn is None
            else source_df.select(*key).union(withdrawn.select(*key))
        )
        partitions_df = (keys_df if partitioning.column in key else source_df).select(
            partitioning.expression
        )
        if table_exists:
            target_df = table.read()
            keys_df = keys_df.select(
                *(col(name).cast(target_df.schema[name].dataType) for name in key)
            )
        if table_exists and partitioning.column not in key:
            # An update may move a row to another partition, so its old partition is rewritten too.
            matched_df = lookup(
                bloom_prefilter(target_df, keys_df, key),
                keys_df,
                key,
                "left_semi",
                nulls_match=nulls_match,
            )
            partitions_df = partitions_df.union(
                matched_df.select(partitioning.expression)
            )
        _, partition_rows = run_concurrently(
            table.spark,
            [
                lambda: require_unique(source_df, key, nulls_match),
                partitions_df.distinct().collect,
            ],
        )
        affected_partitions = {name for (name,) in partition_rows}

        affected_df = (
            table.read(affected_partitions)
            if table_exists
            else table.read_or_empty(source_df.schema)
        )
        unchanged_df = None
        if table_exists and is_large(affected_df):
            bloom = BloomFilter(keys_df, key)
            affected_df, unchanged_df = bloom.passed(affected_df), bloom.stopped(
                table.read_in_slices(affected_partitions)
            )
        if withdrawn is not None:
            affected_df = lookup(
                affected_df,
                withdrawn.select(*key).distinct(),
                key,
                "left_anti",
                nulls_match=nulls_match,
            )
        merged_df = upsert(
            affected_df,
            source_df,
            key,
            nulls_match=nulls_match,
            action_column=action_column,
        )
        if (
            unchanged_df is not None
            and len(affected_partitions) <= FEW_PARTITIONS_THRESHOLD
        ):
            merged_df = merged_df.withColumn(PARTITION_COLUMN, partitioning.expression)
        else:
            merged_df = repartition_for_write(merged_df, partitioning.expression)
        if unchanged_df is not None:
            merged_df = merged_df.unionByName(
                unchanged_df.withColumn(PARTITION_COLUMN, partitioning.expression),
                allowMissingColumns=True,
            )
        output_df = merged_df if keep is None else merged_df.filter(keep)
        notes = notes if table_exists else {**partitioning.notes, **(notes or {})}
        table.replace_partitions(
            output_df, partitioning.expression, affected_partitions, notes
        )
