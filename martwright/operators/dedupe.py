"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc_nulls_last,
    row_number,
)

from martwright.operators.sieve import BloomFilter
from martwright.runtime.sizes import is_large, source_sizes


def top_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Keep the first `limit` rows per key, ordered by `order_by` and numbered from 1 in `rank_column`.

    Spark plans a filtered `row_number` as a `WindowGroupLimit` that also runs before the shuffle,
    so each map task emits at most `limit` rows per key, regardless of skew.
    """
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn(rank_column, rank).filter(col(rank_column) <= limit)


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest `by` values for each key. Nulls sort lowest."""
    return top_per_key(
        rows, key, [desc_nulls_last(name) for name in by], 1, "_rank"
    ).drop("_rank")


def greatest_of_few_repeats(
    rows: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Like `greatest_per_key`, but optimized for mostly unique keys, whose rows skip the sort and shuffle.

    The optimization takes three passes over `rows`, so it applies only to a plain scan of a large table.
    """
    if len(source_sizes(rows)) > 1 or not is_large(rows):
        return greatest_per_key(rows, key, by)
    duplicate_filter = BloomFilter(
        find_duplicate_keys(rows, key, nulls_match=True), key
    )
    return duplicate_filter.stopped(rows).unionByName(
        greatest_per_key(duplicate_filter.passed(rows), key, by)
    )


def min_per_key(rows: DataFrame, key: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Keep the row with the smallest `by` values for each key. Nulls sort lowest."""
    return top_per_key(
        rows, key, [asc_nulls_first(name) for name in by], 1, "_rank"
    ).drop("_rank")


def find_duplicate_keys(
    rows: DataFrame, key: Sequence[str], nulls_match: bool = False
) -> DataFrame:
    """Return duplicate keys with their `occurrences`. Keys containing a null are ignored by default."""
    eligible_rows = rows if nulls_match else rows.dropna(subset=list(key))
    return (
        eligible_rows.groupBy(*key)
        .agg(count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
