"""Assign row numbers within each group without shuffling a whole group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    pmod,
    row_number,
    sqrt,
    xxhash64,
)

from martwright.operators.joins import lookup


def with_positions(
    df: DataFrame,
    group_column: str,
    key_columns: Sequence[str],
    few_groups: bool = False,
) -> DataFrame:
    """Add a gapless, zero-based `position` within each non-null group, in an order determined by `key_columns`.

    A group of n rows is hashed into about sqrt(n) buckets. One window numbers the rows in a bucket and
    another computes the bucket offsets, so neither holds much more than sqrt(n) rows with distinct keys.
    Set `few_groups` when the number of groups is bounded, to broadcast their bucket counts and avoid a shuffle.
    """
    bucket_counts = df.groupBy(group_column).agg(ceil(sqrt(count("*"))).alias("slices"))
    bucket_counts = broadcast(bucket_counts) if few_groups else bucket_counts
    bucketed = lookup(df, bucket_counts, group_column, "inner").withColumn(
        "slice", pmod(xxhash64(*key_columns), col("slices"))
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy(group_column).orderBy("slice")
    ) - col("count")
    offsets = (
        bucketed.groupBy(group_column, "slice")
        .count()
        .select(group_column, "slice", bucket_offset.alias("before"))
    )
    index_in_bucket = (
        row_number().over(
            Window.partitionBy(group_column, "slice").orderBy(*key_columns)
        )
        - 1
    )
    return bucketed.join(offsets, [group_column, "slice"]).select(
        *df.columns, (col("before") + index_in_bucket).alias("position")
    )
