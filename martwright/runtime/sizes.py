"""Estimate a DataFrame's input size from query plan statistics without running a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Up to this many bytes of input, a shuffle costs less than the steps that would avoid it.
SMALL_INPUT = 16 << 20
INPUT_BYTES_PER_TASK = 16 << 20
# By default, Spark reports Long.MaxValue for a source of unknown size.
UNKNOWN_SIZE = 1 << 62


def source_sizes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each source scanned by `df`, before filtering."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    ]


def input_bytes(df: DataFrame) -> int:
    return sum(source_sizes(df))


def task_count(df: DataFrame) -> int:
    """Return the number of tasks needed to process `df` with a bounded input size per task."""
    spark = df.sparkSession
    size_bytes = input_bytes(df)
    if size_bytes >= UNKNOWN_SIZE:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism, size_bytes // INPUT_BYTES_PER_TASK
    )


def scan_count(df: DataFrame) -> int:
    """Return the number of scans needed to bound the input per task, as Spark splits each scan across all cores."""
    return task_count(df) // df.sparkSession.sparkContext.defaultParallelism


def is_large(df: DataFrame) -> bool:
    """Return whether `df` is large enough to justify extra steps to avoid a shuffle. This must not affect results."""
    return input_bytes(df) > SMALL_INPUT
