"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    sequence,
    unix_date,
)

from martwright.runtime.scratch import materialize
from martwright.runtime.sizes import is_large

# Maximum number of dimension rows to broadcast, regardless of the dimension's size.
POPULAR_ROWS = 1 << 18


def lookup(
    df: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    where: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join `df` to `other` so that adaptive query execution can split skewed partitions.

    Spark splits a skewed join partition only if both sides come directly from the join's own
    shuffle and nothing downstream relies on its partitioning. A side that was just deduplicated or
    grouped by the join key, as nearly every dimension is, silently disables this optimization. Joining
    on `greatest(key, key)`, which equals the key but is a different expression, keeps it enabled.

    No join hints are applied, so Spark can still broadcast a side that it finds to be small. The result
    keeps only the key columns of `df`. `where` is an additional join condition.
    """
    key_aliases = {
        name: f"_other_{name}" for name in ([on] if isinstance(on, str) else on)
    }
    if not nulls_match:
        # Null keys never match, and would all be shuffled to one task on the side that cannot be split.
        other = other.dropna(subset=list(key_aliases))
    conditions = [] if where is None else [where]
    for left_name, right_name in key_aliases.items():
        left_key = greatest(left_name, left_name)
        right_key = greatest(right_name, right_name)
        conditions.append(
            left_key.eqNullSafe(right_key) if nulls_match else left_key == right_key
        )
    return df.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def lookup_skewed(
    df: DataFrame, dimension: DataFrame, on: str, usage: DataFrame | None
) -> DataFrame:
    """Left-join a narrow dimension, shuffling only the rows with infrequent keys.

    Dimension rows for hot keys are broadcast. Key frequencies come from `usage`, a cheap scan that approximates
    the keys of `df` and does not affect the result. Falls back to a plain `lookup` if `usage` is small or None.
    """
    if usage is None or not is_large(usage):
        return lookup(df, dimension, on)
    dimension = materialize(dimension)
    if dimension.count() <= POPULAR_ROWS:
        return lookup(df, broadcast(dimension), on)
    hot_rows = broadcast(_select_hot_rows(dimension, on, usage))
    unmatched = lookup(df, hot_rows, on, "left_anti")
    return lookup(df, hot_rows, on, "inner").unionByName(
        lookup(unmatched, dimension, on)
    )


def _select_hot_rows(dimension: DataFrame, on: str, usage: DataFrame) -> DataFrame:
    """Return up to `POPULAR_ROWS` of the most frequently referenced dimension rows.

    The histogram is safe to collect: n usage rows produce at most sqrt(2n) distinct frequencies.
    """
    referenced = materialize(
        lookup(dimension, usage.groupBy(on).agg(count("*").alias("_uses")), on, "inner")
    )
    histogram = sorted(referenced.groupBy("_uses").count().collect(), reverse=True)
    running_totals = accumulate(n_rows for _, n_rows in histogram)
    cutoff = next(
        (
            frequency
            for (frequency, _), total in zip(histogram, running_totals)
            if total > POPULAR_ROWS
        ),
        0,
    )
    return referenced.filter(col("_uses") > cutoff).drop("_uses")


def semi_join(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose join key exists in `other`."""
    return lookup(df, _distinct_keys(other, on), on, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of `df` whose join key is not in `other`. Keys containing a null never match."""
    return lookup(df, _distinct_keys(other, on), on, "left_anti")


def lookup_as_of(
    df: DataFrame, versions: DataFrame, on: str, at: str, version_threshold: int = 16
) -> DataFrame:
    """Left-join each row to the versions of its key with `valid_from <= at < valid_to`.

    A null `valid_to` is open-ended and a null `valid_from` never matches. A key with many rows and versions,
    such as a best seller repriced daily, would need rows * versions comparisons. Keys with more than
    `version_threshold` versions are therefore also joined on week, clamped to the range in which they changed.
    """
    event_time = col(at)
    start = col("valid_from")
    end = col("valid_to")
    versions = materialize(
        versions.filter(start.isNotNull() & (end.isNull() | (start < end)))
    )
    high_churn_keys = materialize(
        versions.groupBy(on)
        .agg(
            F.min(_week(start)).alias("_first"),
            F.max(_week(coalesce(end, start))).alias("_last"),
            count("*").alias("_versions"),
        )
        .filter(col("_versions") > version_threshold)
        .drop("_versions")
    )

    def with_weeks(side: DataFrame, week: Column) -> DataFrame:
        with_bounds = lookup(side, high_churn_keys, on).fillna(0, ["_first", "_last"])
        return with_bounds.withColumn("_week", week).drop("_first", "_last")

    def clamp_week(timestamp: Column) -> Column:
        """Clamp the week to the key's range, mapping null to its last week. Low-churn keys always get week 0."""
        return greatest("_first", least("_last", _week(timestamp)))

    weekly_versions = with_weeks(
        versions, explode(sequence(clamp_week(start), clamp_week(end)))
    )
    in_range = (start <= event_time) & (end.isNull() | (event_time < end))
    return lookup(
        with_weeks(df, clamp_week(event_time)),
        weekly_versions,
        [on, "_week"],
        where=in_range,
    ).drop("_week")


def _week(timestamp: Column) -> Column:
    return floor(unix_date(timestamp.cast("date")) / 7)


def _distinct_keys(df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Deduplicate the right-side keys of a semi or anti join, since Spark can split only a skewed left side."""
    return df.select(*([on] if isinstance(on, str) else on)).distinct()
