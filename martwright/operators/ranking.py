"""Global ranks and running totals, without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise, repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, spark_partition_id, struct

from martwright.operators.joins import lookup
from martwright.runtime.frames import create_local_df
from martwright.runtime.scratch import materialize


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each expression in `totals`.

    Summing `lit(1)` gives a rank. `order_by` must break all ties, and the sums reset for each `within`
    group. Rows are range-partitioned into slices that are summed in parallel, then offset by the
    total of the preceding slices. Computing the offsets needs only one subtotal per slice.
    """
    # Range boundaries are sampled, so materialize the slices to give both passes the same partitioning.
    sliced_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    slice_key = ["_slice", *within]
    window = (
        Window.partitionBy(*slice_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        lookup(
            sliced_df,
            _compute_slice_offsets(sliced_df, totals, within),
            slice_key,
            nulls_match=True,
        )
        .withColumns(
            {
                name: coalesce(name, lit(0)) + F.sum(expr).over(window)
                for name, expr in totals.items()
            }
        )
        .drop("_slice")
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, totals: Mapping[str, Column], within: Sequence[str]
) -> DataFrame:
    """Return the starting totals for each slice. Only a slice's last group can continue into the next slice."""
    subtotals_df = sliced_df.groupBy("_slice", *within).agg(
        *(F.sum(expr).alias(name) for name, expr in totals.items())
    )
    last_groups = sorted(
        subtotals_df.groupBy("_slice").agg(F.max(struct(*within, *totals))).collect()
    )
    offsets, running_totals = [], {}
    for (_, subtotal), (next_slice, _) in pairwise(last_groups):
        group, sums = subtotal[: len(within)], subtotal[len(within) :]
        running_totals[group] = [
            acc + (x or 0) for acc, x in zip(running_totals.get(group, repeat(0)), sums)
        ]
        offsets.append((next_slice, *group, *running_totals[group]))
    return create_local_df(sliced_df.sparkSession, offsets, subtotals_df.schema.toDDL())
