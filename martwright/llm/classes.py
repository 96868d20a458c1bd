"""Shared helpers for the near-duplicate operators: tiling large groups and clustering links into classes.

Both operate on exact-deduplicated rows: one per distinct content, with its `digest`, minimum `id` and
row count (`copies`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
)

from martwright.llm.arrays import lowest_reachable
from martwright.llm.workers import Columns
from martwright.operators.graph import connected_components
from martwright.runtime.scratch import materialize

LINK_SUMMARY_FIELDS = (
    "id long, digest binary, links long, root_id long, root_digest binary"
)
TILE_KEYS = ["low_block", "high_block"]


def content_digest(content: Column) -> Column:
    """Return the first 128 bits of a string's SHA-256 hash."""
    return unhex(substring(sha2(content, 256), 1, 32))


def replicate_to_tiles(df: DataFrame) -> DataFrame:
    """Replicate each row to every tile pairing its `block` with one of its group's `blocks`, including itself."""
    exploded = df.withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
    return exploded.withColumns(
        dict(zip(TILE_KEYS, (least("block", "partner"), greatest("block", "partner"))))
    )


def summarise_links(tile: pa.Table, adjacency: np.ndarray) -> Columns:
    """Reduce a tile's symmetric adjacency matrix to a link count and component root for each linked row."""
    nodes = np.flatnonzero(adjacency.any(axis=1))
    nodes = nodes[np.argsort(tile["id"].to_numpy()[nodes])]
    adjacency = adjacency[np.ix_(nodes, nodes)]
    roots = nodes[lowest_reachable(adjacency)]
    copies = tile["copies"].to_numpy()[nodes]
    return {
        "id": tile["id"].take(nodes),
        "digest": tile["digest"].take(nodes),
        "links": [copies[is_neighbour].sum() for is_neighbour in adjacency],
        "root_id": tile["id"].take(roots),
        "root_digest": tile["digest"].take(roots),
    }


def assign_duplicate_classes(
    deduped: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Assign a `class_id` to each `digest` that has an exact duplicate or a link.

    `n_links` is the link count of each row with that digest, and `leads` marks the class representative.
    """
    link_summaries = materialize(link_summaries)
    node = struct("id", "digest")
    root = struct(col("root_id").alias("id"), col("root_digest").alias("digest"))
    components = connected_components(
        link_summaries.select(node.alias("node"), root.alias("root"))
    )
    combined = (
        link_summaries.select("digest", "links", node.alias("component"))
        .union(
            deduped.filter(col("copies") > 1).select("digest", col("copies") - 1, node)
        )
        .union(components.select("node.digest", lit(0), "component"))
    )
    classes = combined.groupBy("digest").agg(
        F.sum("links").alias("n_links"), F.min("component").alias("component")
    )
    is_representative = col("component.digest") == col("digest")
    return classes.select(
        "digest",
        "n_links",
        col("component.id").alias("class_id"),
        is_representative.alias("leads"),
    )
