"""Near-duplicate vector detection using one HNSW graph per shard.

Exact duplicates are collapsed first. Each label's vectors are hash-partitioned into shards of bounded size, so a
skewed label is spread over many tasks. Every vector queries every shard of its label, increasing the beam width
until recall against brute force meets the target. Candidates are verified in double precision and grouped into
connected components.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    exists,
    forall,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from martwright.llm.classes import (
    LINK_SUMMARY_FIELDS,
    TILE_KEYS,
    content_digest,
    replicate_to_tiles,
    assign_duplicate_classes,
    summarise_links,
)
from martwright.llm.hnsw import Graph, build_graph
from martwright.llm.workers import Columns, map_groups
from martwright.operators.joins import lookup
from martwright.runtime.scratch import materialize

INDEX_FIELDS = """
    space string, block long, blocks long, id long, digest binary, copies long, vector array<double>,
    links array<array<int>>
"""
QUERY_BATCH_SIZE = 512


@dataclass(frozen=True)
class SearchSettings:
    """Settings for sharding, HNSW search and the recall audit.

    Each task holds two shards of about `shard_size` vectors in memory, plus one byte per pair of those vectors.
    """

    threshold: float = 0.98
    shard_size: int = 4096
    degree: int = 12
    build_beam: int = 48
    first_beam: int = 16
    audit_queries: int = 256
    target_recall: float = 0.99


def find_near_duplicate_vectors(
    vectors: DataFrame,
    settings: SearchSettings = SearchSettings(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the lowest id in the connected component) and `kept` per row.

    Two rows are linked if they have the same label and dimension and their cosine similarity meets the
    threshold. Duplicate rows are linked to each other. A row has no links if its id or label is null, or its
    vector is null, empty or zero or has a null or non-finite element. Other columns are ignored. A label with
    s shards requires s * (s + 1) / 2 tasks.
    """
    values = col(vector).cast("array<double>")
    is_valid = forall(values, lambda value: F.abs(value) < float("inf")) & exists(
        values, lambda value: value != 0
    )
    space = concat(size(values).cast("string"), lit(":"), col(label).cast("string"))
    digest = when(
        is_valid & col(vec_id).isNotNull(),
        content_digest(concat(space, values.cast("string"))),
    )
    columns = {
        "id": col(vec_id).cast("long"),
        "digest": digest,
        "space": space,
        "vector": values,
    }
    rows = materialize(
        vectors.select(*(column.alias(name) for name, column in columns.items()))
    )
    deduplicated = (
        rows.filter(col("digest").isNotNull())
        .groupBy("space", "digest", "vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )

    shard_counts = rows.groupBy("space").agg(
        ceil(count_distinct("digest") / settings.shard_size).alias("blocks")
    )
    sharded = lookup(deduplicated, shard_counts, "space", "inner").withColumn(
        "block", pmod(xxhash64("digest"), "blocks")
    )
    index = materialize(
        map_groups(
            sharded,
            ["space", "block"],
            partial(_index_shard, settings=settings),
            INDEX_FIELDS,
        )
    )
    search = partial(_search_shards, settings=settings)
    classes = assign_duplicate_classes(
        index,
        map_groups(
            replicate_to_tiles(index),
            ["space", *TILE_KEYS],
            search,
            LINK_SUMMARY_FIELDS,
        ),
    )
    component_id = coalesce("class_id", "id")
    return lookup(rows.select("id", "digest"), classes, "digest").select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


class ShardIndex:
    """HNSW index over one shard, supporting range search by cosine similarity threshold."""

    def __init__(
        self, vectors: np.ndarray, layers: list[np.ndarray], settings: SearchSettings
    ):
        self.vectors, self._settings = vectors, settings
        self._graph = Graph(vectors.astype(np.float32), layers)
        # Two matches for the same query are at most twice the threshold angle apart.
        self._reach = np.cos(min(2 * np.arccos(settings.threshold), np.pi)) - 1e-5
        self._clumps = self._graph.clumps(self._reach)

    def matches(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return a boolean match matrix of shape (n_queries, n_vectors).

        Each close search result is expanded to all nodes reachable over high-similarity edges. The search only
        needs to find one member of a near-duplicate cluster, so the beam width does not cap the number of matches.
        """
        match_matrix = np.zeros((len(queries), len(self.vectors)), bool)
        for offset in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries[offset : offset + QUERY_BATCH_SIZE]
            neighbours, similarities = self._graph.search(
                batch.astype(np.float32), beam
            )
            rows, cols = np.nonzero(similarities >= self._reach)
            cluster_hits = np.zeros((len(batch), len(self.vectors)), bool)
            cluster_hits[rows, self._clumps[neighbours[rows, cols]]] = True
            for row in np.unique(rows):
                candidates = np.flatnonzero(cluster_hits[row][self._clumps])
                match_matrix[offset + row, candidates] = (
                    self.vectors[candidates] @ batch[row] >= self._settings.threshold
                )
        return match_matrix

    def audited_matches(self, queries: np.ndarray) -> np.ndarray:
        """Search with the smallest beam width that passes the recall audit, falling back to brute force."""
        if beam := self.passing_beam(queries):
            return self.matches(queries, beam)
        batches = np.array_split(queries, -(-len(queries) // QUERY_BATCH_SIZE))
        return np.vstack([self._exact_matches(batch) for batch in batches])

    def passing_beam(self, queries: np.ndarray) -> int | None:
        """Double the beam width until mean per-query recall meets the target. Return None if it never does."""
        audit_set = np.vstack([queries[: self._settings.audit_queries], self._probes()])
        ground_truth = self._exact_matches(audit_set)
        audit_set = audit_set[ground_truth.any(axis=1)]
        expected_counts = ground_truth.sum(axis=1)[ground_truth.any(axis=1)]
        beam = self._settings.first_beam
        while (
            len(audit_set)
            and (self.matches(audit_set, beam).sum(axis=1) / expected_counts).mean()
            < self._settings.target_recall
        ):
            if beam >= len(self.vectors):
                return None
            beam *= 2
        return beam

    def _exact_matches(self, queries: np.ndarray) -> np.ndarray:
        return queries @ self.vectors.T >= self._settings.threshold

    def _probes(self) -> np.ndarray:
        """Generate worst-case audit queries by perturbing indexed vectors to just within the threshold.

        These supplement the real queries, few of which have a match.
        """
        base_vectors = self.vectors[-self._settings.audit_queries :]
        noise = _l2_normalise(
            np.random.default_rng(0).standard_normal(base_vectors.shape)
        )
        return _l2_normalise(
            base_vectors + 0.999 * np.sqrt(1 - self._settings.threshold**2) * noise
        )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _unit_vectors(table: pa.Table) -> np.ndarray:
    return _l2_normalise(
        pc.list_flatten(table["vector"]).to_numpy().reshape(table.num_rows, -1)
    )


def _index_shard(shard: pa.Table, settings: SearchSettings) -> Columns:
    """Build the shard's HNSW graph and add each node's per-layer neighbours as the `links` column.

    Sorting by digest provides the random ordering that graph construction requires.
    """
    shard = shard.sort_by("digest")
    layers = build_graph(
        _unit_vectors(shard).astype(np.float32), settings.degree, settings.build_beam
    ).layers
    links = [
        [layer[node] for layer in layers if node < len(layer)]
        for node in range(shard.num_rows)
    ]
    return {name: shard[name] for name in shard.column_names} | {"links": links}


def _load_shard(table: pa.Table, settings: SearchSettings) -> ShardIndex:
    layer_counts = pc.list_value_length(table["links"]).to_numpy()
    layers = [
        pc.list_element(table["links"][: (layer_counts > level).sum()], level)
        for level in range(layer_counts[0])
    ]
    links = [
        pc.list_flatten(layer).to_numpy().reshape(len(layer), -1) for layer in layers
    ]
    return ShardIndex(_unit_vectors(table), links, settings)


def _search_shards(tile: pa.Table, settings: SearchSettings) -> Columns:
    """Search two shards against each other, or one against itself. A match in either direction creates a link."""
    tile = tile.sort_by([("block", "ascending"), ("digest", "ascending")])
    blocks = tile["block"].to_numpy()
    low_block, high_block = (tile[name][0].as_py() for name in TILE_KEYS)
    adjacency = np.zeros((tile.num_rows, tile.num_rows), bool)
    for block_pair in {(low_block, high_block), (high_block, low_block)}:
        query_slice, index_slice = (
            slice(*np.searchsorted(blocks, [block, block + 1])) for block in block_pair
        )
        if len(tile[query_slice]) and len(tile[index_slice]):
            matches = _load_shard(tile[index_slice], settings).audited_matches(
                _unit_vectors(tile[query_slice])
            )
            adjacency[query_slice, index_slice] |= matches
            adjacency[index_slice, query_slice] |= matches.T
    np.fill_diagonal(adjacency, False)
    return summarise_links(tile, adjacency)
