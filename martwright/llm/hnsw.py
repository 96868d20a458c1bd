"""Hierarchical navigable small-world (HNSW) graph for a single shard (Malkov and Yashunin, 2018).

Nodes are supplied in random order, so each layer is simply a prefix of them. Searches and insertions are
batched so that NumPy can vectorise the inner loops. Unused link slots are padded with self-loops.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

INSERTED_AT_ONCE = 256


@dataclass(frozen=True)
class Graph:
    """An HNSW graph over unit `vectors`, with adjacency lists for each layer, bottom layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `beam_width` approximate nearest neighbours and their cosine similarities.

        Results are ordered by descending similarity. Unfilled slots score -inf.
        """
        entry_points = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:0:-1]:
            entry_points, _ = _search_layer(
                self.vectors, links, queries, entry_points, 1
            )
        return _search_layer(
            self.vectors, self.layers[0], queries, entry_points, beam_width
        )

    def clumps(self, min_cosine: float) -> np.ndarray:
        """Label each node with the lowest node index in its connected component.

        Only bottom-layer links with similarity of at least `min_cosine` are used, and direction is ignored.
        """
        links = self.layers[0]
        cosines = np.stack(
            [
                np.einsum("nd,nd->n", self.vectors, self.vectors[nodes])
                for nodes in links.T
            ],
            axis=1,
        )
        sources, slots = np.nonzero(cosines >= min_cosine)
        targets = links[sources, slots]
        labels = np.arange(len(links))
        while (labels[sources] != labels[targets]).any():
            endpoint_labels = labels[sources], labels[targets]
            np.minimum.at(
                labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
            )
            labels = labels[labels]
        return labels


def build_graph(vectors: np.ndarray, degree: int, beam_width: int) -> Graph:
    """Build a graph by inserting unit vectors in order. Nodes start with `degree` links, capped at `2 * degree`."""
    layer_sizes = [len(vectors)]
    while layer_sizes[-1] > 1:
        layer_sizes.append(-(-layer_sizes[-1] // max(degree, 2)))
    graph = Graph(vectors, [np.zeros((1, 2 * degree), np.int32)])
    for size in layer_sizes[-2::-1]:
        # The upper layer's nodes are a prefix of this layer, so their links can be reused.
        upper_layer = graph.layers[0]
        links = np.repeat(np.arange(size, dtype=np.int32)[:, None], 2 * degree, axis=1)
        links[: len(upper_layer)] = upper_layer
        graph.layers.insert(0, links)
        for start in range(len(upper_layer), size, INSERTED_AT_ONCE):
            _insert(
                graph,
                np.arange(start, min(start + INSERTED_AT_ONCE, size)),
                degree,
                max(beam_width, degree),
            )
    return graph


def _search_layer(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    frontier: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    visited = np.zeros((len(queries), len(links)), bool)
    beam = np.zeros((len(queries), beam_width), np.int32)
    cosines = np.full((len(queries), beam_width), -np.inf, np.float32)
    unexpanded = np.zeros((len(queries), beam_width), bool)
    active = np.arange(len(queries))
    while len(active):
        is_new = ~visited[active[:, None], frontier]
        visited[active[:, None], frontier] = True
        scores = np.hstack(
            [
                cosines[active],
                np.where(is_new, _cosines(vectors, frontier, queries[active]), -np.inf),
            ]
        )
        top_k = (
            np.argsort(-scores, axis=1, kind="stable")[:, :beam_width]
            + np.arange(len(active))[:, None] * scores.shape[1]
        )
        cosines[active] = scores.take(top_k)
        beam[active] = np.hstack([beam[active], frontier]).take(top_k)
        unexpanded[active] = np.hstack([unexpanded[active], is_new]).take(top_k)
        active = active[unexpanded[active].any(axis=1)]
        nearest = unexpanded[active].argmax(axis=1)
        unexpanded[active, nearest] = False
        frontier = links[beam[active, nearest]]
    return beam, cosines


def _insert(graph: Graph, nodes: np.ndarray, degree: int, beam_width: int) -> None:
    """Link new nodes to neighbours from a graph search or from earlier in the batch, then add reverse links."""
    vectors = graph.vectors
    links = graph.layers[0]
    self_ids = nodes[:, None]
    candidates, cosines = graph.search(vectors[nodes], beam_width)
    cosines = np.hstack(
        [
            cosines,
            np.where(nodes < self_ids, vectors[nodes] @ vectors[nodes].T, -np.inf),
        ]
    )
    candidates = np.where(
        np.isfinite(cosines),
        np.hstack([candidates, np.tile(nodes, (len(nodes), 1))]),
        self_ids,
    )
    nearest = np.take_along_axis(
        candidates, np.argsort(-cosines, axis=1)[:, :beam_width], axis=1
    )
    neighbours = links[nodes, :degree] = _diverse(vectors, nodes, nearest, degree)

    rows, slots = np.nonzero(neighbours != self_ids)
    order = np.lexsort((slots, neighbours[rows, slots]))
    link_sources = nodes[rows[order]]
    link_targets = neighbours[rows, slots][order]
    targets, starts, counts = np.unique(
        link_targets, return_index=True, return_counts=True
    )
    max_degree = links.shape[1]
    for offset in range(0, counts.max(), degree):
        pending = counts > offset
        idx = offset + np.arange(degree)
        target_ids = targets[pending, None]
        incoming = link_sources.take(starts[pending, None] + idx, mode="clip")
        merged = np.hstack(
            [
                links[targets[pending]],
                np.where(idx < counts[pending, None], incoming, target_ids),
            ]
        )
        merged = np.take_along_axis(
            merged, np.argsort(merged == target_ids, axis=1, kind="stable"), axis=1
        )
        overflow = merged[:, max_degree] != target_ids[:, 0]
        merged[overflow, :max_degree] = _diverse(
            vectors, target_ids[overflow, 0], merged[overflow], max_degree
        )
        links[targets[pending]] = merged[:, :max_degree]


def _diverse(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Select `count` neighbours per node using the HNSW diversity heuristic.

    Candidates closer to the node than to any already selected neighbour are preferred. Remaining slots are
    filled with the nearest pruned candidates.
    """
    cosines = np.where(
        candidates == nodes[:, None],
        -np.inf,
        _cosines(vectors, candidates, vectors[nodes]),
    )
    order = np.argsort(-cosines, axis=1)
    candidates = np.take_along_axis(candidates, order, axis=1)
    cosines = np.take_along_axis(cosines, order, axis=1)
    candidate_vectors = vectors[candidates]
    dominates = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > cosines[:, None, :]
    )
    preferred = np.isfinite(cosines)
    for idx in range(candidates.shape[1] - 1):
        preferred[:, idx + 1 :] &= ~(
            preferred[:, idx, None] & dominates[:, idx, idx + 1 :]
        )
    return np.take_along_axis(
        candidates, np.argsort(~preferred, axis=1, kind="stable")[:, :count], axis=1
    )


def _cosines(vectors: np.ndarray, nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
