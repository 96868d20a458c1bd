"""Iterative graph algorithms built on joins and aggregations. Row size does not grow with node degree.

Each iteration is checkpointed to shared storage, which keeps query plans short and tolerates executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from martwright.errors import MartwrightError
from martwright.operators.joins import lookup
from martwright.runtime.scratch import materialize

# At the default damping the error bound nearly halves per iteration, so real runs converge well before this limit.
MAX_PAGERANK_STEPS = 300
# Maximum number of explicit edges per item per basket. Larger baskets aggregate scores per basket instead.
EDGE_LIST_THRESHOLD = 16
EDGES_PER_ROW = 1024
EDGES_PER_TASK = 4_000_000


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each connected `node` in a two-column edge list to its `component`, the smallest reachable node.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The number of edges never grows, and a path of n nodes takes about log n iterations.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), replacing=edges)
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(
        edges, _min_neighbours(edges).withColumnRenamed("high", "low"), "low"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = lookup(edges, _min_neighbours(edges), "high", "inner")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()


def basket_pagerank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute the PageRank `score` of each `item`, with one edge between two items per shared `basket`.

    Dividing each equation by its item's weight makes the system symmetric, so the conjugate gradient method
    solves it in far fewer steps than power iteration. Each iteration is linear in the number of memberships.

    Iteration stops when no absolute residual exceeds `tolerance` times the per-item teleport probability.
    The relative error of each score is then at most `tolerance`.
    """
    sizes = (
        memberships.groupBy("basket")
        .agg((count("*") - 1).alias("others"))
        .filter(col("others") > 0)
    )
    shared = materialize(lookup(memberships, sizes, "basket", "inner"))
    weights = shared.groupBy("item").agg(F.sum("others").alias("weight"))
    node_cols = {
        "node": monotonically_increasing_id(),
        "chunks": ceil(col("weight") / EDGES_PER_ROW),
    }
    items = materialize(weights.withColumns(node_cols))
    item_count, total_weight = items.agg(count("*"), F.sum("weight")).first()
    if not item_count:
        return items.select("item", lit(0.0).alias("score"))

    teleport_prob = (1 - damping) / item_count
    weight, score, residual, direction, inflow = map(
        col, ("weight", "score", "residual", "direction", "inflow")
    )
    matvec = direction - damping * inflow
    with _edge_propagator(shared, items, total_weight) as with_inflow:
        # In an undirected graph, PageRank is roughly proportional to weighted degree.
        guess = teleport_prob + damping * weight / total_weight
        checkpoint = materialize(
            with_inflow(
                items.dropna(subset="item").withColumns(
                    {"score": guess, "direction": guess}
                )
            )
        )
        state, prev_norm = checkpoint.withColumn(
            "residual", teleport_prob - matvec
        ), float("inf")
        for _ in range(MAX_PAGERANK_STEPS):
            norm, max_residual = state.agg(
                F.sum(residual * residual / weight), F.max(F.abs(residual))
            ).first()
            if max_residual <= tolerance * teleport_prob:
                return state.select("item", (score + residual).alias("score"))
            next_state = state.withColumn(
                "direction", residual + norm / prev_norm * direction
            ).drop("inflow")
            checkpoint = materialize(with_inflow(next_state), replacing=checkpoint)
            alpha = norm / checkpoint.agg(F.sum(direction * matvec / weight)).first()[0]
            state = checkpoint.withColumns(
                {
                    "score": score + alpha * direction,
                    "residual": residual - alpha * matvec,
                }
            )
            prev_norm = norm
    raise MartwrightError(f"scores did not settle within {MAX_PAGERANK_STEPS} steps")


@contextmanager
def _edge_propagator(
    shared: DataFrame, items: DataFrame, total_weight: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that splits each node's `direction` across its edges and sums incoming values as `inflow`.

    Edges from small baskets are cached once as chunked adjacency lists, so only the values are shuffled.
    In larger baskets each item receives the basket total minus its own contribution, so no pairs are generated.
    """
    is_small_basket = col("others") <= EDGE_LIST_THRESHOLD
    members = lookup(shared, items.select("item", "node", "chunks"), "item", "inner")
    large_basket_members = materialize(
        members.filter(~is_small_basket).select("basket", "node")
    )
    has_large_baskets = not large_basket_members.isEmpty()
    max_edges = min(total_weight, shared.count() * EDGE_LIST_THRESHOLD)
    num_partitions = max(
        shared.sparkSession.sparkContext.defaultParallelism, max_edges // EDGES_PER_TASK
    )
    adjacency = (
        members.filter(is_small_basket)
        .groupBy("basket")
        .agg(
            collect_list(
                struct("node", pmod(xxhash64("basket"), "chunks").alias("chunk"))
            ).alias("members")
        )
        .select(col("members.node").alias("nodes"), inline("members"))
        .select("node", "chunk", array_remove("nodes", col("node")).alias("ends"))
        .repartition(num_partitions, "node", "chunk")
        .groupBy("node", "chunk")
        .agg(flatten(collect_list("ends")).alias("ends"))
        .persist()
    )

    def with_inflow(nodes: DataFrame) -> DataFrame:
        chunk = explode(sequence(lit(0), col("chunks") - 1)).alias("chunk")
        share = (col("direction") / col("weight")).alias("share")
        contribs = (
            nodes.select("node", chunk, share)
            .repartition(num_partitions, "node", "chunk")
            .hint("shuffle_hash")
        )
        messages = adjacency.join(contribs, ["node", "chunk"]).select(
            explode("ends").alias("node"), "share"
        )
        if has_large_baskets:
            basket_contribs = lookup(
                large_basket_members, nodes.select("node", share), "node", "inner"
            )
            basket_totals = basket_contribs.groupBy("basket").agg(
                F.sum("share").alias("pool")
            )
            joined = lookup(basket_contribs, basket_totals, "basket", "inner")
            messages = messages.union(joined.select("node", col("pool") - col("share")))
        inflows = messages.groupBy("node").agg(F.sum("share").alias("inflow"))
        return nodes.join(inflows, "node", "left").fillna(0.0, ["inflow"])

    try:
        # Spark uses the partitioning of a cached DataFrame only after it has been materialized.
        adjacency.count()
        yield with_inflow
    finally:
        adjacency.unpersist()
