"""Graph algorithms built on joins and aggregations. Nodes are integers; edges have a ``source`` and a ``target``."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from loanshelf.operators.frames import spread
from loanshelf.operators.joins import skew_safe_join
from loanshelf.operators.parallel import map_concurrently
from loanshelf.sources.scratch import checkpoint, materialize

# Broadcast up to this many scores (16 bytes each) to avoid shuffling the edges.
_MAX_BROADCAST_NODES = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the lowest node id in it.

    The graph is contracted until no edges remain: every node merges into whichever of its neighbours, or itself, has
    the lowest hash. Reseeding the hash each iteration eliminates a constant fraction of the nodes, so even a long chain
    takes a logarithmic number of iterations, each on a smaller graph. See Bögeholz, Brand and Todor, "In-database
    connected component analysis" (2020).
    """
    merges = []
    edges = materialize(_distinct_non_loop_edges(add_reverse_edges(edges)))
    for iteration in count():
        merges.append(materialize(_choose_merge_targets(edges, iteration)))
        edges = materialize(
            _distinct_non_loop_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "source", merges[-1]), "target", merges[-1]
                )
            )
        )
        if edges.isEmpty():
            break

    roots = merges.pop()
    while merges:
        roots = _relabel_nodes(merges.pop(), "merged_into", roots)
    roots = materialize(roots)
    component_ids = roots.groupBy("merged_into").agg(F.min("node").alias("component"))
    return skew_safe_join(roots, component_ids, "merged_into").select(
        "node", "component"
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving any other columns."""
    reverse_edge = struct(col("target").alias("source"), col("source").alias("target"))
    other_columns = edges.drop("source", "target").columns
    return edges.select(
        inline(array(struct("source", "target"), reverse_edge)), *other_columns
    )


def _distinct_non_loop_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("source") != col("target")).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    neighbours = edges.groupBy(col("source").alias("node")).agg(
        min_by("target", hash_node("target")).alias("best")
    )
    merged_into = when(hash_node("best") < hash_node("node"), col("best")).otherwise(
        col("node")
    )
    return neighbours.select("node", merged_into.alias("merged_into"))


def _relabel_nodes(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, leaving nodes without one unchanged."""
    joined = skew_safe_join(
        rows,
        merges.select(col("node").alias(column), col("merged_into").alias("_new")),
        column,
    )
    return joined.withColumn(column, coalesce("_new", column)).drop("_new")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int,
    damping: float = 0.85,
    max_broadcast_nodes: int = _MAX_BROADCAST_NODES,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` over a fixed number of iterations. Edges need a ``weight``.

    Scores always sum to 1, so the mass not propagated along edges (random jumps and the scores of dangling nodes) can
    be derived from a single total and distributed evenly across nodes. Only that total is collected to the driver.
    """
    nodes, edges = map_concurrently(nodes.sparkSession, materialize, [nodes, edges])
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    nodes = materialize(
        nodes.join(out_weights, "node", "left").withColumn("received", lit(0.0))
    )
    node_count = max(nodes.count(), 1)
    can_broadcast = node_count <= max_broadcast_nodes
    if not can_broadcast:
        # Partition the edges once to avoid reshuffling them. Lost blocks are recomputed from the materialized table.
        edges = spread(edges, "source").sortWithinPartitions("source").persist()

    scores = nodes.withColumn("score", lit(1 / node_count))
    for _ in range(iterations):
        rates = scores.select(
            col("node").alias("source"),
            (damping * col("score") / col("outgoing")).alias("rate"),
        )
        contributions = edges.join(
            broadcast(rates) if can_broadcast else rates, "source"
        ).select(
            col("target").alias("node"), (col("rate") * col("weight")).alias("received")
        )
        totals = checkpoint(
            nodes.unionByName(contributions, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.max("outgoing").alias("outgoing"), F.sum("received").alias("received")
            )
        )
        residual_mass = 1 - (totals.agg(F.sum("received")).first()[0] or 0)
        scores = totals.withColumn(
            "score", col("received") + residual_mass / node_count
        )
    edges.unpersist()
    return scores.select("node", "score")
