"""Weighted PageRank, iterated to convergence.

Teleportation is routed through a virtual relay node that has an edge to every other node. This preserves the relative
scores of the real nodes and makes each iteration a plain join and sum that needs no global total from the previous
one. Several iterations can therefore run as one query plan, and scores are materialized and checked for convergence
only between plans.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from farehouse.operators.skew import fits_broadcast, hot_keys, lookup_join
from farehouse.runtime import MaterializedFrame, literal_table, materialize

RELAY_NODE_ID = -(2**63)
ITERATIONS_PER_PLAN = 7


def pagerank(
    edges: MaterializedFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Compute the PageRank ``score`` of each bigint ``node`` in a graph of ``(source, target, weight)`` edges.

    The random walk follows an edge with probability ``damping``. Otherwise, and always from a dangling node, it
    teleports to a random node. Iteration stops when no score's relative change exceeds ``tolerance``.
    ``RELAY_NODE_ID`` is reserved and must not be used as a node id.
    """
    endpoints = edges.frame.selectExpr("source AS node", "weight").union(
        edges.frame.selectExpr("target", "0")
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    )
    if not nodes.rows:
        return nodes.frame.selectExpr("node", "0D AS score")
    transitions = materialize(_build_transitions(edges, nodes, damping)).frame
    hot_sources = (
        []
        if fits_broadcast(transitions, nodes.rows)
        else hot_keys(transitions, ["source"])
    )

    def propagate(ranks: DataFrame) -> DataFrame:
        contributions = lookup_join(
            transitions,
            ranks.withColumnRenamed("node", "source"),
            ["source"],
            table_rows=nodes.rows,
            hot=hot_sources,
        )
        weighted_sums = (
            expr(f"sum(chance * {name}) AS {name}") for name in ranks.columns[1:]
        )
        return contributions.groupBy(col("target").alias("node")).agg(*weighted_sums)

    # `previous` is propagated alongside `score`, one iteration behind, so the convergence check needs no extra join.
    initial_score = expr(
        f"if(node = {RELAY_NODE_ID}L, {2 * (1 - damping) * nodes.rows}D, 1D)"
    )
    ranks = (
        transitions.filter(f"source = {RELAY_NODE_ID}L")
        .selectExpr("target AS node")
        .withColumn("score", initial_score)
    )
    ranks = propagate(ranks).withColumn("previous", initial_score)
    while True:
        for _ in range(ITERATIONS_PER_PLAN):
            ranks = propagate(ranks)
        max_change = expr("max(abs(score - previous) / score)")
        total_score = expr(f"sum(if(node = {RELAY_NODE_ID}L, 0D, score))")
        materialized = materialize(ranks, change=max_change, total=total_score)
        ranks = materialized.frame
        if materialized.metrics["change"] <= tolerance:
            normalized_score = col("score") / materialized.metrics["total"]
            return ranks.filter(f"node != {RELAY_NODE_ID}L").select(
                "node", normalized_score.alias("score")
            )


def _build_transitions(
    edges: MaterializedFrame, nodes: MaterializedFrame, damping: float
) -> DataFrame:
    """Return the transition probability (``chance``) from each ``source`` to each of its ``target`` nodes."""
    weighted_edges = lookup_join(
        edges.frame,
        nodes.frame.toDF("source", "out_weight"),
        ["source"],
        table_rows=nodes.rows,
    )
    edge_transitions = weighted_edges.selectExpr(
        "source", "target", f"{damping}D * weight / out_weight AS chance"
    )
    teleports = nodes.frame.selectExpr(
        f"stack(2, node, {RELAY_NODE_ID}L, if(out_weight > 0, {1 - damping}D, 1D), {RELAY_NODE_ID}L, node, {0.5 / nodes.rows}D)"
    )
    # A self-loop with probability 0.5 keeps scores from oscillating between the relay and dangling nodes.
    self_loop = literal_table(
        edge_transitions.sparkSession,
        dict(edge_transitions.dtypes),
        [(RELAY_NODE_ID, RELAY_NODE_ID, 0.5)],
    )
    return edge_transitions.union(teleports).union(self_loop)
