"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration assigns every node a leader: the first node, in a pseudo-random order, that it is connected to within any
one task's chunk of edges. The graph is then contracted onto the leaders. It shrinks by a constant factor regardless of
its topology, and much faster once a single chunk covers a large fraction of the edges.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from farehouse.operators.skew import lookup_join, find_stored_hot_keys
from farehouse.runtime import MaterializedFrame, materialize, ship_package
from farehouse.session import limit


def connected_components(edges_df: DataFrame, iteration: int = 0) -> MaterializedFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative of its ``component``, ignoring self-loops."""
    edges = materialize(
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if not edges.rows:
        return MaterializedFrame(edges.frame.toDF("node", "component"), 0)

    leaders = materialize(_elect_leaders(edges, iteration))
    joined_df = edges.frame
    for endpoint in "ab":
        joined_df = lookup_join(
            joined_df,
            leaders.frame.toDF(endpoint, f"{endpoint}_leader"),
            [endpoint],
            hot=find_stored_hot_keys(edges, [endpoint]),
        )
    labels = connected_components(
        joined_df.selectExpr("a_leader AS a", "b_leader AS b"), iteration + 1
    )
    if not labels.rows:
        return MaterializedFrame(leaders.frame.toDF("node", "component"), leaders.rows)
    leader_labels_df = labels.frame.toDF("leader", "component")
    labelled_df = lookup_join(
        leaders.frame,
        leader_labels_df,
        ["leader"],
        hot=find_stored_hot_keys(leaders, ["leader"]),
    )
    return materialize(
        labelled_df.selectExpr("node", "coalesce(component, leader) AS component")
    )


def min_component_labels(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes ``0 .. num_nodes - 1`` with the smallest node in their component, given edges ``(a[i], b[i])``."""
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    return parent


def _elect_leaders(edges: MaterializedFrame, seed: int) -> DataFrame:
    spark = edges.frame.sparkSession
    node_type = edges.frame.dtypes[0][1]
    share = limit(spark, "taskEdges")
    ship_package(spark)
    ranked_df = edges.frame.selectExpr(
        "a", "b", f"xxhash64({seed}, a) AS a_rank", f"xxhash64({seed}, b) AS b_rank"
    )
    coalesced_df = ranked_df.coalesce(-(-edges.rows // share))
    proposals_df = coalesced_df.mapInArrow(
        partial(_propose_leaders, share=share), f"node {node_type}, leader {node_type}"
    )
    return proposals_df.groupBy("node").agg(
        expr(f"min_by(leader, xxhash64({seed}, leader)) AS leader")
    )


def _propose_leaders(
    batches: Iterator[pa.RecordBatch], share: int
) -> Iterator[pa.RecordBatch]:
    for edges in _rebatch(batches, share):
        endpoints = pa.concat_arrays([edges["a"], edges["b"]])
        rank_order = np.argsort(np.concatenate([edges["a_rank"], edges["b_rank"]]))
        # Dictionary-encode the nodes in rank order, so that the smallest ID in each component is its leader.
        nodes = endpoints.take(rank_order).dictionary_encode()
        node_ids = np.empty(len(endpoints), np.int64)
        node_ids[rank_order] = nodes.indices
        leader_ids = min_component_labels(*np.split(node_ids, 2), len(nodes.dictionary))
        yield pa.record_batch(
            {"node": nodes.dictionary, "leader": nodes.dictionary.take(leader_ids)}
        )


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= batch_size:
            combined = pa.concat_batches(buffer)
            yield combined.slice(0, batch_size)
            buffer = [combined.slice(batch_size)]
    if sum(map(len, buffer)):
        yield pa.concat_batches(buffer)
