"""Chain traversal and connected components, in a number of iterations logarithmic in graph size."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from lobbycard.operators.joins import lookup_join
from lobbycard.operators.measured import Measured, stash
from lobbycard.session import run_concurrently

# Pointer jumps per iteration. A jump is nearly free with a broadcast join but expensive with a
# shuffle join, where plain pointer doubling needs the fewest shuffles.
_BROADCAST_JUMPS = 6
_SHUFFLED_JUMPS = 2


def _jumps_per_pass(pointers: Measured) -> int:
    return _BROADCAST_JUMPS if pointers.broadcastable else _SHUFFLED_JUMPS


def _follow(
    df: DataFrame, pointers: Measured, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the target of ``node_col`` in ``pointers`` (node, target), or null."""
    lookup_df = pointers.frame.select(
        col("node").alias(node_col), col("target").alias("_to")
    )
    joined = lookup_join(df, pointers.reshape(lookup_df), [node_col], "left")
    return joined.withColumn(output_col, col("_to")).drop("_to")


def _follow_pointers(
    df: DataFrame, pointers: Measured, node_col: str, num_jumps: int
) -> DataFrame:
    """Add ``_trail``, an array of ``node_col`` and the node after each jump, padded with nulls."""
    path_cols = [node_col, *(f"_stop{jump}" for jump in range(num_jumps))]
    for current_col, next_col in zip(path_cols, path_cols[1:]):
        df = _follow(df, pointers, current_col, next_col)
    return df.withColumn("_trail", array(*path_cols))


def walk_chains(start_nodes: DataFrame, edges: DataFrame) -> Measured:
    """Traverse ``edges`` (node, target) from each ``node`` in ``start_nodes``.

    Each node may have at most one outgoing edge. Returns (start, node, hop) for the first visit to
    each reachable node. A traversal stops at a node with no outgoing edge, or before revisiting a
    node. Pointer jumping multiplies the distance covered in each iteration, so even a single chain
    spanning the whole graph is distributed across all tasks.
    """
    pointers = stash(edges.select("node", "target").dropna())
    visited = start_nodes.selectExpr("node AS start", "node", "0L AS hop")
    stride = 1
    while True:
        # Invariant: ``visited`` has all hops below ``stride``; each pointer spans ``stride`` hops.
        factor = _jumps_per_pass(pointers)
        next_visited = (
            _follow_pointers(visited, pointers, "node", factor - 1)
            .select("start", "hop", posexplode("_trail").alias("leg", "node"))
            .filter(col("node").isNotNull())
            .groupBy("start", "node")
            .agg(F.min(col("hop") + col("leg").cast("long") * stride).alias("hop"))
        )
        next_pointers = _follow_pointers(pointers.frame, pointers, "target", factor - 1)
        next_pointers = next_pointers.select(
            "node", element_at("_trail", -1).alias("target")
        ).dropna()
        result, pointers = run_concurrently(
            start_nodes.sparkSession,
            partial(stash, next_visited, last_hop=F.max("hop")),
            partial(stash, next_pointers),
        )
        stride *= factor
        if (
            not result.rows
            or not pointers.rows
            or result.metrics["last_hop"] < stride - 1
        ):
            return result
        visited = result.frame


def _pick_leaders(edges: Measured, seed: int) -> Measured:
    """Map each node to a nearby leader by following minimum-hash neighbors, hashed with ``seed``."""

    def sort_key(node_col: str) -> Column:
        return struct(
            xxhash64(lit(str(seed)), node_col).alias("height"),
            col(node_col).alias("at"),
        )

    endpoints = edges.frame.select(
        explode(array("a", "b")).alias("node"),
        least(sort_key("a"), sort_key("b")).alias("low"),
    )
    parents = edges.derive(
        endpoints.groupBy("node").agg(F.min("low")["at"].alias("target")), growth=2
    )
    leaders = parents.frame
    for _ in range(_jumps_per_pass(parents) // 2):
        leaders = _follow(leaders, parents, "target", "target")
    return stash(leaders.select("node", "target"))


def _run_union_find(edges: DataFrame) -> Measured:
    """Map each node of a small edge set to its component root, using union-find in one task."""

    def compute_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict = {}

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        node_type = None
        for batch in batches:
            node_type = batch["a"].type
            for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
                min_root, max_root = sorted((find_root(a), find_root(b)))
                parent[max_root] = min_root
        if nodes := list(parent):
            columns = [
                pa.array(nodes, node_type),
                pa.array(map(find_root, nodes), node_type),
            ]
            yield pa.record_batch(columns, ["node", "target"])

    return stash(
        edges.coalesce(1).mapInArrow(compute_roots, edges.toDF("node", "target").schema)
    )


def connected_components(
    edges: DataFrame, union_find_threshold: int = 100_000
) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (a, b) with its ``component``.

    A component is identified by one of its nodes. Each iteration contracts every node into a nearby
    leader and keeps only the edges between different leaders. Choosing leaders pseudo-randomly
    removes a constant fraction of the nodes regardless of graph topology (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).

    Overhead would dominate the last ten or so iterations, so once an iteration leaves fewer than
    ``union_find_threshold`` edges, a single union-find step resolves the rest.
    """
    remaining_edges = stash(edges.select("a", "b"))
    leader_mappings: list[Measured] = []
    while not leader_mappings or remaining_edges.rows >= max(union_find_threshold, 1):
        leaders = _pick_leaders(remaining_edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        contracted = _follow(
            _follow(remaining_edges.frame, leaders, "a", "a"), leaders, "b", "b"
        )
        cross_edges = contracted.filter(col("a") != col("b"))
        remaining_edges = stash(
            cross_edges.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )

    # Resolve the last (smallest) mapping first so each iteration's nodes are processed only once.
    components = (
        _run_union_find(remaining_edges.frame)
        if remaining_edges.rows
        else leader_mappings.pop()
    )
    for leaders in reversed(leader_mappings):
        resolved = _follow(leaders.frame, components, "target", "_final")
        components = leaders.derive(
            resolved.select("node", coalesce("_final", "target").alias("target")),
            growth=2,
        )
    return components.frame.withColumnRenamed("target", "component")
