"""Connected components and multi-source shortest paths for undirected graphs of any size and diameter.

Edges have two string columns, ``a`` and ``b``. In each pass, tasks solve bounded blocks of edges locally and
Spark merges the results, so a long chain takes a few passes instead of one per edge. Every pass is
materialized, so losing an executor only recomputes its part of the current pass.
"""

import heapq
from collections import defaultdict
from itertools import count
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from viewmart.operators.ordering import with_row_index
from viewmart.operators.skew import Lookup, lookup_join
from viewmart.sources.folders import empty_frame
from viewmart.workspace import materialize, ship_package

# Roughly one second of work per task.
BLOCK_EDGES = 50_000

_ENDPOINT_COLUMNS = ("a", "b")
# The first pass uses smaller blocks so that no task receives the entire graph.
_FIRST_PASS_SPLIT = 4


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return the ``component`` of every ``node`` with an edge to another node. A component's ID is a member node."""
    return _order_nodes_by_locality(edges, block_edges).select("node", "component")


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``steps`` for each node reachable from ``sources``.

    Sources are identified by their ``node`` column, or by ``source`` if present. Ties go to the smallest ID.

    Edges are partitioned into blocks once, so that neighbours tend to be co-located. A component within one block
    finishes in the first pass, a path needs another pass only where it crosses a block boundary, and each pass
    processes only the blocks with updated labels to propagate.
    """
    source_id = F.min("source" if "source" in sources.columns else "node")
    labels = materialize(
        sources.groupBy("node").agg(lit(0).alias("steps"), source_id.alias("source"))
    )
    edges = materialize(
        edges.select(*_ENDPOINT_COLUMNS).where(col("a") != col("b")).distinct()
    )
    positioned_edges = lookup_join(
        edges,
        _order_nodes_by_locality(edges, block_edges).withColumnRenamed("node", "a"),
        ["a"],
    )
    blocks = _in_blocks(positioned_edges, block_edges)
    block_nodes = materialize(
        blocks.select(
            explode(array(*_ENDPOINT_COLUMNS)).alias("node"), "block"
        ).distinct()
    )

    frontier = labels.select("node", lit(-1).alias("finder"))
    while True:
        reached = lookup_join(block_nodes, frontier, ["node"]).where(
            col("block") != col("finder")
        )
        active_blocks = materialize(reached.select("block").distinct())
        if active_blocks.isEmpty():
            return labels
        active_lookup = Lookup(active_blocks, ["block"])
        known = lookup_join(
            active_lookup.join(block_nodes, "left_semi"), labels, ["node"]
        )
        improved_labels = _shorter_paths(active_lookup.join(blocks, "left_semi"), known)
        labels = materialize(
            _min_per_node(
                labels.unionByName(improved_labels.drop("finder")), "steps", "source"
            )
        )
        frontier = improved_labels.select("node", "finder")


def _order_nodes_by_locality(edges: DataFrame, block_edges: int) -> DataFrame:
    """Return each connected ``node``, its ``component``, and a sort key, ``place``, that keeps neighbours close.

    The sort key lists the traversal positions of the node and its ancestors, from the last pass to the first.
    """
    passes = _contract_graph(edges, block_edges)
    if not passes:
        return empty_frame(
            edges.sparkSession, "node string, component string, place array<bigint>"
        )
    # Compose the merges in reverse order because the last ones are the smallest.
    node_positions = passes.pop().withColumnRenamed("parent", "component")
    for merges in reversed(passes):
        joined = lookup_join(
            merges,
            node_positions.toDF("parent", "component", "later_place"),
            ["parent"],
            "left",
        )
        sort_key = concat(coalesce("later_place", array()), "place")
        updated_columns = {
            "component": coalesce("component", "parent"),
            "place": sort_key,
        }
        node_positions = materialize(
            joined.withColumns(updated_columns).select("node", "component", "place")
        )
    return node_positions


def _contract_graph(edges: DataFrame, block_edges: int) -> list[DataFrame]:
    """Contract edges until none remain, and return each pass's ``node``, ``parent`` and ``place``.

    Each pass gives every node a new hash priority (``lot``) and merges it into the node with the smallest hash
    reachable within one of its blocks. This is expected to remove a constant fraction of nodes, even in a chain.
    """
    ship_package(edges.sparkSession)
    passes = []
    for seed in count():
        non_loop_edges = edges.where(col("a") != col("b"))
        edges = materialize(
            non_loop_edges.select(
                least(*_ENDPOINT_COLUMNS).alias("a"),
                greatest(*_ENDPOINT_COLUMNS).alias("b"),
            ).distinct()
        )
        n_blocks = ceil(edges.count() / block_edges) * (
            1 if passes else _FIRST_PASS_SPLIT
        )
        if n_blocks == 0:
            return passes
        candidate_parents = (
            edges.withColumns(
                {
                    f"lot_{endpoint}": xxhash64(lit(seed), endpoint)
                    for endpoint in _ENDPOINT_COLUMNS
                }
            )
            .groupBy(pmod(xxhash64("lot_a", "lot_b"), lit(n_blocks)))
            .applyInPandas(
                _find_block_components,
                "node string, lot bigint, parent string, place bigint",
            )
        )
        parents = _min_per_node(candidate_parents, "lot", "parent", "place")
        merges = materialize(
            parents.select("node", "parent", array("place").alias("place"))
        )
        passes.append(merges)
        edges = (
            _join_endpoint_attributes(edges, merges.drop("place"))
            .select("parent_a", "parent_b")
            .toDF(*_ENDPOINT_COLUMNS)
        )


def _join_endpoint_attributes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the attributes in ``nodes`` to both endpoints of each edge, suffixed with ``_a`` and ``_b``."""
    lookup = Lookup(nodes, ["node"])
    for endpoint in _ENDPOINT_COLUMNS:
        renames = {name: f"{name}_{endpoint}" for name in nodes.columns} | {
            "node": endpoint
        }
        edges = lookup.join(
            edges.withColumnRenamed(endpoint, "node"), "left"
        ).withColumnsRenamed(renames)
        if not lookup.is_broadcast:
            edges = materialize(edges)
    return edges


def _shorter_paths(blocks: DataFrame, known: DataFrame) -> DataFrame:
    """Return the best label for each node whose label improved, with the block that found it as ``finder``."""
    cogrouped = (
        blocks.toDF(*blocks.columns)
        .groupBy("block")
        .cogroup(known.toDF(*known.columns).groupBy("block"))
    )
    improved_labels = cogrouped.applyInPandas(
        _propagate_block_labels, "node string, steps int, source string, finder bigint"
    )
    return materialize(_min_per_node(improved_labels, "steps", "source", "finder"))


def _min_per_node(df: DataFrame, *columns: str) -> DataFrame:
    return (
        df.groupBy("node")
        .agg(F.min(struct(*columns)).alias("least"))
        .select("node", "least.*")
    )


def _in_blocks(edges: DataFrame, block_edges: int) -> DataFrame:
    """Partition edges into blocks in ``place`` order, keeping each last-pass supernode together if it fits in one."""
    indexed = with_row_index(
        edges, ["component", "place", *_ENDPOINT_COLUMNS]
    ).withColumn("place", col("place")[0])
    group_start = when(F.count("*") <= block_edges, F.min("position")).alias("start")
    joined = lookup_join(
        indexed,
        indexed.groupBy("component", "place").agg(group_start),
        ["component", "place"],
    )
    return materialize(
        joined.select(
            *_ENDPOINT_COLUMNS,
            floor(coalesce("start", "position") / block_edges).alias("block"),
        )
    )


def _find_block_components(edges: pd.DataFrame) -> pd.DataFrame:
    """Find a block's components by depth-first search. The node with the smallest hash in each is its parent."""
    neighbours = _build_adjacency_list(edges)
    visited = {}
    node_priorities = {
        pair
        for endpoint in _ENDPOINT_COLUMNS
        for pair in zip(edges[f"lot_{endpoint}"], edges[endpoint], strict=True)
    }
    for priority, parent in sorted(node_priorities):
        stack = [parent]
        while stack:
            node = stack.pop()
            if node not in visited:
                visited[node] = (node, priority, parent, len(visited))
                stack += neighbours[node]
    return pd.DataFrame(visited.values(), columns=["node", "lot", "parent", "place"])


def _propagate_block_labels(edges: pd.DataFrame, labels: pd.DataFrame) -> pd.DataFrame:
    """Propagate ``(steps, source)`` labels within a block using Dijkstra's algorithm and return the improved ones."""
    neighbours = _build_adjacency_list(edges)
    known = {
        node: (steps, source)
        for node, steps, source in labels[["node", "steps", "source"]].itertuples(False)
    }
    queue = sorted((steps, source, node) for node, (steps, source) in known.items())
    visited = {}
    while queue:
        steps, source, node = heapq.heappop(queue)
        if node in visited:
            continue
        visited[node] = (steps, source)
        for neighbour in neighbours[node]:
            if neighbour not in visited:
                heapq.heappush(queue, (steps + 1, source, neighbour))
    improved_labels = [
        (node, *label) for node, label in visited.items() if label != known.get(node)
    ]
    return pd.DataFrame(improved_labels, columns=["node", "steps", "source"]).assign(
        finder=edges["block"].iloc[0]
    )


def _build_adjacency_list(edges: pd.DataFrame) -> dict[str, list[str]]:
    neighbours = defaultdict(list)
    for a, b in zip(edges["a"], edges["b"], strict=True):
        neighbours[a].append(b)
        neighbours[b].append(a)
    return neighbours
