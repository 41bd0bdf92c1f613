"""Link counts and groups for similarity joins, computed without materializing the matching pairs.

Identical rows are deduplicated into one *node*, keyed by a digest, with a ``copies`` count. Each comparison task
emits one ``LINK_RESULTS_SCHEMA`` row per linked node: the number of rows it links to, and one node in its group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from viewmart.operators.graph import connected_components
from viewmart.operators.skew import lookup_join
from viewmart.workspace import materialize

LINK_RESULTS_SCHEMA = "node string, n_links long, joins string"


class LinkTracker:
    """Counts the links found within a task and tracks connected nodes using union-find."""

    def __init__(self, nodes: pa.Array | pa.ChunkedArray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._n_links = np.zeros(len(copies), np.int64)
        self._root = np.arange(len(copies))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Record links between the nodes at indices ``a`` and ``b``. Each link must be added only once."""
        np.add.at(self._n_links, a, self._copies[b])
        np.add.at(self._n_links, b, self._copies[a])
        while (roots_differ := self._root[a] != self._root[b]).any():
            a = self._root[a[roots_differ]]
            b = self._root[b[roots_differ]]
            np.minimum.at(self._root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    def findings(self) -> pa.Table:
        [linked_indices] = np.nonzero(self._n_links)
        nodes = self._nodes.take(linked_indices)
        roots = self._nodes.take(self._root[linked_indices])
        return pa.table(
            {"node": nodes, "n_links": self._n_links[linked_indices], "joins": roots}
        )


def resolve_groups(nodes: DataFrame, link_results: DataFrame) -> DataFrame:
    """Return ``node``, ``n_links`` and ``leader`` for each of ``nodes`` (``node``, ``copies``, ``first`` row id).

    A node's duplicate rows link to each other. ``leader`` is the minimum ``first`` in its connected component.
    """
    link_results = materialize(link_results)
    components = connected_components(
        link_results.select(col("node").alias("a"), col("joins").alias("b"))
    )
    link_counts = link_results.groupBy("node").agg(F.sum("n_links").alias("found"))
    node_components = materialize(
        nodes.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "node",
            "first",
            (coalesce("found", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
    )
    representatives = node_components.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    return materialize(
        lookup_join(node_components, representatives, ["component"]).select(
            "node", "n_links", "leader"
        )
    )
