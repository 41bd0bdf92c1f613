"""Exact k-nearest-neighbour search for low-dimensional points, without an all-pairs comparison.

A k-d tree built from a bounded sample partitions the space into cells with roughly equal point counts. A point's
neighbours within its own cell give an upper bound on its search radius, and only cells that intersect that
radius are searched. When the data outgrows the sample, Spark splits oversized cells into chunks and each task
builds a local k-d tree over its chunk, so task size and work per point stay bounded.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from viewmart.operators.skew import Lookup, get_shuffle_partitions
from viewmart.workspace import materialize, ship_package

CELL_POINTS = 512
MAX_SAMPLE_POINTS = 2_000_000
# Maximum number of points from one cell held by a single task.
PIECE_POINTS = 200_000

_SAMPLE_POINTS_PER_CELL = 32
_DISTANCE_BATCH_SIZE = 50_000
_LEAF = -1


@dataclass(frozen=True)
class _Cells:
    """Array-backed k-d tree. Coordinates <= a node's ``limit`` go to child ``lower``, the rest to ``lower + 1``."""

    axis: np.ndarray
    limit: np.ndarray
    lower: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, leaf_size: int) -> "_Cells":
        """Build a tree by median splits on the widest axis until each leaf has at most ``leaf_size`` points."""
        queue, nodes = deque([sample]), []
        while queue:
            points = queue.popleft()
            if len(points) <= leaf_size or not np.ptp(points, axis=0).any():
                nodes.append((0, 0.0, _LEAF))
                continue
            axis = np.ptp(points, axis=0).argmax()
            values = points[:, axis]
            split_value = min(np.median(values), values[values < values.max()].max())
            nodes.append((axis, split_value, len(nodes) + 1 + len(queue)))
            queue += [points[values <= split_value], points[values > split_value]]
        return cls(*map(np.array, zip(*nodes, strict=True)))

    def near(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return point indices paired with the cells within their radius. Radius 0 gives a point's own cell."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        while (is_internal := self.lower[nodes] != _LEAF).any():
            offset = points[rows, self.axis[nodes]] - self.limit[nodes]
            go_left = is_internal & (offset <= radii[rows])
            go_right = is_internal & (offset > -radii[rows])
            rows = np.concatenate([rows[~is_internal], rows[go_left], rows[go_right]])
            nodes = np.concatenate(
                [
                    nodes[~is_internal],
                    self.lower[nodes[go_left]],
                    self.lower[nodes[go_right]] + 1,
                ]
            )
        return rows, nodes


def find_nearest_neighbours(
    points_df: DataFrame, k: int, cell_points: int = CELL_POINTS
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each row of ``point`` (distinct arrays of doubles) and ``payload``.

    Returns ``point`` and ``nearest``, an array of ``(distance, payload)`` that starts with the row itself.
    """
    spark = points_df.sparkSession
    ship_package(spark)
    points_df = materialize(points_df.select("point", "payload"))
    fraction = min(
        1.0,
        _SAMPLE_POINTS_PER_CELL / cell_points,
        MAX_SAMPLE_POINTS / max(points_df.count(), 1),
    )
    sample = _coordinates(points_df.select("point").sample(fraction, seed=0).toArrow())
    broadcast_tree = spark.sparkContext.broadcast(
        _Cells.around(sample, min(cell_points, _SAMPLE_POINTS_PER_CELL))
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the ID of the cell that contains each point."""
        for batch in batches:
            rows, cell_ids = broadcast_tree.value.near(
                _coordinates(batch), np.zeros(len(batch))
            )
            yield batch.take(rows).append_column("cell", pa.array(cell_ids))

    def find_candidate_cells(chunk: pa.Table) -> pa.Table:
        """Pair each point with every cell that could contain one of its nearest neighbours."""
        pts = _coordinates(chunk)
        radii = (
            _search_cells(pts, pts, k, cell_points)[1].max(axis=1)
            if len(pts) >= k
            else np.full(len(pts), np.inf)
        )
        rows, cell_ids = broadcast_tree.value.near(pts, radii)
        return pa.table({"cell": cell_ids, "point": chunk["point"].take(rows)})

    def search_chunk(queries: pa.Table, chunk: pa.Table) -> pa.Table:
        """Return each query point's ``k`` nearest neighbours within one chunk of a cell."""
        indices, distances = _search_cells(
            _coordinates(queries), _coordinates(chunk), k, cell_points
        )
        return pa.table(
            {
                "point": queries["point"].take(
                    np.repeat(np.arange(len(indices)), indices.shape[1])
                ),
                "distance": distances.ravel(),
                "payload": chunk["payload"].take(indices.ravel()),
            }
        )

    # Each row is expensive to process, so fix the partition count to stop AQE from coalescing by data size.
    n_partitions = get_shuffle_partitions(spark)
    point_ddl = "point array<double>"
    payload_ddl = f"payload {dict(points_df.dtypes)['payload']}"
    assigned_df = materialize(
        points_df.mapInArrow(assign_cells, f"{point_ddl}, {payload_ddl}, cell bigint")
    )
    chunk_counts_df = assigned_df.groupBy("cell").agg(
        ceil(count("*") / PIECE_POINTS).alias("pieces")
    )
    chunk_lookup = Lookup(materialize(chunk_counts_df), ["cell"])
    chunked_df = chunk_lookup.join(assigned_df).withColumn(
        "piece", pmod(xxhash64("point"), "pieces")
    )
    chunks = chunked_df.repartition(n_partitions, "cell", "piece").groupBy(
        "cell", "piece"
    )
    query_df = materialize(
        chunks.applyInArrow(find_candidate_cells, f"cell bigint, {point_ddl}")
    )
    chunk_ids = explode(sequence(lit(0), col("pieces") - 1))
    query_df = (
        chunk_lookup.join(query_df)
        .select("point", "cell", chunk_ids)
        .toDF("point", "visited", "visited_piece")
    )
    query_groups = query_df.repartition(
        n_partitions, "visited", "visited_piece"
    ).groupBy("visited", "visited_piece")
    pairs_df = query_groups.cogroup(chunks).applyInArrow(
        search_chunk, f"{point_ddl}, distance double, {payload_ddl}"
    )
    sorted_neighbours = sort_array(collect_list(struct("distance", "payload")))
    return pairs_df.groupBy("point").agg(
        F.slice(sorted_neighbours, 1, k).alias("nearest")
    )


def _coordinates(batch: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.table(batch)["point"].combine_chunks().flatten().to_numpy()
    return values.reshape(len(batch), -1) if len(batch) else np.empty((0, 0))


def _search_cells(
    queries: np.ndarray, points: np.ndarray, k: int, cell_points: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run ``_brute_force_knn`` over a local k-d tree: each query's own cell first, then cells within its radius."""
    k = min(k, len(points))
    indices = np.zeros((len(queries), k), dtype=np.int64)
    distances = np.full((len(queries), k), np.inf)
    tree = _Cells.around(points, 2 * cell_points)
    point_ids_by_cell = dict(_group_by_cell(*tree.near(points, np.zeros(len(points)))))

    def update_neighbours(rows: np.ndarray, cell_ids: np.ndarray) -> None:
        for cell, query_ids in _group_by_cell(rows, cell_ids):
            point_ids, dists = _brute_force_knn(
                queries[query_ids], points[point_ids_by_cell[cell]], k
            )
            point_ids = np.hstack(
                [indices[query_ids], point_ids_by_cell[cell][point_ids]]
            )
            dists = np.hstack([distances[query_ids], dists])
            top_k = np.argpartition(dists, k - 1, axis=1)[:, :k]
            indices[query_ids], distances[query_ids] = (
                np.take_along_axis(arr, top_k, 1) for arr in (point_ids, dists)
            )

    if k:
        rows, own_cell_ids = tree.near(queries, np.zeros(len(queries)))
        update_neighbours(rows, own_cell_ids)
        own_cell_ids = own_cell_ids[np.argsort(rows)]
        rows, cell_ids = tree.near(queries, distances.max(axis=1))
        update_neighbours(
            rows[cell_ids != own_cell_ids[rows]],
            cell_ids[cell_ids != own_cell_ids[rows]],
        )
    return indices, distances


def _group_by_cell(
    rows: np.ndarray, cell_ids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(cell_ids)
    unique_cell_ids, offsets = np.unique(cell_ids[order], return_index=True)
    return zip(
        unique_cell_ids.tolist(), np.split(rows[order], offsets)[1:], strict=True
    )


def _brute_force_knn(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest ``points``, unsorted."""
    k = min(k, len(points))
    indices = np.empty((len(queries), k), dtype=np.int64)
    distances = np.empty((len(queries), k))
    batch_size = max(1, _DISTANCE_BATCH_SIZE // max(len(points), 1))
    for start in range(0, len(queries) if k else 0, batch_size):
        batch = slice(start, start + batch_size)
        squared_distances = sum(
            (queries[batch, [axis]] - points[:, axis]) ** 2
            for axis in range(points.shape[1])
        )
        indices[batch] = np.argpartition(squared_distances, k - 1, axis=1)[:, :k]
        distances[batch] = np.sqrt(
            np.take_along_axis(squared_distances, indices[batch], axis=1)
        )
    return indices, distances
