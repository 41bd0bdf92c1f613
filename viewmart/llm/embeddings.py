"""Near-duplicate vector detection using an epsilon grid order join (Böhm et al., 2001).

Unit vectors meet a cosine threshold when they are within a distance *epsilon*. They are projected onto their
leading principal axes, which never increases a distance, and sorted by cell in a grid of width epsilon. Intervals
of this order are then joined recursively: Spark splits them into block pairs, and tasks split those into leaves of
a few hundred vectors. A pair of intervals is pruned as soon as their bounding boxes are more than epsilon apart. In
the remaining leaves, only vectors with a neighbour in the projected space are compared in full.

The result is always exact. Pruning effectiveness depends on the data: if no axis spreads the vectors over several
epsilons, most blocks are compared, but task sizes remain balanced and bounded.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    exists,
    explode,
    expr,
    first,
    floor,
    forall,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from viewmart.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    combine_chunks,
)
from viewmart.llm.links import LINK_RESULTS_SCHEMA, LinkTracker, resolve_groups
from viewmart.operators.ordering import with_row_index
from viewmart.operators.skew import lookup_join, get_shuffle_partitions
from viewmart.workspace import materialize, ship_package

# Each task joins two blocks of at most this many vectors and components, multiplying two leaves at a time.
BLOCK_VECTORS = 16_384
BLOCK_COMPONENTS = 1 << 22
LEAF_VECTORS = 512
# Fan-out: Spark splits each interval of blocks into this many subintervals per level.
INTERVAL_SPLIT = 8

# Well above the float32 rounding error of a squared distance. Widens the search radius to keep pruning conservative.
_TOLERANCE = 1e-4


def embedding_groups(
    embeddings: DataFrame, threshold: float = 0.95, n_axes: int = 24
) -> DataFrame:
    """Link all rows (``vec_id``, ``embedding``) whose double-precision cosine similarity is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the minimum
    id in its connected component) and ``kept`` (whether ``vec_id`` equals ``component_id``).

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked; nor are
    vectors of different dimensions. Duplicate rows link to each other. A null id is used as ``component_id``
    only if the group has no other id. Extra columns are ignored.
    """
    if not -1 <= threshold < 1:
        raise ValueError("threshold must be at least -1 and below 1")
    ship_package(embeddings.sparkSession)
    hashed_df = embeddings.select(
        col("vec_id").cast("long"),
        "embedding",
        _vector_digest(col("embedding")).alias("node"),
    )
    valid_df = hashed_df.filter(col("node").isNotNull())
    nodes = materialize(
        valid_df.groupBy("node").agg(
            count("*").alias("copies"),
            F.min("vec_id").alias("first"),
            first("embedding").alias("embedding"),
        )
    )
    link_results = GridJoin(threshold, _compute_principal_axes(nodes, n_axes)).findings(
        nodes
    )

    linked_df = lookup_join(
        valid_df.drop("embedding"), resolve_groups(nodes, link_results), ["node"]
    )
    singletons_df = hashed_df.filter(col("node").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    groups = linked_df.select(
        "vec_id", "n_links", col("leader").alias("component_id")
    ).union(singletons_df)
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _vector_digest(vector: Column) -> Column:
    """Return a 128-bit digest for a finite, non-zero vector, and null otherwise."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    digest = concat_ws("/", F.hex(xxhash64(vector)), F.hex(xxhash64(lit(1), vector)))
    return when(is_finite & exists(vector, lambda x: x != 0), digest)


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray, n_dims: int | None = None
) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to ``n_dims`` (default: the largest dimension)."""
    values, lengths = flatten_lists(vectors)
    starts = lengths_to_offsets(lengths)[:-1]
    rows = lengths_to_segment_ids(lengths)
    columns = concat_ranges(0, lengths)
    values = values.astype(np.float64)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    values = np.ldexp(
        values, -np.frexp(np.maximum.reduceat(np.abs(values), starts))[1][rows]
    )
    values /= np.sqrt(np.add.reduceat(values**2, starts))[rows]
    matrix = np.zeros((len(lengths), n_dims or lengths.max()))
    in_bounds = columns < matrix.shape[1]
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def _compute_principal_axes(nodes: DataFrame, n_axes: int) -> np.ndarray:
    """Return the leading principal axes of the normalized vectors as columns, using the most common dimension."""
    most_common = (
        nodes.groupBy(size("embedding").alias("width"))
        .count()
        .orderBy(desc("count"), "width")
        .first()
    )
    if most_common is None:
        return np.eye(1)
    n_dims = most_common.width

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            points = np.column_stack(
                [_normalize_vectors(batch["embedding"], n_dims), np.ones(len(batch))]
            )
            sums += points.T @ points
        yield pa.record_batch({"entry": np.arange(sums.size), "total": sums.ravel()})

    partial_sums = nodes.select("embedding").mapInArrow(
        accumulate_moments, "entry long, total double"
    )
    totals = (
        partial_sums.groupBy("entry")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("entry")["total"]
    )
    moments = totals.to_numpy().reshape(n_dims + 1, -1) / totals[-1].as_py()
    _, axes = np.linalg.eigh(
        moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    )
    return axes[:, ::-1][:, :n_axes].copy()


@dataclass(frozen=True)
class GridJoin:
    """Similarity self-join at a cosine ``threshold``, using a grid along orthonormal ``axes``."""

    threshold: float
    axes: np.ndarray

    def findings(self, nodes: DataFrame) -> DataFrame:
        """Find the links among ``nodes`` and return them as ``LINK_RESULTS_SCHEMA`` rows."""
        project = arrow_udf(
            lambda vectors: self._coordinate_lists(vectors), "array<double>"
        )
        points = materialize(
            nodes.select(
                "node", "copies", "embedding", project("embedding").alias("at")
            )
        )
        cell = transform("at", lambda x: floor(x / sqrt(self._reach)))
        n_points = points.count()
        max_block_size = min(BLOCK_VECTORS, ceil(BLOCK_COMPONENTS / len(self.axes)))
        n_blocks = INTERVAL_SPLIT * ceil(n_points / (INTERVAL_SPLIT * max_block_size))
        block_id = expr(f"position * {n_blocks} div {max(n_points, 1)}")
        points = with_row_index(points, [cell, "node"]).withColumn("block", block_id)

        boxes = materialize(
            self._boxes(points.withColumns({"low": col("at"), "high": col("at")}), 1)
        )
        pairs = self.near_blocks(boxes, n_blocks)
        blocks = points.groupBy("block").agg(
            collect_list(struct("position", "node", "copies", "embedding")).alias(
                "points"
            )
        )
        exploded_pairs = pairs.withColumn(
            "block", explode(array_distinct(array("a", "b")))
        )
        # Cost depends on the number of pairs, not their size in bytes, so set the partition count explicitly.
        tiles = blocks.join(exploded_pairs, "block").repartition(
            get_shuffle_partitions(nodes.sparkSession), "a", "b"
        )
        return tiles.groupBy("a", "b").applyInArrow(
            lambda tile: self._join_blocks(tile), LINK_RESULTS_SCHEMA
        )

    @property
    def _reach(self) -> float:
        """Epsilon squared, including the rounding tolerance."""
        return 2 - 2 * self.threshold + _TOLERANCE

    def _coordinates(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Project onto the axes, prepending a coordinate that puts vectors of different dimensions beyond epsilon."""
        lengths = combine_chunks(vectors).value_lengths().to_numpy()
        batches = (
            vectors[start : start + LEAF_VECTORS]
            for start in range(0, len(vectors), LEAF_VECTORS)
        )
        projected = np.concatenate(
            [_normalize_vectors(batch, len(self.axes)) @ self.axes for batch in batches]
        )
        return np.column_stack([3.0 * lengths, projected])

    def _coordinate_lists(self, vectors: pa.Array) -> pa.Array:
        coords = self._coordinates(vectors)
        return to_list_array(coords.ravel(), np.full(len(coords), coords.shape[1]))

    def _boxes(self, child_boxes: DataFrame, n_blocks: int) -> DataFrame:
        """Compute the bounding box of each interval of ``n_blocks`` blocks, with the interval index as ``block``."""
        dimensions = range(self.axes.shape[1] + 1)
        return child_boxes.groupBy(expr(f"block div {n_blocks}").alias("block")).agg(
            array(*[F.min(col("low")[i]) for i in dimensions]).alias("low"),
            array(*[F.max(col("high")[i]) for i in dimensions]).alias("high"),
        )

    def near_blocks(self, boxes: DataFrame, n_blocks: int) -> DataFrame:
        """Search top-down for the block pairs ``a <= b`` whose bounding boxes are within epsilon."""
        span = INTERVAL_SPLIT
        while span < n_blocks:
            span *= INTERVAL_SPLIT
        bounds = arrays_zip("low_a", "high_a", "low_b", "high_b")
        gaps = transform(
            bounds, lambda x: greatest(x.low_a - x.high_b, x.low_b - x.high_a, lit(0.0))
        )
        within_epsilon = (
            aggregate(gaps, lit(0.0), lambda acc, gap: acc + gap * gap) <= self._reach
        )

        pairs = boxes.sparkSession.range(1).select(
            col("id").alias("a"), col("id").alias("b")
        )
        while span > 1:
            span //= INTERVAL_SPLIT
            intervals = self._boxes(boxes, span)
            for side in ("a", "b"):
                first_child = col(side) * INTERVAL_SPLIT
                pairs = pairs.withColumn(
                    side,
                    explode(sequence(first_child, first_child + INTERVAL_SPLIT - 1)),
                )
                pairs = pairs.join(
                    intervals.toDF(side, f"low_{side}", f"high_{side}"), side
                )
            pairs = pairs.filter((col("a") <= col("b")) & within_epsilon).select(
                "a", "b"
            )
        return pairs

    def _join_blocks(self, tile: pa.Table) -> pa.Table:
        """Join a block with itself, or two blocks with each other."""
        tile = tile.sort_by("block")
        points = pa.Table.from_struct_array(
            combine_chunks(tile["points"]).flatten()
        ).sort_by("position")
        vectors = combine_chunks(points["embedding"])
        coords = self._coordinates(vectors)
        tracker = LinkTracker(points["node"], points["copies"].to_numpy())

        first_block = range(len(tile["points"][0]))
        for left, right in self.candidates(
            coords,
            first_block,
            first_block if len(tile) == 1 else range(first_block.stop, len(points)),
        ):
            left_vectors, right_vectors = np.split(
                _normalize_vectors(vectors.take(np.append(left, right))), [len(left)]
            )
            rows, columns = np.divmod(
                np.flatnonzero(left_vectors @ right_vectors.T >= self.threshold),
                len(right),
            )
            a, b = left[rows], right[columns]
            is_link = (a < b) & (coords[a, 0] == coords[b, 0])
            tracker.add(a[is_link], b[is_link])
        return tracker.findings()

    def candidates(
        self, coords: np.ndarray, left: range, right: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each candidate leaf pair, yield the indices of points within epsilon of a point in the other leaf."""
        # With these two extra columns, the dot product of two rows is their squared distance.
        projected = coords[:, 1:]
        squared_norms = (coords[:, 1:] ** 2).sum(axis=1)
        ones = np.ones(len(coords))
        left_matrix = np.column_stack([projected, squared_norms, ones]).astype(
            np.float32
        )
        right_matrix = np.column_stack([-2 * projected, ones, squared_norms]).astype(
            np.float32
        )
        for a, b in self._near_leaves(coords, left, right):
            squared_distances = (
                left_matrix[a.start : a.stop] @ right_matrix[b.start : b.stop].T
            )
            if squared_distances.min() <= self._reach:
                within_epsilon = squared_distances <= self._reach
                yield a.start + np.flatnonzero(
                    within_epsilon.any(axis=1)
                ), b.start + np.flatnonzero(within_epsilon.any(axis=0))

    def _near_leaves(
        self, coords: np.ndarray, left: range, right: range
    ) -> Iterator[tuple[range, range]]:
        """Yield leaf pairs whose bounding boxes are within epsilon by repeatedly bisecting the longer interval."""

        @cache
        def get_bounding_box(interval: range) -> tuple[np.ndarray, np.ndarray]:
            points = coords[interval.start : interval.stop]
            return points.min(axis=0), points.max(axis=0)

        stack = [(left, right)]
        while stack:
            a, b = stack.pop()
            (low_a, high_a), (low_b, high_b) = get_bounding_box(a), get_bounding_box(b)
            gaps = np.maximum(low_a - high_b, low_b - high_a).clip(min=0)
            if a.start >= b.stop or gaps @ gaps > self._reach:
                continue
            if max(len(a), len(b)) <= LEAF_VECTORS:
                yield a, b
            elif len(a) >= len(b):
                stack += [(a[: len(a) // 2], b), (a[len(a) // 2 :], b)]
            else:
                stack += [(a, b[: len(b) // 2]), (a, b[len(b) // 2 :])]
