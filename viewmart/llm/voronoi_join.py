"""An exact similarity self-join on Jaccard distance, using Voronoi partitioning.

A region is partitioned around *pivots*, a few of its texts that are far apart. Each text is assigned as a *host*
to the region of its nearest pivot. By the triangle inequality, it can only have a match in another region if that
pivot is at most twice the join radius farther away, so it is replicated to such regions as a *guest*. Guests are
compared with hosts but not with each other, and hosts are only replicated to lower-numbered regions, so each pair
is considered exactly once. Regions are split repeatedly until they are small or contain no two distant texts. A
region uses about one pivot per block of hosts, so a split that prunes nothing replicates no more rows than an
all-pairs block comparison would.

A region that remains large is a ball of near duplicates. The texts in its *core*, close to the pivot, are known to
be linked without being compared. The rest are compared in as many bounded-size tiles as needed.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from viewmart.llm.arrays import flatten_lists, mix64
from viewmart.llm.links import LINK_RESULTS_SCHEMA, LinkTracker
from viewmart.llm.memory import releasing_memory
from viewmart.llm.shingles import ShingleSets
from viewmart.operators.skew import lookup_join
from viewmart.workspace import materialize_and_release

# A task holds at most two blocks. A block has about this many texts or shingles, whichever limit comes first.
BLOCK_TEXTS = 1024
BLOCK_SHINGLES = 1 << 20
# Approximate number of hosts sampled per region as pivot candidates.
PIVOT_CANDIDATES = 64
# Regions that are still large after this many splits fall back to tiled comparison.
MAX_SPLITS = 8

# Far larger than the floating-point error of a distance. Always applied so that more pairs are compared.
_TOLERANCE = 1e-9
_MEMBER_SCHEMA = "region string, node string, copies long, n_shingles long, text string, earlier array<long>, is_guest boolean"
_SIZE_COLUMNS = ("host_blocks", "probe_blocks", "core_copies")
_NODE_COLUMNS = ("node", "copies", "n_shingles", "text", "earlier")


@dataclass(frozen=True)
class VoronoiJoin:
    """Links texts whose ``n_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Disabling ``count_links`` gives the same connected components, but redundant links may not be counted. A core
    then includes every text known to be connected to it, so the cost of a near-duplicate cluster stays linear.
    """

    n_words: int
    threshold: Fraction
    count_links: bool

    def findings(self, nodes: DataFrame) -> DataFrame:
        """Find the links within each ``region`` of ``nodes`` and return them as ``LINK_RESULTS_SCHEMA`` rows.

        ``nodes`` must also have ``node``, ``copies``, ``n_shingles``, ``text`` and ``earlier`` columns. A node may
        appear in several regions, and ``earlier`` lists the ids of its preceding ones. A link is counted in the
        first region that contains both endpoints.
        """
        members = nodes.withColumn("is_guest", lit(False))
        finished = []
        for level in range(1, MAX_SPLITS + 1):
            assigned = self._split(
                members.select("region", *_NODE_COLUMNS, "is_guest"), level
            )
            is_final = (
                col("is_ball") | (col("host_blocks") == 1) | lit(level == MAX_SPLITS)
            )
            finished.append(assigned.filter(is_final))
            members = assigned.filter(~is_final)
            if members.isEmpty():
                break

        members = reduce(DataFrame.unionByName, finished)
        links = members.filter("is_core").select(
            "node",
            (col("core_copies") - col("copies")).alias("n_links"),
            col("pivot").alias("joins"),
        )
        if not self.count_links:
            large_regions, new_links = self._grow_cores(
                members.filter("host_blocks > 1")
            )
            members = members.filter("host_blocks = 1").unionByName(large_regions)
            links = links.unionByName(new_links)
        return links.unionByName(
            self._compared(_replicate_to_tiles(members)).drop("region")
        )

    @property
    def _radius(self) -> float:
        return float(1 - self.threshold)

    def _split(self, members: DataFrame, level: int) -> DataFrame:
        """Partition each region around its pivots and add the size columns of the new regions."""
        is_host = ~col("is_guest")
        node_hash = xxhash64("node", lit(level))
        region_stats = members.groupBy("region").agg(
            _count_blocks(lit(True)).alias("blocks"),
            (_count_blocks(is_host) + 1).alias("most_pivots"),
            greatest(
                ceil(count_if(is_host) / PIVOT_CANDIDATES), _count_blocks(is_host)
            ).alias("stride"),
            F.min(when(is_host, node_hash)).alias("least_lot"),
        )
        members = lookup_join(members, region_stats, ["region"]).withColumn(
            "lot", node_hash
        )
        pivots = (
            members.filter(
                is_host & (pmod("lot", "stride") == pmod("least_lot", "stride"))
            )
            .groupBy("region")
            .applyInArrow(
                lambda hosts: self._pivots(hosts),
                "region string, blocks long, node string, text string",
            )
            .withColumn("block", _explode_range("blocks"))
        )
        blocks = members.withColumn("block", pmod("lot", "blocks")).groupBy(
            "region", "block"
        )
        assigned = materialize_and_release(
            blocks.cogroup(pivots.groupBy("region", "block")).applyInArrow(
                lambda block, block_pivots: self._place(block, block_pivots),
                f"{_MEMBER_SCHEMA}, pivot string, is_core boolean, is_ball boolean",
            )
        )
        return materialize_and_release(_with_region_sizes(assigned))

    def _grow_cores(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Add probes that match a single sampled core block to the core. Return the updated members and new links.

        In a near-duplicate cluster, this leaves only true outliers for exhaustive comparison.
        """
        probe_block = pmod(xxhash64("node"), "probe_blocks")
        is_sampled = (
            col("is_core")
            & (pmod(xxhash64("node"), "host_blocks") == 0)
            & (col("probe_blocks") > 0)
        )
        probes = _assign_tiles(
            members.filter(~col("is_core")), True, probe_block, lit(0)
        )
        hosts = _assign_tiles(
            members.filter(is_sampled), False, _explode_range("probe_blocks"), lit(0)
        )
        links = materialize_and_release(self._compared(probes.union(hosts)))

        linked_nodes = (
            links.select("region", "node").distinct().withColumn("is_linked", lit(True))
        )
        expanded = members.join(linked_nodes, ["region", "node"], "left").fillna(
            False, "is_linked"
        )
        roles = {
            "is_core": col("is_core") | col("is_linked"),
            "is_guest": col("is_guest") & ~col("is_linked"),
        }
        expanded = materialize_and_release(
            expanded.withColumns(roles).drop("is_linked", *_SIZE_COLUMNS)
        )
        return _with_region_sizes(expanded), links.drop("region")

    def _compared(self, tiles: DataFrame) -> DataFrame:
        """Compare probes with hosts in each tile, returning ``LINK_RESULTS_SCHEMA`` rows with their ``region``."""
        by_tile = tiles.groupBy("region", "probe_block", "host_block")
        return by_tile.applyInArrow(
            lambda tile: self._compare(tile), f"{LINK_RESULTS_SCHEMA}, region string"
        )

    def _pivots(self, hosts: pa.Table) -> pa.Table:
        """Select pivots greedily, most central host first, skipping any too close to a pivot for a useful split."""
        hosts = hosts.sort_by("node")
        shingle_sets = self._sets(hosts)
        distances = shingle_sets.distances(shingle_sets)
        selected = []
        for host in np.argsort(distances.sum(axis=1), kind="stable"):
            if (distances[host, selected] > 2 * self._radius).all():
                selected.append(host)
        return hosts.select(["region", "blocks", "node", "text"]).take(
            selected[: hosts["most_pivots"][0].as_py()]
        )

    def _place(self, members: pa.Table, pivots: pa.Table) -> pa.Table:
        pivots = pivots.sort_by("node")
        with releasing_memory(members["text"]):
            distances = self._sets(members).distances(self._sets(pivots))
            pivot_ids = np.arange(len(pivots))
        excess = distances - distances.min(axis=1, keepdims=True)
        # Break ties between equidistant pivots by hash, so that texts far from all of them are distributed evenly.
        tiebreakers = (
            mix64(
                members["lot"].to_numpy().view(np.uint64)[:, None]
                + pivot_ids.view(np.uint64)
            )
            | 1
        )
        host_regions = np.where(excess == 0, tiebreakers, 0).argmax(axis=1)
        host_regions[members["is_guest"].to_numpy()] = len(pivots)

        rows, subregions = np.nonzero(
            (excess <= 2 * self._radius + _TOLERANCE)
            & (pivot_ids <= host_regions[:, None])
        )
        is_guest = subregions != host_regions[rows]
        region = pivots["region"][0].as_py()
        replicated = members.take(rows)
        assigned = {
            "region": pa.array(
                [f"{region}/{subregion}" for subregion in subregions], pa.string()
            ),
            **{name: replicated[name] for name in _NODE_COLUMNS},
            "is_guest": is_guest,
            "pivot": pivots["node"].take(subregions),
            "is_core": ~is_guest
            & self._fits_core(replicated, distances[rows, subregions]),
            "is_ball": np.full(len(rows), len(pivots) == 1),
        }
        return pa.table(assigned)

    def _fits_core(self, members: pa.Table, pivot_distances: np.ndarray) -> np.ndarray:
        """Return a mask of the members eligible for the core.

        To count a core's links without comparisons, all its texts must match pairwise and share no earlier region.
        """
        if self.count_links:
            return (pivot_distances <= self._radius / 2 - _TOLERANCE) & (
                _earlier_regions(members).sizes == 0
            )
        return pivot_distances <= self._radius - _TOLERANCE

    def _compare(self, tile: pa.Table) -> pa.Table:
        probes = tile.filter(tile["is_probe"])
        hosts = tile.filter(pc.invert(tile["is_probe"]))
        with releasing_memory(tile["text"]):
            intersection, union = self._sets(probes).overlaps(self._sets(hosts))
        is_link = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        if self.count_links:
            is_link &= (
                _earlier_regions(probes).overlaps(_earlier_regions(hosts))[0] == 0
            )
        a, b = np.nonzero(is_link)
        b += len(probes)

        # A pair of non-core hosts is compared twice, once with each as the probe, so count only one direction.
        tile = pa.concat_tables([probes, hosts])
        rank = pc.rank(tile["node"], tiebreaker="dense").to_numpy()
        is_counted = (
            tile["is_guest"].to_numpy()[a]
            | tile["is_core"].to_numpy()[b]
            | (rank[a] < rank[b])
        )
        tracker = LinkTracker(tile["node"], tile["copies"].to_numpy())
        tracker.add(a[is_counted], b[is_counted])
        links = tracker.findings()
        return links.append_column("region", pa.repeat(tile["region"][0], len(links)))

    def _sets(self, table: pa.Table) -> ShingleSets:
        return ShingleSets.of(table["text"], self.n_words)


def worst_case_cost() -> Column:
    """Return an aggregate over a region's nodes: the number of shingles in its tiles if pivots prune nothing."""
    return F.sum("n_shingles").cast("double") * _count_blocks(lit(True))


def _earlier_regions(members: pa.Table) -> ShingleSets:
    return ShingleSets(*flatten_lists(members["earlier"]))


def _with_region_sizes(members: DataFrame) -> DataFrame:
    is_core = col("is_core")
    sizes = (
        _count_blocks(~col("is_guest")),
        _count_blocks(~is_core),
        F.sum(when(is_core, col("copies"))),
    )
    return lookup_join(
        members,
        members.groupBy("region").agg(*sizes).toDF("region", *_SIZE_COLUMNS),
        ["region"],
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate members so that every block of *probes* (non-core members) is paired with every block of hosts."""
    members = members.filter(col("probe_blocks") > 0)
    node_hash = xxhash64("node")
    probes = _assign_tiles(
        members.filter(~col("is_core")),
        True,
        pmod(node_hash, "probe_blocks"),
        _explode_range("host_blocks"),
    )
    hosts = _assign_tiles(
        members.filter(~col("is_guest")),
        False,
        _explode_range("probe_blocks"),
        pmod(node_hash, "host_blocks"),
    )
    return probes.union(hosts)


def _assign_tiles(
    members: DataFrame, is_probe: bool, probe_block: Column, host_block: Column
) -> DataFrame:
    tile_columns = (
        lit(is_probe).alias("is_probe"),
        probe_block.alias("probe_block"),
        host_block.alias("host_block"),
    )
    return members.select(
        "region",
        "node",
        "copies",
        "text",
        "earlier",
        "is_guest",
        "is_core",
        *tile_columns,
    )


def _count_blocks(condition: Column) -> Column:
    """Count the blocks needed to hold the members of a region that satisfy ``condition``."""
    row_weight = greatest("n_shingles", lit(BLOCK_SHINGLES // BLOCK_TEXTS))
    return ceil(F.sum(when(condition, row_weight).otherwise(0)) / BLOCK_SHINGLES)


def _explode_range(count: str) -> Column:
    return explode(sequence(lit(0), col(count) - 1))
