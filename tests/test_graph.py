import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import patch

import pytest

from tests.helpers import assert_rows_equal, make_df
from viewmart.operators import graph
from viewmart.operators.graph import connected_components, find_nearest_sources
from viewmart.reports.households import compute_hop_distances, assign_households
from viewmart.sources.extracts import load

rng = random.Random(3)
CHAIN = [f"chain{number}" for number in rng.sample(range(1000), 40)]
EDGES = [
    *pairwise(CHAIN),
    *[("hub", f"spoke{number}") for number in range(100)],
    *pairwise(["spoke7", *[f"tail{number}" for number in range(30)]]),
    *[(f"mesh{rng.randrange(60)}", f"mesh{rng.randrange(60)}") for _ in range(35)],
    ("É", ""),
    ("", "É"),
    ("loop", "loop"),
]
SOURCES = [CHAIN[0], CHAIN[20], "spoke3", "spoke12", "", "loop", "alone"]


def breadth_first_search(sources: list[str]) -> dict[str, tuple[int, str]]:
    neighbours = defaultdict(set)
    for a, b in EDGES:
        neighbours[a].add(b)
        neighbours[b].add(a)
    visited = {source: (0, source) for source in sorted(sources)}
    queue = list(visited)
    for node in queue:
        for neighbour in neighbours[node] - visited.keys():
            visited[neighbour] = (visited[node][0] + 1, visited[node][1])
            queue.append(neighbour)
    return visited


@pytest.mark.parametrize("block_edges", [1000, 20])
def test_connected_components_match_breadth_first_search(spark, block_edges):
    components = defaultdict(list)
    for node, component in connected_components(
        make_df(spark, "a string, b string", EDGES), block_edges
    ).collect():
        components[component].append(node)
    expected = {tuple(sorted(breadth_first_search([a]))) for a, b in EDGES if a != b}
    assert sorted(tuple(sorted(members)) for members in components.values()) == sorted(
        expected
    )


@pytest.mark.parametrize("block_edges", [1000, 45])
def test_nearest_sources_match_breadth_first_search(spark, block_edges):
    sources_df = make_df(spark, "node string", [(source,) for source in SOURCES * 2])
    result_df = find_nearest_sources(
        make_df(spark, "a string, b string", EDGES), sources_df, block_edges
    )
    assert_rows_equal(
        result_df,
        [(node, *label) for node, label in breadth_first_search(SOURCES).items()],
    )


@pytest.mark.parametrize(
    ("names", "block_edges"),
    [
        pytest.param(range(201), 50, id="short"),
        pytest.param(random.Random(4).sample(range(10**6), 3001), 150, id="random"),
        pytest.param(range(3001), 150, id="ascending"),
        pytest.param(range(9000, 5999, -1), 150, id="descending"),
    ],
)
def test_chain_iteration_count_is_bounded_by_cross_block_edges(
    spark, names, block_edges
):
    chain = [f"n{name}" for name in names]
    original_in_blocks = graph._in_blocks
    block_by_node = {}
    edges_df = make_df(spark, "a string, b string", pairwise(chain))
    sources_df = make_df(spark, "node string", [(chain[0],)])

    def capture_block_assignments(*args):
        partitioned_df = original_in_blocks(*args)
        block_by_node.update(partitioned_df.select("a", "block").collect())
        return partitioned_df

    with patch.object(graph, "_in_blocks", capture_block_assignments):
        with patch.object(
            graph, "_shorter_paths", wraps=graph._shorter_paths
        ) as shorter_paths_spy:
            result_df = find_nearest_sources(edges_df, sources_df, block_edges)
    assert_rows_equal(
        result_df, [(node, distance, chain[0]) for distance, node in enumerate(chain)]
    )
    cross_block_edges = sum(
        block_by_node[a] != block_by_node[b] for a, b in pairwise(chain[:-1])
    )
    assert (
        shorter_paths_spy.call_count
        <= cross_block_edges + 2
        <= 4 * len(set(block_by_node.values()))
    )


def test_households_and_hop_distances_are_independent_of_block_size(spark, awkward_dir):
    records_df = load(spark, str(awkward_dir), "watch_log")
    origins_df = make_df(spark, "contract string", [("C03",), ("C20",)])
    assert_rows_equal(
        assign_households(records_df, block_edges=15), assign_households(records_df)
    )
    assert_rows_equal(
        compute_hop_distances(records_df, origins_df, block_edges=15),
        compute_hop_distances(records_df, origins_df),
    )
