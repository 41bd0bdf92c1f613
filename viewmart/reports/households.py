"""Graph reports on contracts connected by shared devices (set-top boxes).

Contract-to-contract pairs are never generated. Most devices belong to one contract and add no connections, and
most of the remaining contracts use one shared device and inherit its result. Only contracts with multiple shared
devices connect one device to another, so graph traversal is limited to those contracts and their devices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, struct

from viewmart.functions.values import (
    normalize_mac,
    is_valid_mac,
    is_valid_contract,
    non_negative_seconds,
)
from viewmart.operators.graph import (
    BLOCK_EDGES,
    connected_components,
    find_nearest_sources,
)
from viewmart.operators.skew import lookup_join
from viewmart.workspace import materialize


def assign_households(records: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Assign each contract to a household: its connected component, identified by the minimum contract ID."""
    device_usage = _aggregate_device_usage(records)
    links = _get_shared_device_links(device_usage)
    labeled_links = lookup_join(
        links,
        connected_components(_build_multi_device_edges(links), block_edges),
        ["node"],
        "left",
    )
    members = materialize(
        device_usage.unionByName(labeled_links, allowMissingColumns=True)
        .groupBy("contract")
        .agg(
            F.min(coalesce("component", "node")).alias("component"),
            F.sum("seconds").alias("seconds"),
        )
    )

    linked_members = members.filter(col("component").isNotNull())
    household_totals = linked_members.groupBy("component").agg(
        F.min("contract").alias("household"),
        count("*").alias("household_size"),
        F.sum("seconds").alias("household_seconds"),
    )
    singletons = members.filter(col("component").isNull()).select(
        "contract",
        col("contract").alias("household"),
        lit(1).alias("household_size"),
        col("seconds").alias("household_seconds"),
    )
    return (
        lookup_join(linked_members, household_totals, ["component"])
        .drop("component", "seconds")
        .unionByName(singletons)
    )


def compute_hop_distances(
    records: DataFrame, origins: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return the contracts reachable from ``origins`` via shared devices, with the ``hops`` to the nearest origin.

    ``origins`` must have a ``contract`` column. Origins that never appear in the log are ignored.
    """
    device_usage = _aggregate_device_usage(records)
    links = _get_shared_device_links(device_usage)
    matched_origins = materialize(
        device_usage.select("contract")
        .distinct()
        .join(origins.select("contract").distinct(), "contract")
    )
    source_devices = lookup_join(
        links, matched_origins, ["contract"], "left_semi"
    ).withColumnRenamed("contract", "source")
    device_distances = find_nearest_sources(
        _build_multi_device_edges(links), source_devices, block_edges
    )

    # The graph is bipartite, so each hop takes two steps: device -> contract -> device.
    hops = (col("steps") / 2 + 1).cast("int")
    distances = lookup_join(links, device_distances, ["node"]).select(
        "contract", hops, "source"
    )
    all_distances = distances.union(
        matched_origins.select("contract", lit(0), "contract")
    ).toDF("contract", "hops", "nearest_origin")
    min_distances = all_distances.groupBy("contract").agg(
        F.min(struct("hops", "nearest_origin")).alias("way")
    )
    return min_distances.select("contract", "way.*")


def _aggregate_device_usage(records: DataFrame) -> DataFrame:
    grouped = records.filter(is_valid_contract()).groupBy("contract", "mac")
    return materialize(grouped.agg(F.sum(non_negative_seconds()).alias("seconds")))


def _get_shared_device_links(device_usage: DataFrame) -> DataFrame:
    """Return each ``contract`` with the graph ``node`` of every device it shares with another contract."""
    valid_usage = device_usage.withColumn(
        "mac", normalize_mac(keep_separators=True)
    ).filter(is_valid_mac())
    links = valid_usage.select("contract", concat(lit("box "), "mac").alias("node"))
    return materialize(_filter_repeated_keys(links, "node").distinct())


def _build_multi_device_edges(links: DataFrame) -> DataFrame:
    """Build contract-to-device edges for contracts with multiple shared devices."""
    multi_device_links = _filter_repeated_keys(links, "contract")
    return multi_device_links.select(
        concat(lit("contract "), "contract").alias("a"), col("node").alias("b")
    )


def _filter_repeated_keys(links: DataFrame, key_column: str) -> DataFrame:
    repeated_keys = links.groupBy(key_column).count().filter(col("count") > 1)
    return lookup_join(
        links, repeated_keys.select(key_column), [key_column], "left_semi"
    )
