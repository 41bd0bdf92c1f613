"""Lookalike modelling: find customers with similar viewing preferences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    flatten,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from viewmart.functions.categories import DEFAULT_MAPPING, AppMapping
from viewmart.operators.neighbours import find_nearest_neighbours
from viewmart.operators.skew import lookup_join
from viewmart.plans.silver import compute_category_shares
from viewmart.workspace import materialize


def find_lookalikes(
    records: DataFrame, k: int = 5, mapping: AppMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return each contract's exact ``k`` nearest neighbours by category shares, excluding itself.

    Many contracts have the same preference vector (e.g. TV only), so the search runs once per distinct vector.
    Keeping ``k + 1`` contracts per vector is enough to fill any neighbour list, even after removing a self-match.
    """
    preference_vector = array(*mapping.columns).alias("point")
    preferences = materialize(
        compute_category_shares(records, mapping).select("contract", preference_vector)
    )
    nearest = find_nearest_neighbours(
        _select_representatives(preferences, k + 1), k + 1
    )
    candidates = F.slice(
        sort_array(flatten(transform("nearest", _expand_neighbour_contracts))), 1, k + 1
    ).alias("candidates")
    candidate_lists = materialize(
        nearest.select("point", col("nearest")[0]["payload"].alias("own"), candidates)
    )

    # A rare vector's payload already holds all its contracts, so only common vectors need a join.
    is_rare = size("own") <= k
    rare_candidates = candidate_lists.filter(is_rare).select(
        explode("own").alias("contract"), "candidates"
    )
    common_candidates = lookup_join(
        preferences, candidate_lists.filter(~is_rare).drop("own"), ["point"]
    ).drop("point")
    neighbours = F.filter(
        "candidates", lambda candidate: candidate["neighbour"] != col("contract")
    )
    ranked = rare_candidates.unionByName(common_candidates).select(
        "contract", posexplode(F.slice(neighbours, 1, k))
    )
    return ranked.select(
        "contract", (col("pos") + 1).alias("place"), "col.neighbour", "col.distance"
    )


def _select_representatives(preferences: DataFrame, limit: int) -> DataFrame:
    """Return each distinct ``point`` with its first ``limit`` contracts as the ``payload``."""
    # Spark applies the row_number limit in each task before the shuffle, so no task receives an entire hot key.
    row_number = F.row_number().over(Window.partitionBy("point").orderBy("contract"))
    representatives = preferences.withColumn("number", row_number).filter(
        col("number") <= limit
    )
    return representatives.groupBy("point").agg(
        collect_list("contract").alias("payload")
    )


def _expand_neighbour_contracts(found: Column) -> Column:
    distance = found["distance"].alias("distance")
    return transform(
        found["payload"], lambda contract: struct(distance, contract.alias("neighbour"))
    )
