"""Customer segmentation with k-means, as an alternative to rule-based segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    lit,
    log1p,
    percentile_approx,
    stddev_pop,
    struct,
)

from viewmart.functions.categories import DEFAULT_MAPPING, AppMapping
from viewmart.functions.dates import DateWindow
from viewmart.functions.values import non_negative_seconds
from viewmart.operators.clustering import refine_clusters
from viewmart.plans.rfm import compute_window_measures
from viewmart.plans.silver import compute_category_shares
from viewmart.workspace import materialize


def cluster_by_preference(
    records: DataFrame, mapping: AppMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Cluster contracts by their share of watch time per category.

    Cluster ``i`` is initialized from the contracts whose most-watched category is ``i``.
    """
    category_shares = materialize(compute_category_shares(records, mapping))
    initial_cluster = (
        array_position(lit(list(mapping.categories)), col("most_watch")).cast("int") - 1
    )
    clustered = refine_clusters(
        category_shares, mapping.columns, initial_cluster, len(mapping.categories)
    )
    return clustered.select("contract", "cluster_id", "distance")


def cluster_by_activity(
    records: DataFrame, window: DateWindow, k: int = 4
) -> DataFrame:
    """Cluster contracts by recency, active days and log watch time, each standardized to unit variance.

    Clusters are initialized from ``k`` watch-time quantile buckets, numbered in ascending order of watch time.
    """
    watch_seconds = F.sum(non_negative_seconds()).alias("watch_seconds")
    measures = materialize(
        compute_window_measures(records, window, window.day_after, watch_seconds).drop(
            "monetary"
        )
    )
    features = {
        "x": col("recency"),
        "y": col("active_days"),
        "z": log1p("watch_seconds"),
    }
    moments = [
        struct(avg(value), stddev_pop(value)).alias(name)
        for name, value in features.items()
    ]
    quantiles = percentile_approx(
        "watch_seconds", [(i + 1) / k for i in range(k)]
    ).alias("limits")
    [summary] = measures.agg(*moments, quantiles).collect()

    scaled = {}
    for name, value in features.items():
        mean, stddev = summary[name]
        scaled[name] = (value - mean) / stddev if stddev else lit(0.0)
    above_cutoffs = [
        (col("watch_seconds") > cutoff).cast("int")
        for cutoff in (summary.limits or [])[:-1]
    ]
    clustered = refine_clusters(
        measures.withColumns(scaled), list(scaled), sum(above_cutoffs, lit(0)), k
    )
    return clustered.select(*measures.columns, "cluster_id")
