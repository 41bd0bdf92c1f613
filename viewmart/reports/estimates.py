"""Approximate aggregations using sketches: bounded-size summaries that are built per task and merged cheaply."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from viewmart.functions.categories import DEFAULT_MAPPING, AppMapping
from viewmart.functions.dates import DateWindow
from viewmart.plans.silver import filter_activity, filter_dated_views
from viewmart.workspace import materialize

# Sketches of 2 ** 14 entries have a standard error of about 0.8 percent.
SKETCH_BITS = 14

# Number of salt buckets for pre-merging large sketches, so that no single task merges every partial sketch.
_MERGE_GROUPS = 256


def build_daily_reach_sketches(
    records: DataFrame, mapping: AppMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Build a view count and a HyperLogLog sketch of viewers per day and category, to store for later rollups."""
    viewer_sketch = hll_sketch_agg("contract", SKETCH_BITS).alias("viewers")
    return (
        filter_dated_views(records, mapping)
        .groupBy("log_date", "category")
        .agg(count("*").alias("views"), viewer_sketch)
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up ``build_daily_reach_sketches`` output to views and estimated distinct viewers per day, week and month."""
    period_starts = {
        "day": col("log_date"),
        "week": trunc("log_date", "week"),
        "month": trunc("log_date", "month"),
    }
    id_columns = ["category", "views", "viewers"]
    periods = sketches.withColumns(period_starts).unpivot(
        id_columns, list(period_starts), "grain", "period_start"
    )
    return periods.groupBy("grain", "period_start", "category").agg(
        F.sum("views").alias("view_count"),
        hll_sketch_estimate(hll_union_agg("viewers")).alias("reach"),
    )


def estimate_duration_quantiles(
    records: DataFrame, mapping: AppMapping = DEFAULT_MAPPING, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 view duration per day and category, with a rank error within ``1 / accuracy``."""
    quantiles = percentile_approx("total_duration", [0.5, 0.9, 0.99], accuracy)
    quantile_columns = [
        quantiles[index].alias(name) for index, name in enumerate(("p50", "p90", "p99"))
    ]
    grouped = filter_dated_views(records, mapping).groupBy("log_date", "category")
    return grouped.agg(count("*").alias("view_count"), *quantile_columns)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of a column's non-null rows.

    Values below half of ``min_share`` are never returned. The sketch's error, as a fraction of the rows, is at
    most 3.5 / sketch size, which is kept below a quarter of ``min_share``. A threshold at three quarters of
    ``min_share`` therefore separates the two groups.
    """
    top_k = lit(ceil(2 / min_share))
    max_items_tracked = lit(ceil(16 / min_share))
    string_values = df.select(*[col(column).cast("string") for column in columns])
    unpivoted = string_values.unpivot(
        [], list(columns), "key_column", "key_value"
    ).dropna()
    partial_sketch = call_function(
        "approx_top_k_accumulate", "key_value", max_items_tracked
    )
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    frequent_items = call_function("approx_top_k_estimate", "sketch", top_k)
    return (
        _group_with_salt(unpivoted, "key_column")
        .agg(partial_sketch.alias("sketch"), count("*").alias("rows"))
        .groupBy("key_column")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            "key_column",
            inline(frequent_items).alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
    )


def estimate_returning_audience(records: DataFrame, window: DateWindow) -> DataFrame:
    """Estimate each date's audience and their intersection, for every pair of dates in the window.

    Only the daily Theta sketches are self-joined, so the cost of the join does not grow with the log.
    """
    daily_sketches = materialize(
        _group_with_salt(filter_activity(records).filter(window.contains()), "log_date")
        .agg(theta_sketch_agg("contract", SKETCH_BITS).alias("sketch"))
        .groupBy("log_date")
        .agg(theta_union_agg("sketch", SKETCH_BITS).alias("sketch"))
    )
    earlier_sketches = daily_sketches.toDF("date_a", "a").withColumn(
        "date_b", explode(sequence("date_a", lit(window.end)))
    )
    pairs = earlier_sketches.filter(col("date_a") < col("date_b")).join(
        daily_sketches.toDF("date_b", "b"), "date_b"
    )
    return pairs.select(
        "date_a",
        "date_b",
        theta_sketch_estimate("a").alias("audience_a"),
        theta_sketch_estimate("b").alias("audience_b"),
        theta_sketch_estimate(theta_intersection("a", "b")).alias("audience_both"),
    )


def _group_with_salt(df: DataFrame, *keys: str) -> GroupedData:
    return df.withColumn("_merge_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_merge_group", *keys
    )
