"""Usage reports: watch time by day, category and contract."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from viewmart.functions.categories import DEFAULT_MAPPING, AppMapping
from viewmart.functions.values import row_sum
from viewmart.operators.ordering import with_row_index
from viewmart.operators.quantiles import exact_quantiles, interpolate_quantile
from viewmart.plans.silver import (
    pivot_category_durations,
    filter_dated_views,
    is_valid_view,
    filter_views,
)
from viewmart.workspace import materialize


def aggregate_daily_usage(
    records: DataFrame, mapping: AppMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Compute views, viewers, watch time, exact median duration and daily watch time share per day and category."""
    views = filter_dated_views(records, mapping)
    keys = ["log_date", "category"]
    totals = views.groupBy(*keys).agg(
        count("*").alias("view_count"),
        count_distinct("contract").alias("contracts"),
        F.sum("total_duration").alias("watch_seconds"),
    )
    quantiles = exact_quantiles(
        views, "total_duration", {"median": Fraction(1, 2)}, keys
    )
    medians = materialize(
        quantiles.select(*keys, interpolate_quantile("median").alias("median_seconds"))
    )
    day_share = col("watch_seconds") / F.sum("watch_seconds").over(
        Window.partitionBy("log_date")
    )
    return totals.join(medians, keys).withColumn("day_share", day_share)


def rank_category_preferences(
    records: DataFrame, mapping: AppMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Rank each contract's watched categories by descending watch time, with the top share and concentration."""
    watched_categories = F.filter(
        sort_array(mapping.durations(), asc=False), lambda entry: entry["seconds"] > 0
    )
    ranked = pivot_category_durations(records, mapping).withColumns(
        {"watched": watched_categories, "total": row_sum(mapping.columns)}
    )
    shares = [col(name) / col("total") for name in mapping.columns]
    return ranked.select(
        "contract",
        array_join("watched.category", "-").alias("taste"),
        size("watched").alias("category_count"),
        array_max(array(*shares)).alias("top_share"),
        row_sum(share * share for share in shares).alias("concentration"),
    )


def get_top_viewers(
    records: DataFrame, top_n: int, mapping: AppMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return the ``top_n`` contracts per category by watch time, with their share of the category total."""
    contract_totals = (
        filter_views(records, mapping)
        .groupBy("category", "contract")
        .agg(F.sum("total_duration").alias("watch_seconds"))
    )
    # Spark applies the row_number limit within each task before the shuffle, so no category is fully sorted.
    rank = row_number().over(
        Window.partitionBy("category").orderBy(desc("watch_seconds"), "contract")
    )
    top_viewers = contract_totals.withColumn("place", rank).filter(
        col("place") <= top_n
    )
    category_totals = contract_totals.groupBy("category").agg(
        F.sum("watch_seconds").alias("total")
    )
    share = col("watch_seconds") / col("total")
    return top_viewers.join(category_totals, "category").select(
        "category", "place", "contract", "watch_seconds", share.alias("category_share")
    )


def compute_usage_concentration(records: DataFrame) -> DataFrame:
    """Aggregate watch time across all apps by customer decile, with the heaviest viewers in decile 1."""
    contract_totals = (
        records.filter(is_valid_view())
        .groupBy("contract")
        .agg(F.sum("total_duration").alias("seconds"))
    )
    ranked = with_row_index(contract_totals, [desc("seconds"), "contract"])
    [(contract_count, total_seconds)] = ranked.agg(
        count("*"), F.sum("seconds")
    ).collect()
    decile = expr(f"10 * position div {max(contract_count, 1)}").cast("int") + 1
    deciles = ranked.groupBy(decile.alias("decile")).agg(
        count("*").alias("contracts"),
        F.sum("seconds").alias("watch_seconds"),
        F.min("seconds").alias("min_seconds"),
    )
    # Explode each decile to itself and all later deciles to get a cumulative sum without an unpartitioned window.
    exploded = deciles.withColumn("to", explode(sequence("decile", lit(10))))
    decile_row = F.max(
        when(col("decile") == col("to"), struct(*deciles.columns))
    ).alias("own")
    cumulative = exploded.groupBy("to").agg(
        decile_row,
        (F.sum("watch_seconds") / lit(total_seconds)).alias("cumulative_share"),
    )
    return cumulative.filter(col("own").isNotNull()).select("own.*", "cumulative_share")
