"""App recommendations using item-based collaborative filtering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    explode,
    inline,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    zeroifnull,
)

from viewmart.operators.skew import lookup_join
from viewmart.reports.audience import build_app_baskets, count_shared_users
from viewmart.workspace import materialize

# Smoothing weight: observed co-usage outweighs the popularity prior once an app has more users than this.
_PRIOR_USERS = 20


def recommend_apps(records: DataFrame, catalog: DataFrame, top_n: int = 3) -> DataFrame:
    """Recommend the ``top_n`` highest-scoring catalog apps that each contract has not used.

    A candidate's ``score`` is the smoothed share of an app's users who also use the candidate, averaged
    over the contract's apps. Recommendations are computed once per distinct set of apps.
    """
    baskets = materialize(build_app_baskets(records, catalog))
    basket_items = baskets.select("apps").distinct().withColumn("used", explode("apps"))
    scored = (
        lookup_join(basket_items, _compute_conditional_probabilities(baskets), ["used"])
        .filter(~array_contains("apps", col("app_name")))
        .groupBy("apps", "app_name")
        .agg(avg("chance").alias("score"))
    )
    sorted_candidates = sort_array(collect_list(struct("score", "app_name")), asc=False)
    recommendations = materialize(
        scored.groupBy("apps").agg(F.slice(sorted_candidates, 1, top_n).alias("best"))
    )
    ranked = lookup_join(baskets, recommendations, ["apps"]).select(
        "contract", posexplode("best")
    )
    return ranked.select(
        "contract", (col("pos") + 1).alias("place"), "col.app_name", "col.score"
    )


def _compute_conditional_probabilities(baskets: DataFrame) -> DataFrame:
    """Compute ``chance``, the smoothed P(``app_name`` | ``used``), for every pair of apps that have users.

    The collected map and list are bounded: each has at most one entry per catalog app.
    """
    pairs = materialize(count_shared_users(baskets))
    per_app = pairs.groupBy(col("app_a").alias("used"), "users_a").agg(
        map_from_entries(collect_list(struct("app_b", "users_both"))).alias(
            "users_both"
        )
    )
    popularity = struct(
        col("app_a").alias("app_name"),
        (col("users_a") / col("users")).alias("popularity"),
    )
    known_apps = (
        pairs.filter(col("app_a") == col("app_b"))
        .agg(collect_list(popularity))
        .scalar()
    )

    candidates = per_app.withColumn("known", known_apps).select(
        *per_app.columns, inline("known")
    )
    smoothed_overlap = zeroifnull(
        col("users_both")[col("app_name")]
    ) + _PRIOR_USERS * col("popularity")
    return candidates.select(
        "used",
        "app_name",
        (smoothed_overlap / (col("users_a") + _PRIOR_USERS)).alias("chance"),
    )
