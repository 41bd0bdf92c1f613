"""Audience reports: active contracts, cohort retention and app affinity."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    desc,
    explode,
    lead,
    least,
    lit,
    rank,
    sequence,
    sort_array,
    trunc,
    try_divide,
    when,
)

from viewmart.functions.dates import DateWindow
from viewmart.functions.values import sum_or_zero
from viewmart.operators.skew import lookup_join
from viewmart.plans.bronze import volume_aggregates
from viewmart.plans.silver import filter_activity, is_valid_view


def count_rolling_active_contracts(
    records: DataFrame, window: DateWindow, rolling_days: int = 7
) -> DataFrame:
    """Count the exact distinct contracts active on each date and in the ``rolling_days`` ending on it.

    Each active day starts an interval that lasts until the contract's next active day, capped at
    ``rolling_days``. A contract's intervals never overlap, so they can be summed without a distinct count.
    """
    extended_window = DateWindow.ending(window.end, len(window) + rolling_days - 1)
    active_days = (
        filter_activity(records)
        .filter(extended_window.contains())
        .select("contract", "log_date")
        .distinct()
    )
    # There is at most one row per contract and day, so each window partition is bounded by the date range.
    next_active_date = lead("log_date").over(
        Window.partitionBy("contract").orderBy("log_date")
    )
    intervals = active_days.withColumn(
        "length", least(datediff(next_active_date, "log_date"), lit(rolling_days))
    )
    interval_counts = intervals.groupBy("log_date", "length").count()
    exploded = (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("length") - 1)))
        .withColumn("log_date", date_add("log_date", "age"))
        .filter(window.contains())
        .unionByName(window.calendar(records.sparkSession), allowMissingColumns=True)
    )
    daily_active = sum_or_zero(when(col("age") == 0, col("count")))
    rolling_active = sum_or_zero("count")
    return exploded.groupBy("log_date").agg(
        daily_active.alias("daily_active"),
        rolling_active.alias("weekly_active"),
        try_divide(daily_active, rolling_active).alias("stickiness"),
    )


def compute_cohort_retention(records: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of contracts grouped by their first active week."""
    week_start = trunc("log_date", "week")
    active_weeks = (
        filter_activity(records)
        .groupBy("contract")
        .agg(collect_set(week_start).alias("weeks"))
    )
    cohort_activity = active_weeks.select(
        array_min("weeks").alias("cohort_week"), explode("weeks").alias("week")
    )
    week_offset = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_counts = cohort_activity.groupBy(
        "cohort_week", week_offset.alias("week_offset")
    ).agg(count("*").alias("active_contracts"))
    # The whole cohort is active in its first week, so the cohort size equals its maximum weekly count.
    cohort_size = F.max("active_contracts").over(Window.partitionBy("cohort_week"))
    return cohort_counts.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_contracts",
        (col("active_contracts") / cohort_size).alias("retention"),
    )


def last_day(records: DataFrame, report_date: date) -> DataFrame:
    """Return each contract's usage per app on its last active day."""
    daily_usage = (
        filter_activity(records)
        .groupBy("contract", "app_name", "log_date")
        .agg(*volume_aggregates())
    )
    # Spark applies the rank limit within each task first, so few rows from earlier days reach the second shuffle.
    latest_first = Window.partitionBy("contract").orderBy(desc("log_date"))
    return (
        daily_usage.withColumn("rank", rank().over(latest_first))
        .filter(col("rank") == 1)
        .select(
            "contract",
            "app_name",
            col("log_date").alias("latest_date"),
            datediff(lit(report_date), "log_date").alias("days_since"),
            "row_count",
            "duration_sum",
        )
    )


def build_app_baskets(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Collect the distinct catalog apps each contract has watched into a sorted ``apps`` array."""
    catalog_views = lookup_join(
        records.filter(is_valid_view()),
        catalog.select("app_name"),
        ["app_name"],
        "left_semi",
    )
    return catalog_views.groupBy("contract").agg(
        sort_array(collect_set("app_name")).alias("apps")
    )


def count_shared_users(baskets: DataFrame) -> DataFrame:
    """Count the users of each app, of both apps and of any app, for every ordered pair with a shared user.

    Self-pairs are included. Identical baskets are aggregated first, so pairs are generated once per distinct
    basket. The number of pairs depends on the catalog size, not the audience size.
    """
    basket_counts = baskets.groupBy("apps").count()
    pairs = basket_counts.withColumn("app_a", explode("apps")).withColumn(
        "app_b", explode("apps")
    )
    pair_counts = pairs.groupBy("app_a", "app_b").agg(
        F.sum("count").alias("users_both")
    )
    # An app's largest overlap is its self-pair, which equals its total user count.
    return pair_counts.select(
        "app_a",
        "app_b",
        F.max("users_both").over(Window.partitionBy("app_a")).alias("users_a"),
        F.max("users_both").over(Window.partitionBy("app_b")).alias("users_b"),
        "users_both",
    ).withColumn("users", basket_counts.agg(F.sum("count")).scalar())


def compute_app_affinity(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the audience Jaccard index and lift for each pair of catalog apps with a shared user."""
    pairs = count_shared_users(build_app_baskets(records, catalog)).filter(
        col("app_a") < col("app_b")
    )
    users_a = col("users_a")
    users_b = col("users_b")
    users_both = col("users_both")
    return pairs.withColumns(
        {
            "jaccard": users_both / (users_a + users_b - users_both),
            "lift": users_both / users_a * col("users") / users_b,
        }
    ).drop("users")
