"""Subscriber reports that combine usage with plans, areas and stored profiles.

To avoid join skew from contracts with thousands of devices, a hot contract's log records are always
pre-aggregated to a few rows before they are joined to another table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    grouping_id,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    trunc,
    when,
    xxhash64,
)

from viewmart.functions.categories import DEFAULT_MAPPING, AppMapping
from viewmart.functions.dates import DateWindow, get_date_span
from viewmart.functions.segments import rfm_to_segment
from viewmart.functions.values import row_sum
from viewmart.operators.history import with_effective_days
from viewmart.operators.ordering import KeyedWindow, max_row_per_key
from viewmart.operators.skew import build_hot_key_predicate
from viewmart.plans import rfm
from viewmart.plans.silver import filter_dated_views, filter_views
from viewmart.plans.subscribers import CONTRACT_DIMENSION, with_subscription
from viewmart.workspace import materialize

# Sample one in this many contracts to estimate how much daily pre-aggregation reduces the row count.
_CONTRACTS_PER_TRIAL = 200


def compute_plan_headcount(contracts: DataFrame, window: DateWindow) -> DataFrame:
    """Count distinct contracts with an active version per plan, as of 00:00 on each day.

    Most contracts have the same effective date ranges, so they are counted per set of ranges before those
    are exploded into days.
    """
    active_versions = with_effective_days(
        contracts.filter(col("status") == "active"), CONTRACT_DIMENSION, window
    )
    spans = sort_array(collect_set(struct("first_day", "last_day"))).alias("spans")
    span_counts = (
        active_versions.groupBy("contract", "plan_code")
        .agg(spans)
        .groupBy("plan_code", "spans")
        .count()
    )
    dates = flatten(
        transform("spans", lambda span: sequence(span["first_day"], span["last_day"]))
    )
    exploded = span_counts.withColumn("snapshot_date", explode(array_distinct(dates)))
    return exploded.groupBy("snapshot_date", "plan_code").agg(
        F.sum("count").alias("contracts")
    )


def count_plan_transitions(contracts: DataFrame) -> DataFrame:
    """Count plan changes between consecutive contract versions, by month, old plan and new plan.

    Ties on effective time resolve to the highest plan code. Versions with a null plan are skipped.
    """
    non_null_plans = contracts.dropna(subset="plan_code")
    versions = non_null_plans.groupBy("contract", "effective_time").agg(
        F.max("plan_code").alias("new_plan")
    )
    version_window = KeyedWindow(non_null_plans, ["contract"], ["effective_time"])
    return (
        version_window.with_adjacent(versions, {"old_plan": lag("new_plan")})
        .filter(col("old_plan") != col("new_plan"))
        .groupBy(
            trunc("effective_time", "month").alias("month"), "old_plan", "new_plan"
        )
        .agg(count("*").alias("moves"))
    )


def aggregate_usage_by_plan(
    records: DataFrame, contracts: DataFrame, mapping: AppMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Aggregate views by category and the contract's plan as of 00:00 on the view date.

    If versions overlap, the latest is used, so every view is counted once. A union and a window function match
    each contract's views to its effective date spans, whose number is bounded by the date range, in one shuffle
    and one sort. A join would need another aggregation to deduplicate its matches.
    """
    views, window = _get_views_and_window(records, mapping)
    spans = (
        with_effective_days(contracts, CONTRACT_DIMENSION, window)
        .groupBy("contract", "first_day", "last_day")
        .agg(F.max(struct("effective_time", "plan_code")).alias("version"))
        .select("contract", struct("version", "first_day", "last_day").alias("span"))
    )
    # Collect spans onto view rows only. Collecting them onto span rows too would be quadratic in the span count.
    spans_first = col("span").isNotNull().cast("int").desc()
    span_window = (
        Window.partitionBy("contract")
        .orderBy(spans_first)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    effective_spans = F.filter(
        "spans",
        lambda span: col("log_date").between(span["first_day"], span["last_day"]),
    )
    attributed_views = (
        views.unionByName(spans, allowMissingColumns=True)
        .withColumn("spans", collect_list("span").over(span_window))
        .filter(col("span").isNull())
        .withColumn("version", array_max(effective_spans)["version"])
    )
    has_version = col("version").isNotNull().alias("has_version")
    return attributed_views.groupBy(has_version, "version.plan_code", "category").agg(
        F.sum("views").alias("view_count"),
        count_distinct("contract").alias("contracts"),
        F.sum("seconds").alias("watch_seconds"),
    )


def build_usage_cube(
    records: DataFrame, contracts: DataFrame, mapping: AppMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Aggregate views, viewers and watch time by current area, plan and category, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for area, 2 for plan and 1 for category. A contract
    has one area and one plan, so viewer counts are additive across those dimensions and only a small
    pre-aggregated table is cubed.
    """
    per_contract = (
        filter_views(records, mapping)
        .groupingSets([["contract", "category"], ["contract"]], "contract", "category")
        .agg(count("*").alias("views"), F.sum("total_duration").alias("seconds"))
    )
    base_aggregates = (
        with_subscription(per_contract, contracts, "area", "plan_code")
        .groupBy("area", "plan_code", "category")
        .agg(
            F.sum("views").alias("views"),
            count("*").alias("viewers"),
            F.sum("seconds").alias("seconds"),
        )
    )
    grouping_sets = [["area", "plan_code"], ["area"], ["plan_code"], []]
    cube = base_aggregates.groupingSets(
        [[*keys, "category"] for keys in grouping_sets], "area", "plan_code", "category"
    ).agg(
        grouping_id().alias("grouping"),
        F.sum("views").alias("view_count"),
        F.sum("viewers").alias("contracts"),
        F.sum("seconds").alias("watch_seconds"),
    )
    rolled_up = (col("grouping") + col("category").isNull().cast("int")).cast("int")
    return cube.select(rolled_up.alias("rolled_up"), "*").drop("grouping")


def count_segment_migrations(
    records: DataFrame, profile_history: DataFrame, window: DateWindow
) -> DataFrame:
    """Count contracts by their latest stored segment and their segment in the window, using ``none`` if missing."""
    scored = rfm.with_scores(
        rfm.compute_window_measures(records, window, window.day_after)
    )
    current_profiles = profile_history.filter(
        col("is_current") & col("rfm").isNotNull()
    )
    latest_profiles = max_row_per_key(
        current_profiles.select("contract", "effective_time", "rfm"),
        ["contract"],
        ["effective_time"],
    )
    old_segments = latest_profiles.select(
        "contract", rfm_to_segment("rfm").alias("old_segment")
    )
    new_segments = scored.select(
        "contract", col("type_of_customers").alias("new_segment")
    )
    migrations = old_segments.join(new_segments, "contract", "full").fillna("none")
    return migrations.groupBy("old_segment", "new_segment").agg(
        count("*").alias("contracts")
    )


def build_customer_overview(
    contracts: DataFrame,
    devices: DataFrame,
    records: DataFrame,
    profile_history: DataFrame,
    window: DateWindow,
    mapping: AppMapping = DEFAULT_MAPPING,
) -> DataFrame:
    """Build one row per current subscriber: plan, devices, usage in the window and change from the latest profile.

    All four tables are aggregated by contract, so the joins reuse that partitioning.
    """
    customer_since = F.min("effective_time").alias("customer_since")
    version_precedence = ["is_current", *CONTRACT_DIMENSION.precedence]
    subscribers = max_row_per_key(
        contracts.drop("end_time"), ["contract"], version_precedence, customer_since
    )
    device_counts = devices.groupBy("contract").agg(count("*").alias("boxes"))
    last_date = F.max("log_date").alias("last_date")
    current_usage = rfm.compute_window_measures(
        filter_views(records, mapping), window, window.day_after, last_date
    )
    profile_totals = profile_history.select(
        "contract", "effective_time", row_sum(mapping.columns).alias("previous_seconds")
    )
    previous_usage = max_row_per_key(
        profile_totals, ["contract"], ["effective_time"]
    ).drop("effective_time")

    overview = subscribers.filter("is_current")
    for metrics in (device_counts, current_usage, previous_usage):
        overview = overview.join(metrics, "contract", "left")
    return overview.fillna(0, ["boxes", "active_days", "monetary"]).select(
        "contract",
        *CONTRACT_DIMENSION.attributes,
        "customer_since",
        "boxes",
        "active_days",
        "last_date",
        col("monetary").alias("watch_seconds"),
        "previous_seconds",
        (col("monetary") - col("previous_seconds")).alias("change_seconds"),
    )


def _get_views_and_window(
    records: DataFrame, mapping: AppMapping
) -> tuple[DataFrame, DateWindow]:
    """Return dated ``views`` and ``seconds``, pre-aggregated by day where worthwhile, and their date range.

    Daily aggregates need two shuffles, one to aggregate and one to partition by contract, while raw views need
    only one. Hot contracts are always pre-aggregated, and the rest only if a sample shows that doing so more
    than halves the row count.
    """
    views = filter_dated_views(records, mapping).select(
        "contract",
        lit(1).alias("views"),
        "log_date",
        "category",
        col("total_duration").alias("seconds"),
    )
    if (is_hot_key := build_hot_key_predicate(records, ["contract"])) is None:
        is_hot_key = lit(False)
    should_aggregate = is_hot_key | (xxhash64("contract") % _CONTRACTS_PER_TRIAL == 0)
    # Null out all but the date on the remaining views, so the date range needs no separate scan.
    masked_columns = {
        name: when(should_aggregate, col(name))
        for name in views.columns
        if name != "log_date"
    }
    daily_totals = materialize(
        _aggregate_daily_views(views.withColumns(masked_columns))
    )
    aggregated_views = daily_totals.dropna(subset="contract")
    remaining_views = views.filter(~should_aggregate)

    [(avg_views_per_group,)] = (
        aggregated_views.filter(~is_hot_key).agg(avg("views")).collect()
    )
    if (avg_views_per_group or 0) > 2:
        remaining_views = _aggregate_daily_views(remaining_views)
    return remaining_views.unionByName(aggregated_views), get_date_span(daily_totals)


def _aggregate_daily_views(views: DataFrame) -> DataFrame:
    aggregates = [F.sum(name).alias(name) for name in ("views", "seconds")]
    return views.groupBy("contract", "log_date", "category").agg(*aggregates)
