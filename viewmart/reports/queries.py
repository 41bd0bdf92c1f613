"""Named report queries that load their input tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewmart.functions.categories import DEFAULT_MAPPING
from viewmart.functions.dates import DateWindow
from viewmart.functions.values import row_sum
from viewmart.operators.sampling import stratified_sample
from viewmart.plans.silver import pivot_category_durations
from viewmart.reports import audience, estimates, households, subscribers, usage
from viewmart.sources.extracts import DEFAULT_MONTH, load
from viewmart.workspace import create_work_table


def daily_category_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, viewers, watch time and median view duration per day and category, for the daily dashboard."""
    return usage.aggregate_daily_usage(load(spark, data_dir, "watch_log"))


def contract_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each customer's watched categories by watch time and report the top category's share.

    ``concentration`` is the sum of squared shares (Herfindahl index): 1 for a single category, lower for a mix.
    """
    return usage.rank_category_preferences(load(spark, data_dir, "watch_log"))


def top_contracts_per_category(
    spark: SparkSession, data_dir: str, places: int = 100
) -> DataFrame:
    """Return the top viewers of each category with their share of its watch time. Ties are broken by contract."""
    return usage.get_top_viewers(load(spark, data_dir, "watch_log"), places)


def usage_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report watch time by customer decile to show its concentration among heavy viewers."""
    return usage.compute_usage_concentration(load(spark, data_dir, "watch_log"))


def stratified_contract_sample(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a deterministic customer sample stratified by most-watched category, for previews and control groups.

    Each stratum's sample size is exactly proportional, rounded up, so even the smallest is represented.
    """
    total_duration = row_sum(DEFAULT_MAPPING.columns).alias("sum_duration")
    customers = pivot_category_durations(load(spark, data_dir, "watch_log")).select(
        "contract", "most_watch", total_duration
    )
    return stratified_sample(customers, "contract", "most_watch", one_in, seed)


def rolling_active_contracts(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Report exact daily and rolling seven-day active customers, and their ratio (stickiness)."""
    return audience.count_rolling_active_contracts(
        load(spark, data_dir, "watch_log"), month
    )


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly retention for customer cohorts grouped by first active week. Weeks start on Monday."""
    return audience.compute_cohort_retention(load(spark, data_dir, "watch_log"))


def last_day_activity(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Report each customer's usage on their last active day and the days since then, for win-back offers."""
    return audience.last_day(load(spark, data_dir, "watch_log"), month.day_after)


def app_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report audience overlap between catalog apps, as a basis for bundles and cross-promotion.

    A ``lift`` above 1 means that two apps share more users than expected by chance.
    """
    return audience.compute_app_affinity(
        load(spark, data_dir, "watch_log"), load(spark, data_dir, "app_catalog")
    )


def daily_plan_headcount(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Count active subscribers per plan at the start of each day of the month, from the SCD Type 2 history."""
    return subscribers.compute_plan_headcount(
        load(spark, data_dir, "contract_dim"), month
    )


def plan_change_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly transitions between plans, to track the upgrades and downgrades that net headcounts hide."""
    return subscribers.count_plan_transitions(load(spark, data_dir, "contract_dim"))


def usage_by_plan_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report watch time by each contract's plan as of the view date, rather than its current plan.

    Views with no effective version are reported with ``has_version`` set to false.
    """
    return subscribers.aggregate_usage_by_plan(
        load(spark, data_dir, "watch_log"), load(spark, data_dir, "contract_dim")
    )


def area_plan_usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report viewers and watch time by current area, plan and category, with all subtotals, for dashboards.

    ``rolled_up`` distinguishes subtotals from null dimension values; see ``build_usage_cube``.
    """
    return subscribers.build_usage_cube(
        load(spark, data_dir, "watch_log"), load(spark, data_dir, "contract_dim")
    )


def segment_migration(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Count segment transitions between each customer's latest stored profile and this month.

    The old segment is ``none`` for new customers, and the new segment is ``none`` for inactive ones.
    """
    profile_history = load(spark, data_dir, "profile_history")
    return subscribers.count_segment_migrations(
        load(spark, data_dir, "watch_log"), profile_history, month
    )


def customer_360(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Build one wide row per current subscriber: plan, devices, this month's activity and how it has changed."""
    return subscribers.build_customer_overview(
        contracts=load(spark, data_dir, "contract_dim"),
        devices=load(spark, data_dir, "devices"),
        records=load(spark, data_dir, "watch_log"),
        profile_history=load(spark, data_dir, "profile_history"),
        window=month,
    )


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group contracts that share devices, directly or transitively, into households.

    Every contract in the log gets its household's ID, size and watch time. A contract with no shared device
    forms its own household.
    """
    return households.assign_households(load(spark, data_dir, "watch_log"))


def hops_from_terminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts linked to a terminated one by shared devices: customers who may have churned and returned.

    ``hops`` counts the shared devices on the shortest path, and is 0 for the terminated contracts themselves.
    """
    is_terminated = col("is_current") & (col("status") == "terminated")
    terminated = load(spark, data_dir, "contract_dim").filter(is_terminated)
    return households.compute_hop_distances(
        load(spark, data_dir, "watch_log"), terminated
    )


def approx_reach_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per category by day, week and month, from stored daily sketches.

    Daily distinct counts are not additive, but their sketches can be merged without rescanning the log.
    """
    sketch_table = create_work_table(spark, "reach-sketches")
    sketch_table.save(
        estimates.build_daily_reach_sketches(load(spark, data_dir, "watch_log"))
    )
    return estimates.estimate_reach_by_period(sketch_table.read())


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of view duration per day and category."""
    return estimates.estimate_duration_quantiles(load(spark, data_dir, "watch_log"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts and devices that account for at least 0.2 percent of the log, including placeholder values."""
    return estimates.find_heavy_hitters(
        load(spark, data_dir, "watch_log"), ["contract", "mac"]
    )


def approx_returning_audience(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Estimate the number of customers active on both days, for every pair of days in the month."""
    return estimates.estimate_returning_audience(
        load(spark, data_dir, "watch_log"), month
    )
