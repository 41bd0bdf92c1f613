"""Named queries on the medallion layers, each reading the tables in a data directory.

The RFM queries score all dated log records using the rule in ``plans.rfm``. Their ``month`` sets the
report date (the day after the month ends) and the period length used to compute frequency.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewmart.functions.categories import with_most_watched
from viewmart.functions.dates import DateWindow, start_of_day
from viewmart.functions.segments import rfm_to_segment, invert_recency_score
from viewmart.functions.values import sum_or_zero
from viewmart.operators import history, sets
from viewmart.plans import bronze, devices, orders, rfm, silver
from viewmart.plans.subscribers import CONTRACT_DIMENSION, with_subscription
from viewmart.sources.extracts import DEFAULT_MONTH, load

# App groups in the analysts' app catalog.
CATALOG_GROUPS = ("Demand", "Family", "Leisure", "Live", "Shop")


def union_stored_and_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct union of stored and resent records, with a count for each source.

    Records are compared on all columns, so a resend with stored copies is an exact duplicate.
    """
    return sets.distinct_with_counts(
        stored_copies=load(spark, data_dir, "watch_log"),
        resent_copies=bronze.flatten_resends(load(spark, data_dir, "log_resends")),
    )


def align_stored_and_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stored and resent watch time per contract and day, with the stored column first.

    A side with no records for the day is null. Records with a null contract or date are dropped.
    """

    def sum_daily_duration(records: DataFrame, output_column: str) -> DataFrame:
        keys = ["contract", "log_date"]
        return (
            records.dropna(subset=keys)
            .groupBy(*keys)
            .agg(sum_or_zero("total_duration").alias(output_column))
        )

    stored = load(spark, data_dir, "watch_log")
    resent = bronze.flatten_resends(load(spark, data_dir, "log_resends"))
    return sets.join_on_shared_columns(
        sum_daily_duration(stored, "stored_duration"),
        sum_daily_duration(resent, "resent_duration"),
    )


def dedup_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bronze records, flagging ids with conflicting duplicates.

    The latest record per id is kept, with ties broken by longest duration. Rows with a null id are all kept.
    """
    return bronze.deduplicate(load(spark, data_dir, "watch_log"))


def pivot_by_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot watch time per contract by the analysts' app groups instead of the built-in categories.

    Every group gets a column, even if unused. Apps outside those groups are excluded.
    """
    records = load(spark, data_dir, "watch_log")
    catalog = load(spark, data_dir, "app_catalog")
    return silver.pivot_group_durations(records, catalog, CATALOG_GROUPS)


def most_watch_any_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most watched column for each row of the app catalog pivot and the profile history.

    Labels are derived from the pivot column names, so no app mapping is needed.
    """
    catalog = pivot_by_catalog(spark, data_dir).withColumn(
        "effective_time", start_of_day(None)
    )
    pivots = {"catalog": catalog, "history": load(spark, data_dir, "profile_history")}
    columns = ["contract", "effective_time", "most_watch", "top_duration"]
    labelled = [
        with_most_watched(pivot).withColumn("pivot_name", lit(name))
        for name, pivot in pivots.items()
    ]
    return sets.union_strict(*[df.select("pivot_name", *columns) for df in labelled])


def rfm_segments(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Compute each contract's RFM measures, code and segment using exact terciles.

    ``recency`` is the days since its last record, ``frequency`` its active days as a percentage of the
    month, and ``monetary`` its total duration across all apps.
    """
    frequency = rfm.frequency(col("active_days"), len(month)).alias("frequency")
    scored = rfm.with_scores(_load_rfm_measures(spark, data_dir, month))
    return scored.select(
        "contract", "recency", frequency, "monetary", "rfm", "type_of_customers"
    )


def approx_rfm_segments(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Compute each contract's RFM measures, code and segment using approximate terciles.

    The measures are exact. Cut points are computed in one pass, with a rank error of up to 0.1% of contracts.
    """
    return rfm.with_approximate_scores(_load_rfm_measures(spark, data_dir, month))


def rfm_segments_recent_best(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Compute segments with recent viewers scoring highest, as in standard RFM, and flag those that change."""
    scored = rfm.with_scores(_load_rfm_measures(spark, data_dir, month))
    return (
        scored.select(
            "contract",
            col("rfm").alias("default_rfm"),
            invert_recency_score("rfm").alias("rfm"),
        )
        .withColumn("type_of_customers", rfm_to_segment("rfm"))
        .withColumn(
            "segment_changed", col("type_of_customers") != rfm_to_segment("default_rfm")
        )
    )


def rfm_cut_points(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Return the tercile cut points for the three scores, to explain a contract's RFM code."""
    return rfm.compute_cut_points(
        _load_rfm_measures(spark, data_dir, month), len(month)
    )


def rfm_code_grid(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Return all 27 RFM codes with their segment, customer count and watch time. Unused codes have zeros."""
    return rfm.build_code_grid(
        rfm.with_scores(_load_rfm_measures(spark, data_dir, month))
    )


def rfm_report_preview(
    spark: SparkSession,
    data_dir: str,
    month: DateWindow = DEFAULT_MONTH,
    rows: int = 100,
) -> DataFrame:
    """Return the first rows of the RFM report, ordered by code and contract, with the report date.

    Scores are computed on the full dataset, not a sample.
    """
    return rfm.build_report_preview(
        rfm.with_scores(_load_rfm_measures(spark, data_dir, month)),
        month.day_after,
        rows,
    )


def rfm_by_area(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Segment customers within their own area, so that low-activity regions also have top-segment customers.

    The area comes from the contract's current version. Contracts without one are scored as a separate group.
    """
    measures = with_subscription(
        _load_rfm_measures(spark, data_dir, month),
        load(spark, data_dir, "contract_dim"),
        "area",
    )
    return rfm.with_scores_by(measures, "area").select(
        "contract", "area", "rfm", "type_of_customers"
    )


def scd2_change_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify how the subscriber extract would change each contract, for review before it is applied.

    A contract is ``new``, ``changed`` (with the attributes that differ), ``unchanged`` or ``deleted``.
    """
    updates = load(spark, data_dir, "contract_updates")
    return history.classify_changes(
        load(spark, data_dir, "contract_dim"), updates, CONTRACT_DIMENSION
    )


def scd2_change_set_any_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change set that closes and reopens every matched current version, even if unchanged.

    Only the staged rows are returned, for a downstream system to merge. See ``build_wide_change_set``.
    """
    updates = load(spark, data_dir, "contract_updates")
    return history.build_wide_change_set(
        load(spark, data_dir, "contract_dim"), updates, CONTRACT_DIMENSION
    )


def contracts_at_month_start(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Return each contract's version as of the start of the month, for billing and month-end comparison."""
    return history.get_versions_as_of(
        load(spark, data_dir, "contract_dim"),
        CONTRACT_DIMENSION,
        start_of_day(month.start),
    )


def cdc_latest_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for each device in the CDC feed, keeping deletes as tombstones.

    Changes are ordered by LSN because they arrive out of order and their timestamps can tie.
    """
    return devices.get_latest_changes(load(spark, data_dir, "device_changes"))


def job_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order count and total value for each extract. Both are null if its payload is invalid."""
    return orders.compute_order_totals(load(spark, data_dir, "order_batches"))


def _load_rfm_measures(
    spark: SparkSession, data_dir: str, month: DateWindow
) -> DataFrame:
    return rfm.compute_measures(load(spark, data_dir, "watch_log"), month.day_after)
