"""Streaming jobs that maintain usage, profiles, viewing intervals and alerts from bronze records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    lit,
    size,
    when,
)

from viewmart.functions.categories import DEFAULT_MAPPING, AppMapping
from viewmart.functions.dates import DateWindow
from viewmart.functions.values import (
    array_literal,
    non_negative_seconds,
    row_sum,
    sum_or_zero,
)
from viewmart.operators.history import with_effective_days
from viewmart.operators.key_filter import KeyBloomFilter
from viewmart.operators.keyed_table import KeyedTable
from viewmart.operators.skew import Lookup, lookup_join
from viewmart.plans.silver import filter_activity, filter_dated_views, is_valid_view
from viewmart.plans.subscribers import CONTRACT_DIMENSION
from viewmart.sources.table import Batch, Table
from viewmart.streaming.runner import Run, Stream
from viewmart.workspace import materialize


def track_category_usage(
    records: Stream,
    usage: Table,
    run: Run,
    days: int = 7,
    mapping: AppMapping = DEFAULT_MAPPING,
) -> None:
    """Maintain view counts and watch time per category over windows of ``days`` days that slide by one day.

    The state store holds only daily totals per category, and only those totals are expanded into windows.
    """
    daily_totals = (
        filter_dated_views(records, mapping)
        .groupBy("log_date", "category")
        .agg(count("*").alias("views"), F.sum("total_duration").alias("seconds"))
    )

    def write_windows(batch_df: DataFrame, _: Batch) -> None:
        window = F.window(
            col("log_date").cast("timestamp_ntz"), f"{days} days", "1 day"
        )
        window_totals = batch_df.groupBy(window, "category").agg(
            F.sum("views").alias("view_count"), F.sum("seconds").alias("watch_seconds")
        )
        bounds = [
            col("window")[bound].cast("date").alias(f"window_{bound}")
            for bound in ("start", "end")
        ]
        usage.save(
            window_totals.select(*bounds, "category", "view_count", "watch_seconds"),
            "overwrite",
        )

    run.each_batch(daily_totals, write_windows, "complete")


def track_profiles(
    records: Stream,
    profiles: KeyedTable,
    run: Run,
    mapping: AppMapping = DEFAULT_MAPPING,
) -> None:
    """Maintain category watch times and RFM metrics per contract, upserting those changed by each micro-batch.

    A contract's state holds only its totals and its set of active dates, regardless of its record count.
    """
    totals = (
        filter_activity(records)
        .groupBy("contract")
        .agg(
            *mapping.sums(non_negative_seconds()),
            collect_set("log_date").alias("dates"),
            sum_or_zero("total_duration").alias("monetary"),
        )
    )
    updates = totals.select(
        "contract",
        *mapping.columns,
        when(row_sum(mapping.columns) > 0, mapping.most_watched()).alias("most_watch"),
        array_max("dates").alias("latest_date"),
        size("dates").cast("bigint").alias("active_days"),
        "monetary",
    )
    profiles.base.create_if_absent(updates.schema)
    run.each_batch(
        updates,
        lambda df, batch: profiles.upsert(materialize(df), ["contract"], batch),
        "update",
    )


def track_spells(records: Stream, spells: KeyedTable, run: Run) -> None:
    """Maintain each contract's spells (intervals of consecutive viewing days). A late record can merge two of them.

    Without a watermark, Spark's session windows would have to emit every historical interval in each micro-batch.
    Instead, each micro-batch merges its viewing days with the stored intervals of the affected contracts.
    """
    single_day_intervals = filter_activity(records.filter(is_valid_view())).select(
        "contract",
        col("log_date").alias("first_date"),
        col("log_date").alias("last_date"),
        lit(1).cast("bigint").alias("row_count"),
        col("total_duration").alias("watch_seconds"),
    )
    spells.base.create_if_absent(single_day_intervals.schema)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_intervals = materialize(
            _aggregate_intervals(batch_df.withColumn("spell", col("first_date")))
        )
        existing = spells.read(KeyBloomFilter(new_intervals, ["contract"]))
        spells.upsert(
            _merge_overlapping_intervals(existing.unionByName(new_intervals)),
            ["contract"],
            batch,
        )

    run.each_batch(single_day_intervals, upsert_batch)


def alert_blocked_viewing(
    records: Stream, contracts: DataFrame, alerts: Table, run: Run
) -> None:
    """Append an alert for each viewing record whose contract was blocked at the start of that day.

    The alert's ``status`` is ``terminated`` if any effective version has that status, and ``suspended`` otherwise.
    """
    blocked_versions = contracts.filter(col("status").isin("suspended", "terminated"))
    ever_blocked = Lookup(blocked_versions.select("contract").distinct(), ["contract"])
    views = (
        records.dropna(subset=["contract", "log_date"])
        .filter(col("total_duration") > 0)
        .select("log_id", "log_date", "contract", "mac", "total_duration")
    )
    alerts.create_if_absent(views.withColumn("status", lit("")).schema)

    def append_alerts(batch_df: DataFrame, batch: Batch) -> None:
        candidates = materialize(ever_blocked.join(batch_df, "left_semi"))
        if days := [
            day for (day,) in candidates.select("log_date").distinct().collect()
        ]:
            alerts.add(
                lookup_join(
                    candidates,
                    _expand_blocked_days(blocked_versions, days),
                    ["contract", "log_date"],
                ),
                batch,
            )

    run.each_batch(views, append_alerts)


def _merge_overlapping_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each contract's overlapping or adjacent intervals. A window partition has at most two rows per day."""
    window = Window.partitionBy("contract").orderBy("first_date")
    max_previous_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "follows_gap", datediff("first_date", max_previous_end) > 1
    )
    return _aggregate_intervals(
        flagged.withColumn("spell", count_if("follows_gap").over(window))
    )


def _aggregate_intervals(intervals: DataFrame) -> DataFrame:
    """Aggregate intervals into one row per ``contract`` and ``spell``."""
    aggregated = intervals.groupBy("contract", "spell").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("row_count").alias("row_count"),
        F.sum("watch_seconds").alias("watch_seconds"),
    )
    return aggregated.drop("spell")


def _expand_blocked_days(blocked_versions: DataFrame, days: list) -> DataFrame:
    """Return one row per contract and date in ``days`` on which it started out blocked, even if versions overlap."""
    spans = with_effective_days(
        blocked_versions, CONTRACT_DIMENSION, DateWindow(min(days), max(days))
    )
    blocked_days = F.filter(
        array_literal(days, "date"),
        lambda day: day.between(col("first_day"), col("last_day")),
    )
    status = when(bool_or(col("status") == "terminated"), "terminated").otherwise(
        "suspended"
    )
    return (
        spans.withColumn("log_date", explode(blocked_days))
        .groupBy("contract", "log_date")
        .agg(status.alias("status"))
    )
