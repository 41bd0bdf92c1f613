"""Data quality checks for the contract dimension and device registry, including their coverage of the log."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from viewmart.functions.values import (
    normalize_mac,
    is_invalid_duration,
    is_valid_mac,
    is_valid_contract,
)
from viewmart.operators.history import Dimension
from viewmart.operators.ordering import KeyedWindow, max_row_per_key
from viewmart.plans.devices import (
    get_latest_states,
    snapshot_to_states,
    changes_to_states,
)


def count_history_violations(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Count SCD Type 2 integrity violations per key and violation type. Valid keys produce no rows.

    The types are ``no_current``, ``many_current``, ``flag_mismatch`` (current with an end time, or closed
    without one), ``reversed``, and ``overlap`` and ``gap`` between consecutive versions.
    """
    key = dimension.key
    is_current = col(dimension.is_current)
    start = col(dimension.effective_time)
    end = col(dimension.end_time)
    intervals = history.groupBy(key, start, end).agg(
        count("*").alias("copies"),
        count_if(is_current).alias("current"),
        count_if(is_current == end.isNotNull()).alias("mismatched"),
    )
    version_window = KeyedWindow(history, [key], [start, end.asc_nulls_last()])
    with_previous = version_window.with_adjacent(
        intervals, {"before": lag(struct(end.alias("end")))}
    )

    def count_adjacent_violations(is_violation: Callable[[Column], Column]) -> Column:
        """Count violations between consecutive intervals and between duplicates of the same interval."""
        between_intervals = count_if(
            col("before").isNotNull() & is_violation(col("before.end"))
        )
        return between_intervals + F.sum(
            when(is_violation(end), col("copies") - 1).otherwise(0)
        )

    current_count = F.sum("current")
    violations = with_previous.groupBy(key).agg(
        (current_count == 0).cast("bigint").alias("no_current"),
        when(current_count > 1, current_count).alias("many_current"),
        F.sum("mismatched").alias("flag_mismatch"),
        F.sum(when(end < start, col("copies"))).alias("reversed"),
        count_adjacent_violations(
            lambda previous_end: previous_end.isNull() | (previous_end > start)
        ).alias("overlap"),
        count_adjacent_violations(lambda previous_end: previous_end < start).alias(
            "gap"
        ),
    )
    return violations.unpivot(key, None, "fault", "occurrences").filter(
        col("occurrences") > 0
    )


def find_coverage_gaps(records: DataFrame, contracts: DataFrame) -> DataFrame:
    """Find logged contracts that are ``unknown`` or ``closed``, and current ones with no logs (``dormant``)."""
    activity = (
        records.filter(is_valid_contract())
        .groupBy("contract")
        .agg(count("*").alias("row_count"), F.max("log_date").alias("last_date"))
    )
    known_contracts = (
        contracts.filter(is_valid_contract())
        .groupBy("contract")
        .agg(bool_or("is_current").alias("is_open"))
    )
    has_views = col("row_count").isNotNull()
    is_open = col("is_open")
    gap_kind = (
        when(is_open.isNull(), "unknown")
        .when(has_views & ~is_open, "closed")
        .when(~has_views & is_open, "dormant")
    )
    return (
        activity.join(known_contracts, "contract", "full")
        .select(
            "contract",
            gap_kind.alias("gap_kind"),
            zeroifnull("row_count").alias("row_count"),
            "last_date",
        )
        .filter(col("gap_kind").isNotNull())
    )


def find_unregistered_devices(
    records: DataFrame, devices: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return activity totals for logged devices that are missing from both the registry and its change feed.

    Uses a union and an aggregation instead of an anti join. Spark would push the anti join below the log
    aggregation, where all rows of a hot device would be shuffled to a single task.
    """
    activity = records.groupBy("mac", "contract").agg(
        count("*").alias("rows"),
        F.min("log_date").alias("first_date"),
        F.max("log_date").alias("last_date"),
    )
    registered = (
        devices.select("mac")
        .union(changes.select("new_row.mac"))
        .withColumn("is_entry", lit(True))
    )
    combined = activity.unionByName(registered, allowMissingColumns=True).withColumn(
        "mac", normalize_mac()
    )
    per_device = combined.groupBy("mac").agg(
        F.sum("rows").alias("row_count"),
        count_distinct(when(is_valid_contract(), col("contract"))).alias("contracts"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        (is_valid_mac() & (count("is_entry") == 0)).alias("is_unknown"),
    )
    return per_device.filter("is_unknown").drop("is_unknown")


def count_firmware_faults(
    records: DataFrame, devices: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count registered devices in the log and their records with invalid durations, per model and firmware.

    Uses each device's latest state after all changes. If several devices share a MAC address, the one with
    the highest ``device_id`` is used.
    """
    current_devices = get_latest_states(
        snapshot_to_states(devices).unionByName(changes_to_states(changes))
    ).filter(~col("is_deleted"))
    registered = current_devices.select(
        normalize_mac().alias("mac"), "device_id", "model", "firmware"
    ).filter(is_valid_mac())
    activity = records.groupBy("mac").agg(
        count("*").alias("rows"), count_if(is_invalid_duration()).alias("faulty")
    )
    enriched = activity.withColumn("mac", normalize_mac()).join(
        max_row_per_key(registered, ["mac"], ["device_id"]), "mac"
    )
    return enriched.groupBy("model", "firmware").agg(
        count_distinct("mac").alias("boxes"),
        F.sum("rows").alias("row_count"),
        F.sum("faulty").alias("faulty_rows"),
        (F.sum("faulty") / F.sum("rows")).alias("fault_rate"),
    )
