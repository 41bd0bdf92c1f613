"""The set-top box registry and its CDC feed, which has at-least-once, out-of-order delivery.

Both are normalized to *states*: a device's attributes or deletion flag as of a log sequence number (``lsn``).
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from viewmart.functions.dates import start_of_day
from viewmart.operators.history import Dimension, build_versions
from viewmart.operators.ordering import KeyedWindow, max_row_per_key

DEVICE_COLUMNS = ("mac", "contract", "model", "firmware")

# Deletes are tracked like any other device state, and their versions are filtered out at the end.
_STATE_DIMENSION = Dimension("device_id", ("is_deleted", *DEVICE_COLUMNS))
_VERSION_RENAMES = {"lsn": "start_lsn", "changed_at": "effective_time"}
_VERSION_COLUMNS = (
    "device_id",
    "start_lsn",
    *DEVICE_COLUMNS,
    "is_current",
    "effective_time",
    "end_time",
)


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Convert each CDC event to the resulting device state. Deleted devices have null attributes."""
    is_deleted = col("op") == "d"
    attributes = [
        when(~is_deleted, col("new_row")[name]).alias(name) for name in DEVICE_COLUMNS
    ]
    return changes.select(
        "device_id", "lsn", "changed_at", is_deleted.alias("is_deleted"), *attributes
    )


def snapshot_to_states(
    devices: DataFrame, effective_date: date | None = None
) -> DataFrame:
    """Convert a registry snapshot to states with a null LSN, so they sort before every change."""
    return devices.select(
        "device_id",
        lit(None).cast("bigint").alias("lsn"),
        start_of_day(effective_date).alias("changed_at"),
        lit(False).alias("is_deleted"),
        *DEVICE_COLUMNS,
    )


def get_latest_states(states: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return the state with the highest LSN for each device, plus ``extra_aggregates`` over its states."""
    return max_row_per_key(states, ["device_id"], ["lsn"], *extra_aggregates)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each device's latest state and its ``change_count``, counting redelivered events once."""
    return get_latest_states(
        changes_to_states(changes).distinct(), count("*").alias("change_count")
    )


def snapshot_to_versions(devices: DataFrame, effective_date: date) -> DataFrame:
    """Initialize a history from a registry snapshot, with one open version per device."""
    versions = snapshot_to_states(devices, effective_date).withColumnsRenamed(
        _VERSION_RENAMES
    )
    return versions.withColumns(
        {"is_current": lit(True), "end_time": start_of_day(None)}
    ).select(*_VERSION_COLUMNS)


def build_device_versions(states: DataFrame) -> DataFrame:
    """Deduplicate states and build an SCD Type 2 history in LSN order. A delete only closes a version."""
    observations = states.withColumnsRenamed(_VERSION_RENAMES)
    versions = build_versions(
        observations.distinct(),
        KeyedWindow(observations, ["device_id"], ["start_lsn"]),
        _STATE_DIMENSION,
    )
    return versions.filter(~col("is_deleted")).select(*_VERSION_COLUMNS)
