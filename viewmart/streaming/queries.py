"""Named queries that replay a data folder's tables as streams into work tables, and return the result.

Results do not depend on how the input is split into micro-batches. To maintain production tables, call
the streaming job named in each docstring directly.
"""

from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.dates import DateWindow
from viewmart.operators.keyed_table import create_keyed_work_table
from viewmart.plans.bronze import volume_aggregates
from viewmart.sources.extracts import DEFAULT_MONTH, load, load_stream
from viewmart.streaming import devices, ingest, viewing
from viewmart.streaming.runner import Run
from viewmart.workspace import new_work_folder, create_work_table


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily record volumes after deduplicating the log stream.

    A duplicate matches an earlier record in every column. Replays ``keep_distinct_records``.
    """
    distinct = create_work_table(spark, "distinct-records")
    ingest.keep_distinct_records(
        load_stream(spark, data_dir, "watch_log"), distinct, _create_replay_run(spark)
    )
    return (
        distinct.read()
        .groupBy("log_date")
        .agg(*volume_aggregates())
        .withColumnRenamed("row_count", "record_count")
    )


def stream_resend_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and lateness of resent records per hour of arrival.

    This shows how long a day's metrics can keep changing. Replays ``monitor_resends``.
    """
    hourly = create_work_table(spark, "resend-lateness")
    ingest.monitor_resends(
        load_stream(spark, data_dir, "log_resends"), hourly, _create_replay_run(spark)
    )
    return hourly.read()


def stream_sliding_category_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watch time per category over seven-day windows that slide by one day.

    Window starts are inclusive and ends are exclusive. Replays ``track_category_usage``.
    """
    usage = create_work_table(spark, "category-usage")
    viewing.track_category_usage(
        load_stream(spark, data_dir, "watch_log"), usage, _create_replay_run(spark)
    )
    return usage.read()


def stream_contract_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's watch time per category and RFM metrics, kept up to date between monthly reports.

    An active customer with no views has no most-watched category. Replays ``track_profiles``.
    """
    profiles = create_keyed_work_table(spark, "profiles")
    viewing.track_profiles(
        load_stream(spark, data_dir, "watch_log"), profiles, _create_replay_run(spark)
    )
    return profiles.read()


def stream_viewing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's viewing spells: intervals of consecutive days with viewing in any app.

    A day without viewing ends an interval, unless a late record fills the gap. Replays ``track_spells``.
    """
    spells = create_keyed_work_table(spark, "spells")
    viewing.track_spells(
        load_stream(spark, data_dir, "watch_log"), spells, _create_replay_run(spark)
    )
    return spells.read()


def stream_blocked_viewing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each viewing record on a day when the contract was suspended or terminated.

    Such viewing indicates that the block has not propagated to the device. Replays ``alert_blocked_viewing``.
    """
    alerts = create_work_table(spark, "alerts")
    contracts = load(spark, data_dir, "contract_dim")
    viewing.alert_blocked_viewing(
        load_stream(spark, data_dir, "watch_log"),
        contracts,
        alerts,
        _create_replay_run(spark),
    )
    return alerts.read()


def stream_device_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving copy of the device registry after applying its CDC feed.

    The change with the highest LSN determines each device's state. Replays ``mirror_register``.
    """
    mirror = create_keyed_work_table(spark, "mirror")
    changes = load_stream(spark, data_dir, "device_changes")
    devices.mirror_register(
        changes, load(spark, data_dir, "devices"), mirror, _create_replay_run(spark)
    )
    return devices.get_current_devices(mirror)


def stream_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return device, in-stock device and contract counts per model and firmware, updated from the CDC feed.

    Model and firmware pairs with no remaining devices are omitted. Replays ``track_fleet``.
    """
    counts, holders, mirror = (
        create_keyed_work_table(spark, name) for name in ("fleet", "holders", "mirror")
    )
    changes = load_stream(spark, data_dir, "device_changes")
    snapshot = load(spark, data_dir, "devices")
    devices.track_fleet(
        changes, snapshot, counts, holders, mirror, _create_replay_run(spark)
    )
    return counts.read()


def stream_device_history(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Return the device registry's SCD Type 2 history, built from its start-of-month snapshot and CDC feed.

    Versions from the snapshot have no ``start_lsn``. Replays ``track_device_history``.
    """
    history = create_keyed_work_table(spark, "device-history")
    journal = create_work_table(spark, "device-journal")
    changes = load_stream(spark, data_dir, "device_changes")
    snapshot = load(spark, data_dir, "devices")
    devices.track_device_history(
        changes, snapshot, month.start, history, journal, _create_replay_run(spark)
    )
    return history.read()


def stream_box_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage totals for newly registered devices that were used within their first week.

    A registration missing from the result may indicate a failed installation. Replays ``track_activations``.
    """
    activations = create_keyed_work_table(spark, "activations")
    events = create_work_table(spark, "box-events")
    changes = load_stream(spark, data_dir, "device_changes")
    records = load_stream(spark, data_dir, "watch_log")
    devices.track_activations(
        changes, records, activations, events, _create_replay_run(spark)
    )
    return activations.read()


def _create_replay_run(spark: SparkSession) -> Run:
    return Run(new_work_folder(spark, "progress"))
