"""Streaming jobs over the device registry's CDC feed, which may contain duplicate and out-of-order changes."""

from collections.abc import Sequence
from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    floor,
    lit,
    sequence,
    unix_date,
    when,
)

from viewmart.functions.values import normalize_mac, is_valid_mac
from viewmart.operators.key_filter import KeyBloomFilter
from viewmart.operators.keyed_table import KeyedTable
from viewmart.operators.skew import lookup_join
from viewmart.plans import devices
from viewmart.sources.table import Batch, Table
from viewmart.streaming.runner import Run, Stream
from viewmart.workspace import materialize

_ACTIVATION_SCHEMA = "lsn bigint, device_id bigint, first_view_date date, row_count bigint, watch_seconds bigint"
_RELEASE_KEY = ("model", "firmware")
_OWNER_KEY = (*_RELEASE_KEY, "contract")


def mirror_register(
    changes: Stream, snapshot: DataFrame, mirror: KeyedTable, run: Run
) -> None:
    """Replicate the device registry, initialized from ``snapshot``. Read the mirror with ``get_current_devices``.

    Each row stores its log sequence number (LSN), and deleted devices remain as tombstones, so that a
    late-arriving older change can neither overwrite a newer one nor restore a deleted device.
    """
    mirror.base.save(devices.snapshot_to_states(snapshot), "ignore")

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        _, after = _get_before_and_after_states(mirror, batch_df)
        mirror.upsert(after, ["device_id"], batch)

    run.each_batch(changes, upsert_batch)


def get_current_devices(mirror: KeyedTable) -> DataFrame:
    """Return the non-deleted devices from a table maintained by ``mirror_register``."""
    return (
        mirror.read()
        .filter(~col("is_deleted"))
        .select("device_id", *devices.DEVICE_COLUMNS)
    )


def track_fleet(
    changes: Stream,
    snapshot: DataFrame,
    counts: KeyedTable,
    holders: KeyedTable,
    mirror: KeyedTable,
    run: Run,
) -> None:
    """Maintain ``counts`` of devices, in-stock devices and contracts per model and firmware.

    Counts are updated incrementally: each micro-batch subtracts its devices' previous states, read from ``mirror``,
    and adds their new states. ``holders`` stores each contract's device count per model and firmware, to detect
    when a contract gains its first device or loses its last. The tables are written in reverse dependency order,
    so that a retried batch still reads unchanged inputs for its remaining writes.
    """
    states = devices.snapshot_to_states(snapshot)
    owners = _sum_by_key(states.withColumn("boxes", lit(1)), _OWNER_KEY, ["boxes"])
    for table, initial_df in (
        (mirror, states),
        (holders, owners),
        (counts, _compute_release_deltas(owners, lit(1))),
    ):
        if not table.base.exists():
            table.base.save(initial_df)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        old_states, new_states = map(
            materialize, _get_before_and_after_states(mirror, batch_df)
        )
        deltas = (
            _union_with_sign(old_states, new_states)
            .filter(~col("is_deleted"))
            .withColumnRenamed("sign", "boxes")
        )
        old_owners, new_owners = _apply_deltas(
            holders, _sum_by_key(deltas, _OWNER_KEY, ["boxes"]), _OWNER_KEY
        )
        _, new_counts = _apply_deltas(
            counts,
            _compute_release_deltas(
                _union_with_sign(old_owners, new_owners), col("sign")
            ),
            _RELEASE_KEY,
        )
        counts.replace_keys(
            new_counts.select(*_RELEASE_KEY), new_counts.filter("boxes > 0"), batch
        )
        holders.replace_keys(
            new_owners.select(*_OWNER_KEY), new_owners.filter("boxes > 0"), batch
        )
        mirror.upsert(new_states, ["device_id"], batch)

    run.each_batch(changes, process_batch)


def track_device_history(
    changes: Stream,
    snapshot: DataFrame,
    snapshot_date: date,
    history: KeyedTable,
    journal: Table,
    run: Run,
) -> None:
    """Maintain an SCD Type 2 history of the registry, starting from a snapshot taken at 00:00 on ``snapshot_date``.

    An apparent no-op change can matter once an earlier change arrives late. All states are therefore stored in
    ``journal``, which is used to rebuild the versions of every device affected by a micro-batch.
    """
    journal.save(devices.snapshot_to_states(snapshot, snapshot_date), "ignore")
    history.base.save(devices.snapshot_to_versions(snapshot, snapshot_date), "ignore")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        new_states = materialize(devices.changes_to_states(batch_df))
        journal.add(new_states, batch)
        states = materialize(
            KeyBloomFilter(new_states, ["device_id"]).matching(journal.read())
        )
        history.replace_keys(
            new_states.select("device_id"), devices.build_device_versions(states), batch
        )

    run.each_batch(changes, process_batch)


def track_activations(
    changes: Stream,
    records: Stream,
    activations: KeyedTable,
    events: Table,
    run: Run,
    days: int = 7,
) -> None:
    """Track each newly registered device's usage over its first ``days`` days, whichever stream is ahead.

    Without a watermark, Spark's stream-stream join would retain every log row in state indefinitely. Instead,
    ``events`` stores the registrations and daily totals per device, partitioned by a ``week`` number. Each
    micro-batch recomputes the join of the two event types for the affected devices and weeks only.
    """
    registrations = changes.filter(col("op") == "c").select(
        normalize_mac("new_row.mac").alias("mac"),
        col("changed_at").cast("date").alias("day"),
        "lsn",
        "device_id",
    )
    views = records.filter(
        col("log_date").isNotNull() & (col("total_duration") > 0)
    ).select(
        normalize_mac().alias("mac"), col("log_date").alias("day"), "total_duration"
    )
    activations.base.create_if_absent(_ACTIVATION_SCHEMA)
    week_offsets = range(ceil((days - 1) / 7) + 1)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        totals = batch_df.groupBy("mac", "day", "lsn", "device_id").agg(
            count("*").alias("rows"), F.sum("total_duration").alias("seconds")
        )
        new_events = materialize(totals.withColumn("week", floor(unix_date("day") / 7)))
        events.create_if_absent(new_events.schema, "week")
        events.add(new_events, batch)

        affected_weeks = {
            week - offset
            for week in events.partitions_of(new_events)
            for offset in week_offsets
        }
        weeks_to_read = {
            week + offset for week in affected_weeks for offset in week_offsets
        }
        device_events = materialize(
            KeyBloomFilter(new_events, ["mac"]).matching(events.read(weeks_to_read))
        )
        activations.upsert(
            _aggregate_activation_usage(
                device_events.filter(col("week").isin(affected_weeks)),
                device_events,
                days,
            ),
            ["lsn"],
            batch,
        )

    run.each_batch(
        registrations.filter(is_valid_mac()).unionByName(
            views, allowMissingColumns=True
        ),
        process_batch,
    )


def _get_before_and_after_states(
    mirror: KeyedTable, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the affected devices' states in ``mirror``, and their states after applying ``changes``."""
    incoming_states = materialize(devices.changes_to_states(changes))
    before = mirror.read(KeyBloomFilter(incoming_states, ["device_id"]))
    return before, devices.get_latest_states(before.unionByName(incoming_states))


def _union_with_sign(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )


def _sum_by_key(
    df: DataFrame, key_columns: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    return df.groupBy(*key_columns).agg(*[F.sum(name).alias(name) for name in measures])


def _compute_release_deltas(owner_counts: DataFrame, sign: Column) -> DataFrame:
    """Aggregate per-owner device counts into signed deltas per model and firmware."""
    device_count = col("boxes")
    in_stock = col("contract").isNull()
    deltas = {
        "boxes": sign * device_count,
        "in_stock": when(in_stock, sign * device_count).otherwise(0),
        "contracts": when(~in_stock & (device_count > 0), sign).otherwise(0),
    }
    return _sum_by_key(owner_counts.withColumns(deltas), _RELEASE_KEY, list(deltas))


def _apply_deltas(
    table: KeyedTable, deltas: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of ``table`` for the keys in ``deltas``, before and after adding the deltas."""
    deltas = materialize(deltas)
    before = materialize(table.read(KeyBloomFilter(deltas, key_columns)))
    return before, materialize(
        _sum_by_key(
            before.unionByName(deltas), key_columns, deltas.columns[len(key_columns) :]
        )
    )


def _aggregate_activation_usage(
    registration_events: DataFrame, viewing_events: DataFrame, days: int
) -> DataFrame:
    """Sum device usage over the first ``days`` days of each registration, omitting registrations with no usage."""
    is_registration = col("lsn").isNotNull()
    registrations = (
        registration_events.filter(is_registration).drop("rows", "seconds").distinct()
    )
    registered_macs = registrations.select("mac").distinct()
    daily_usage = (
        lookup_join(
            viewing_events.filter(~is_registration),
            registered_macs,
            ["mac"],
            "left_semi",
        )
        .groupBy("mac", "day")
        .agg(F.sum("rows").alias("rows"), F.sum("seconds").alias("seconds"))
    )
    activation_days = registrations.withColumn(
        "day", explode(sequence("day", date_add("day", days - 1)))
    )
    return (
        lookup_join(activation_days, materialize(daily_usage), ["mac", "day"])
        .groupBy("lsn", "device_id")
        .agg(
            F.min("day").alias("first_view_date"),
            F.sum("rows").alias("row_count"),
            F.sum("seconds").alias("watch_seconds"),
        )
    )
