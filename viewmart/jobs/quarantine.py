"""Jobs that quarantine rejected records and replay the repairable ones."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from viewmart.functions.values import sum_or_zero
from viewmart.plans.bronze import (
    BRONZE_COLUMNS,
    DATE_PARTITION_COLUMN,
    repair_rejected_lines,
)
from viewmart.sources.folders import rebalance_for_write
from viewmart.sources.table import Batch, Table
from viewmart.workspace import materialize

log = logging.getLogger(__name__)


class RejectedLinesError(ValueError):
    """Raised when a strict load rejects lines. The rejected lines are in the quarantine table."""


def quarantine_lines(
    rejected: DataFrame, quarantine: Table, strict: bool = False
) -> DataFrame:
    """Overwrite the quarantine table with a full load's rejects and return them. ``strict`` raises if any exist."""
    quarantine.save(rejected, "overwrite")
    if strict and (
        reason_counts := dict(quarantine.read().groupBy("reason").count().collect())
    ):
        raise RejectedLinesError(
            f"Lines were rejected: {reason_counts}; see {quarantine.path}"
        )
    return quarantine.read()


def quarantine_delivery(rejected: DataFrame, quarantine: Table) -> None:
    """Add one delivery's rejected rows to the quarantine table.

    The rows go to a ``delivery`` partition keyed by their checksum, so a rerun overwrites only that partition.
    """
    checksum = sum_or_zero(xxhash64(*rejected.columns).cast("decimal(38)")) % 2**62
    [(delivery_id,)] = rejected.agg(checksum.cast("bigint")).collect()
    delivery_rows = rejected.withColumn("delivery", lit(delivery_id).cast("bigint"))
    if quarantine.exists():
        quarantine.replace_partitions(delivery_rows, [delivery_id])
    else:
        quarantine.save(delivery_rows, "error", "delivery")


def replay_quarantine(quarantine: Table, bronze: Table) -> DataFrame:
    """Move quarantined lines with repairable type errors into bronze, leaving the rest in quarantine.

    Returns each line with a ``recovered`` flag and its repaired record, if any. The processed quarantine files are
    committed to bronze with their records, so a failure before the quarantine rewrite causes no duplicates on retry.
    """
    folder = quarantine.folder()
    source = f"replay of {quarantine.path}"
    files = sorted(
        name for file_sizes in folder.files().values() for name in file_sizes
    )
    replayed = set(bronze.last_mark(source) or [])
    old, new = (
        folder.scan(name for name in files if (name in replayed) == is_replayed)
        for is_replayed in (True, False)
    )
    lines = old.withColumn("is_new", lit(False)).union(
        new.withColumn("is_new", lit(True))
    )
    repair_results = materialize(repair_rejected_lines(lines))

    if recovered_count := repair_results.filter("recovered").count():
        records = repair_results.filter("recovered AND is_new").select(*BRONZE_COLUMNS)
        bronze.add(
            rebalance_for_write(records, DATE_PARTITION_COLUMN), Batch(source, files)
        )
        quarantine.save(
            repair_results.filter("NOT recovered").select(*folder.schema.names),
            "overwrite",
        )
    log.info("Recovered %d lines of %s", recovered_count, quarantine.path)
    return repair_results.drop("is_new")
