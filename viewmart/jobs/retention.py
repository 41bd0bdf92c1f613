"""Retention and erasure jobs that permanently delete expired partitions and former customers' data."""

import logging
from dataclasses import replace
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, lit, translate, trim, when

from viewmart.functions.values import non_negative_seconds, sum_or_zero
from viewmart.operators.sets import union_strict
from viewmart.operators.skew import Lookup
from viewmart.plans.bronze import DATE_PARTITION_COLUMN, volume_aggregates
from viewmart.sources.folders import rebalance_for_write
from viewmart.sources.table import Batch, Table
from viewmart.workspace import materialize

log = logging.getLogger(__name__)

_SUMMARY_KEY = ("log_date", "contract", "app_name")


class ErasureError(RuntimeError):
    """Raised when a contract on the erasure list is still present in a table's files."""


def summarize_daily(records: DataFrame) -> DataFrame:
    """Aggregate row count, total duration and the sum of positive durations per day, contract and app."""
    return records.groupBy(*_SUMMARY_KEY).agg(
        *volume_aggregates(), F.sum(non_negative_seconds()).alias("watch_seconds")
    )


def expire_days(
    bronze: Table, summaries: Table, run_date: date, keep_days: int = 14
) -> list[date]:
    """Replace bronze records older than ``keep_days`` as of ``run_date`` with daily summaries; return their dates.

    Late-arriving records for an expired day are added to its summaries. Undated records never expire, and other
    partitions are not touched. The summary table tracks the files it has processed, so a failure before they
    are deleted causes no double counting on retry.
    """
    folder = bronze.folder()
    source = f"expiry of {bronze.path}"
    if folder.partition_by != DATE_PARTITION_COLUMN or keep_days < 0:
        raise ValueError(
            "Expiry needs a table that is partitioned by date, and no negative number of days"
        )
    summaries.create_if_absent(
        summarize_daily(folder.rows([])).schema, DATE_PARTITION_COLUMN
    )
    expired_days = sorted(
        bronze.partitions_of(
            folder.rows().filter(col("log_date") < run_date - timedelta(keep_days))
        )
    )
    if expired_days:
        files_by_partition = folder.files()
        processed = set(summaries.last_mark(source) or [])
        files = [
            name for day in expired_days for name in files_by_partition[day.isoformat()]
        ]
        partial_totals = summaries.read(expired_days).union(
            summarize_daily(
                folder.scan(name for name in files if name not in processed)
            )
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in partial_totals.columns
            if name not in _SUMMARY_KEY
        ]
        totals = rebalance_for_write(
            partial_totals.groupBy(*_SUMMARY_KEY).agg(*sum_exprs), DATE_PARTITION_COLUMN
        )
        summaries.replace_partitions(totals, expired_days, Batch(source, files))
        bronze.replace_partitions(folder.rows([]), expired_days)
    log.info("%s: %d days expired", bronze.path, len(expired_days))
    return expired_days


def list_terminated(dimension: DataFrame, erasure_list: Table) -> None:
    """Append contracts whose current versions are all terminated to the erasure list.

    The list is persisted because erasure deletes the rows it is derived from.
    """
    current = dimension.filter("is_current").groupBy(
        _normalize_contract().alias("contract")
    )
    terminated = current.agg(
        bool_and(col("status").eqNullSafe("terminated")).alias("has_ended")
    ).filter("has_ended")
    erasure_list.create_if_absent("contract string")
    erasure_list.add(
        terminated.select("contract")
        .dropna()
        .join(erasure_list.read(), "contract", "left_anti")
    )


def erase_contracts(
    erasure_list: DataFrame,
    bronze: Table,
    dimension: Table,
    profiles: Table,
    devices: Table,
) -> DataFrame:
    """Delete the listed contracts from ``bronze``, ``dimension`` and ``profiles``, and null them in ``devices``.

    Matching ignores ASCII case and surrounding spaces. Only partitions with a match are rewritten, and their old
    files are removed. All files are then rescanned, and any remaining match raises ``ErasureError``.
    Returns per-table counts of rows before, rows erased, rows after and remaining contracts.
    """
    erasure_keys = erasure_list.select(
        _normalize_contract().alias("_spelling"), lit(True).alias("_is_listed")
    ).distinct()
    erasure_keys = Lookup(materialize(erasure_keys), ["_spelling"])
    tables = {
        "watch_log": bronze,
        "contract_dim": dimension,
        "profile_history": profiles,
        "devices": devices,
    }
    return union_strict(
        *[
            _erase_from_table(name, table, erasure_keys, keep_rows=table is devices)
            for name, table in tables.items()
        ]
    )


def _normalize_contract() -> Column:
    return translate(trim("contract"), ascii_lowercase, ascii_uppercase)


def _erase_from_table(
    table_name: str, table: Table, erasure_keys: Lookup, keep_rows: bool
) -> DataFrame:
    def flag_listed(df: DataFrame) -> DataFrame:
        return erasure_keys.join(
            df.withColumn("_spelling", _normalize_contract()), "left"
        )

    folder = table.folder()
    is_listed = col("_is_listed").isNotNull()
    row_counts = flag_listed(
        folder.rows().groupBy(folder.partition().alias("partition"), "contract").count()
    )
    matches_by_partition = dict(
        row_counts.filter(is_listed).groupBy("partition").sum("count").collect()
    )
    rows_before = folder.rows().count()
    if matches_by_partition:
        retained = flag_listed(folder.rows(matches_by_partition)).filter(
            ~is_listed | lit(keep_rows)
        )
        retained = retained.withColumn("contract", when(~is_listed, col("contract")))
        table.replace_partitions(
            retained.select(*folder.schema.names), matches_by_partition
        )

    remaining = materialize(
        flag_listed(
            folder.rows().groupBy(_normalize_contract().alias("contract")).count()
        )
    )
    drafts = [
        flag_listed(replace(folder, path=path).rows())
        for path in table.abandoned_drafts()
    ]
    if not all(df.filter(is_listed).isEmpty() for df in (remaining, *drafts)):
        raise ErasureError(
            f"Listed contracts remain in {table.path} or in {table.abandoned_drafts()}"
        )
    return remaining.agg(
        lit(table_name).alias("table_name"),
        lit(rows_before).cast("bigint").alias("rows_before"),
        lit(sum(matches_by_partition.values())).cast("bigint").alias("rows_erased"),
        sum_or_zero("count").alias("rows_after"),
        count("contract").alias("contracts_after"),
    )
