"""Jobs that maintain SCD Type 2 history tables.

History tables are partitioned by their current flag, so an upsert reads and overwrites only the current
partition. Closed versions are appended to the historical partition, which grows but is never rewritten.
"""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from viewmart.functions.categories import DEFAULT_MAPPING, AppMapping
from viewmart.functions.dates import DateWindow, start_of_day
from viewmart.jobs.quarantine import quarantine_delivery
from viewmart.operators import history
from viewmart.operators.history import Dimension
from viewmart.operators.validation import validate
from viewmart.plans import gold
from viewmart.plans.subscribers import CONTRACT_DIMENSION
from viewmart.sources.table import Table
from viewmart.workspace import materialize

log = logging.getLogger(__name__)


class VersionCounts(NamedTuple):
    """The number of versions opened and closed by a job."""

    opened: int
    closed: int


def store_history(
    versions: DataFrame,
    table: Table,
    dimension: Dimension = CONTRACT_DIMENSION,
    mode: str = "error",
) -> None:
    """Write an SCD Type 2 table partitioned by its current flag, as the upsert jobs require."""
    table.save(versions, mode, dimension.is_current)


def upsert_dimension(
    table: Table,
    updates: DataFrame,
    quarantine: Table,
    dimension: Dimension = CONTRACT_DIMENSION,
    reopen_unchanged: bool = False,
) -> VersionCounts:
    """Upsert an extract into an SCD Type 2 table, closing changed versions and opening new ones.

    Only the latest update per key is applied. Updates missing a key or timestamp are quarantined. With
    ``reopen_unchanged``, every key in the extract gets a new version, even if its attributes are unchanged.
    """
    current_df = _read_current_rows(table, dimension)
    dimension.check(current_df, updates)
    quarantine_delivery(updates.filter(~history.is_valid_update(dimension)), quarantine)
    latest_df = materialize(history.get_latest_updates(updates, dimension))
    return _overwrite_current_rows(
        table,
        history.upsert(current_df, latest_df, dimension, reopen_unchanged),
        dimension,
    )


def close_missing(
    table: Table,
    extract: DataFrame,
    on: date,
    dimension: Dimension = CONTRACT_DIMENSION,
) -> VersionCounts:
    """Treat the extract as a full snapshot and close the current versions of keys missing from it."""
    result_df = history.close_missing_keys(
        _read_current_rows(table, dimension), extract, dimension, start_of_day(on)
    )
    return _overwrite_current_rows(table, result_df, dimension)


def rebuild_dimension(
    table: Table, updates: DataFrame, dimension: Dimension = CONTRACT_DIMENSION
) -> None:
    """Rebuild an SCD Type 2 table without gaps, inserting backdated updates in chronological order."""
    store_history(
        history.rebuild_timeline(table.read(), updates, dimension),
        table,
        dimension,
        "overwrite",
    )


def refresh_profile_history(
    bronze: DataFrame,
    table: Table,
    window: DateWindow,
    report_date: date,
    mapping: AppMapping = DEFAULT_MAPPING,
) -> VersionCounts:
    """Build and validate profiles for a date window, then upsert them into the profile history table."""
    dimension = gold.profile_dimension(mapping)
    current_df = _read_current_rows(table, dimension)
    profiles_df = validate(
        gold.profiles(bronze, window, report_date, mapping), gold.gold_model(mapping)
    )
    result_df = history.upsert(
        current_df, profiles_df.select(*dimension.update_columns), dimension
    )
    return _overwrite_current_rows(table, result_df, dimension)


def _read_current_rows(table: Table, dimension: Dimension) -> DataFrame:
    if table.folder().partition_by != dimension.is_current:
        raise ValueError(
            f"{table.path} is not partitioned by {dimension.is_current}; see store_history"
        )
    return table.read([True])


def _overwrite_current_rows(
    table: Table, result_df: DataFrame, dimension: Dimension
) -> VersionCounts:
    """Stage the updated rows and commit them only if versions changed. Counts come from the staged files."""
    with table.draft(result_df) as staged:
        counts_by_flag = dict(
            staged.folder.rows().groupBy(dimension.is_current).count().collect()
        )
        added_count = sum(counts_by_flag.values()) - table.read([True]).count()
        counts = VersionCounts(opened=added_count, closed=counts_by_flag.get(False, 0))
        if any(counts):
            table.switch(staged, [True])
    log.info("%s: opened %d versions and closed %d", table.path, *counts)
    return counts
