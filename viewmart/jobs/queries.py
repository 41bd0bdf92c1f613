"""Named queries that dry-run a job on temporary copies of a data folder's tables and return the result.

The data folder is not modified, and the copies last for the session. To maintain real tables, call
the job named in each docstring directly.
"""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewmart.functions.dates import DateWindow
from viewmart.jobs import dimensions, exports, maintenance, profiles, resends, retention
from viewmart.jobs.quarantine import replay_quarantine
from viewmart.operators.history import Dimension
from viewmart.operators.keyed_table import create_keyed_work_table
from viewmart.operators.layout import TARGET_FILE_BYTES
from viewmart.plans.bronze import (
    BRONZE_COLUMNS,
    DATE_PARTITION_COLUMN,
    accepted_records,
    flatten_resends,
    parse_lines,
    rejected_lines,
)
from viewmart.plans.gold import profile_dimension
from viewmart.plans.subscribers import CONTRACT_DIMENSION
from viewmart.sources.extracts import DEFAULT_MONTH, load
from viewmart.sources.table import Table
from viewmart.workspace import materialize, new_work_folder, create_work_table

log = logging.getLogger(__name__)


def job_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table: watch time per category and the most-watched category, ordered by contract.

    Includes views from all dates and undated views. Ties for most-watched go to the alphabetically last
    category. Dry run of ``build_silver``.
    """
    return profiles.build_silver(
        load(spark, data_dir, "watch_log"), create_keyed_work_table(spark, "silver")
    )


def job_bronze_to_gold(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Return the month's validated gold profiles, built from bronze.

    Every contract with a view gets its category durations, most-watched category, RFM code and segment, as a
    version effective from the day after the month ends. Dry run of ``build_gold``.
    """
    bronze = load(spark, data_dir, "watch_log")
    return profiles.build_gold(
        bronze, create_work_table(spark, "gold"), month, month.day_after
    )


def rfm_weekly_backfill(
    spark: SparkSession,
    data_dir: str,
    month: DateWindow = DEFAULT_MONTH,
    weeks: int = 4,
) -> DataFrame:
    """Return weekly segment snapshots ending on the month's report date, to show changes over time.

    Each snapshot uses only the preceding 30 days, so it is point-in-time correct. Dry run of
    ``backfill_segments``.
    """
    bronze = load(spark, data_dir, "watch_log")
    report_dates = [
        month.day_after - timedelta(weeks=weeks_ago) for weeks_ago in range(weeks)
    ]
    return profiles.backfill_segments(
        bronze, create_work_table(spark, "segments"), report_dates
    )


def job_scd2_upsert(
    spark: SparkSession, data_dir: str, reopen_unchanged: bool = False
) -> DataFrame:
    """Return the contract dimension after upserting the subscriber extract.

    A contract's latest update closes any current versions that differ from it and opens a new one. Earlier
    versions are retained so that past views can still be attributed to a plan. Dry run of ``upsert_dimension``.
    """
    table = _copy_history_table(spark, data_dir, "contract_dim", CONTRACT_DIMENSION)
    updates = load(spark, data_dir, "contract_updates")
    dimensions.upsert_dimension(
        table,
        updates,
        create_work_table(spark, "quarantine"),
        CONTRACT_DIMENSION,
        reopen_unchanged,
    )
    return table.read()


def scd2_upsert_reopen_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract dimension after upserting a new version of every contract in the extract, changed or not.

    The history then also records when each contract was last confirmed. Dry run of ``upsert_dimension``.
    """
    return job_scd2_upsert(spark, data_dir, reopen_unchanged=True)


def scd2_close_missing(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Return the contract dimension after closing the contracts missing from the extract.

    The subscriber system sends no deletes, so they are inferred from missing keys. The versions are end-dated to
    the day after the month ends. Dry run of ``close_missing``.
    """
    table = _copy_history_table(spark, data_dir, "contract_dim", CONTRACT_DIMENSION)
    dimensions.close_missing(
        table, load(spark, data_dir, "contract_updates"), month.day_after
    )
    return table.read()


def scd2_rebuild_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract dimension rebuilt from its existing rows and all updates, without gaps or overlaps.

    This repairs a history corrupted by backdated updates. Stored flags and end times are ignored, and
    no-op rows are dropped. Dry run of ``rebuild_dimension``.
    """
    table = _copy_history_table(spark, data_dir, "contract_dim", CONTRACT_DIMENSION)
    dimensions.rebuild_dimension(table, load(spark, data_dir, "contract_updates"))
    return table.read()


def job_gold_history_upsert(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Return the profile history after upserting the month's profiles as new versions.

    Contracts with no views in the month are unchanged. Dry run of ``refresh_profile_history``.
    """
    table = _copy_history_table(spark, data_dir, "profile_history", profile_dimension())
    dimensions.refresh_profile_history(
        load(spark, data_dir, "watch_log"), table, month, month.day_after
    )
    return table.read()


def merge_resends_into_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after upserting late-arriving and corrected records by id.

    The latest resend of an id replaces every stored row with that id, or is inserted if none matches.
    Dry run of ``merge_resends``.
    """
    bronze = _copy_bronze_table(spark, data_dir)
    resends.merge_resends(
        bronze,
        load(spark, data_dir, "log_resends"),
        create_work_table(spark, "quarantine"),
    )
    return bronze.read()


def silver_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver rows inserted, updated or deleted by late-arriving and corrected records.

    Only contracts that gain or lose a view are re-aggregated. Deleted rows have null durations. Dry run of
    ``refresh_silver``.
    """
    bronze = load(spark, data_dir, "watch_log")
    silver = create_keyed_work_table(spark, "silver")
    profiles.build_silver(bronze, silver)
    return resends.refresh_silver(bronze, silver, load(spark, data_dir, "log_resends"))


def table_save_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the effect of each save mode when writing the resends to an existing bronze table.

    Returns one row per write, with the table's resulting volume. Dry run of ``audited_writes``.
    """
    initial_write = (load(spark, data_dir, "watch_log"), "error")
    resent = flatten_resends(load(spark, data_dir, "log_resends"))
    resend_writes = [
        (resent, mode) for mode in ("error", "ignore", "append", "overwrite")
    ]
    return maintenance.audited_writes(
        create_work_table(spark, "bronze"), [initial_write, *resend_writes]
    )


def regroup_by_date_export(
    spark: SparkSession, data_dir: str, compression: str = "zstd"
) -> DataFrame:
    """Return bronze as read back from a compressed, unpartitioned export clustered by date.

    The export is for consumers that cannot read partition directories. Dry run of ``export_by_date``.
    """
    return exports.export_by_date(
        load(spark, data_dir, "watch_log"),
        new_work_folder(spark, "export"),
        compression,
    )


def zorder_bronze_table(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return bronze after Z-ordering by date and contract, so that a filter on either skips most files.

    The rows are unchanged. Per-file value ranges are written to a separate table. Dry run of
    ``cluster_table``.
    """
    bronze = create_work_table(spark, "bronze")
    file_ranges = create_work_table(spark, "file-ranges")
    bronze.save(load(spark, data_dir, "watch_log"))
    file_ranges.save(maintenance.cluster_table(bronze, target_bytes=target_bytes))
    log.info("The ranges of the files of %s are in %s", bronze.path, file_ranges.path)
    return bronze.read()


def job_bronze_retention(
    spark: SparkSession,
    data_dir: str,
    month: DateWindow = DEFAULT_MONTH,
    keep_days: int = 14,
) -> DataFrame:
    """Return daily totals by tier after two weekly runs have rolled expired bronze records up into summaries.

    The run dates are the day after the month ends and one week earlier. Dry run of ``expire_days``.
    """
    bronze = _copy_bronze_table(spark, data_dir)
    summaries = create_work_table(spark, "summaries")
    for run_date in (month.day_after - timedelta(weeks=1), month.day_after):
        retention.expire_days(bronze, summaries, run_date, keep_days)
    recent = retention.summarize_daily(bronze.read()).withColumn("tier", lit("bronze"))
    tiers = summaries.read().withColumn("tier", lit("summary")).unionByName(recent)
    return tiers.select(
        "log_date",
        "contract",
        "app_name",
        "tier",
        "row_count",
        "duration_sum",
        "watch_seconds",
    )


def job_erase_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit counts for erasing terminated contracts from bronze, both history tables and the devices table.

    Device rows are retained with a null contract. Dry run of ``list_terminated`` and ``erase_contracts``.
    """
    dimension = _copy_history_table(spark, data_dir, "contract_dim", CONTRACT_DIMENSION)
    history = _copy_history_table(
        spark, data_dir, "profile_history", profile_dimension()
    )
    devices = create_work_table(spark, "devices")
    erasure_list = create_work_table(spark, "erasure-list")
    devices.save(load(spark, data_dir, "devices"))
    retention.list_terminated(dimension.read(), erasure_list)
    return retention.erase_contracts(
        erasure_list.read(),
        _copy_bronze_table(spark, data_dir),
        dimension,
        history,
        devices,
    )


def job_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined log line, with the resulting bronze record if its type errors can be repaired.

    Dry run of ``replay_quarantine``.
    """
    bronze = create_work_table(spark, "bronze")
    quarantine = create_work_table(spark, "quarantine")
    parsed = materialize(parse_lines(load(spark, data_dir, "log_lines")))
    bronze.save(accepted_records(parsed), partition_by=DATE_PARTITION_COLUMN)
    quarantine.save(rejected_lines(parsed))
    return replay_quarantine(quarantine, bronze).select(
        "line_id", "recovered", *BRONZE_COLUMNS
    )


def _copy_bronze_table(spark: SparkSession, data_dir: str) -> Table:
    table = create_work_table(spark, "bronze")
    table.save(load(spark, data_dir, "watch_log"), partition_by=DATE_PARTITION_COLUMN)
    return table


def _copy_history_table(
    spark: SparkSession, data_dir: str, name: str, dimension: Dimension
) -> Table:
    table = create_work_table(spark, name)
    dimensions.store_history(load(spark, data_dir, name), table, dimension)
    return table
