"""Read log files and ingest them into the bronze table as a full load or incrementally by day or file."""

import json
import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    when,
)

from viewmart.functions.dates import (
    DAY_FILE,
    DateWindow,
    day_file_name,
    file_date,
    parse_path_date,
)
from viewmart.functions.values import array_literal, sum_or_zero
from viewmart.jobs.quarantine import quarantine_lines
from viewmart.plans.bronze import (
    DATE_PARTITION_COLUMN,
    accepted_records,
    parse_flat_records,
    parse_nested_records,
    parse_lines,
    rejected_lines,
    volume_aggregates,
)
from viewmart.session import run_concurrently
from viewmart.sources.extracts import BRONZE_SCHEMA, LOG_SCHEMA
from viewmart.sources.log_files import (
    list_files,
    read_day_lines,
    read_files,
    read_lines,
)
from viewmart.sources.storage import Storage, literal
from viewmart.sources.table import Batch, Table
from viewmart.workspace import materialize, short_lived_work

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = "file_path string, raw_line string, reason string"

_LEDGER_SCHEMA = "file_path string, loaded_run int, row_count bigint, duration_sum bigint, rejected_lines bigint"
_NAMED_FILES = "named files"


def read_records(
    spark: SparkSession,
    log_folder: str,
    names: Sequence[str] | None = None,
    schema: str = LOG_SCHEMA,
) -> DataFrame:
    """Read flattened records from a log directory, optionally filtered by file names or glob patterns.

    Lines that do not match ``schema`` are skipped. ``log_date`` is null if the file path contains no date.
    """
    return parse_flat_records(read_lines(spark, log_folder, names), schema)


def read_days(
    spark: SparkSession,
    log_folder: str,
    window: DateWindow,
    name_format: str = DAY_FILE,
) -> DataFrame:
    """Read the daily log files in a window as bronze rows, skipping malformed lines and missing days.

    In ``name_format``, ``{d}`` expands to the date as yyyyMMdd; a custom pattern looks like ``{d:yyyy-MM-dd}``.
    """
    lines = read_day_lines(spark, log_folder, window, name_format).lines
    return parse_flat_records(
        lines, day=_lookup_file_date(_map_file_names_to_dates(window, [name_format]))
    )


def read_nested(spark: SparkSession, log_folder: str) -> DataFrame:
    """Read all records in a log directory without flattening, adding the date digits from each file path."""
    return parse_nested_records(read_lines(spark, log_folder))


def load_bronze(
    log_folder: str,
    bronze: Table,
    quarantine: Table,
    strict: bool = False,
    schema: str = LOG_SCHEMA,
) -> DataFrame:
    """Overwrite the bronze table with all records in a log directory, partitioned by date, and return its rows.

    ``schema`` alone determines the columns and which lines are valid. Invalid lines and undated records overwrite
    the quarantine table. With ``strict``, bronze is left unchanged if any line is rejected.
    Each line is parsed once, and no shuffle is needed because each file belongs to a single date.
    """
    with short_lived_work(bronze.spark):
        parsed_df = materialize(
            parse_lines(read_lines(bronze.spark, log_folder), schema)
        )
        quarantine_lines(rejected_lines(parsed_df, schema), quarantine, strict)
        bronze.save(
            accepted_records(parsed_df, schema), "overwrite", DATE_PARTITION_COLUMN
        )
    return bronze.read()


class DailyLoad:
    """Loads each day's files into its date partition and stores a file manifest for each completed day.

    The manifest is written after the data, and each write overwrites the partition. Loads are therefore
    idempotent and can be retried after an interruption at any point.
    """

    def __init__(self, log_folder: str, bronze: Table, quarantine: Table):
        self._log_folder = log_folder
        self._bronze = bronze
        self._quarantine = quarantine
        self._finished = Storage(bronze.spark, f"{bronze.path}/_finished_days")
        self._files: dict[date | None, dict[str, int]] = defaultdict(dict)
        for path, size in list_files(bronze.spark, log_folder).items():
            self._files[parse_path_date(path)][path] = size
        if undated_files := self._files[None]:
            log.warning(
                "No daily load takes these files, which have no date: %s",
                ", ".join(undated_files),
            )
        bronze.create_if_absent(BRONZE_SCHEMA, DATE_PARTITION_COLUMN)
        quarantine.create_if_absent(f"{QUARANTINE_SCHEMA}, file_date date", "file_date")
        if (bronze.folder().partition_by, quarantine.folder().partition_by) != (
            DATE_PARTITION_COLUMN,
            "file_date",
        ):
            raise ValueError("A daily load needs tables that are partitioned by date")

    def is_finished(self, day: date) -> bool:
        """Return whether the day has been loaded and its manifest matches the current file names and sizes."""
        return self._finished.read_text(day.isoformat()) == json.dumps(self._files[day])

    def write(self, day: date) -> None:
        """Overwrite the day's bronze and quarantine partitions from its files. Do nothing if it has no files."""
        if not self._files[day]:
            return
        spark = self._bronze.spark
        with short_lived_work(spark):
            parsed_df = materialize(
                parse_lines(read_files(spark, self._log_folder, list(self._files[day])))
            )
            rejected_df = rejected_lines(parsed_df).withColumn(
                "file_date", file_date("file_path")
            )
            self._quarantine.replace_partitions(rejected_df, [day])
            self._bronze.replace_partitions(accepted_records(parsed_df), [day])

    def run(self, day: date) -> None:
        """Load the day's files, then write its manifest to mark it complete."""
        self.write(day)
        self._finished.write(day.isoformat(), json.dumps(self._files[day]).encode())
        log.info(
            "Loaded %d files of %s into %s",
            len(self._files[day]),
            day,
            self._bronze.path,
        )


def load_days(
    log_folder: str,
    bronze: Table,
    days: DateWindow,
    quarantine: Table,
    redo: bool = False,
    parallel_days: int = 8,
) -> list[date]:
    """Load days that are incomplete or have changed files (all days with ``redo``) and return their dates.

    Days are independent, so backfills load several concurrently.
    """
    loader = DailyLoad(log_folder, bronze, quarantine)
    pending_days = [day for day in days if redo or not loader.is_finished(day)]
    run_concurrently(bronze.spark, loader.run, pending_days, parallel_days)
    return pending_days


def report_loaded_days(bronze: DataFrame, days: DateWindow) -> DataFrame:
    """Report bronze row counts, distinct contracts and watch time per day in a window, including empty days."""
    per_contract_df = (
        bronze.filter(days.contains())
        .groupBy("log_date", "contract")
        .agg(*volume_aggregates())
    )
    all_days_df = per_contract_df.unionByName(
        days.calendar(bronze.sparkSession), allowMissingColumns=True
    )
    return all_days_df.groupBy("log_date").agg(
        sum_or_zero("row_count").alias("row_count"),
        count("contract").alias("contracts"),
        sum_or_zero("duration_sum").alias("duration_sum"),
    )


def load_day_files(
    log_folder: str,
    bronze: Table,
    quarantine: Table,
    ledger: Table,
    days: DateWindow,
    name_formats: Sequence[str] = (DAY_FILE,),
) -> DataFrame:
    """Append a window's available daily files to bronze, skipping those already recorded in ``ledger``.

    Each format yields one file name per day, as in ``read_days``. Missing files are logged and retried on the
    next run. Return each expected file with its date, the run that loaded it, and its accepted and rejected counts.

    The bronze and quarantine tables commit the ingested file names together with the rows, and the ledger is
    written last, so an interrupted run is safe to retry.
    """
    spark = bronze.spark
    expected_files = _map_file_names_to_dates(days, name_formats)
    bronze.create_if_absent(BRONZE_SCHEMA, DATE_PARTITION_COLUMN)
    quarantine.create_if_absent(QUARANTINE_SCHEMA)
    ledger.create_if_absent(_LEDGER_SCHEMA)

    loaded_files = dict(ledger.read().select("file_path", "loaded_run").collect())
    storage = Storage(spark, log_folder)
    new_files = [
        name
        for name in expected_files
        if name not in loaded_files and storage.exists(name)
    ]
    if missing_files := sorted(expected_files.keys() - {*loaded_files, *new_files}):
        log.warning("Missing log files in %s: %s", log_folder, ", ".join(missing_files))
    if new_files:
        with short_lived_work(spark):
            lines = read_lines(spark, log_folder, map(literal, new_files))
            parsed_df = materialize(
                parse_lines(lines, day=_lookup_file_date(expected_files))
            )
            for table, select_rows in (
                (quarantine, rejected_lines),
                (bronze, accepted_records),
            ):
                committed_files = [
                    name
                    for name in table.last_mark(_NAMED_FILES) or []
                    if name not in loaded_files
                ]
                pending_df = parsed_df.filter(~col("file_path").isin(committed_files))
                table.add(
                    select_rows(pending_df),
                    Batch(_NAMED_FILES, sorted({*committed_files, *new_files})),
                )
            ledger.add(
                _build_ledger_entries(
                    parsed_df, new_files, max(loaded_files.values(), default=0) + 1
                )
            )

    files_df = _make_file_paths_df(spark, list(expected_files)).withColumn(
        "log_date", _lookup_file_date(expected_files)
    )
    return files_df.join(ledger.read(), "file_path", "left").fillna(
        0, ["row_count", "duration_sum", "rejected_lines"]
    )


def _map_file_names_to_dates(
    days: DateWindow, name_formats: Sequence[str]
) -> dict[str, date]:
    return {
        day_file_name(day, name_format): day
        for name_format in name_formats
        for day in days
    }


def _lookup_file_date(days: dict[str, date]) -> Column:
    date_by_file = map_from_arrays(
        array_literal(list(days), "string"), array_literal(list(days.values()), "date")
    )
    return date_by_file[col("file_path")]


def _make_file_paths_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        explode(array_literal(names, "string")).alias("file_path")
    )


def _build_ledger_entries(
    parsed_df: DataFrame, names: Sequence[str], run_id: int
) -> DataFrame:
    """Build one ledger row per file, including empty files."""
    is_accepted = col("log_date").isNotNull()
    all_files_df = parsed_df.unionByName(
        _make_file_paths_df(parsed_df.sparkSession, names), allowMissingColumns=True
    )
    return all_files_df.groupBy("file_path").agg(
        lit(run_id).alias("loaded_run"),
        count_if(is_accepted).alias("row_count"),
        sum_or_zero(when(is_accepted, col("total_duration"))).alias("duration_sum"),
        count("reason").alias("rejected_lines"),
    )
