"""Read log files as rows of ``file_path`` and ``raw_line``.

Files are read as text and parsed afterwards (see ``plans.bronze``), because Spark's JSON reader accepts
arrays and trailing text on a line, which must be quarantined. ``file_path`` is relative to the log
directory, so digits in that directory's name are never parsed as a date. A Spark output directory ``x.json``
containing ``part-`` files is treated as one file.

All files are read except those matching ``MARKER_FILE_PATTERN``. Spark's readers cannot open a file whose name
starts with ``_`` or ``.`` or contains a colon, so these files are read from renamed copies.
"""

import logging
import re
from collections.abc import Iterable, Sequence
from typing import NamedTuple, NewType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    instr,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
    when,
)

from viewmart.functions.dates import (
    DAY_FILE,
    DateWindow,
    day_file_name,
    parse_path_date,
)
from viewmart.session import run_concurrently
from viewmart.sources.extracts import FILE_STREAM_OPTIONS
from viewmart.sources.folders import empty_frame
from viewmart.sources.storage import Storage, literal
from viewmart.workspace import new_work_folder

log = logging.getLogger(__name__)

Lines = NewType("Lines", DataFrame)

# Non-data files left by writers: success markers, checksums and incomplete output.
MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|.*\.crc|.*\._COPYING_"
)

_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
_SMALL_FILE_BYTES = 256 * 1024
_UNSUPPORTED_NAME_PATTERN = re.compile(r"(^[_.]|/[_.]|:)[^/]*$")
# Spark treats a name such as "_day=1" as a partition directory and does not skip it.
_STREAM_SKIPPED_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^=/]*(/|$))|:[^/]*$")
_MAX_CONCURRENT_COPIES = 8


class DayFiles(NamedTuple):
    """Lines read from daily log files, and the names of any missing files."""

    lines: DataFrame
    missing: list[str]


def list_files(
    spark: SparkSession, folder: str, patterns: Iterable[str] | None = None
) -> dict[str, int]:
    """List the paths and sizes of log files under ``folder``, optionally filtered by names or glob patterns."""
    storage, file_sizes = Storage(spark, folder), {}
    for pattern in [""] if patterns is None else patterns:
        matches = storage.files(pattern, MARKER_FILE_PATTERN)
        if not matches and not storage.exists(pattern):
            raise FileNotFoundError(storage.path(pattern))
        file_sizes |= matches
    return file_sizes


def read_lines(
    spark: SparkSession, folder: str, patterns: Iterable[str] | None = None
) -> DataFrame:
    """Read lines from the log files under ``folder``, optionally filtered by names or glob patterns."""
    return read_files(spark, folder, list(list_files(spark, folder, patterns)))


def read_files(spark: SparkSession, folder: str, paths: Sequence[str]) -> DataFrame:
    """Read lines from ``paths``, as returned by ``list_files``. An unreadable file fails the job."""
    storage = Storage(spark, folder)
    lines_df = empty_frame(spark, "file_path string, raw_line string")
    unsupported_paths = set(filter(_UNSUPPORTED_NAME_PATTERN.search, paths))
    if supported_paths := [
        literal(storage.path(path)) for path in paths if path not in unsupported_paths
    ]:
        text_df = spark.read.format("text").load(supported_paths, **_READ_OPTIONS)
        # Scan small files separately: at a 4 MB open cost each, they would take most tasks and leave few for the rest.
        is_small = col("_metadata.file_size") < _SMALL_FILE_BYTES
        for subset_df in (text_df.filter(~is_small), text_df.filter(is_small)):
            lines_df = lines_df.union(_as_lines(subset_df, _relative_path(storage)))
    if unsupported_paths:
        copy_storage = Storage(spark, new_work_folder(spark, "renamed-logs"))
        _copy_missing_files(spark, storage, unsupported_paths, copy_storage)
        text_df = spark.read.format("text").load(copy_storage.folder, **_READ_OPTIONS)
        lines_df = lines_df.union(_as_lines(text_df, _original_path(copy_storage)))
    return lines_df


def read_dated_lines(spark: SparkSession, folder: str, window: DateWindow) -> DataFrame:
    """Read lines from files whose path date falls within ``window``. No other files are opened."""
    return read_files(
        spark,
        folder,
        [path for path in list_files(spark, folder) if parse_path_date(path) in window],
    )


def read_day_lines(
    spark: SparkSession, folder: str, window: DateWindow, name_format: str = DAY_FILE
) -> DayFiles:
    """Read the daily files for ``window``, named by ``day_file_name``, without listing the directory.

    Missing files are logged and reported in the result instead of failing the read.
    """
    storage = Storage(spark, folder)
    names = [day_file_name(day, name_format) for day in window]
    missing = [name for name in names if not storage.exists(name)]
    if missing:
        log.warning("Missing log files in %s: %s", folder, ", ".join(missing))
    return DayFiles(
        read_lines(
            spark, folder, [literal(name) for name in names if name not in missing]
        ),
        missing,
    )


class LogStream:
    """A streaming source that exposes the log files arriving in a directory as ``lines``.

    Spark's streaming file listing also skips directories whose names start with ``_`` or ``.``. Files it would
    skip are streamed from ``copies_folder``, which must stay the same across runs.
    """

    def __init__(self, spark: SparkSession, folder: str, copies_folder: str):
        self._spark = spark
        self._storage = Storage(spark, folder)
        self._copies = Storage(spark, copies_folder)
        self._copies.write("_SUCCESS", b"")
        self.copy_missed_files()
        reader = spark.readStream.format("text").options(
            **_READ_OPTIONS | FILE_STREAM_OPTIONS
        )
        source_df = reader.load(self._storage.folder).filter(
            ~col("_metadata.file_path").rlike(":[^/]*$")
        )
        copied_df = _as_lines(
            reader.load(self._copies.folder), _original_path(self._copies)
        )
        self.lines = _as_lines(source_df, _relative_path(self._storage)).union(
            copied_df
        )

    def copy_missed_files(self) -> None:
        """Copy new files that the stream's listing skips, so the next micro-batch picks them up."""
        paths = list_files(self._spark, self._storage.folder)
        _copy_missing_files(
            self._spark,
            self._storage,
            filter(_STREAM_SKIPPED_PATH_PATTERN.search, paths),
            self._copies,
        )


def _copy_missing_files(
    spark: SparkSession, source: Storage, paths: Iterable[str], target: Storage
) -> None:
    """Copy files missing from ``target``, prefixing path segments with ``+`` and percent-encoding ``%`` and ``:``."""

    def copy_if_missing(path: str) -> None:
        escaped_path = "+" + path.replace("%", "%25").replace(":", "%3A").replace(
            "/", "/+"
        )
        if not target.exists(escaped_path):
            log.info(
                "Reading %s from a copy, since Spark cannot open it by this name",
                source.path(path),
            )
            source.copy(path, target, escaped_path)

    run_concurrently(spark, copy_if_missing, paths, _MAX_CONCURRENT_COPIES)


def _original_path(copy_storage: Storage) -> Column:
    return _percent_decode(
        regexp_replace(_relative_path(copy_storage), r"(^|/)\+", "$1")
    )


def _relative_path(storage: Storage) -> Column:
    uri = col("_metadata.file_path")
    prefix = storage.uri_prefix()
    return _percent_decode(substr(uri, instr(uri, prefix) + len(prefix)))


def _percent_decode(encoded: Column) -> Column:
    """Decode percent escapes so the digits of ``%20`` cannot merge into a date. Unlike form decoding, keep ``+``."""
    return when(
        encoded.contains("%"), url_decode(replace(encoded, lit("+"), lit("%2B")))
    ).otherwise(encoded)


def _as_lines(text_df: DataFrame, path: Column) -> DataFrame:
    lines_df = text_df.select(path.alias("file_path"), col("value").alias("raw_line"))
    path = col("file_path")
    logical_path = regexp_replace(path, r"(?<=\.json)/part-[^/]*$", "")
    return lines_df.withColumn(
        "file_path", when(path.contains("/part-"), logical_path).otherwise(path)
    )
