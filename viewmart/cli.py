"""Command-line interface that exposes each job and named query as a subcommand.

Options are generated from function signatures and help text from docstrings. To register a job, add it to ``JOBS``.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.categories import AppMapping
from viewmart.functions.dates import DateWindow, parse_day
from viewmart.jobs import (
    dimensions,
    exports,
    ingest,
    maintenance,
    profiles,
    quarantine,
    resends,
    retention,
)
from viewmart.jobs import queries as job_queries
from viewmart.models import queries as model_queries
from viewmart.operators.history import Dimension
from viewmart.operators.keyed_table import KeyedTable
from viewmart.plans import queries as plan_queries
from viewmart.quality import deliveries
from viewmart.quality import queries as quality_queries
from viewmart.reports import queries as report_queries
from viewmart.session import cluster_session, local_session
from viewmart.sources.exports import export
from viewmart.sources.extracts import stream_parquet
from viewmart.sources.log_files import Lines, read_lines
from viewmart.sources.table import Table
from viewmart.streaming import devices, viewing
from viewmart.streaming import ingest as stream_ingest
from viewmart.streaming import queries as stream_queries
from viewmart.streaming.runner import Run, Stream

JOBS = (
    ingest.load_bronze,
    ingest.load_days,
    ingest.load_day_files,
    quarantine.replay_quarantine,
    ingest.read_records,
    ingest.read_days,
    ingest.read_nested,
    deliveries.file_inventory,
    deliveries.delivery_status,
    deliveries.field_drift,
    profiles.build_silver,
    profiles.build_gold,
    profiles.logs_to_gold,
    profiles.refresh_lakehouse,
    profiles.publish_gold,
    profiles.publish_layers,
    profiles.backfill_segments,
    dimensions.store_history,
    dimensions.upsert_dimension,
    dimensions.close_missing,
    dimensions.rebuild_dimension,
    dimensions.refresh_profile_history,
    resends.apply_resends,
    resends.merge_resends,
    resends.refresh_silver,
    retention.expire_days,
    retention.list_terminated,
    retention.erase_contracts,
    exports.export_durations,
    exports.export_by_date,
    maintenance.store_table,
    maintenance.compact_bronze,
    maintenance.fold_changes,
    maintenance.cluster_table,
    maintenance.optimize_and_measure,
    stream_ingest.ingest_log_files,
    stream_ingest.keep_distinct_records,
    stream_ingest.monitor_resends,
    viewing.track_category_usage,
    viewing.track_profiles,
    viewing.track_spells,
    viewing.alert_blocked_viewing,
    devices.mirror_register,
    devices.track_fleet,
    devices.track_device_history,
    devices.track_activations,
)

QUERIES = tuple(
    function
    for module in (
        plan_queries,
        job_queries,
        quality_queries,
        report_queries,
        model_queries,
        stream_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
)


def date_window(text: str) -> DateWindow:
    """Parse a date window from ``YYYYMMDD`` or ``YYYYMMDD-YYYYMMDD``."""
    start, _, end = text.partition("-")
    return DateWindow.parse(start, end or start)


def app_mapping(text: str) -> AppMapping:
    """Parse an app-to-category mapping from ``APP,...=CATEGORY,...``."""
    apps, categories = text.split("=")
    return AppMapping(apps.split(","), categories.split(","))


def dimension(text: str) -> Dimension:
    """Parse an SCD Type 2 dimension definition from ``KEY:ATTRIBUTE,...[:FLAG:START:END]``."""
    key, attributes, *version_columns = text.split(":")
    return Dimension(key, tuple(attributes.split(",")), *version_columns)


def stream_run(text: str) -> Run:
    """Parse streaming options from ``CHECKPOINT[,INTERVAL]``. With a trigger interval, the stream keeps running."""
    checkpoint, _, interval = text.partition(",")
    return Run(checkpoint, interval or None)


def open_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a Parquet directory or file. Use ``FORMAT::PATH`` for any other Spark format."""
    file_format, separator, data_path = path.partition("::")
    if separator:
        return spark.read.format(file_format).load(data_path)
    return (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else KeyedTable(spark, path).read()
    )


def open_stream(spark: SparkSession, path: str, run: Run) -> DataFrame:
    """Read a Parquet directory as a stream. Use ``logs:PATH`` to stream records from a log directory."""
    if path.startswith("logs:"):
        return stream_ingest.stream_records(spark, path.removeprefix("logs:"), run)
    return stream_parquet(spark, path)


# Argument types that are parsed and validated before the Spark session starts.
_VALUE_PARSERS = {
    date: (parse_day, "YYYYMMDD"),
    DateWindow: (date_window, "YYYYMMDD[-YYYYMMDD]"),
    AppMapping: (app_mapping, "APP,...=CATEGORY,..."),
    Dimension: (dimension, "KEY:ATTRIBUTE,...[:FLAG:START:END]"),
    Run: (stream_run, "CHECKPOINT[,INTERVAL]"),
    int: (int, "N"),
    float: (float, "X"),
    str: (str, None),
}

# Argument types that are passed as paths and need a Spark session to open.
_PATH_OPENERS = {
    Table: Table,
    KeyedTable: KeyedTable,
    DataFrame: open_rows,
    Lines: read_lines,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` (default: the process arguments) and print or export its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewmart").setLevel(logging.INFO)
    command = options["command"]
    spark = (
        local_session(options["local"])
        if options["local"]
        else cluster_session(command.__name__)
    )

    kwargs = {}
    for name, parameter in inspect.signature(command).parameters.items():
        arg_type = _unwrap_optional(parameter.annotation)
        if arg_type is SparkSession:
            kwargs[name] = spark
        elif arg_type is Stream:
            kwargs[name] = open_stream(spark, options[name], options["run"])
        elif name in options:
            kwargs[name] = (
                _PATH_OPENERS[arg_type](spark, options[name])
                if arg_type in _PATH_OPENERS
                else options[name]
            )
    result = command(**kwargs)

    if isinstance(result, DataFrame) and options["output"]:
        export(result, options["output"])
    elif isinstance(result, DataFrame):
        result.show(options["show"], truncate=False)
    elif result is not None:
        print(result)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with global options and one subcommand per job or named query."""
    parser = argparse.ArgumentParser(
        prog="viewmart", description="Viewing logs to customer profiles."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the resulting rows to a new Parquet folder",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows to print without --output",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in (*JOBS, *QUERIES):
        _add_command(subparsers, function)
    return parser


def _add_command(subparsers, function: Callable) -> None:
    description = inspect.getdoc(function)
    parser = subparsers.add_parser(
        function.__name__,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(command=function)
    for name, parameter in inspect.signature(function).parameters.items():
        arg_type = _unwrap_optional(parameter.annotation)
        if arg_type is not SparkSession:
            flag = f"--{name.replace('_', '-')}"
            is_required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                required=is_required,
                default=argparse.SUPPRESS,
                **_get_option_kwargs(arg_type),
            )


def _get_option_kwargs(arg_type) -> dict:
    if arg_type is bool:
        return {"action": "store_true"}
    if arg_type is Stream or arg_type in _PATH_OPENERS:
        return {
            "metavar": {Stream: "[logs:]PATH", DataFrame: "[FORMAT::]PATH"}.get(
                arg_type, "PATH"
            )
        }
    if get_origin(arg_type) is Sequence:
        return _get_option_kwargs(get_args(arg_type)[0]) | {"nargs": "+"}
    parse, metavar = _VALUE_PARSERS[arg_type]
    return {"type": parse, "metavar": metavar}


def _unwrap_optional(annotation):
    if get_origin(annotation) is UnionType:
        return next(
            arg_type for arg_type in get_args(annotation) if arg_type is not NoneType
        )
    return annotation
