"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewmart.operators import ordering, skew
from viewmart.sources.extracts import BRONZE_SCHEMA, SCHEMAS
from viewmart.sources.folders import ParquetFolder
from viewmart.sources.table import Table
from viewmart.sql_twins import get_equivalent_sql


def april(day: int) -> date:
    return date(2022, 4, day)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def make_record(
    contract, day=1, app="CHANNEL", seconds=60, mac="02AA00000001", log_id=None
) -> tuple:
    """Build a bronze row. ``day`` is a day number in April 2022, a date or None."""
    log_date = april(day) if isinstance(day, int) else day
    return (log_id, log_date, "viewing", "log", 0, contract, mac, seconds, app)


def make_bronze_df(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    return make_df(spark, BRONZE_SCHEMA, records)


def make_log_line(
    contract, app="CHANNEL", seconds=60, mac="02AA00000001", log_id=None
) -> str:
    """Build the JSON log line that parses to the row ``make_record`` returns for the same arguments."""
    source = {
        "Contract": contract,
        "Mac": mac,
        "TotalDuration": seconds,
        "AppName": app,
    }
    return json.dumps(
        {
            "_index": "viewing",
            "_type": "log",
            "_id": log_id,
            "_score": 0,
            "_source": source,
        }
    )


def write_logs(folder: Path, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-input code paths on small data: disable auto-broadcast, salt joins and split hot keys."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with patch.object(skew, "HOT_KEY_ROWS", 4), patch.object(
            ordering, "BLOCK_ROWS", 3
        ):
            yield
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@contextmanager
def stop_before_publishing(table: Table) -> Iterator[None]:
    """Expect the block to modify ``table``, and inject a failure just before the first change takes effect."""

    def patch_to_interrupt(target_class: type, method_name: str):
        original = getattr(target_class, method_name)

        def interrupt_or_delegate(instance, *args, **kwargs):
            if instance.path == table.path:
                raise InterruptedError
            return original(instance, *args, **kwargs)

        return patch.object(target_class, method_name, interrupt_or_delegate)

    with patch_to_interrupt(Table, "_record"), patch_to_interrupt(
        ParquetFolder, "write"
    ), pytest.raises(InterruptedError):
        yield


@contextmanager
def task_metrics(spark: SparkSession) -> Iterator[list[dict]]:
    """Yield a list that is populated on exit with the block's task metrics from the Spark event log."""
    [event_log] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    wait_for_events = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    wait_for_events()
    metrics = []
    start_offset = event_log.stat().st_size
    yield metrics
    wait_for_events()
    with event_log.open("rb") as events:
        events.seek(start_offset)
        task_end_events = [
            line
            for line in events
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
            and line[-1:] == b"\n"
        ]
    metrics += filter(
        None, (json.loads(line).get("Task Metrics") for line in task_end_events)
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows and duplicate counts match, ignoring order and comparing floats to nine digits."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(statement: str, data_dir: Path | str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_reference_sql(
    spark: SparkSession, query: Callable, data_dir: Path | str
) -> None:
    columns, rows = run_sql(get_equivalent_sql(query), data_dir)
    result = query(spark, str(data_dir))
    assert result.columns == columns
    assert_rows_equal(result, rows)


def within_cluster_sum_of_squares(
    points: pd.DataFrame, cluster_labels: pd.Series
) -> float:
    """Return the sum of squared distances from each point to its cluster centroid."""
    return (
        ((points - points.groupby(cluster_labels).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def nearest_centroid_agreement(
    points: pd.DataFrame, cluster_labels: pd.Series
) -> float:
    centroids = points.groupby(cluster_labels).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    return (
        centroids.index[distances.argmin(axis=1)] == cluster_labels[points.index]
    ).mean()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple):
        non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
        return non_float_reprs, [value for value in row if isinstance(value, float)]

    return sorted(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (tuple, list))
        else value
    )


def _values_equal(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_equal, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b and type(a) is type(b)
