import os
import time
from concurrent.futures import ThreadPoolExecutor
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow.dataset as ds
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.helpers import (
    april,
    assert_rows_equal,
    make_df,
    stop_before_publishing,
    task_metrics,
)
from viewmart.sources.folders import ParquetFolder
from viewmart.sources.storage import LEASE_SECONDS, Storage, literal
from viewmart.sources.table import Batch, ConcurrentWriteError, Table

SCHEMA = "day date, name string"
OLD = [(april(1), "a"), (april(2), ""), (None, None)]
NEW_ROWS = [(april(2), "b")]


@pytest.fixture
def table(spark, new_table):
    table = new_table("a [table]")
    table.save(make_df(spark, SCHEMA, OLD), "error", "day")
    return table


@pytest.mark.parametrize(
    ("mode", "expected"),
    [("ignore", OLD), ("append", OLD + NEW_ROWS), ("overwrite", NEW_ROWS)],
)
def test_save_modes(spark, table, mode, expected):
    table.save(make_df(spark, SCHEMA, NEW_ROWS), mode)
    assert_rows_equal(table.read(), expected)
    assert table.folder().partition_by == "day"


def test_save_defaults_to_append_and_resolves_columns_by_name(spark, table):
    table.save(make_df(spark, SCHEMA, NEW_ROWS).select("name", "day"))
    assert_rows_equal(table.read(), OLD + NEW_ROWS)


def test_rejected_writes_leave_table_unchanged(spark, table):
    df = make_df(spark, SCHEMA, NEW_ROWS)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        table.save(df, "error")
    with pytest.raises(ValueError, match="save mode"):
        table.save(df, "upsert")
    with pytest.raises(ValueError, match="columns"):
        table.save(df.drop("name"))
    with pytest.raises(TypeError):
        table.save(df, "overwrite", "name")
    assert_rows_equal(table.read(), OLD)


def test_replace_partitions_does_not_rewrite_other_partitions(spark, table):
    original_files = table.read([april(1)]).inputFiles()
    table.replace_partitions(make_df(spark, SCHEMA, NEW_ROWS), [april(2), None])
    assert_rows_equal(table.read(), [OLD[0], *NEW_ROWS])
    assert table.read([april(1)]).inputFiles() == original_files


def test_replace_partitions_writes_only_smallest_files_twice(spark, table):
    large_file_rows = [(day, str(n)) for day in (april(2), None) for n in range(500)]
    small_file_rows = [*NEW_ROWS, (None, None)]
    df = make_df(spark, SCHEMA, large_file_rows + small_file_rows).repartitionById(
        2, col("name").rlike("[0-9]").cast("int")
    )
    with task_metrics(spark) as tasks:
        table.replace_partitions(df, [april(2), None])
    assert sum(task["Output Metrics"]["Records Written"] for task in tasks) == len(
        large_file_rows
    ) + 2 * len(small_file_rows)
    assert_rows_equal(
        spark.read.parquet(literal(table.path)).select("day", "name"),
        [OLD[0], *large_file_rows, *small_file_rows],
    )


@pytest.mark.parametrize(
    ("kind", "step", "call"),
    [
        (Table, "_record", 2),
        (Storage, "move", 1),
        (Storage, "move", 3),
        (Table, "_record", 3),
    ],
)
def test_interrupted_replace_partitions_does_not_lose_or_duplicate_rows(
    spark, table, kind, step, call
):
    rows = [*NEW_ROWS, (None, None), (april(3), "c")] * 4
    original_method = getattr(kind, step)
    call_counter = count(1)

    def fail_on_nth_call(*args):
        if next(call_counter) == call:
            raise InterruptedError
        return original_method(*args)

    with patch.object(kind, step, fail_on_nth_call), pytest.raises(InterruptedError):
        table.replace_partitions(
            make_df(spark, SCHEMA, rows), [april(1), april(2), None]
        )
    assert_rows_equal(Table(spark, table.path).read(), rows)


def test_repeated_overwrites_leak_no_files_and_external_readers_see_only_new_rows(
    table, tmp_path
):
    file_counts = set()
    for _ in range(10):
        table.save(table.read().filter("name = 'a'"), "overwrite")
        file_counts.add(len(list(tmp_path.rglob("*"))))
    assert len(file_counts) == 1
    assert ds.dataset(
        tmp_path / "a [table]", partitioning="hive"
    ).to_table().to_pylist() == [{"name": "a", "day": "2022-04-01"}]


def test_write_interrupted_before_commit_leaves_table_unchanged(spark, table):
    with stop_before_publishing(table):
        table.save(make_df(spark, SCHEMA, NEW_ROWS), "overwrite")
    assert_rows_equal(table.read(), OLD)
    assert table.abandoned_drafts() == []


def test_interrupted_commit_is_recovered_on_next_read(spark, table):
    rows = [*NEW_ROWS, (april(3), "c")]
    with patch.object(Storage, "move", side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        table.replace_partitions(make_df(spark, SCHEMA, rows), [april(1), april(2)])
    assert_rows_equal(Table(spark, table.path).read(), [OLD[2], *rows])


def test_overwrite_interrupted_after_clearing_directory_loses_no_data(spark, table):
    original_write = ParquetFolder.write

    def truncate_and_fail(folder, df, mode, **options):
        original_write(
            folder, df.limit(0) if folder.path == table.path else df, mode, **options
        )
        if folder.path == table.path:
            raise InterruptedError

    with patch.object(ParquetFolder, "write", truncate_and_fail), pytest.raises(
        InterruptedError
    ):
        table.save(make_df(spark, SCHEMA, NEW_ROWS), "overwrite")
    assert_rows_equal(Table(spark, table.path).read(), NEW_ROWS)


def test_overwrite_is_rejected_after_concurrent_write(spark, table):
    with table.draft(table.read()) as staged:
        Table(spark, table.path).add(make_df(spark, SCHEMA, NEW_ROWS))
        with pytest.raises(ConcurrentWriteError):
            table.switch(staged, None)
    assert_rows_equal(table.read(), OLD + NEW_ROWS)


def test_writer_blocks_until_lock_lease_expires(spark, table, tmp_path):
    lock_path = tmp_path / "a [table].work" / "lock"
    lock_path.touch()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(table.save, make_df(spark, SCHEMA, NEW_ROWS))
        time.sleep(1)
        assert_rows_equal(Table(spark, table.path).read(), OLD)
        os.utime(lock_path, (0, time.time() - LEASE_SECONDS))
        future.result(timeout=60)
    assert_rows_equal(table.read(), OLD + NEW_ROWS)


def test_batch_append_is_idempotent_per_source(spark, table):
    for batch in (Batch("first", 0), Batch("first", 0), Batch("second", 0)):
        table.add(make_df(spark, SCHEMA, NEW_ROWS), batch)
    assert_rows_equal(table.read(), OLD + NEW_ROWS + NEW_ROWS)


def test_supports_plain_parquet_directory(spark, tmp_path):
    make_df(spark, SCHEMA, OLD).write.parquet(
        str(tmp_path / "plain"), partitionBy="day"
    )
    Table(spark, str(tmp_path / "plain")).replace_partitions(
        make_df(spark, SCHEMA, NEW_ROWS), [april(2)]
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "plain")).select("day", "name"),
        [OLD[0], OLD[2], *NEW_ROWS],
    )


@pytest.mark.parametrize("name", ["notes.txt", ".hidden"])
def test_does_not_overwrite_non_table_directory(spark, tmp_path, name):
    Path(tmp_path, "other").mkdir()
    Path(tmp_path, "other", name).write_text("keep this")
    with pytest.raises(Exception, match="no table|FOOTER"):
        Table(spark, str(tmp_path / "other")).save(
            make_df(spark, SCHEMA, NEW_ROWS), "overwrite"
        )
    assert Path(tmp_path, "other", name).exists()


def test_keyed_updates_do_not_rewrite_base_until_compaction(spark, new_keyed_table):
    table = new_keyed_table("keyed")
    table.overwrite(make_df(spark, SCHEMA, OLD))
    base_files = table.base.read().inputFiles()
    table.upsert(
        make_df(spark, SCHEMA, [(april(2), "x"), (april(2), "y"), (april(5), "z")]),
        ["day"],
    )
    table.replace_keys(
        make_df(spark, "day date", [(None,), (april(5),)]),
        make_df(spark, SCHEMA, [(april(5), "w")]),
    )
    expected = [(april(1), "a"), (april(2), "x"), (april(2), "y"), (april(5), "w")]
    assert_rows_equal(table.read(), expected)
    assert table.base.read().inputFiles() == base_files

    with stop_before_publishing(table.changes):
        table.fold()
    assert_rows_equal(table.read(), expected)
    table.fold()
    assert_rows_equal(spark.read.parquet(table.base.path), expected)
    assert table.changes.read().isEmpty()
