import random
from itertools import groupby
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    april,
    assert_rows_equal,
    make_bronze_df,
    make_log_line,
    get_query_plan,
    make_record,
    stop_before_publishing,
    task_metrics,
    write_logs,
)
from viewmart.functions.dates import DateWindow
from viewmart.jobs import exports, maintenance
from viewmart.operators import layout
from viewmart.plans.bronze import DATE_PARTITION_COLUMN
from viewmart.sources.storage import Storage

rng = random.Random(1)
RECORDS = [
    make_record(
        f"C{rng.randrange(400):03d}",
        rng.randint(1, 30),
        log_id=f"{rng.getrandbits(64):x}",
    )
    for _ in range(6000)
] + [make_record(None, None), make_record("", 1), make_record("😀 ", None)]


def target_bytes_for_file_count(table, file_count: int) -> int:
    """Return the target file size that splits the table's largest partition into ``file_count`` files."""
    return (
        max(sum(file_sizes.values()) for file_sizes in table.folder().files().values())
        // file_count
        + 1
    )


def test_compaction_rewrites_only_fragmented_partitions(spark, new_table):
    bronze = new_table("bronze")
    batch = [make_record("C01", 1, log_id="a"), make_record("C02", None, seconds=None)]
    for rows in (batch, batch, [*batch, make_record("C03", 2)]):
        bronze.save(
            make_bronze_df(spark, rows).coalesce(1), partition_by=DATE_PARTITION_COLUMN
        )
    original_rows = bronze.read().collect()
    untouched_files = bronze.read([april(2)]).inputFiles()
    with stop_before_publishing(bronze):
        maintenance.compact_bronze(bronze)

    expected = [
        (april(1), 3, 1, 180, 3, 1),
        (april(2), 1, 0, 60, 1, 1),
        (None, 3, 0, 0, 3, 1),
    ]
    assert_rows_equal(maintenance.compact_bronze(bronze), expected)
    assert_rows_equal(bronze.read(), original_rows)
    assert bronze.read([april(2)]).inputFiles() == untouched_files
    assert layout.compact(bronze) == []


def test_compaction_uses_one_task_per_date_partition(spark, new_table):
    table = new_table("bronze")
    rows = [make_record(f"C{n}", day) for day in (1, 2, 3, None) for n in range(10)]
    table.save(
        make_bronze_df(spark, rows),
        partition_by=DATE_PARTITION_COLUMN,
        maxRecordsPerFile=4,
    )
    with task_metrics(spark) as tasks:
        layout.compact(table)
    assert [
        records_written
        for task in tasks
        if (records_written := task["Output Metrics"]["Records Written"])
    ] == [10] * 4
    assert_rows_equal(table.read(), rows)


def test_compaction_splits_large_partition_into_balanced_files(spark, new_table):
    table = new_table("copies")
    table.save(
        make_bronze_df(spark, [make_record("HOTEL")] * 3000).repartition(12),
        partition_by=DATE_PARTITION_COLUMN,
    )
    layout.compact(table, target_bytes=target_bytes_for_file_count(table, 3))
    row_counts = [file.row_count for file in layout.file_ranges(table, []).collect()]
    assert len(row_counts) == 3 and sum(row_counts) == 3000 and min(row_counts) > 800


def test_z_ordering_enables_data_skipping_on_either_column(spark, new_table):
    table = new_table("bronze")
    table.save(make_bronze_df(spark, RECORDS).repartition(8))
    metrics_df = maintenance.optimize_and_measure(
        table, target_bytes=target_bytes_for_file_count(table, 16)
    )
    report = {(row.layout, row.filter_column): row for row in metrics_df.collect()}
    assert_rows_equal(table.read(), RECORDS)

    file_stats = layout.file_ranges(table, ["log_date", "contract"]).collect()
    for column, column_index in (("log_date", 1), ("contract", 5)):
        values = {row[column_index] for row in RECORDS} - {None}
        files_read = [
            file
            for file in file_stats
            for value in values
            if file[f"min_{column}"] <= value <= file[f"max_{column}"]
        ]
        clustered = report["z-ordered", column]
        assert clustered.mean_files_read == pytest.approx(len(files_read) / len(values))
        assert clustered.mean_bytes_read == pytest.approx(
            sum(file.file_size for file in files_read) / len(values)
        )
        assert len(files_read) <= 4 * len(values)
        assert (
            clustered.bytes_skipped_share
            > 0.5
            > report["as found", column].bytes_skipped_share
        )
        assert [
            report[name, column].files
            for name in ("as found", "compacted", "z-ordered")
        ] == [8, 8, 16]


def test_full_table_rewrite_writes_only_one_file_twice(spark, new_table):
    table = new_table("bronze")
    table.save(make_bronze_df(spark, RECORDS))
    with task_metrics(spark) as tasks:
        table.rearrange([None], lambda folder: [folder.rows().repartition(12)])
    assert sum(task["Output Metrics"]["Records Written"] > 0 for task in tasks) == 13
    assert len(table.read().inputFiles()) == 12
    assert_rows_equal(table.read(), RECORDS)


@pytest.mark.parametrize("partition_by", [None, DATE_PARTITION_COLUMN])
def test_overwrite_interrupted_between_file_moves_completes_on_next_read(
    spark, new_table, partition_by
):
    table = new_table("bronze")
    rows = [make_record("C01", day) for day in (1, 2, 3, 4, None)]
    original_move = Storage.move
    table.save(
        make_bronze_df(spark, [make_record("OLD", 9)]), partition_by=partition_by
    )

    def move_then_interrupt(*args):
        original_move(*args)
        raise InterruptedError

    with patch.object(Storage, "move", move_then_interrupt), pytest.raises(
        InterruptedError
    ):
        table.save(make_bronze_df(spark, rows), "overwrite", maxRecordsPerFile=1)
    assert not Path(table.path.removeprefix("file:"), "_SUCCESS").exists()
    assert_rows_equal(new_table("bronze").read(), rows)
    assert table.folder().storage.exists("_SUCCESS")


def test_z_ordering_spreads_skewed_duplicates_across_files(spark, new_table):
    table = new_table("bronze")
    rows = RECORDS + [make_record("C200", 15)] * 3000
    table.save(make_bronze_df(spark, rows).repartition(8))
    target_bytes = target_bytes_for_file_count(table, 16)
    row_counts = [
        file.row_count
        for file in maintenance.cluster_table(
            table, target_bytes=target_bytes
        ).collect()
    ]
    assert max(row_counts) < len(rows) / 6
    assert_rows_equal(table.read(), rows)
    with pytest.raises(ValueError, match="no columns"):
        layout.cluster(table, ["box"])


def test_sorting_large_files_in_small_runs_preserves_file_ranges(spark, new_table):
    single_run_table = new_table("at-once")
    multi_run_table = new_table("in-runs")
    for table in (single_run_table, multi_run_table):
        table.save(make_bronze_df(spark, RECORDS).coalesce(1))
    target_bytes = target_bytes_for_file_count(single_run_table, 2)
    expected = (
        maintenance.cluster_table(single_run_table, target_bytes=target_bytes)
        .drop("file_path", "file_size")
        .collect()
    )
    with patch.object(layout, "RUN_ROWS", 400), task_metrics(spark) as tasks:
        file_stats_df = maintenance.cluster_table(
            multi_run_table, target_bytes=target_bytes
        )
    rows_per_sort = [
        task["Shuffle Read Metrics"]["Total Records Read"]
        for task in tasks
        if task["Peak Execution Memory"]
    ]
    assert sum(rows_per_sort) >= len(RECORDS) and max(rows_per_sort) < 800
    assert len(expected) == 2
    assert_rows_equal(file_stats_df.drop("file_path", "file_size"), expected)
    assert_rows_equal(multi_run_table.read(), RECORDS)


def test_file_ranges_are_computed_without_sorting(spark, new_table):
    table = new_table("bronze")
    table.save(make_bronze_df(spark, RECORDS).coalesce(1))
    [file_size] = table.folder().files()[None].values()
    file_stats_df = layout.file_ranges(table, ["log_date", "contract"])
    assert "Sort" not in get_query_plan(file_stats_df)
    assert_rows_equal(
        file_stats_df.drop("file_path"),
        [(file_size, len(RECORDS), april(1), april(30), "", "😀 ")],
    )


def test_partitioned_table_is_clustered_incrementally_in_batches(spark, new_table):
    table = new_table("bronze")
    rows = [row for row in RECORDS if row[1] in (april(1), april(2), None)]
    table.save(make_bronze_df(spark, rows), partition_by=DATE_PARTITION_COLUMN)
    args = (table, ["log_date", "contract"], target_bytes_for_file_count(table, 2), 1)
    assert layout.cluster(*args) == ["2022-04-01", "2022-04-02", None]
    assert_rows_equal(table.read(), rows)
    file_stats_df = layout.file_ranges(table, ["log_date", "contract"]).filter(
        "min_log_date = '2022-04-02'"
    )
    first_file, second_file = file_stats_df.orderBy("min_contract").collect()
    assert first_file.max_contract <= second_file.min_contract

    assert layout.cluster(*args) == []
    table.save(make_bronze_df(spark, [make_record("C01", 2)]))
    assert layout.cluster(*args) == ["2022-04-02"]


def test_unpartitioned_table_is_clustered_in_date_range_batches(spark, new_table):
    table = new_table("bronze")
    table.save(make_bronze_df(spark, RECORDS))
    args = (table, ["log_date", "contract"], target_bytes_for_file_count(table, 12), 4)
    with patch.object(layout, "_cut_at_cells", wraps=layout._cut_at_cells) as split_spy:
        assert layout.cluster(*args) == [None]
    assert split_spy.call_count == 3
    assert_rows_equal(table.read(), RECORDS)
    assert layout.cluster(*args) == []


def test_duration_export_overwrites_only_partitions_with_new_rows(spark, tmp_path):
    export_dir = tmp_path / "export"
    exports.write_durations(
        make_bronze_df(spark, [make_record("C01", day) for day in (1, 1, 2, 4, None)]),
        str(export_dir),
    )
    untouched_files = set(export_dir.glob("log_date=2022-04-0[24]/*.zstd.parquet"))
    logs = write_logs(
        tmp_path / "logs",
        {"20220401.json": [make_log_line("0", seconds=7)], "20220404.json": ["{}"]},
    )
    for _ in range(2):
        report_df = exports.export_durations(
            spark, logs, str(export_dir), DateWindow(april(1), april(3))
        )
        assert_rows_equal(
            report_df,
            [
                (april(1), 1, 7, True),
                (april(2), 1, 60, False),
                (april(4), 1, 60, False),
            ],
        )
    assert len(untouched_files) == 2 and all(map(Path.exists, untouched_files))


@pytest.mark.parametrize(
    ("options", "codec"), [({}, "ZSTD"), ({"compression": "gzip"}, "GZIP")]
)
def test_export_by_date_writes_each_date_contiguously(spark, tmp_path, options, codec):
    assert_rows_equal(
        exports.export_by_date(
            make_bronze_df(spark, RECORDS), str(tmp_path / "out"), **options
        ),
        RECORDS,
    )
    files = list(tmp_path.glob("out/*.parquet"))
    assert files
    for file in files:
        date_runs = [
            day for day, _ in groupby(pq.read_table(file)["log_date"].to_pylist())
        ]
        assert len(date_runs) == len(set(date_runs))
        assert pq.read_metadata(file).row_group(0).column(0).compression == codec
