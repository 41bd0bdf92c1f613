import gzip
from pathlib import Path

import pytest

from tests.helpers import (
    april,
    assert_rows_equal,
    make_log_line,
    make_record,
    stop_before_publishing,
    write_logs,
)
from viewmart.functions.dates import DateWindow
from viewmart.jobs import ingest
from viewmart.jobs.quarantine import RejectedLinesError
from viewmart.plans.bronze import BRONZE_COLUMNS
from viewmart.sources.log_files import read_dated_lines, read_day_lines, read_lines
from viewmart.sources.storage import Storage
from viewmart.sources.table import Table
from viewmart.streaming.ingest import ingest_log_files
from viewmart.streaming.runner import Run

# Synthetic log files, including deliberately malformed lines.
FILES = {
    "20220401.json": [
        make_log_line("C01"),
        make_log_line("C01"),
        "",
        " \t",
        '{"_id": "cut',
        make_log_line("C02", seconds="5"),
    ],
    "20220403.json": [
        make_log_line("C03") + "\r",
        '{"_source": null, "extra": 1}',
        make_log_line("C03") + " more",
    ],
    "by hand/a+b 202204020930.json": [make_log_line(" c04")],
    "day=20220402/20220409.json": [make_log_line("C05", seconds=None)],
    "20220431.json": [make_log_line("C06")],
    "unsorted.json": ["[]"],
}
RECORDS = [
    make_record("C01"),
    make_record("C01"),
    make_record("C03", 3),
    (None, april(3), *[None] * 7),
    make_record(" c04", 2),
    make_record("C05", 2, seconds=None),
]
REJECTED_ROWS = [
    ("20220401.json", '{"_id": "cut', "not_json_object"),
    ("20220401.json", make_log_line("C02", seconds="5"), "wrong_type"),
    ("20220403.json", make_log_line("C03") + " more", "not_json_object"),
    ("20220431.json", make_log_line("C06"), "no_date"),
    ("unsorted.json", "[]", "not_json_object"),
]
DATE_WINDOW = DateWindow(april(1), april(4))


@pytest.fixture
def logs(tmp_path):
    """Write the logs to a folder whose name contains a space and a date, neither of which should affect ingestion."""
    return write_logs(tmp_path / "logs of 19990101", FILES)


def test_load_bronze_is_idempotent(spark, logs, new_table):
    bronze = new_table("bronze")
    quarantine = new_table("quarantine")
    for _ in range(2):
        assert_rows_equal(ingest.load_bronze(logs, bronze, quarantine), RECORDS)
        assert_rows_equal(quarantine.read(), REJECTED_ROWS)
    assert list(bronze.folder().files()) == [str(april(day)) for day in (1, 2, 3)]
    assert sorted(spark.read.parquet(bronze.path).columns) == sorted(BRONZE_COLUMNS)


@pytest.mark.parametrize("as_stream", [False, True])
def test_ingests_hidden_and_special_file_names_but_skips_markers(
    tmp_path, new_table, as_stream
):
    names = [
        "20220401.json",
        "_late/20220402.json",
        "_20220403.json",
        ".x/20220404.json",
        "20220405T10:00 %41+.json",
    ]
    names += ["_day=20220406/[a].json", "20220407.json/part-0.json"]
    files = {
        name: [make_log_line("C01"), "[]"]
        for name in [*names, "_SUCCESS", "_temporary/20220408.json"]
    }
    logs = write_logs(tmp_path / "logs", files)
    bronze = new_table("bronze")
    quarantine = new_table("quarantine")
    for _ in range(2):
        if as_stream:
            ingest_log_files(logs, bronze, quarantine, Run(str(tmp_path / "progress")))
        else:
            ingest.load_bronze(logs, bronze, quarantine)
    assert_rows_equal(bronze.read(), [make_record("C01", day) for day in range(1, 8)])
    assert_rows_equal(
        quarantine.read().select("file_path"),
        [(name.removesuffix("/part-0.json"),) for name in names],
    )


def test_load_bronze_supports_hadoop_file_system(spark):
    logs = Storage(spark, "viewfs://tests/lake/logs")
    bronze = Table(spark, "viewfs://tests/lake/bronze")
    for day, name in enumerate(["20220401.json", "_20220402.json"], start=1):
        logs.write(name, make_log_line("C01").encode())
        bronze_df = ingest.load_bronze(
            logs.folder, bronze, Table(spark, "viewfs://tests/lake/quarantine")
        )
        assert_rows_equal(
            bronze_df, [make_record("C01", day_offset + 1) for day_offset in range(day)]
        )


def test_validates_records_against_custom_schema(tmp_path, new_table):
    lines = [
        '{"_source": {"Watched": 1.5, "Mac": "m"}}',
        '{"_source": {"Watched": "1.5"}}',
        '{"_score": "any"}',
    ]
    logs = write_logs(tmp_path / "logs", {"20220401.json": lines})
    quarantine = new_table("quarantine")
    schema = "struct<_source: struct<Watched: double>>"
    bronze_df = ingest.load_bronze(logs, new_table("bronze"), quarantine, schema=schema)
    assert bronze_df.columns == ["log_date", "watched"]
    assert_rows_equal(bronze_df, [(april(1), 1.5), (april(1), None)])
    assert_rows_equal(quarantine.read(), [("20220401.json", lines[1], "wrong_type")])


def test_strict_load_raises_and_writes_only_quarantine(logs, new_table):
    bronze = new_table("bronze")
    quarantine = new_table("quarantine")
    with pytest.raises(RejectedLinesError, match="wrong_type"):
        ingest.load_bronze(logs, bronze, quarantine, strict=True)
    assert not bronze.exists()
    assert_rows_equal(quarantine.read(), REJECTED_ROWS)


def test_reads_daily_files_by_name_and_reports_missing_files(spark, logs):
    assert read_day_lines(spark, logs, DATE_WINDOW).missing == [
        "20220402.json",
        "20220404.json",
    ]
    records_df = ingest.read_days(spark, logs, DATE_WINDOW)
    assert sorted(Path(file).name for file in records_df.inputFiles()) == [
        "20220401.json",
        "20220403.json",
    ]
    assert_rows_equal(records_df, RECORDS[:4])
    assert_rows_equal(
        ingest.read_days(spark, logs, DateWindow(april(20), april(20))), []
    )


def test_read_nested_preserves_structs_and_invalid_dates(spark, logs):
    nested_df = ingest.read_nested(spark, logs).filter("date_digits >= '20220403'")
    expected = [
        (("C03", "02AA00000001", 60, "CHANNEL"), "20220403"),
        (None, "20220403"),
        (("C06", "02AA00000001", 60, "CHANNEL"), "20220431"),
    ]
    assert_rows_equal(nested_df.select("_source", "date_digits"), expected)


def test_read_records_supports_glob_patterns_and_custom_schema(spark, tmp_path):
    line = '{"_id": "a", "Region": "North", "_source": {"Contract": "C01", "ScreenSize": 55}}'
    logs = write_logs(
        tmp_path,
        {"new/20220401.json": [line], "undated.json": [line], "20220402.json": [line]},
    )
    schema = "struct<Region: string, _id: string, _source: struct<ScreenSize: int, Contract: string>>"
    records_df = ingest.read_records(
        spark, logs, ["new/*.json", "undated.json"], schema
    )
    assert records_df.columns == [
        "log_id",
        "log_date",
        "region",
        "screen_size",
        "contract",
    ]
    assert_rows_equal(
        records_df,
        [("a", april(1), "North", 55, "C01"), ("a", None, "North", 55, "C01")],
    )


def test_reads_compressed_files_by_glob_pattern(spark, tmp_path):
    (tmp_path / "20220401.json.gz").write_bytes(gzip.compress(b"{}\n"))
    assert_rows_equal(
        read_lines(spark, str(tmp_path), ["2022*.gz"]), [("20220401.json.gz", "{}")]
    )


def test_files_outside_date_window_are_not_opened(spark, logs, new_table):
    # This is not a valid gzip file, so reading it would fail.
    Path(logs, "20220420.json.gz").write_text("made up")
    assert read_dated_lines(spark, logs, DateWindow(april(2), april(2))).count() == 2
    loaded_days = ingest.load_days(
        logs,
        new_table("bronze"),
        DateWindow(april(2), april(2)),
        new_table("quarantine"),
    )
    assert loaded_days == [april(2)]


def test_restart_skips_completed_days_and_reloads_incomplete_day(logs, new_table):
    bronze = new_table("bronze")
    quarantine = new_table("quarantine")
    assert ingest.load_days(
        logs, bronze, DateWindow(april(1), april(1)), quarantine
    ) == [april(1)]
    ingest.DailyLoad(logs, bronze, quarantine).write(april(3))

    assert ingest.load_days(logs, bronze, DATE_WINDOW, quarantine) == [
        april(2),
        april(3),
        april(4),
    ]
    assert ingest.load_days(logs, bronze, DATE_WINDOW, quarantine) == []
    assert_rows_equal(bronze.read(), RECORDS)
    assert_rows_equal(quarantine.read().drop("file_date"), REJECTED_ROWS[:3])
    expected_report = [
        (april(1), 2, 1, 120),
        (april(2), 2, 2, 60),
        (april(3), 2, 1, 60),
        (april(4), 0, 0, 0),
    ]
    assert_rows_equal(
        ingest.report_loaded_days(bronze.read(), DATE_WINDOW), expected_report
    )


def test_rerun_loads_late_arriving_files_without_duplicates(logs, new_table):
    args = (logs, new_table("bronze"), DATE_WINDOW, new_table("quarantine"))
    ingest.load_days(*args)
    write_logs(
        Path(logs),
        {
            "late/20220401.json": [make_log_line("C09")],
            "20220404.json": [make_log_line("C09")],
        },
    )
    assert ingest.load_days(*args) == [april(1), april(4)]
    assert ingest.load_days(*args, redo=True) == list(DATE_WINDOW)
    assert_rows_equal(
        args[1].read(), [*RECORDS, make_record("C09"), make_record("C09", 4)]
    )


def test_named_files_are_loaded_exactly_once_regardless_of_arrival_time(
    spark, tmp_path, new_table
):
    bronze, quarantine, ledger = map(new_table, ("bronze", "quarantine", "ledger"))
    logs = write_logs(
        tmp_path / "logs", {"01.04.22.log": [make_log_line("C01"), "[]", ""]}
    )
    window = DateWindow(april(1), april(2))
    args = (
        logs,
        bronze,
        quarantine,
        ledger,
        window,
        ["{d:dd.MM.yy}.log", "late/{d}.json"],
    )
    ingest.load_day_files(*args)
    write_logs(
        Path(logs), {"late/20220401.json": [make_log_line("C02", seconds=5), "null"]}
    )
    with stop_before_publishing(ledger):
        ingest.load_day_files(*args)
    write_logs(Path(logs), {"02.04.22.log": []})

    expected_report = [
        ("01.04.22.log", april(1), 1, 1, 60, 1),
        ("late/20220401.json", april(1), 2, 1, 5, 1),
    ]
    expected_report += [
        ("02.04.22.log", april(2), 2, 0, 0, 0),
        ("late/20220402.json", april(2), None, 0, 0, 0),
    ]
    for _ in range(2):
        assert_rows_equal(ingest.load_day_files(*args), expected_report)
    assert_rows_equal(
        bronze.read(), [make_record("C01"), make_record("C02", seconds=5)]
    )
    assert_rows_equal(quarantine.read().select("raw_line"), [("[]",), ("null",)])
    assert_rows_equal(
        ingest.read_days(spark, logs, window, "{d:dd.MM.yy}.log"), [make_record("C01")]
    )
    for name_format in ("today.json", "{d:yyyy-mm-dd}"):
        with pytest.raises(ValueError):
            ingest.read_days(spark, logs, window, name_format)
