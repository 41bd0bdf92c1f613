from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    april,
    assert_rows_equal,
    make_bronze_df,
    make_log_line,
    make_record,
    stop_before_publishing,
    write_logs,
)
from viewmart.functions.categories import AppMapping
from viewmart.jobs import profiles
from viewmart.jobs.quarantine import RejectedLinesError
from viewmart.operators.validation import ValidationError
from viewmart.plans import gold
from viewmart.sources.extracts import DEFAULT_MONTH

REPORT_DATE = date(2022, 5, 1)
VIEWING_ROWS = [
    ("C01", 1, "CHANNEL", 100),
    ("C01", 1, "VOD", 50),
    ("C02", 1, "SPORT", 70),
    ("0", 1, "KPLUS", 999),
    ("C03", 1, "CHILD", 0),
    ("C04", 1, "OTHER", 30),
    ("C01", 2, "KPLUS", 25),
    ("C02", 2, "CHANNEL", 70),
    ("C03", 2, "RELAX", 40),
    (None, 2, "VOD", 10),
    ("C05", 2, "BHD", -5),
    ("C05", 2, None, 15),
]
CURRENT_VERSION_FIELDS = (True, datetime(2022, 5, 1), None)
EXPECTED_GOLD_ROWS = [
    (
        "C01",
        125,
        50,
        0,
        0,
        0,
        175,
        "TV",
        123,
        "lost customers",
        *CURRENT_VERSION_FIELDS,
    ),
    ("C02", 70, 0, 70, 0, 0, 140, "TV", 123, "lost customers", *CURRENT_VERSION_FIELDS),
    (
        "C03",
        0,
        0,
        0,
        0,
        40,
        40,
        "Relax",
        122,
        "lost customers",
        *CURRENT_VERSION_FIELDS,
    ),
]


@pytest.fixture
def bronze(spark):
    return make_bronze_df(spark, [make_record(*row) for row in VIEWING_ROWS])


@pytest.fixture
def logs(tmp_path):
    lines_by_file = {"20220331.json": [make_log_line("C09")]}
    for contract, day, app, seconds in VIEWING_ROWS:
        lines_by_file.setdefault(f"2022040{day}.json", []).append(
            make_log_line(contract, app, seconds)
        )
    return write_logs(tmp_path / "logs", lines_by_file)


def test_build_silver_applies_custom_mapping_and_returns_sorted_rows(
    bronze, new_keyed_table
):
    mapping = AppMapping(["OTHER", "VOD", "SPORT"], ["Rest", "Paid", "Paid"])
    silver_df = profiles.build_silver(bronze, new_keyed_table("silver"), mapping)
    assert silver_df.columns == [
        "contract",
        "rest_duration",
        "paid_duration",
        "most_watch",
    ]
    assert silver_df.collect() == [
        ("C01", 0, 50, "Paid"),
        ("C02", 0, 70, "Paid"),
        ("C04", 30, 0, "Rest"),
    ]


def test_strict_mode_leaves_gold_unchanged_on_malformed_line(logs, new_table):
    gold_table = new_table("gold")
    quarantine = new_table("quarantine")
    assert_rows_equal(
        profiles.logs_to_gold(
            logs, gold_table, quarantine, DEFAULT_MONTH, REPORT_DATE, strict=True
        ),
        EXPECTED_GOLD_ROWS,
    )
    # The truncated line is synthetic test data.
    write_logs(Path(logs), {"20220403.json": [make_log_line("C07"), '{"_id": "cut']})
    with pytest.raises(RejectedLinesError):
        profiles.logs_to_gold(
            logs, gold_table, quarantine, DEFAULT_MONTH, REPORT_DATE, strict=True
        )
    assert_rows_equal(gold_table.read(), EXPECTED_GOLD_ROWS)
    assert_rows_equal(
        quarantine.read(), [("20220403.json", '{"_id": "cut', "not_json_object")]
    )


def test_lakehouse_refresh_resumes_from_failed_stage(spark, logs, new_table, tmp_path):
    bronze, gold_table, quarantine = map(new_table, ("bronze", "gold", "quarantine"))
    args = (bronze, gold_table, quarantine, DEFAULT_MONTH, REPORT_DATE)
    assert profiles.refresh_lakehouse(logs, *args, stages=["land"]) is None
    bronze.save(make_bronze_df(spark, [make_record("0", 1)]))
    ingested_rows = bronze.read().collect()
    with stop_before_publishing(bronze):
        profiles.refresh_lakehouse("not read", *args, stages=["optimize", "gold"])
    assert not gold_table.exists()

    assert_rows_equal(
        profiles.refresh_lakehouse("not read", *args, stages=["optimize", "gold"]),
        EXPECTED_GOLD_ROWS,
    )
    assert_rows_equal(bronze.read(), ingested_rows)
    for [file_name] in bronze.folder().files().values():
        contracts = (
            pq.ParquetFile(tmp_path / "bronze" / file_name)
            .read()["contract"]
            .drop_null()
            .to_pylist()
        )
        assert contracts == sorted(contracts)
    with pytest.raises(ValueError, match="stages"):
        profiles.refresh_lakehouse(logs, *args, stages=["silver"])


def test_published_catalog_table_reflects_each_refresh(spark, logs, new_table):
    gold_table = new_table("it's gold")
    args = (logs, gold_table, new_table("quarantine"), DEFAULT_MONTH, REPORT_DATE)
    report_df = profiles.publish_gold(*args, database="serving")
    expected = [
        ("lost customers", "TV", 2, 195, 50, 70, 0, 0, 315),
        ("lost customers", "Relax", 1, 0, 0, 0, 0, 40, 40),
    ]
    assert_rows_equal(report_df, expected)
    assert_rows_equal(spark.table("serving.results"), EXPECTED_GOLD_ROWS)

    write_logs(Path(logs), {"20220403.json": [make_log_line("C07")]})
    profiles.publish_gold(*args, database="serving")
    assert spark.table("serving.results").count() == len(EXPECTED_GOLD_ROWS) + 1
    assert sorted(spark.table("serving.results").inputFiles()) == sorted(
        gold_table.read().inputFiles()
    )


def test_refresh_updates_paths_and_catalog_tables_for_all_layers(
    spark, logs, new_table, new_keyed_table
):
    bronze = new_table("bronze")
    silver = new_keyed_table("silver")
    gold_table = new_table("gold")
    args = (
        logs,
        bronze,
        silver,
        gold_table,
        new_table("quarantine"),
        DEFAULT_MONTH,
        REPORT_DATE,
    )
    profiles.publish_layers(*args, database="layers")
    write_logs(
        Path(logs),
        {
            "20220331.json": [],
            "20220501.json": [make_log_line("C03"), make_log_line("C03"), "[]"],
        },
    )
    report_df = profiles.publish_layers(*args, database="layers")
    assert_rows_equal(
        report_df.filter("month(log_date) <> 4"),
        [(REPORT_DATE, "Relax", "lost customers", 2, 1, 120)],
    )

    records = [make_record(*row) for row in VIEWING_ROWS] + [
        make_record("C03", REPORT_DATE)
    ] * 2
    expected = {
        "bronze": [(log_id, *rest, day) for log_id, day, *rest in records],
        "gold": EXPECTED_GOLD_ROWS,
    }
    expected["silver"] = [(*row[:6], row[7]) for row in EXPECTED_GOLD_ROWS]
    for layer, table in {
        "bronze": bronze,
        "silver": silver.base,
        "gold": gold_table,
    }.items():
        assert_rows_equal(spark.read.parquet(table.path), expected[layer])
        assert_rows_equal(spark.table(f"layers.{layer}"), expected[layer])


def test_invalid_profiles_are_neither_stored_nor_published(
    spark, logs, new_table, monkeypatch
):
    build_profiles = gold.profiles
    monkeypatch.setattr(
        gold, "profiles", lambda *args: build_profiles(*args).replace("C02", "C01")
    )
    gold_table = new_table("gold")
    with pytest.raises(ValidationError, match="contract breaks unique in 2 rows"):
        profiles.publish_gold(
            logs,
            gold_table,
            new_table("quarantine"),
            DEFAULT_MONTH,
            REPORT_DATE,
            database="refused",
        )
    assert not gold_table.exists()
    assert not spark.catalog.databaseExists("refused")


def test_rerunning_report_date_overwrites_only_its_partition(bronze, new_table):
    segments = new_table("segments")
    profiles.backfill_segments(bronze, segments, [april(2), april(3)])
    untouched_files = segments.read([april(2)]).inputFiles()
    stored_df = profiles.backfill_segments(
        bronze.filter("contract = 'C01'"), segments, [april(3)]
    )
    assert segments.read([april(2)]).inputFiles() == untouched_files
    assert_rows_equal(
        stored_df.groupBy("reported_date").count(), [(april(2), 4), (april(3), 1)]
    )
