from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    april,
    assert_rows_equal,
    make_bronze_df,
    make_df,
    make_log_line,
    make_record,
    stop_before_publishing,
)
from viewmart.jobs import retention
from viewmart.jobs.ingest import QUARANTINE_SCHEMA
from viewmart.jobs.quarantine import replay_quarantine
from viewmart.plans.bronze import DATE_PARTITION_COLUMN
from viewmart.sources.extracts import SCHEMAS

RECORDS = [
    make_record("Gone", 1),
    make_record("Gone", 1, seconds=-5),
    make_record(None, 1, seconds=None),
    make_record("C02", 2),
]


@pytest.fixture
def bronze(spark, new_table):
    table = new_table("bronze")
    table.save(
        make_bronze_df(spark, [*RECORDS, make_record(" GONE ", None)]),
        partition_by=DATE_PARTITION_COLUMN,
    )
    return table


def test_expiry_counts_records_exactly_once_after_interruption_and_late_arrival(
    spark, bronze, new_table
):
    summaries = new_table("summaries")
    retained_files = bronze.read([april(2), None]).inputFiles()
    with stop_before_publishing(bronze):
        retention.expire_days(bronze, summaries, april(16))
    bronze.add(make_bronze_df(spark, [make_record("Gone", 1, seconds=7)]))

    assert retention.expire_days(bronze, summaries, april(16)) == [april(1)]
    assert retention.expire_days(bronze, summaries, april(16)) == []
    assert_rows_equal(
        summaries.read(),
        [
            (april(1), "Gone", "CHANNEL", 3, 62, 67),
            (april(1), None, "CHANNEL", 1, 0, 0),
        ],
    )
    assert_rows_equal(
        bronze.read(), [make_record("C02", 2), make_record(" GONE ", None)]
    )
    assert bronze.read([april(2), None]).inputFiles() == retained_files


def test_erasure_resumes_after_interruption_and_purges_contracts_from_data_files(
    spark, bronze, new_table, tmp_path
):
    dimension, profiles, devices, erasure_list = map(
        new_table, ("dimension", "profiles", "devices", "list")
    )
    versions = [
        ("gone", "terminated", True),
        ("GONE", "active", False),
        ("C02", "terminated", True),
    ]
    versions.append(("C02", None, True))
    rows = [
        (contract, None, None, *state, datetime(2022, 1, 1), None)
        for contract, *state in versions
    ]
    dimension.save(
        make_df(spark, SCHEMAS["contract_dim"], rows), partition_by="is_current"
    )
    profiles.save(make_df(spark, "contract string", [("gone",), ("C02",)]))
    devices.save(
        make_df(
            spark,
            "device_id long, contract string",
            [(1, "gOne"), (2, "c02"), (3, "C02"), (4, None)],
        )
    )

    def run_erasure():
        retention.list_terminated(dimension.read(), erasure_list)
        return retention.erase_contracts(
            erasure_list.read(), bronze, dimension, profiles, devices
        )

    with stop_before_publishing(profiles):
        run_erasure()
    already_erased_stats = [("watch_log", 2, 0, 2, 1), ("contract_dim", 2, 0, 2, 1)]
    assert_rows_equal(
        run_erasure(),
        [
            *already_erased_stats,
            ("profile_history", 2, 1, 1, 1),
            ("devices", 4, 1, 4, 1),
        ],
    )
    assert_rows_equal(devices.read(), [(1, None), (2, "c02"), (3, "C02"), (4, None)])
    data_files = [
        file for file in tmp_path.rglob("*.parquet") if file.parent.name != "list"
    ]
    assert not any(
        "gone" in str(pq.ParquetFile(file).read().to_pylist()).lower()
        for file in data_files
    )


def test_quarantine_replay_writes_repaired_lines_to_bronze_exactly_once(
    spark, bronze, new_table
):
    # These lines are synthetic and deliberately malformed.
    repaired_durations = {"12s": 12, "007": 7, -2.9: -2, 1e2: 100, 1.5e-7: 0}
    recoverable_lines = [
        make_log_line("C09", seconds=raw_value) for raw_value in repaired_durations
    ] + [make_log_line("C09").replace(": 0,", ': "high",')] * 2
    unrecoverable_lines = [
        make_log_line("C09", seconds=raw_value)
        for raw_value in ("-5", "5\n", "", True, 1e30, "9" * 20)
    ]
    remaining_rows = [
        ("20220409.json", line, "wrong_type")
        for line in [*unrecoverable_lines, '{"_source": 1}', '{"_score": "cut']
    ]
    remaining_rows.append(("undated.json", recoverable_lines[0], "wrong_type"))
    quarantine = new_table("quarantine")
    quarantine.save(
        make_df(
            spark,
            QUARANTINE_SCHEMA,
            [("20220409.json", line, "wrong_type") for line in recoverable_lines]
            + remaining_rows,
        )
    )

    null_score_rows = [
        tuple(None if value == 0 else value for value in make_record("C09", 9))
    ] * 2
    with stop_before_publishing(quarantine):
        replay_quarantine(quarantine, bronze)
    for expected_count in (len(recoverable_lines), 0):
        assert (
            replay_quarantine(quarantine, bronze).filter("recovered").count()
            == expected_count
        )
        assert_rows_equal(
            bronze.read([april(9)]),
            [make_record("C09", 9, seconds=n) for n in repaired_durations.values()]
            + null_score_rows,
        )
        assert_rows_equal(quarantine.read(), remaining_rows)
