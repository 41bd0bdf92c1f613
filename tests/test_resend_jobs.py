from contextlib import nullcontext
from datetime import datetime

import pytest

from tests.helpers import (
    april,
    as_if_huge,
    assert_rows_equal,
    make_bronze_df,
    make_df,
    make_record,
    stop_before_publishing,
)
from viewmart.jobs.profiles import build_silver
from viewmart.jobs.resends import apply_resends, refresh_silver
from viewmart.operators.merge import merge_into
from viewmart.plans.bronze import DATE_PARTITION_COLUMN
from viewmart.plans.silver import pivot_category_durations
from viewmart.sources.extracts import SCHEMAS

EXISTING_ROWS = [
    make_record("C01", 1, log_id="twice"),
    make_record("C01", 2, log_id="twice"),
    make_record("C02", 1, log_id=None),
    make_record("C03", 9, log_id="TWICE"),
]
MERGED_ROWS = [
    *[make_record("C02", 3, "VOD", 5, log_id="twice")] * 2,
    *EXISTING_ROWS[2:],
    make_record("C04", None, "VOD", 7, log_id="new"),
]


def make_resend(resend_id, file_path, log_id, contract, seconds):
    source = {
        "Contract": contract,
        "Mac": "02AA00000001",
        "TotalDuration": seconds,
        "AppName": "VOD",
    }
    return (
        resend_id,
        file_path,
        datetime(2022, 4, 20),
        "viewing",
        "log",
        log_id,
        0,
        source,
    )


@pytest.fixture
def resends(spark):
    rows = [
        make_resend(2, "20220403.json", "twice", "C02", 5),
        make_resend(1, "20220404.json", "twice", "C09", 99),
        make_resend(3, "undated.json", "new", "C04", 7),
        make_resend(4, "20220403.json", None, "C05", 1),
    ]
    return make_df(spark, SCHEMAS["log_resends"], rows)


@pytest.fixture
def bronze(spark, new_table):
    table = new_table("bronze")
    table.save(make_bronze_df(spark, EXISTING_ROWS), partition_by=DATE_PARTITION_COLUMN)
    return table


def test_resends_update_bronze_and_silver_idempotently_after_interruption(
    bronze, resends, new_table, new_keyed_table
):
    silver = new_keyed_table("silver")
    quarantine = new_table("quarantine")
    build_silver(bronze.read(), silver)
    untouched_files = bronze.read([april(9)]).inputFiles()
    with stop_before_publishing(bronze):
        apply_resends(bronze, silver, resends, quarantine)
    assert_rows_equal(bronze.read(), EXISTING_ROWS)

    for expected_counts in ((2, 1), (0, 0)):
        assert apply_resends(bronze, silver, resends, quarantine) == expected_counts
        assert_rows_equal(bronze.read(), MERGED_ROWS)
        assert_rows_equal(silver.read(), pivot_category_durations(bronze.read()))
    assert bronze.read([april(9)]).inputFiles() == untouched_files
    assert_rows_equal(quarantine.read().select("resend_id"), [(4,)])


def test_silver_refresh_writes_only_changed_contracts(bronze, resends, new_keyed_table):
    silver = new_keyed_table("silver")
    build_silver(bronze.read(), silver)
    original_files = silver.base.folder().files()
    changes_df = refresh_silver(bronze.read(), silver, resends).select(
        "contract", "change_kind"
    )
    assert_rows_equal(
        changes_df, [("C01", "deleted"), ("C02", "updated"), ("C04", "inserted")]
    )
    assert silver.base.folder().files() == original_files


@pytest.mark.parametrize("ids", [["a", "a"], [None]])
def test_merge_rejects_duplicate_or_null_source_keys(spark, bronze, ids):
    with pytest.raises(ValueError, match="more than once"):
        merge_into(
            bronze,
            make_bronze_df(
                spark, [make_record("C01", log_id=log_id) for log_id in ids]
            ),
            "log_id",
        )
    assert_rows_equal(bronze.read(), EXISTING_ROWS)


@pytest.mark.parametrize(
    ("partition_by", "size"),
    [
        (DATE_PARTITION_COLUMN, nullcontext),
        (DATE_PARTITION_COLUMN, as_if_huge),
        (None, nullcontext),
    ],
)
def test_merge_counts_changes_and_preserves_null_key_duplicate_and_unchanged_rows(
    spark, new_table, partition_by, size
):
    def upsert(rows):
        with size(spark):
            return merge_into(table, make_bronze_df(spark, rows), "log_id")

    table = new_table("bronze")
    identical_row = make_record("C01", 1, log_id="same")
    hot_key_row = make_record("C02", 2, log_id="hot")
    null_fields_row = ("blank", *[None] * 8)
    unchanged_rows = [
        identical_row,
        hot_key_row,
        make_record(None, None),
        make_record("C03", 1),
        make_record("C03", 5, log_id=""),
    ]
    stale_rows = [
        *[make_record("C02", 1, log_id="hot")] * 6,
        make_record("C04", None, log_id="blank"),
    ]
    table.save(
        make_bronze_df(spark, unchanged_rows + stale_rows), partition_by=partition_by
    )
    new_rows = [
        make_record("C05", 5, log_id="new"),
        make_record(None, None, log_id="undated"),
    ]

    assert upsert([]) == (0, 0)
    for expected_counts in ((7, 2), (0, 0)):
        assert (
            upsert([identical_row, hot_key_row, null_fields_row, *new_rows])
            == expected_counts
        )
        assert_rows_equal(
            table.read(),
            [*unchanged_rows, *[hot_key_row] * 6, null_fields_row, *new_rows],
        )


def test_merge_into_empty_table_inserts_all_rows(spark, new_table):
    table = new_table("bronze")
    rows = [make_record("C01", 1, log_id="a"), make_record(None, None, log_id="b")]
    table.save(make_bronze_df(spark, []), partition_by=DATE_PARTITION_COLUMN)
    assert merge_into(table, make_bronze_df(spark, rows), "log_id") == (0, 2)
    assert_rows_equal(table.read(), rows)
