from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import (
    assert_rows_equal,
    make_bronze_df,
    make_df,
    make_record,
    stop_before_publishing,
)
from viewmart.jobs import dimensions
from viewmart.operators.history import Dimension, build_wide_change_set
from viewmart.plans.gold import profile_dimension
from viewmart.sources.extracts import DEFAULT_MONTH, SCHEMAS

REMOTES_DIMENSION = Dimension(
    "serial", ("colour", "buttons"), "live", "valid_from", "valid_to"
)
HISTORY_SCHEMA = "serial int, colour string, buttons int, live boolean, valid_from timestamp_ntz, valid_to timestamp_ntz"
UPDATES_SCHEMA = "serial int, colour string, buttons int, valid_from timestamp_ntz"
T0, T1, T2 = (datetime(year, 1, 1) for year in (2019, 2020, 2021))

EXISTING_ROWS = [
    (1, "black", 20, True, T1, None),
    (2, "grey", None, True, T1, None),
    (3, "white", 12, False, T0, T1),
    (3, "white", None, True, T1, None),
]
UPDATE_ROWS = [
    (2, "grey", None, T2),
    (3, "white", 30, T2),
    (3, "red", 30, T1),
    (4, "blue", 8, T2),
]
REJECTED_ROWS = [(None, "pink", 1, T2), (5, "pink", 1, None)]
UPSERTED_ROWS = [
    *EXISTING_ROWS[:3],
    (3, "white", None, False, T1, T2),
    (3, "white", 30, True, T2, None),
    (4, "blue", 8, True, T2, None),
]


@pytest.fixture
def table(spark, new_table):
    table = new_table("remotes")
    dimensions.store_history(
        make_df(spark, HISTORY_SCHEMA, EXISTING_ROWS), table, REMOTES_DIMENSION
    )
    return table


@pytest.fixture
def updates(spark):
    return make_df(spark, UPDATES_SCHEMA, UPDATE_ROWS + REJECTED_ROWS)


def test_upsert_is_atomic_and_idempotent(table, updates, new_table):
    quarantine = new_table("quarantine")
    closed_version_files = set(table.read([False]).inputFiles())
    with stop_before_publishing(table):
        dimensions.upsert_dimension(table, updates, quarantine, REMOTES_DIMENSION)
    assert_rows_equal(table.read(), EXISTING_ROWS)

    assert dimensions.upsert_dimension(
        table, updates, quarantine, REMOTES_DIMENSION
    ) == (2, 1)
    assert dimensions.upsert_dimension(
        table, updates, quarantine, REMOTES_DIMENSION
    ) == (0, 0)
    assert_rows_equal(table.read(), UPSERTED_ROWS)
    assert_rows_equal(quarantine.read().drop("delivery"), REJECTED_ROWS)
    assert closed_version_files < set(table.read().inputFiles())


def test_quarantine_retains_rejected_rows_from_every_extract(
    spark, table, updates, new_table
):
    quarantine = new_table("quarantine")
    later_rejected_rows = [(None, "green", 2, T2)]
    for extract_df in (
        make_df(spark, UPDATES_SCHEMA, []),
        updates,
        make_df(spark, UPDATES_SCHEMA, later_rejected_rows),
        make_df(spark, UPDATES_SCHEMA, UPDATE_ROWS),
    ):
        dimensions.upsert_dimension(table, extract_df, quarantine, REMOTES_DIMENSION)
    assert_rows_equal(
        quarantine.read().drop("delivery"), REJECTED_ROWS + later_rejected_rows
    )


def test_reopening_unchanged_keys_is_idempotent(table, updates, new_table):
    for expected_counts in ((3, 2), (0, 0)):
        assert (
            dimensions.upsert_dimension(
                table, updates, new_table("quarantine"), REMOTES_DIMENSION, True
            )
            == expected_counts
        )
    assert_rows_equal(
        table.read().filter("serial = 2"),
        [(2, "grey", None, False, T1, T2), (2, "grey", None, True, T2, None)],
    )


def test_rejects_invalid_update_schema_before_writing(table, updates, new_table):
    quarantine = new_table("quarantine")
    invalid_cases = [
        (ValueError, updates.drop("colour")),
        (ValueError, updates.withColumn("note", lit(1))),
        (TypeError, updates.withColumn("valid_from", col("valid_from").cast("date"))),
        (TypeError, updates.withColumn("serial", col("serial").cast("string"))),
    ]
    for expected_error, invalid_df in invalid_cases:
        with pytest.raises(expected_error):
            dimensions.upsert_dimension(
                table, invalid_df, quarantine, REMOTES_DIMENSION
            )
    assert not quarantine.exists()


def test_rejects_invalid_history_schema(table, updates):
    with pytest.raises(ValueError):
        build_wide_change_set(table.read().drop("live"), updates, REMOTES_DIMENSION)
    with pytest.raises(TypeError):
        build_wide_change_set(
            table.read().withColumn("valid_to", lit("never")),
            updates,
            REMOTES_DIMENSION,
        )


def test_closing_missing_keys_is_idempotent(table, updates):
    assert dimensions.close_missing(table, updates, T2.date(), REMOTES_DIMENSION) == (
        0,
        1,
    )
    assert dimensions.close_missing(table, updates, T2.date(), REMOTES_DIMENSION) == (
        0,
        0,
    )
    assert_rows_equal(
        table.read(), [(1, "black", 20, False, T1, T2), *EXISTING_ROWS[1:]]
    )


def test_rebuild_applies_backdated_updates(table, updates):
    dimensions.rebuild_dimension(table, updates, REMOTES_DIMENSION)
    expected = [
        (3, "white", 12, False, T0, T1),
        (3, "red", 30, False, T1, T2),
        (3, "white", 30, True, T2, None),
    ]
    assert_rows_equal(table.read().filter("serial = 3"), expected)


def test_profile_history_refresh_is_idempotent(spark, new_table):
    table = new_table("profiles")
    report_date = date(2022, 5, 1)
    history_df = make_df(
        spark,
        SCHEMAS["profile_history"],
        [("C01", 1, 0, 0, 0, None, 111, "TV", True, T2, None)],
    )
    dimensions.store_history(history_df, table, profile_dimension())
    bronze_df = make_bronze_df(spark, [make_record("C01"), make_record("C02")])
    assert dimensions.refresh_profile_history(
        bronze_df, table, DEFAULT_MONTH, report_date
    ) == (2, 1)
    assert dimensions.refresh_profile_history(
        bronze_df, table, DEFAULT_MONTH, report_date
    ) == (0, 0)
