"""Tests for watch time aggregated by plan, using synthetic logs and contracts."""

from contextlib import nullcontext
from datetime import datetime

import pytest

from tests.helpers import (
    as_if_huge,
    assert_rows_equal,
    make_bronze_df,
    make_df,
    make_record,
    task_metrics,
)
from viewmart.reports.subscribers import aggregate_usage_by_plan
from viewmart.sources.extracts import SCHEMAS

CONTRACTS, DAYS = 2000, 20


def make_contract_version(
    contract, plan, start_day: int, end_day: int | None = None
) -> tuple:
    """Build a contract dimension row whose validity starts and ends at 00:00 on the given days of April 2022."""
    return (
        contract,
        plan,
        "North",
        "active",
        not end_day,
        datetime(2022, 4, start_day),
        end_day and datetime(2022, 4, end_day),
    )


@pytest.mark.parametrize(("views_a_day", "shuffles"), [(1, 1), (6, 2)])
def test_preaggregates_by_day_only_when_it_reduces_shuffle(
    spark, views_a_day, shuffles
):
    session = spark.newSession()
    num_views = CONTRACTS * DAYS * views_a_day
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    log = session.range(num_views).selectExpr(
        f"'C' || (id div {DAYS * views_a_day}) AS contract",
        f"date_add(DATE '2022-04-01', int(id % {DAYS})) AS log_date",
        "'VOD' AS app_name",
        "60L AS total_duration",
    )
    contracts = make_df(
        session,
        SCHEMAS["contract_dim"],
        [make_contract_version(f"C{n}", "basic", 1) for n in range(CONTRACTS)],
    )
    with task_metrics(session) as tasks:
        assert_rows_equal(
            aggregate_usage_by_plan(log, contracts),
            [(True, "basic", "Movie", num_views, CONTRACTS, 60 * num_views)],
        )
    shuffled_records = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert shuffled_records < (shuffles + 0.5) * CONTRACTS * DAYS


@pytest.mark.parametrize("size", [nullcontext, as_if_huge])
def test_counts_each_view_once_with_null_duplicate_and_overlapping_rows(spark, size):
    versions = [
        *[make_contract_version("C01", "basic", 1)] * 2,
        make_contract_version("C01", "plus", 3, 5),
        make_contract_version("C01", None, 3, 5),
        make_contract_version("C02", None, 2, 3),
        make_contract_version("C02", "plus", 9, 4),
        make_contract_version(None, "plus", 1),
    ]
    valid_records = [make_record("C01", day) for day in (1, 1, 3, 4, 5)] + [
        make_record("C02", day) for day in (1, 2, 3)
    ]
    invalid_records = [
        make_record(None),
        make_record("0"),
        make_record("C01", None),
        make_record("C01", app=None),
        make_record("C01", seconds=None),
    ]
    log = make_bronze_df(
        spark, [*valid_records, make_record("c01", 9), *invalid_records]
    )
    contracts = make_df(spark, SCHEMAS["contract_dim"], versions)
    expected = [
        (True, "basic", "TV", 3, 1, 180),
        (True, "plus", "TV", 2, 1, 120),
        (True, None, "TV", 1, 1, 60),
        (False, None, "TV", 3, 2, 180),
    ]
    with size(spark):
        assert_rows_equal(aggregate_usage_by_plan(log, contracts), expected)
        assert_rows_equal(
            aggregate_usage_by_plan(log, contracts.limit(0)),
            [(False, None, "TV", 9, 3, 540)],
        )
        assert_rows_equal(
            aggregate_usage_by_plan(make_bronze_df(spark, invalid_records), contracts),
            [],
        )
        assert_rows_equal(aggregate_usage_by_plan(log.limit(0), contracts), [])


def test_attributes_usage_on_days_without_hot_key_activity(spark, at_scale):
    log = make_bronze_df(
        spark,
        [
            *[make_record("HOTEL", 10)] * 9,
            make_record("C01", 1),
            make_record("C01", 30),
        ],
    )
    contracts = make_df(
        spark,
        SCHEMAS["contract_dim"],
        [
            make_contract_version("HOTEL", "plus", 1),
            make_contract_version("C01", "plus", 1),
        ],
    )
    assert_rows_equal(
        aggregate_usage_by_plan(log, contracts), [(True, "plus", "TV", 11, 2, 660)]
    )
