"""Tests that compare sketch estimates with exact counts."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from tests.helpers import april, make_bronze_df, make_record
from viewmart.plans import rfm
from viewmart.reports import estimates
from viewmart.sources.extracts import DEFAULT_MONTH

IGNORED_RECORDS = [make_record("0"), make_record(None), make_record("C01", None)]


@pytest.fixture(scope="module")
def audiences(spark):
    """Return three days of 60,000 viewers each, offset by 30,000 per day: too many for a sketch to count exactly."""
    return (
        spark.range(180_000)
        .selectExpr(
            "date_add(DATE '2022-04-03', int(id div 60000)) AS log_date",
            "concat('C', id % 60000 + id div 60000 * 30000) AS contract",
            "60L AS total_duration",
            "'VOD' AS app_name",
        )
        .unionByName(make_bronze_df(spark, IGNORED_RECORDS), allowMissingColumns=True)
    )


def test_reach_is_rolled_up_from_stored_sketches(audiences, new_table):
    sketch_table = new_table("sketches")
    sketch_table.save(estimates.build_daily_reach_sketches(audiences))
    assert all(len(row.viewers) < 20_000 for row in sketch_table.read().collect())
    expected = {("day", april(day)): (60_000, 60_000) for day in (3, 4, 5)} | {
        ("week", date(2022, 3, 28)): (60_000, 60_000),
        ("week", april(4)): (120_000, 90_000),
        ("month", april(1)): (180_000, 120_000),
    }
    actual = {
        (row.grain, row.period_start): row
        for row in estimates.estimate_reach_by_period(sketch_table.read()).collect()
    }
    assert actual.keys() == expected.keys()
    for period, (views, viewers) in expected.items():
        assert actual[period].view_count == views
        assert actual[period].reach == pytest.approx(viewers, rel=0.05)


def test_returning_audience_error_is_within_five_percent_of_union(audiences):
    pairs = estimates.estimate_returning_audience(audiences, DEFAULT_MONTH).collect()
    assert sorted((pair.date_a.day, pair.date_b.day) for pair in pairs) == [
        (3, 4),
        (3, 5),
        (4, 5),
    ]
    for pair in pairs:
        expected_overlap = 60_000 - 30_000 * (pair.date_b - pair.date_a).days
        assert [pair.audience_a, pair.audience_b] == pytest.approx(
            [60_000, 60_000], rel=0.05
        )
        assert pair.audience_both == pytest.approx(
            expected_overlap, abs=0.05 * (120_000 - expected_overlap)
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 499 = 1 OR id % 499 = 2 THEN 'heavy' WHEN id % 1001 = 1 THEN 'light'"
    keys_df = spark.range(0, 120_000, 1, 6).selectExpr(
        f"{key_expr} WHEN id % 50 > 0 THEN string(id) END AS key"
    )
    counts = Counter(keys_df.dropna().toArrow()["key"].to_pylist())
    heavy_hitters = estimates.find_heavy_hitters(keys_df, ["key"]).collect()
    assert (
        counts["heavy"] >= 0.002 * counts.total()
        and counts["light"] < 0.001 * counts.total()
    )
    assert sorted(row.key_value for row in heavy_hitters) == ["", "heavy"]
    for row in heavy_hitters:
        assert row.total_rows == counts.total()
        assert row.estimated_rows == pytest.approx(
            counts[row.key_value], abs=0.001 * counts.total()
        )


def test_duration_quantiles_are_within_rank_error_tolerance(spark):
    durations = random.Random(4).sample(range(1, 30_001), 30_000)
    rows = [make_record("C01", seconds=value) for value in durations] + [
        make_record("C01", 2, seconds=9),
        *IGNORED_RECORDS,
    ]
    first_day, second_day = sorted(
        estimates.estimate_duration_quantiles(
            make_bronze_df(spark, rows).repartition(5)
        ).collect()
    )
    assert second_day == (april(2), "TV", 1, 9, 9, 9)
    assert first_day.view_count == 30_000
    assert [first_day.p50, first_day.p90, first_day.p99] == pytest.approx(
        [15_000, 27_000, 29_700], abs=0.002 * 30_000
    )


def test_approximate_score_boundaries_are_close_to_terciles(spark):
    num_rows = 30_000
    measure_exprs = [
        "7 AS recency",
        "id % 3 AS active_days",
        "id * 7919 % 30000 AS monetary",
    ]
    measures_df = spark.range(0, num_rows, 1, 5).selectExpr(*measure_exprs)
    monetary_by_score = defaultdict(list)
    for row in rfm.with_approximate_scores(measures_df).collect():
        assert row.rfm // 100 == 1
        monetary_by_score[row.rfm % 10].append(row.monetary)
    for score in (1, 2):
        assert max(monetary_by_score[score]) + 1 == min(monetary_by_score[score + 1])
        assert math.isclose(
            max(monetary_by_score[score]), score * num_rows / 3, abs_tol=0.01 * num_rows
        )
