"""Models against brute force, and against what really happened after their cutoff."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    april,
    roc_auc,
    assert_rows_equal,
    make_bronze_df,
    make_df,
    make_record,
    nearest_centroid_agreement,
    within_cluster_sum_of_squares,
)
from viewmart.functions.categories import DEFAULT_MAPPING
from viewmart.models import anomalies, clusters, lookalikes, outlook, recommendations
from viewmart.operators.neighbours import find_nearest_neighbours
from viewmart.plans.silver import compute_category_shares
from viewmart.sources.extracts import DEFAULT_MONTH, SCHEMAS

CUTOFF = april(23)
APP_GROUPS = (["CHANNEL", "KPLUS", "SPORT", "RELAX"], ["VOD", "FIMS", "BHD", "CHILD"])


def simulate_month() -> list[tuple]:
    """Households made up for the test. Each has its own pace, and mostly uses the apps of one circle."""
    chance, rows = random.Random(5), []
    for number in range(1200):
        pace = chance.betavariate(1, 4)
        last_day = chance.choice([30, 30, chance.randint(1, 30)])
        for day in range(1, last_day + 1):
            while chance.random() < pace:
                app = chance.choice(APP_GROUPS[(number + (chance.random() < 0.03)) % 2])
                rows.append(
                    make_record(
                        f"C{number:04d}",
                        day,
                        app,
                        int(chance.lognormvariate(7, 1)),
                        f"02AA{number:08d}",
                    )
                )
    odd = [
        make_record("0"),
        make_record(None),
        make_record("C0001", None),
        make_record("IDLE", seconds=None),
        make_record("IDLE", app=None),
    ]
    return rows + odd + [make_record("LATECOMER", 28)]


RECORDS = simulate_month()
TRAINING_RECORDS = [row for row in RECORDS if row[1] and row[1] <= CUTOFF]


@pytest.fixture(scope="module")
def records(spark):
    return make_bronze_df(spark, RECORDS)


@pytest.fixture(scope="module")
def tastes(records) -> pd.DataFrame:
    return compute_category_shares(records).toPandas().set_index("contract")


def test_taste_clusters_are_settled_and_tighter_than_favourites(records, tastes):
    found = (
        clusters.cluster_by_preference(records)
        .toPandas()
        .set_index("contract")
        .loc[tastes.index]
    )
    points = tastes[list(DEFAULT_MAPPING.columns)]
    assert set(found.cluster_id) == set(range(5))
    offsets = points - points.groupby(found.cluster_id).transform("mean")
    assert np.allclose(found.distance, np.linalg.norm(offsets, axis=1))
    assert nearest_centroid_agreement(points, found.cluster_id) >= 0.95
    assert within_cluster_sum_of_squares(
        points, found.cluster_id
    ) <= within_cluster_sum_of_squares(points, tastes.most_watch)


def test_clusters_that_start_empty_are_filled_as_far_as_tastes_differ(spark):
    rows = [make_record(name) for name in ("AA", "BB", "CC")] + [
        make_record("CC", app="VOD", seconds=30)
    ]
    found = {
        row.contract: row
        for row in clusters.cluster_by_preference(make_bronze_df(spark, rows)).collect()
    }
    assert found["AA"].cluster_id == found["BB"].cluster_id != found["CC"].cluster_id
    assert {row.distance for row in found.values()} == {0}


def test_activity_clusters_are_settled_and_tighter_than_quartiles(records):
    found = (
        clusters.cluster_by_activity(records, DEFAULT_MONTH)
        .toPandas()
        .set_index("contract")
    )
    assert tuple(found.loc["IDLE"])[:3] == (30, 1, 60)
    points = found[["recency", "active_days"]].assign(
        time=np.log1p(found.watch_seconds)
    )
    points = (points - points.mean()) / points.std(ddof=0)
    assert set(found.cluster_id) == set(range(4))
    assert nearest_centroid_agreement(points, found.cluster_id) >= 0.95
    assert within_cluster_sum_of_squares(
        points, found.cluster_id
    ) <= within_cluster_sum_of_squares(
        points, pd.qcut(found.watch_seconds, 4, labels=False)
    )


def test_lookalikes_equal_a_comparison_of_all_pairs(records, tastes):
    points = tastes[list(DEFAULT_MAPPING.columns)].sort_index()
    distances = np.linalg.norm(points.to_numpy()[:, None] - points.to_numpy(), axis=2)
    found = (
        lookalikes.find_lookalikes(records)
        .toPandas()
        .sort_values(["contract", "place"])
    )
    assert np.allclose(found.distance, np.sort(distances, axis=1)[:, 1:6].ravel())
    stated = (
        points.loc[found.contract].to_numpy() - points.loc[found.neighbour].to_numpy()
    )
    assert np.allclose(found.distance, np.linalg.norm(stated, axis=1))
    assert (
        not found.duplicated(["contract", "neighbour"]).any()
        and (found.contract != found.neighbour).all()
    )


@pytest.mark.usefixtures("at_scale")
def test_with_few_contracts_all_others_are_lookalikes(spark):
    rows = [make_record(f"TV{number}") for number in range(4)] + [
        make_record("FILM", app="VOD")
    ]
    found = lookalikes.find_lookalikes(make_bronze_df(spark, rows)).drop("place")
    names = [row[5] for row in rows]
    assert_rows_equal(
        found,
        [(a, b, 2**0.5 * ("FILM" in (a, b))) for a in names for b in names if a != b],
    )


@pytest.mark.parametrize(
    "outgrown", [{}, {"MAX_SAMPLE_POINTS": 12, "PIECE_POINTS": 40}]
)
def test_neighbours_are_exact_with_ties_and_cells_smaller_than_k(
    spark, monkeypatch, outgrown
):
    for name, value in outgrown.items():
        monkeypatch.setattr(f"viewmart.operators.neighbours.{name}", value)
    grid = np.array(
        [(x, y) for x in range(12) for y in range(12)] + [(500, -500)], dtype=float
    )
    points = make_df(
        spark,
        "point array<double>, payload int",
        [(list(point), n) for n, point in enumerate(grid)],
    )
    found = find_nearest_neighbours(points, 6, cell_points=8).selectExpr(
        "point", "nearest.distance"
    )
    assert_rows_equal(
        found,
        [
            (p.tolist(), np.sort(np.linalg.norm(grid - p, axis=1))[:6].tolist())
            for p in grid
        ],
    )


def test_churn_risk_beats_recency_and_is_calibrated(spark, records):
    found = (
        outlook.predict_churn_risk(records, CUTOFF)
        .toPandas()
        .set_index("contract")
        .sort_index()
    )
    last_day = pd.Series(
        {row[5]: row[1].day for row in TRAINING_RECORDS if len(row[5] or "") > 1}
    ).sort_index()
    returned = {row[5] for row in RECORDS if row[1] and row[1] > CUTOFF}
    assert found.went_silent.to_dict() == {
        contract: contract not in returned for contract in last_day.index
    }
    assert roc_auc(found.risk, found.went_silent) >= roc_auc(
        -last_day, found.went_silent
    )
    assert found.risk.mean() == pytest.approx(found.went_silent.mean(), abs=0.1)

    blind = (
        outlook.predict_churn_risk(make_bronze_df(spark, TRAINING_RECORDS), CUTOFF)
        .toPandas()
        .sort_values("contract")
    )
    assert np.allclose(blind.risk, found.risk)


def test_the_forecast_beats_repeating_last_week(spark, records):
    found = (
        outlook.forecast_watch_time(records, CUTOFF)
        .toPandas()
        .set_index("contract")
        .sort_index()
    )
    for column, days in (
        ("previous_seconds", range(17, 24)),
        ("actual_seconds", range(24, 31)),
    ):
        watched = [
            row[7]
            for row in RECORDS
            if row[5] in found.index and row[1] and row[1].day in days
        ]
        assert found[column].sum() == sum(watched)
    errors = np.log1p(found).sub(np.log1p(found.actual_seconds), axis=0).pow(2).mean()
    assert (
        found.forecast_seconds.min() >= 0
        and errors.forecast_seconds < errors.previous_seconds
    )

    blind = (
        outlook.forecast_watch_time(make_bronze_df(spark, TRAINING_RECORDS), CUTOFF)
        .toPandas()
        .sort_values("contract")
    )
    assert np.allclose(blind.forecast_seconds, found.forecast_seconds)


@pytest.mark.parametrize(("day", "risk", "forecast"), [(20, 0.5, 60.0), (2, 1.0, 0.0)])
def test_outlooks_need_no_variety_to_learn_from(spark, day, risk, forecast):
    lone = make_bronze_df(spark, [make_record("C01", day)])
    assert_rows_equal(outlook.predict_churn_risk(lone, CUTOFF), [("C01", True, risk)])
    assert (
        outlook.forecast_watch_time(lone, CUTOFF).first().forecast_seconds == forecast
    )


def test_recommendations_are_new_apps_that_get_used_more_than_chance(spark):
    apps = {*APP_GROUPS[0], *APP_GROUPS[1]}
    catalog = make_df(
        spark, SCHEMAS["app_catalog"], [(app, None) for app in (*apps, "UNUSED")]
    )
    before = defaultdict(set)
    after = defaultdict(set)
    lists = defaultdict(list)
    for _, day, _, _, _, contract, _, seconds, app in RECORDS:
        if day and len(contract or "") > 1 and seconds and app:
            (before if day <= CUTOFF else after)[contract].add(app)
    for row in sorted(
        recommendations.recommend_apps(
            make_bronze_df(spark, TRAINING_RECORDS), catalog
        ).collect()
    ):
        lists[row.contract].append(row)

    hits = by_chance = 0
    for contract, used in before.items():
        candidates, rows = apps - used, lists.pop(contract, [])
        assert [row.place for row in rows] == [1, 2, 3][: len(candidates)]
        assert len({row.app_name for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        if tried := after[contract] & candidates:
            hits = hits + (rows[0].app_name in tried)
            by_chance = by_chance + len(tried) / len(candidates)
    assert not lists and hits > 1.5 * by_chance


def test_planted_resellers_and_faulty_boxes_rank_first(spark):
    # Suspicious contracts made up for the test.
    reseller = [
        make_record("RESELLER", box % 30 + 1, mac=f"02FF{box:08d}") for box in range(60)
    ]
    faulty = [
        make_record("FAULTY", day, seconds=-1, mac="02EE00000000")
        for day in range(1, 21)
    ]
    held = [(n, f"02:aa:{n:08d}", f"C{n:04d}", None, None) for n in range(1200)]
    devices = make_df(
        spark, SCHEMAS["devices"], [*held, (-1, "02EE00000000", "FAULTY", "M", "1")]
    )
    found = anomalies.compute_anomaly_scores(
        make_bronze_df(spark, RECORDS + reseller + faulty), devices
    )
    ranked = found.toPandas().sort_values("place")
    assert (
        list(ranked.place) == list(range(1, len(ranked) + 1))
        and ranked.score.is_monotonic_decreasing
    )
    leaders = (
        ranked.head(2)[["contract", "boxes", "foreign_boxes", "main_signal"]]
        .to_numpy()
        .tolist()
    )
    assert sorted(leaders) == [
        ["FAULTY", 1, 0, "faulty_records"],
        ["RESELLER", 60, 60, "foreign_boxes"],
    ]
