"""Accuracy tests for the ML and approximate queries, checked against ground truth from the sample data."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.helpers import (
    roc_auc,
    run_sql,
    nearest_centroid_agreement,
    within_cluster_sum_of_squares,
)
from viewmart.functions.categories import DEFAULT_MAPPING
from viewmart.jobs.queries import job_silver_table
from viewmart.models import queries as models
from viewmart.reports import queries as reports
from viewmart.sql_twins import get_equivalent_sql

CUTOFF = date(2022, 4, 23)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def active(data_dir) -> pd.DataFrame:
    log = pd.read_parquet(f"{data_dir}/watch_log.parquet")
    return log[(log.contract.str.len() > 1) & log.log_date.notna()]


@pytest.fixture(scope="module")
def silver(data_dir) -> pd.DataFrame:
    columns, rows = run_sql(get_equivalent_sql(job_silver_table), data_dir)
    return pd.DataFrame(rows, columns=columns).set_index("contract")


def to_pandas_by_contract(df) -> pd.DataFrame:
    return df.toPandas().set_index("contract").sort_index()


def test_churn_risk_auc_meets_recency_baseline(spark, data_dir, active):
    result = to_pandas_by_contract(models.churn_risk_scores(spark, data_dir))
    last_seen = active[active.log_date <= CUTOFF].groupby("contract").log_date.max()
    days_inactive = last_seen.map(lambda day: (CUTOFF - day).days)
    assert roc_auc(result.risk, result.went_silent) >= roc_auc(
        days_inactive, result.went_silent
    )
    assert result.risk.mean() == pytest.approx(result.went_silent.mean(), abs=0.1)


def test_forecast_outperforms_previous_week_baseline(spark, data_dir):
    result = np.log1p(
        to_pandas_by_contract(models.watch_time_forecast(spark, data_dir))
    )
    errors = result.sub(result.actual_seconds, axis=0).pow(2).mean()
    assert errors.forecast_seconds < errors.previous_seconds


def test_top_recommendation_hit_rate_exceeds_random_baseline(spark, data_dir, active):
    catalog = pd.read_parquet(f"{data_dir}/app_catalog.parquet")
    usage = active[(active.total_duration > 0) & active.app_name.isin(catalog.app_name)]
    is_train = usage.log_date <= CUTOFF
    apps = set(usage[is_train].app_name)
    train_apps, test_apps = (
        split.groupby("contract").app_name.agg(set)
        for split in (usage[is_train], usage[~is_train])
    )

    hits = expected_random_hits = 0
    for row in models.app_recommendations(spark, data_dir).where("place = 1").collect():
        candidates = apps - train_apps[row.contract]
        if adopted_apps := candidates & test_apps.get(row.contract, set()):
            hits += row.app_name in adopted_apps
            expected_random_hits += len(adopted_apps) / len(candidates)
    assert hits > 1.5 * expected_random_hits > 0


def test_taste_clusters_converge_and_meet_most_watched_baseline(
    spark, data_dir, silver
):
    durations = silver[list(DEFAULT_MAPPING.columns)]
    features = durations.div(durations.sum(axis=1), axis=0)
    result = to_pandas_by_contract(models.taste_clusters(spark, data_dir))
    assert nearest_centroid_agreement(features, result.cluster_id) >= 0.95
    assert within_cluster_sum_of_squares(
        features, result.cluster_id
    ) <= within_cluster_sum_of_squares(features, silver.most_watch)


def test_rfm_clusters_converge_and_meet_quartile_baseline(spark, data_dir):
    result = to_pandas_by_contract(models.rfm_clusters(spark, data_dir))
    features = result[["recency", "active_days"]].assign(
        time=np.log1p(result.watch_seconds)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    assert nearest_centroid_agreement(features, result.cluster_id) >= 0.95
    assert within_cluster_sum_of_squares(
        features, result.cluster_id
    ) <= within_cluster_sum_of_squares(
        features, pd.qcut(result.watch_seconds, 4, labels=False)
    )


def test_stratified_sample_takes_ten_percent_of_each_stratum(spark, data_dir, silver):
    result = to_pandas_by_contract(reports.stratified_contract_sample(spark, data_dir))
    assert (
        result.most_watch.value_counts().to_dict()
        == np.ceil(silver.most_watch.value_counts() / 10).to_dict()
    )
    assert result.sum_duration.equals(
        silver.loc[result.index, list(DEFAULT_MAPPING.columns)].sum(axis=1)
    )


def test_approx_returning_audience_is_close_to_exact_counts(spark, data_dir, active):
    audiences = active.groupby("log_date").contract.agg(set)
    pairs = reports.approx_returning_audience(spark, data_dir).collect()
    assert len(pairs) == 30 * 29 // 2
    for pair in pairs:
        a = audiences[pair.date_a]
        b = audiences[pair.date_b]
        assert pair[2:] == pytest.approx((len(a), len(b), len(a & b)), rel=0.05)
