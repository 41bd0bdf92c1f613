"""Named model queries over the tables in a data directory.

Predictive models hold out the last week of the month so that their predictions can be compared with
actual outcomes.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewmart.functions.dates import DateWindow
from viewmart.models import (
    anomalies,
    clusters,
    lookalikes,
    outlook,
    projection,
    recommendations,
)
from viewmart.sources.extracts import DEFAULT_MONTH, load


def taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by their share of watch time per category.

    Unlike the favourite category, a cluster can represent a mix. ``distance`` measures how atypical a member is.
    """
    return clusters.cluster_by_preference(load(spark, data_dir, "watch_log"))


def rfm_clusters(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Learn four customer segments from the month's recency, frequency and watch time instead of RFM code ranges."""
    return clusters.cluster_by_activity(load(spark, data_dir, "watch_log"), month)


def lookalike_contracts(
    spark: SparkSession, data_dir: str, neighbours: int = 5
) -> DataFrame:
    """Find each customer's nearest neighbours by category shares, for campaign audience expansion."""
    return lookalikes.find_lookalikes(load(spark, data_dir, "watch_log"), neighbours)


def churn_risk_scores(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Return each customer's risk of inactivity in the month's last week, with the actual outcome.

    The risk is a probability from a logistic regression on the previous two weeks of activity.
    """
    return outlook.predict_churn_risk(
        load(spark, data_dir, "watch_log"), _get_cutoff_date(month)
    )


def watch_time_forecast(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Return each customer's forecast and actual watch time for the month's last week, plus the prior week's."""
    return outlook.forecast_watch_time(
        load(spark, data_dir, "watch_log"), _get_cutoff_date(month)
    )


def app_recommendations(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Recommend three catalog apps that each customer had not used before the month's last week.

    Apps are ranked by audience overlap with the apps the customer already uses.
    """
    training_records = load(spark, data_dir, "watch_log").filter(
        col("log_date") <= _get_cutoff_date(month)
    )
    return recommendations.recommend_apps(
        training_records, load(spark, data_dir, "app_catalog")
    )


def viewing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank contracts by anomalies in devices, apps and daily hours, to detect resale and faulty set-top boxes.

    Each row includes its signals and identifies the strongest one as a starting point for investigation.
    """
    return anomalies.compute_anomaly_scores(
        load(spark, data_dir, "watch_log"), load(spark, data_dir, "devices")
    )


def segment_mix_projection(
    spark: SparkSession, data_dir: str, steps: int = 12
) -> DataFrame:
    """Project the customer segment mix over future reports, assuming historical transition rates hold."""
    return projection.project_segments(load(spark, data_dir, "profile_history"), steps)


def _get_cutoff_date(month: DateWindow) -> date:
    return month.end - timedelta(weeks=1)
