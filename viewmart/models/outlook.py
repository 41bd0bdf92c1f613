"""Churn prediction and watch time forecasting for the week after a cutoff date.

Both models train on the latest fully observed period: labels come from the week ending at the cutoff and
features from the weeks before it. For scoring, the feature window moves forward one week. Data after the
cutoff is used only to report the actual outcome alongside the prediction.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    col,
    count_if,
    datediff,
    exp,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    shiftright,
    when,
)

from viewmart.functions.dates import day_bitmask
from viewmart.functions.values import non_negative_seconds, row_sum
from viewmart.plans.silver import filter_activity
from viewmart.workspace import materialize

HISTORY_WEEKS = 2

_L2_REG_PARAM = 1e-3


def predict_churn_risk(records: DataFrame, cutoff: date) -> DataFrame:
    """Predict each known contract's ``risk`` of inactivity next week. ``went_silent`` is the actual outcome."""
    weekly_activity = _aggregate_weekly_activity(records, cutoff)
    training_set = _build_training_set(
        weekly_activity, (col("rows")[1] == 0).cast("double")
    )
    [(base_rate,)] = training_set.agg(avg("label")).collect()
    if base_rate in (None, 0, 1):
        risk = lit(0.5 if base_rate is None else base_rate)
    else:
        log_odds = _linear_predictor(
            LogisticRegression(regParam=_L2_REG_PARAM, maxIter=30, tol=1e-4).fit(
                training_set
            )
        )
        risk = 1 / (1 + exp(-log_odds))
    return weekly_activity.select(
        "contract", (col("rows")[0] == 0).alias("went_silent"), risk.alias("risk")
    )


def forecast_watch_time(records: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each known contract's watch time next week, alongside the previous and actual values.

    The model is fitted on a log scale so that a few heavy viewers do not dominate it. Without training
    data, the forecast falls back to the previous week's value.
    """
    weekly_activity = _aggregate_weekly_activity(records, cutoff)
    previous_seconds = col("seconds")[1]
    training_set = _build_training_set(weekly_activity, log1p(previous_seconds))
    if training_set.isEmpty():
        forecast = previous_seconds.cast("double")
    else:
        log_seconds = _linear_predictor(
            LinearRegression(regParam=_L2_REG_PARAM, solver="normal").fit(training_set)
        )
        forecast = expm1(greatest(log_seconds, lit(0.0)))
    return weekly_activity.select(
        "contract",
        previous_seconds.alias("previous_seconds"),
        col("seconds")[0].alias("actual_seconds"),
        forecast.alias("forecast_seconds"),
    )


def _aggregate_weekly_activity(records: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate weekly activity into one row per contract seen on or before the cutoff.

    Week 0 follows the cutoff, week 1 ends on it, and so on. ``rows`` and ``seconds`` have one element per
    week. ``days`` is a bitmask of active days, counted back from the end of week 0.
    """
    age_days = datediff(lit(cutoff), "log_date") + 7
    week_conditions = [floor(age_days / 7) == week for week in range(HISTORY_WEEKS + 2)]
    summary = (
        filter_activity(records)
        .filter(age_days >= 0)
        .groupBy("contract")
        .agg(
            floor(F.max(age_days) / 7).alias("first_week"),
            bit_or(
                when(
                    age_days < 7 * len(week_conditions), day_bitmask(age_days)
                ).otherwise(0)
            ).alias("days"),
            array(*[count_if(in_week) for in_week in week_conditions]).alias("rows"),
            array(
                *[
                    F.sum(when(in_week, non_negative_seconds()).otherwise(0))
                    for in_week in week_conditions
                ]
            ).alias("seconds"),
        )
    )
    return materialize(summary.filter(col("first_week") >= 1))


def _build_training_set(weekly_activity: DataFrame, label: Column) -> DataFrame:
    eligible_contracts = weekly_activity.filter(col("first_week") >= 2)
    features = array_to_vector(array(*_build_features(from_week=2)))
    return eligible_contracts.select(features.alias("features"), label.alias("label"))


def _linear_predictor(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the model's linear predictor at the cutoff as a column expression, avoiding ML vectors."""
    terms = zip(
        _build_features(from_week=1), model.coefficients.toArray().tolist(), strict=True
    )
    return row_sum(feature * weight for feature, weight in terms) + model.intercept


def _build_features(from_week: int) -> list[Column]:
    """Build features from ``from_week`` back: recency, plus weekly active days, record counts and watch time."""
    window_days = 7 * HISTORY_WEEKS
    activity_mask = shiftright("days", 7 * from_week).bitwiseAND((1 << window_days) - 1)
    mask_with_sentinel = activity_mask.bitwiseOR(1 << window_days)
    recency_days = bit_count(mask_with_sentinel.bitwiseAND(-mask_with_sentinel) - 1)
    weeks = range(from_week, from_week + HISTORY_WEEKS)
    record_counts, seconds = (
        [col(name)[week] for week in weeks] for name in ("rows", "seconds")
    )
    active_days = [
        bit_count(shiftright("days", 7 * week).bitwiseAND(0b1111111)) for week in weeks
    ]
    raw_features = [
        recency_days,
        *active_days,
        *record_counts,
        row_sum(record_counts),
        *seconds,
        row_sum(seconds),
    ]
    return [recency_days.cast("double"), *map(log1p, raw_features)]
