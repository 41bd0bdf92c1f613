"""Detect contracts with viewing atypical of a household, such as resold access, shared logins or faulty devices."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    log1p,
    sqrt,
    struct,
    zeroifnull,
)

from viewmart.functions.values import (
    normalize_mac,
    is_invalid_duration,
    is_valid_mac,
    non_negative_seconds,
    row_sum,
)
from viewmart.operators.ordering import with_row_index
from viewmart.plans.silver import filter_activity
from viewmart.workspace import materialize

SIGNALS = (
    "boxes",
    "foreign_boxes",
    "apps",
    "mean_daily_hours",
    "peak_daily_hours",
    "faulty_records",
)

# The 99.9th percentile of the chi-squared distribution with one degree of freedom for each signal.
_CHI_SQUARED_THRESHOLD = 22.46
# Added to every variance, so that a small change in a near-constant signal does not produce a huge distance.
_VARIANCE_FLOOR = 0.01


@dataclass(frozen=True)
class _Normal:
    """A Gaussian baseline of normal viewing: the mean and covariance of the log-transformed signals."""

    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def fit(cls, signals: DataFrame) -> "_Normal":
        def compute_means(values: list[Column]) -> Column:
            return array(*[zeroifnull(avg(value)) for value in values])

        log_signals = signals.select(*[log1p(name).alias(name) for name in SIGNALS])
        columns = [col(name) for name in SIGNALS]
        mean_products = array(
            *[compute_means([a * b for b in columns]) for a in columns]
        )
        [(mean, second_moments)] = log_signals.agg(
            compute_means(columns), mean_products
        ).collect()
        covariance = (
            np.array(second_moments)
            - np.outer(mean, mean)
            + _VARIANCE_FLOOR * np.eye(len(SIGNALS))
        )
        return cls(np.array(mean), covariance)

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance of each row's signals from the mean."""
        residuals = self._offsets()
        whitened = [
            row_sum(
                residual * weight
                for residual, weight in zip(residuals, weights, strict=True)
                if weight
            )
            for weights in np.tril(
                np.linalg.inv(np.linalg.cholesky(self.covariance))
            ).tolist()
        ]
        return row_sum(F.pow(component, 2) for component in whitened)

    def main_signal(self) -> Column:
        """Return the name of the signal with the highest z-score in each row."""
        stddevs = np.sqrt(self.covariance.diagonal()).tolist()
        z_scores = [
            struct((residual / stddev).alias("excess"), lit(name).alias("name"))
            for name, residual, stddev in zip(
                SIGNALS, self._offsets(), stddevs, strict=True
            )
        ]
        return greatest(*z_scores)["name"]

    def _offsets(self) -> list[Column]:
        return [
            log1p(name) - mean
            for name, mean in zip(SIGNALS, self.mean.tolist(), strict=True)
        ]


def compute_anomaly_scores(records: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each active contract's ``SIGNALS``, anomaly ``score``, rank (``place``) and ``main_signal``.

    The score is the Mahalanobis distance of the log signals from the baseline, so it also detects unusual
    combinations, such as many devices with few hours. The baseline is fitted on all contracts and then
    refitted on the inliers, so that outliers do not inflate the covariance and mask each other.
    """
    signals = materialize(compute_viewing_signals(records, devices))
    baseline = _Normal.fit(
        signals.filter(
            _Normal.fit(signals).squared_distance() <= _CHI_SQUARED_THRESHOLD
        )
    )
    scored = signals.withColumns(
        {
            "score": sqrt(baseline.squared_distance()),
            "main_signal": baseline.main_signal(),
        }
    )
    return with_row_index(scored, [desc("score"), "contract"], "place").withColumn(
        "place", col("place") + 1
    )


def compute_viewing_signals(records: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the ``SIGNALS`` for each active contract.

    These are the number of devices used, how many of them are not registered to the contract, the number of apps,
    mean and peak hours per active day, and the number of records whose duration is negative or exceeds a day.
    """
    activity = filter_activity(records)
    app_counts = activity.groupBy("contract").agg(
        count_distinct("app_name").alias("apps")
    )
    joined = (
        _compute_watch_time_signals(activity)
        .join(app_counts, "contract")
        .join(_compute_device_signals(activity, devices), "contract", "left")
    )
    return joined.fillna(0).select("contract", *SIGNALS)


def _compute_device_signals(activity: DataFrame, devices: DataFrame) -> DataFrame:
    def select_contract_macs(df: DataFrame, is_registered: bool) -> DataFrame:
        return df.select(
            "contract",
            normalize_mac().alias("mac"),
            lit(is_registered).alias("is_held"),
        )

    pairs = (
        select_contract_macs(activity, is_registered=False)
        .union(select_contract_macs(devices, is_registered=True))
        .groupBy("contract", "mac")
        .agg(
            (is_valid_mac() & bool_or(~col("is_held"))).alias("is_used"),
            bool_or("is_held").alias("is_held"),
        )
    )
    n_unregistered = count_if(~col("is_held"))
    return (
        pairs.filter("is_used")
        .groupBy("contract")
        .agg(count("*").alias("boxes"), n_unregistered.alias("foreign_boxes"))
    )


def _compute_watch_time_signals(activity: DataFrame) -> DataFrame:
    daily_totals = activity.groupBy("contract", "log_date").agg(
        (F.sum(non_negative_seconds()) / 3600).alias("hours"),
        count_if(is_invalid_duration()).alias("faulty"),
    )
    return daily_totals.groupBy("contract").agg(
        avg("hours").alias("mean_daily_hours"),
        F.max("hours").alias("peak_daily_hours"),
        F.sum("faulty").alias("faulty_records"),
    )
