"""RFM: scoring customers by recency, frequency and watch time (the *monetary* measure).

Each measure scores 3 if over two thirds of the other contracts have a smaller value, 2 if over one third
do, and 1 otherwise, so ties get the same score. This also applies to recency, where the longest inactivity
scores 3; ``functions.segments.invert_recency_score`` gives the opposite convention.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count,
    datediff,
    explode,
    get,
    lit,
    percentile_approx,
    row_number,
    shiftright,
    struct,
    unix_date,
    when,
)

from viewmart.functions.dates import DateWindow, count_distinct_days, day_bitmask
from viewmart.functions.segments import RFM_CODES, rfm_to_segment
from viewmart.functions.values import array_literal, sum_or_zero
from viewmart.operators.quantiles import exact_quantiles, interpolate_quantile
from viewmart.operators.skew import lookup_join
from viewmart.plans.silver import filter_activity
from viewmart.workspace import materialize

MEASURES = ("recency", "active_days", "monetary")

_TERCILES = {"lower_cut": Fraction(1, 3), "upper_cut": Fraction(2, 3)}


def compute_measures(records: DataFrame, report_date: date) -> DataFrame:
    """Compute each contract's ``recency`` in days, ``active_days`` and ``monetary`` in seconds over all dates."""
    epoch_day = unix_date("log_date")
    day_buckets = (
        filter_activity(records)
        .groupBy("contract", shiftright(epoch_day, 6))
        .agg(
            F.max("log_date").alias("last_date"),
            bit_or(day_bitmask(epoch_day)).alias("days"),
            sum_or_zero("total_duration").alias("seconds"),
        )
    )
    return day_buckets.groupBy("contract").agg(
        datediff(lit(report_date), F.max("last_date")).alias("recency"),
        F.sum(bit_count("days")).alias("active_days"),
        F.sum("seconds").alias("monetary"),
    )


def compute_window_measures(
    records: DataFrame, window: DateWindow, report_date: date, *extra_aggregates: Column
) -> DataFrame:
    """Compute RFM measures and ``extra_aggregates`` over a date window. Known bounds allow a single shuffle."""
    return (
        filter_activity(records)
        .filter(window.contains())
        .groupBy("contract")
        .agg(
            datediff(lit(report_date), F.max("log_date")).alias("recency"),
            count_distinct_days(
                datediff("log_date", lit(window.start)), len(window)
            ).alias("active_days"),
            sum_or_zero("total_duration").alias("monetary"),
            *extra_aggregates,
        )
    )


def compute_trailing_measures(
    records: DataFrame, report_dates: Sequence[date], lookback_days: int
) -> DataFrame:
    """Compute RFM measures over the ``lookback_days`` before each ``reported_date`` in one scan of the log."""
    scan_window = DateWindow(
        min(report_dates) - timedelta(lookback_days), max(report_dates)
    )
    age_days = datediff("reported_date", "log_date")
    return (
        filter_activity(records)
        .filter(scan_window.contains())
        .withColumn(
            "reported_date", explode(array_literal(sorted(set(report_dates)), "date"))
        )
        .filter(age_days.between(1, lookback_days))
        .groupBy("reported_date", "contract")
        .agg(
            F.min(age_days).alias("recency"),
            count_distinct_days(age_days - 1, lookback_days).alias("active_days"),
            sum_or_zero("total_duration").alias("monetary"),
        )
    )


def frequency(active_days: Column, period_days: int) -> Column:
    """Return active days as a percentage of the period."""
    return F.round(active_days / period_days * 100, 2)


def with_scores(measures: DataFrame) -> DataFrame:
    """Add ``rfm`` and ``type_of_customers`` using exact terciles over all rows."""
    measures = materialize(measures)
    cut_points = (
        _compute_terciles(measures)
        .select("measure", "lower_cut.below", "upper_cut.below")
        .collect()
    )
    cut_points_by_measure = {measure: values for measure, *values in cut_points}
    return _apply_scores(
        measures,
        {
            name: array_literal(cut_points_by_measure.get(name, []), "bigint")
            for name in MEASURES
        },
    )


def with_approximate_scores(measures: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Score like ``with_scores`` using single-pass terciles with a relative rank error of up to ``1 / accuracy``."""
    measures = materialize(measures)
    probabilities = [float(fraction) for fraction in _TERCILES.values()]
    [cut_points] = measures.agg(
        *[
            percentile_approx(name, probabilities, accuracy).alias(name)
            for name in MEASURES
        ]
    ).collect()
    return _apply_scores(
        measures,
        {name: array_literal(cut_points[name] or [], "bigint") for name in MEASURES},
    )


def with_scores_by(measures: DataFrame, group_column: str) -> DataFrame:
    """Score like ``with_scores`` within each value of ``group_column``, treating null as its own group."""
    measures = materialize(measures).withColumn("_peers", struct(group_column))
    cut_point_pair = array("lower_cut.below", "upper_cut.below")
    cut_points = (
        _compute_terciles(measures, "_peers")
        .groupBy("_peers")
        .agg(
            *[
                F.max(when(col("measure") == name, cut_point_pair)).alias(f"_{name}")
                for name in MEASURES
            ]
        )
    )
    joined = lookup_join(measures, materialize(cut_points), ["_peers"])
    return _apply_scores(joined, {name: col(f"_{name}") for name in MEASURES}).drop(
        *cut_points.columns
    )


def compute_cut_points(measures: DataFrame, period_days: int) -> DataFrame:
    """Compute the interpolated terciles of recency, ``frequency`` and monetary."""
    is_active_days = col("measure") == "active_days"

    def to_report_unit(value: Column) -> Column:
        return when(is_active_days, frequency(value, period_days)).otherwise(value)

    cut_points = _compute_terciles(measures)
    for name in _TERCILES:
        bounds = [
            to_report_unit(col(name)[bound]).alias(bound)
            for bound in ("below", "above")
        ]
        cut_points = cut_points.withColumn(name, struct(*bounds, f"{name}.weight"))
    return cut_points.select(
        when(is_active_days, "frequency").otherwise(col("measure")).alias("measure"),
        col("n").alias("contracts"),
        *[interpolate_quantile(name).alias(name) for name in _TERCILES],
    )


def build_code_grid(scored: DataFrame) -> DataFrame:
    """Return every RFM code, including unused ones, with its segment, contract count and watch time."""
    codes = scored.sparkSession.tvf.explode(array_literal(RFM_CODES, "bigint")).toDF(
        "rfm"
    )
    totals = (
        scored.select("rfm", "monetary")
        .unionByName(codes, allowMissingColumns=True)
        .groupBy("rfm")
        .agg(
            count("monetary").alias("contracts"),
            sum_or_zero("monetary").alias("monetary_sum"),
        )
    )
    return totals.select(
        "rfm",
        rfm_to_segment("rfm").alias("type_of_customers"),
        "contracts",
        "monetary_sum",
    )


def build_report_preview(scored: DataFrame, report_date: date, limit: int) -> DataFrame:
    """Return the first ``limit`` contracts by code with row numbers. Only those rows move to a single partition."""
    preview = scored.orderBy("rfm", "contract").limit(limit)
    return preview.withColumn("reported_date", lit(report_date)).select(
        row_number()
        .over(Window.partitionBy("reported_date").orderBy("rfm", "contract"))
        .alias("row_no"),
        "contract",
        col("rfm").cast("string"),
        "reported_date",
    )


def _compute_terciles(measures: DataFrame, *group_columns: str) -> DataFrame:
    unpivoted = measures.unpivot(
        list(group_columns), list(MEASURES), "measure", "value"
    )
    return exact_quantiles(
        unpivoted, "value", _TERCILES, by=[*group_columns, "measure"]
    )


def _apply_scores(measures: DataFrame, cut_points: dict[str, Column]) -> DataFrame:
    """Score each measure against its two cut points.

    No interpolation is needed: an observed value exceeds a cut point if it exceeds the cut point's lower bound.
    """
    code = lit(0).cast("bigint")
    for name in MEASURES:
        code = (
            code * 10
            + 1
            + sum(
                (col(name) > get(cut_points[name], index)).cast("int")
                for index in (0, 1)
            )
        )
    return measures.withColumn("rfm", code).withColumn(
        "type_of_customers", rfm_to_segment("rfm")
    )
