"""Data quality checks for the bronze table."""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    lit,
    map_from_arrays,
    median,
    sequence,
    struct,
    when,
)

from viewmart.functions.categories import DEFAULT_MAPPING, AppMapping
from viewmart.functions.values import (
    array_literal,
    is_valid_contract,
    non_negative_seconds,
    sum_or_zero,
)
from viewmart.operators.quantiles import exact_quantiles, interpolate_quantile
from viewmart.plans.bronze import compute_resend_deltas, volume_aggregates
from viewmart.plans.silver import filter_views


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute the null count, exact distinct count, min and max of each column of a flat table in one scan.

    The table is unpivoted into one value column per data type, so min and max use each type's native ordering.
    """
    data_types = sorted({data_type for _, data_type in df.dtypes})
    value_columns = {
        f"slot_{index}": data_type for index, data_type in enumerate(data_types)
    }

    def build_cell_struct(name: str, source_type: str) -> Column:
        fields = {
            field: col(name) if dtype == source_type else lit(None).cast(dtype)
            for field, dtype in value_columns.items()
        }
        return struct(
            lit(name).alias("column_name"),
            *[value.alias(field) for field, value in fields.items()],
        )

    def coalesce_as_string(column_fn: Callable[[str], Column]) -> Column:
        return coalesce(*[column_fn(field).cast("string") for field in value_columns])

    unpivoted = df.select(
        inline(
            array(
                *[build_cell_struct(name, data_type) for name, data_type in df.dtypes]
            )
        )
    )
    value_counts = unpivoted.groupBy("column_name", *value_columns).count()
    # Add the column names explicitly so that an empty table still yields one row per column.
    column_names = df.sparkSession.tvf.explode(lit(df.columns)).toDF("column_name")
    has_value = coalesce_as_string(col).isNotNull()
    return (
        value_counts.unionByName(column_names, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(when(~has_value, col("count"))).alias("null_count"),
            count_if(has_value).alias("distinct_count"),
            coalesce_as_string(F.min).alias("min_value"),
            coalesce_as_string(F.max).alias("max_value"),
        )
    )


def compute_mapping_coverage(
    records: DataFrame, mapping: AppMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return each app name in the log with its category (``Unknown`` if unmapped) and usage totals."""
    per_contract = records.groupBy("app_name", "contract").agg(
        count("*").alias("rows"), F.sum(non_negative_seconds()).alias("seconds")
    )
    return per_contract.groupBy("app_name").agg(
        coalesce(mapping.category(), lit("Unknown")).alias("category"),
        F.sum("rows").alias("row_count"),
        count_if(is_valid_contract()).alias("contracts"),
        F.sum("seconds").alias("watch_seconds"),
        (F.sum("rows") / records.agg(count("*")).scalar()).alias("row_share"),
    )


def reconcile_bronze_to_silver(
    records: DataFrame, mapping: AppMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Count the bronze rows per day that are kept in silver or dropped, by rejection reason."""
    outcome = (
        when(~is_valid_contract().eqNullSafe(True), "bad_contract")
        .when(~mapping.has_category().eqNullSafe(True), "unknown_app")
        .when(non_negative_seconds() == 0, "bad_duration")
        .otherwise("kept")
    )
    return records.groupBy("log_date", outcome.alias("outcome")).agg(
        *volume_aggregates()
    )


def compute_resend_impact(records: DataFrame, resends: DataFrame) -> DataFrame:
    """Return the net row and duration deltas for each date whose volume would change by merging ``resends``."""
    deltas = compute_resend_deltas(records, resends, ["log_date", "total_duration"])
    daily_deltas = deltas.groupBy("log_date").agg(
        F.sum("copies").alias("row_change"),
        sum_or_zero(col("copies") * col("total_duration")).alias("duration_change"),
    )
    return daily_deltas.filter((col("row_change") != 0) | (col("duration_change") != 0))


def detect_volume_anomalies(
    records: DataFrame,
    lookback_days: int = 7,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Flag dates whose row count is below ``min_ratio`` or above ``max_ratio`` times the baseline.

    The baseline is the median daily row count over the preceding ``lookback_days``.
    """
    daily_counts = (
        records.filter(col("log_date").isNotNull()).groupBy("log_date").count()
    )
    # Explode each daily count to its own date and the later dates whose baseline includes it.
    exploded = daily_counts.withColumn(
        "age", explode(sequence(lit(0), lit(lookback_days)))
    )
    with_baseline = exploded.groupBy(date_add("log_date", "age").alias("log_date")).agg(
        F.max(when(col("age") == 0, col("count"))).alias("row_count"),
        median(when(col("age") > 0, col("count"))).alias("baseline"),
    )
    row_count = col("row_count")
    baseline = col("baseline")
    alert = (
        when(row_count < min_ratio * baseline, "low")
        .when(row_count > max_ratio * baseline, "high")
        .otherwise("none")
    )
    return with_baseline.filter(row_count.isNotNull()).withColumn("alert", alert)


def find_duration_outliers(
    records: DataFrame, mapping: AppMapping = DEFAULT_MAPPING, iqr_multiplier: float = 3
) -> DataFrame:
    """Return views whose duration exceeds their category's upper Tukey fence, ``Q3 + iqr_multiplier * IQR``."""
    views = filter_views(records, mapping)
    quartiles = exact_quantiles(
        views,
        "total_duration",
        {"q1": Fraction(1, 4), "q3": Fraction(3, 4)},
        ["category"],
    )
    q1 = interpolate_quantile("q1")
    q3 = interpolate_quantile("q3")
    # Safe to collect: there is at most one fence per mapped category. The lowest can be pushed down to the scan.
    fences = dict(
        quartiles.select("category", q3 + iqr_multiplier * (q3 - q1)).collect()
    )
    fence_by_category = map_from_arrays(
        array_literal(list(fences), "string"),
        array_literal(list(fences.values()), "double"),
    )
    return (
        views.filter(col("total_duration") > min(fences.values(), default=0))
        .withColumn("upper_fence", fence_by_category[col("category")])
        .filter(col("total_duration") > col("upper_fence"))
        .select(
            "log_id",
            "log_date",
            "contract",
            "category",
            "total_duration",
            "upper_fence",
        )
    )
