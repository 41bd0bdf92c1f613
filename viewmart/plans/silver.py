"""Silver layer: watch time per contract and category."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from viewmart.functions.categories import DEFAULT_MAPPING, AppMapping, duration_column
from viewmart.functions.values import is_valid_contract, row_sum
from viewmart.operators.skew import lookup_join


def is_valid_view() -> Column:
    """Check whether a bronze row has a valid contract and a positive duration."""
    return is_valid_contract() & (col("total_duration") > 0)


def filter_views(
    records: DataFrame, mapping: AppMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Filter bronze rows to valid views of mapped apps and add the app's ``category``."""
    return records.filter(is_valid_view() & mapping.has_category()).withColumn(
        "category", mapping.category()
    )


def filter_dated_views(
    records: DataFrame, mapping: AppMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return the rows from ``filter_views`` with a non-null ``log_date``."""
    return filter_views(records, mapping).filter(col("log_date").isNotNull())


def filter_activity(records: DataFrame) -> DataFrame:
    """Return bronze rows with a valid contract and a non-null ``log_date``, regardless of app or duration."""
    return records.filter(is_valid_contract() & col("log_date").isNotNull())


def pivot_category_durations(
    records: DataFrame, mapping: AppMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Pivot views to one row per contract, with a duration column per category and ``most_watch``."""
    durations = (
        filter_views(records, mapping)
        .groupBy("contract")
        .agg(*mapping.sums(col("total_duration")))
    )
    return durations.withColumn("most_watch", mapping.most_watched())


def compute_category_shares(
    records: DataFrame, mapping: AppMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return ``pivot_category_durations`` with each duration as a share of the contract's total watch time."""
    total = row_sum(mapping.columns)
    return pivot_category_durations(records, mapping).withColumns(
        {name: col(name) / total for name in mapping.columns}
    )


def pivot_group_durations(
    records: DataFrame, catalog: DataFrame, groups: Sequence[str]
) -> DataFrame:
    """Pivot watch time per contract by ``groups``, using an ``app_name`` to ``app_group`` lookup table."""
    group_lookup = catalog.filter(col("app_group").isin(*groups)).select(
        "app_name", "app_group"
    )
    duration_sums = [
        F.sum(
            when(col("app_group") == group, col("total_duration")).otherwise(0)
        ).alias(duration_column(group))
        for group in groups
    ]
    return (
        lookup_join(records.filter(is_valid_view()), group_lookup, ["app_name"])
        .groupBy("contract")
        .agg(*duration_sums)
    )
