"""The contract dimension, sourced from the subscriber system."""

from pyspark.sql import DataFrame

from viewmart.operators.history import Dimension, get_current_versions

CONTRACT_DIMENSION = Dimension("contract", ("plan_code", "area", "status"))


def with_subscription(
    df: DataFrame, contracts: DataFrame, *attributes: str
) -> DataFrame:
    """Left join current contract ``attributes`` onto ``df`` (one row per contract). Unmatched rows get nulls."""
    current_versions = get_current_versions(contracts, CONTRACT_DIMENSION).select(
        "contract", *attributes
    )
    return df.join(current_versions, "contract", "left")
