"""Gold layer: one profile per contract and report, with category durations, top category, RFM code and segment."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from viewmart.functions.categories import DEFAULT_MAPPING, AppMapping
from viewmart.functions.dates import DateWindow, start_of_day
from viewmart.functions.values import non_negative_seconds, row_sum
from viewmart.operators.history import Dimension
from viewmart.operators.validation import Field, Model
from viewmart.plans import rfm

# The bronze columns that profiles are built from.
INPUT_COLUMNS = ("log_date", "contract", "total_duration", "app_name")


def gold_model(mapping: AppMapping = DEFAULT_MAPPING) -> Model:
    """Return the schema and constraints that consumers of the gold table rely on."""
    return (
        Field("contract", "string", unique=True),
        *[Field(name, "bigint") for name in mapping.columns],
        Field("sum_duration", "bigint"),
        Field("most_watch", "string"),
        Field("rfm", "bigint"),
        Field("type_of_customers", "string"),
        Field("is_current", "boolean"),
        Field("effective_time", "timestamp_ntz"),
        Field("end_time", "timestamp_ntz", optional=True),
    )


def profile_dimension(mapping: AppMapping = DEFAULT_MAPPING) -> Dimension:
    """Return the profile history dimension, which omits redundant derived gold columns."""
    return Dimension("contract", (*mapping.columns, "rfm", "most_watch"))


def profile_model(mapping: AppMapping = DEFAULT_MAPPING) -> Model:
    """Return the validation model for the current rows of the profile history."""
    return tuple(
        field
        for field in gold_model(mapping)
        if field.name in profile_dimension(mapping).columns
    )


def profiles(
    records: DataFrame,
    window: DateWindow,
    report_date: date,
    mapping: AppMapping = DEFAULT_MAPPING,
) -> DataFrame:
    """Build a profile version, effective from ``report_date``, for every contract with a view in ``window``.

    Category durations and RFM measures are computed in one scan and one shuffle, avoiding a join.
    Active contracts with no views get no profile, but still count toward the terciles.
    """
    measures = rfm.compute_window_measures(
        records, window, report_date, *mapping.sums(non_negative_seconds())
    )
    derived_columns = {
        "sum_duration": row_sum(mapping.columns),
        "most_watch": mapping.most_watched(),
        "is_current": lit(True),
        "effective_time": start_of_day(report_date),
        "end_time": lit(None).cast("timestamp_ntz"),
    }
    contract_profiles = (
        rfm.with_scores(measures)
        .withColumns(derived_columns)
        .filter(col("sum_duration") > 0)
    )
    return contract_profiles.select(*[field.name for field in gold_model(mapping)])
