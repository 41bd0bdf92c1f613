"""Validate a DataFrame's schema and constraints against a declared model before downstream use."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from viewmart.functions.values import sum_or_zero


@dataclass(frozen=True)
class Field:
    """A column definition in a model. ``data_type`` uses the same format as ``DataFrame.dtypes``."""

    name: str
    data_type: str
    optional: bool = False
    unique: bool = False


Model = Sequence[Field]


class ValidationError(ValueError):
    """Raised when a DataFrame does not conform to its model. ``findings`` lists every error."""

    def __init__(self, errors: Sequence[str]):
        super().__init__("; ".join(errors))
        self.findings = list(errors)


def find_schema_errors(
    df: DataFrame, model: Model, allow_extra: bool = False
) -> list[str]:
    """Return errors for missing columns, extra columns and type mismatches, without reading any rows."""
    actual = dict(df.dtypes)
    expected = {field.name: field.data_type for field in model}
    return [
        *(f"missing column {name}" for name in expected if name not in actual),
        *(
            f"extra column {name}"
            for name in actual
            if name not in expected and not allow_extra
        ),
        *(
            f"{name} is {actual[name]}, not {data_type}"
            for name, data_type in expected.items()
            if actual.get(name, data_type) != data_type
        ),
    ]


def build_rule_report(
    df: DataFrame, model: Model, allow_extra: bool = False
) -> DataFrame:
    """Return the violation count for each ``not_null`` and ``unique`` rule. Raise on a schema mismatch.

    Every row with a duplicated value counts as a ``unique`` violation; nulls are ignored.
    """
    if errors := find_schema_errors(df, model, allow_extra):
        raise ValidationError(errors)
    return _count_violations(df, model)


def validate(df: DataFrame, model: Model, allow_extra: bool = False) -> DataFrame:
    """Return ``df`` if it conforms to the model; otherwise raise with all schema errors and rule violations."""
    errors = find_schema_errors(df, model, allow_extra)
    present_fields = [field for field in model if field.name in df.columns]
    for rule in _count_violations(df, present_fields).filter(~col("passed")).collect():
        errors.append(
            f"{rule.column_name} breaks {rule.rule_name} in {rule.violations} rows"
        )
    if errors:
        raise ValidationError(errors)
    return df


def _count_violations(df: DataFrame, model: Model) -> DataFrame:
    required_columns = [field.name for field in model if not field.optional]
    null_counts = {name: count_if(col(name).isNull()) for name in required_columns}
    reports = [_aggregate_rule_violations(df, "not_null", F.count("*"), null_counts)]
    for name in (field.name for field in model if field.unique):
        counts_df = df.groupBy(col(name).alias("value")).agg(
            F.count("*").alias("copies")
        )
        duplicates = when(col("value").isNotNull() & (col("copies") > 1), col("copies"))
        reports.append(
            _aggregate_rule_violations(
                counts_df,
                "unique",
                sum_or_zero("copies"),
                {name: sum_or_zero(duplicates)},
            )
        )
    return reduce(DataFrame.unionByName, reports).withColumn(
        "passed", col("violations") == 0
    )


def _aggregate_rule_violations(
    df: DataFrame, rule: str, row_count: Column, violations: dict[str, Column]
) -> DataFrame:
    counts = array(*[struct(lit(name), count) for name, count in violations.items()])
    typed_counts = counts.cast("array<struct<column_name: string, violations: bigint>>")
    return (
        df.agg(row_count.alias("rows_checked"), typed_counts.alias("counts"))
        .select("rows_checked", inline("counts"))
        .select(
            lit(rule).alias("rule_name"), "column_name", "rows_checked", "violations"
        )
    )
