"""Unions and joins across multiple DataFrames."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, struct


def union_strict(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with the same columns by name. Raise on a type mismatch instead of widening."""
    expected_dtypes = dict(dfs[0].dtypes)
    for df in dfs[1:]:
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(f"Cannot stack {dict(df.dtypes)} on {expected_dtypes}")
    return reduce(DataFrame.unionByName, dfs)


def distinct_with_counts(**dfs: DataFrame) -> DataFrame:
    """Return the distinct rows across all inputs, with one count column per input, named after its keyword."""
    columns = next(iter(dfs.values())).columns
    tagged_df = union_strict(
        *[df.withColumn("_frame", lit(index)) for index, df in enumerate(dfs.values())]
    )
    counts = [
        count_if(col("_frame") == index).alias(name) for index, name in enumerate(dfs)
    ]
    return tagged_df.groupBy(*columns).agg(*counts)


def join_on_shared_columns(*dfs: DataFrame) -> DataFrame:
    """Full outer join DataFrames on the columns common to all of them, and sort by those columns.

    Each DataFrame should have one row per join key. The join is null-safe.
    """
    join_keys = [
        name for name in dfs[0].columns if all(name in df.columns for df in dfs)
    ]
    value_columns_by_df = [
        [name for name in df.columns if name not in join_keys] for df in dfs
    ]
    value_columns = [name for names in value_columns_by_df for name in names]
    if not join_keys or len(set(value_columns)) != len(value_columns):
        raise ValueError(
            "Frames must share some columns, and every other column must belong to only one"
        )
    keyed_dfs = [
        df.select(struct(*join_keys).alias("_key"), *names)
        for df, names in zip(dfs, value_columns_by_df, strict=True)
    ]
    joined_df = reduce(lambda left, right: left.join(right, "_key", "full"), keyed_dfs)
    return joined_df.select("_key.*", *value_columns).orderBy(*join_keys)
