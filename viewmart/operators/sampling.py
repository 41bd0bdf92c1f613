"""Deterministic sampling with exact sample sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, xxhash64

from viewmart.operators.ordering import with_row_index
from viewmart.operators.skew import lookup_join


def stratified_sample(
    df: DataFrame, key: str, stratum: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample exactly ``ceil(size / one_in)`` rows from each stratum and add a ``stratum_size`` column.

    ``sampleBy`` gives only approximate counts and depends on row order. This function sorts each stratum by
    a seeded hash of the unique ``key`` and takes the first rows.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    key_hash = xxhash64(lit(seed), key)
    indexed_df = with_row_index(df, [stratum, key_hash, key], "_position").withColumn(
        "_stratum", struct(stratum)
    )
    strata_df = indexed_df.groupBy("_stratum").agg(
        F.min("_position").alias("_first"), count("*").alias("stratum_size")
    )
    is_sampled = (col("_position") - col("_first")) * one_in < col("stratum_size")
    return (
        lookup_join(indexed_df, strata_df, ["_stratum"])
        .filter(is_sampled)
        .select(*df.columns, "stratum_size")
    )
