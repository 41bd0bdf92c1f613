"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task. This module counts each value, sums
the counts into logarithmic buckets, and expands only the buckets that contain a requested position.
A task processes either one group's buckets (at most 256 per doubling of the value) or the distinct values of
a few buckets, each 0.3 percent wide.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    log2,
    signum,
    struct,
    when,
    zeroifnull,
)

_BUCKETS_PER_DOUBLING = 256


def exact_quantiles(
    df: DataFrame, column: str, fractions: Mapping[str, Fraction], by: Sequence[str]
) -> DataFrame:
    """Compute exact quantiles of an integer ``column`` for each group of ``by``, ignoring nulls.

    With a group's ``n`` values in ascending order, a quantile lies at position ``fraction * (n - 1)``.
    Returns ``by``, ``n`` and one struct per fraction, holding the values ``below`` and ``above`` that position
    and the ``weight`` of the upper value. See ``interpolate_quantile``.

    Collect or materialize the result before joining it. Filters inferred from a join would be pushed down to
    only one of the two branches that use the counts, causing ``df`` to be scanned twice.
    """
    value = col("_value").cast("double")
    bucket = signum(value) * floor(log2(1 + F.abs(value)) * _BUCKETS_PER_DOUBLING)
    # Group and bucket are non-nullable, so both uses of the counts get the same plan and share its shuffle.
    counts_df = (
        df.filter(col(column).isNotNull())
        .groupBy(*by, col(column).alias("_value"))
        .agg(count("*").alias("_rows"))
        .select(
            struct(*by).alias("_group"),
            "_value",
            "_rows",
            zeroifnull(bucket.cast("int")).alias("_band"),
        )
    )

    # Use integer arithmetic so that rounding never misses a position that falls exactly on a value.
    numerators = {name: f"(n - 1) * {q.numerator}" for name, q in fractions.items()}
    lower_index = {
        name: expr(f"{numerators[name]} div {q.denominator}")
        for name, q in fractions.items()
    }
    remainders = {
        name: expr(f"{numerators[name]} % {q.denominator}")
        for name, q in fractions.items()
    }
    upper_index = {
        name: lower_index[name] + (remainders[name] > 0).cast("int")
        for name in fractions
    }

    group_window = Window.partitionBy("_group")
    start = col("_start")
    stop = col("_start") + col("_size")
    target_buckets_df = (
        counts_df.groupBy("_group", "_band")
        .agg(F.sum("_rows").alias("_size"))
        .withColumn(
            "_start", F.sum("_size").over(group_window.orderBy("_band")) - col("_size")
        )
        .withColumn("n", F.sum("_size").over(group_window))
        .filter(
            reduce(
                or_,
                [
                    (start <= upper_index[name]) & (lower_index[name] < stop)
                    for name in fractions
                ],
            )
        )
    )
    candidates_df = counts_df.join(target_buckets_df, ["_group", "_band"]).withColumn(
        "_stop",
        start
        + F.sum("_rows").over(Window.partitionBy("_group", "_band").orderBy("_value")),
    )

    def value_at(position: Column) -> Column:
        return F.min(when(col("_stop") > position, col("_value")))

    quantiles = [
        struct(
            value_at(lower_index[name]).alias("below"),
            value_at(upper_index[name]).alias("above"),
            (remainders[name] / q.denominator).alias("weight"),
        ).alias(name)
        for name, q in fractions.items()
    ]
    return (
        candidates_df.groupBy("_group", "n")
        .agg(*quantiles)
        .select("_group.*", "n", *fractions)
    )


def interpolate_quantile(column: str) -> Column:
    """Linearly interpolate between the lower and upper values of an ``exact_quantiles`` column."""
    lower, upper, weight = (
        col(column)[field] for field in ("below", "above", "weight")
    )
    return lower + (upper.cast("double") - lower) * weight
