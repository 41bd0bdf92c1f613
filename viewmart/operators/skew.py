"""Hot key detection and skew-aware joins."""

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from viewmart.workspace import materialize

# A key is hot if it has about this many rows or more, and is one of the MAX_HOT_KEYS most frequent.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 4096
MAX_SALTS = 1024
TILE_ROWS = 256

_SAMPLED_ROWS_PER_HOT_KEY = 100
_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


class Lookup:
    """A lookup table with few rows per key, for joining to DataFrames that may be skewed.

    Its size is measured once, and it is broadcast if within the session's broadcast threshold. Otherwise the left
    side's hot keys are salted, and only their lookup rows are replicated for every salt. Either side may be
    evaluated twice, so materialize inputs that are expensive to compute.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]):
        self._table, self._keys = lookup_df, list(keys)

    @cached_property
    def is_broadcast(self) -> bool:
        """Whether ``join`` broadcasts the lookup table, avoiding a shuffle of the left side."""
        return fits_broadcast(self._table)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df``, as the left side, with the lookup table."""
        if how not in _JOIN_TYPES:
            raise ValueError(f"A lookup join is one of {_JOIN_TYPES}, not {how!r}")
        if self.is_broadcast:
            return df.join(broadcast(self._table), self._keys, how)
        is_hot = build_hot_key_predicate(df, self._keys)
        if is_hot is None:
            return df.join(self._table, self._keys, how)

        # Salting by partition ID distributes even identical rows and, unlike a random salt, is stable on retry.
        n_salts = min(MAX_SALTS, get_shuffle_partitions(df.sparkSession))
        salted_df = df.withColumn(
            "_salt", when(is_hot, spark_partition_id() % n_salts).otherwise(0)
        )
        max_salt = when(is_hot, n_salts - 1).otherwise(0)
        replicated_df = self._table.withColumn(
            "_salt", explode(sequence(lit(0), max_salt))
        )
        return salted_df.join(replicated_df, [*self._keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` with ``lookup_df`` through a single-use ``Lookup``."""
    return Lookup(lookup_df, keys).join(df, how)


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on many-to-many keys that may be skewed on both sides and produce very large output.

    Each key's rows are hashed into buckets of about ``TILE_ROWS``, and each pair of left and right buckets is
    joined as a separate tile. Both sides are read twice, so materialize inputs that are expensive to compute.
    """

    def count_buckets(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*keys).agg(ceil(count("*") / TILE_ROWS).alias(name))

    counts_df = (
        count_buckets(left, "_across")
        .join(count_buckets(right, "_down"), list(keys))
        .filter("_across > 1 OR _down > 1")
    )
    bucket_lookup = Lookup(materialize(counts_df), keys)
    tile_keys = [*keys, "_across", "_down"]

    def add_tiles(df: DataFrame, bucket_column: str, replica_column: str) -> DataFrame:
        counted_df = bucket_lookup.join(df, "left").fillna(
            1, [bucket_column, replica_column]
        )
        hashed_df = counted_df.withColumn(
            bucket_column, pmod(xxhash64(*df.columns), bucket_column)
        )
        replicated_df = hashed_df.withColumn(
            replica_column, explode(sequence(lit(0), col(replica_column) - 1))
        )
        # Fix the partition count, since input size does not predict output size.
        return replicated_df.repartition(
            get_shuffle_partitions(df.sparkSession), *tile_keys
        )

    joined_df = add_tiles(left, "_across", "_down").join(
        add_tiles(right, "_down", "_across").hint("merge"), tile_keys
    )
    return joined_df.drop("_across", "_down")


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` that matches the hot keys of ``df``, or ``None`` if there are none.

    Hot keys are estimated from a small sample, with null counted as a key. The predicate only affects how
    rows are distributed across tasks, so a misclassified key still gives the correct result.
    """
    # The hash is type-dependent, so cast to keep the predicate valid on tables with narrower key types.
    key_hash = xxhash64(
        *[col(key).cast(df.schema.toNullable()[key].dataType) for key in keys]
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    counts_df = (
        df.select(key_hash.alias("hash"))
        .sample(fraction, seed=0)
        .groupBy("hash")
        .count()
    )
    hot_keys = (
        counts_df.filter(col("count") >= fraction * HOT_KEY_ROWS)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return key_hash.isin([key.hash for key in hot_keys]) if hot_keys else None


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the measured size of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    if threshold <= 0:
        return False
    # Data is at least as large in memory as on disk, so large files can be ruled out without a scan.
    plan = df._jdf.queryExecution().optimizedPlan()
    if (
        plan.nodeName() == "LogicalRelation"
        and int(str(plan.stats().sizeInBytes())) > threshold
    ):
        return False
    row_bytes = octet_length(struct("*").cast("string")) + 8 * (len(df.columns) + 1)
    [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= threshold


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(key).strip().lower()
    ).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
