"""Upsert rows into a table by key, rewriting only the partitions that contain changed rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
)

from viewmart.operators.key_filter import KeyBloomFilter
from viewmart.operators.skew import lookup_join
from viewmart.sources.folders import rebalance_for_write
from viewmart.sources.table import Table
from viewmart.workspace import materialize


class MergeCounts(NamedTuple):
    """Number of target rows updated and source rows inserted by a merge."""

    updated: int
    inserted: int


def merge_into(table: Table, source_df: DataFrame, key: str) -> MergeCounts:
    """Upsert ``source_df`` into ``table``: update rows that match on ``key`` and insert unmatched source rows.

    Target keys may be duplicated or null; source keys must be unique and non-null. Only target rows that pass a
    ``KeyBloomFilter`` are joined. The remaining rows of a rewritten partition are copied without a shuffle.
    """
    folder = table.folder()
    folder.check(source_df)
    row = struct(*folder.schema.names)
    partition = col("_partition")
    staged_df = materialize(source_df.select(key, row.alias("_new")))
    [(source_count, distinct_key_count)] = staged_df.agg(
        count("*"), count_distinct(key)
    ).collect()
    if source_count != distinct_key_count:
        raise ValueError(
            f"Values of {key} are null or occur more than once in the merge source"
        )

    bloom = KeyBloomFilter(staged_df, [key])
    target_df = bloom.candidates(folder.rows()).select(
        key, folder.partition().alias("_partition"), row.alias("_old")
    )
    merged_df = materialize(_build_merged_rows(materialize(target_df), staged_df, key))
    change_counts = (
        merged_df.groupBy(partition)
        .agg(count_if("_is_updated"), count_if("_is_inserted"))
        .collect()
    )
    update_counts = {
        partition_value: updated
        for partition_value, updated, _ in change_counts
        if updated
    }

    counts = MergeCounts(
        sum(update_counts.values()), sum(inserted for _, _, inserted in change_counts)
    )
    if any(counts):
        is_rewritten = partition.isin(list(update_counts)) | (
            partition.isNull() & lit(None in update_counts)
        )
        output_df = rebalance_for_write(
            merged_df.filter(is_rewritten | col("_is_inserted")).select("_row.*"),
            folder.partition_by,
        )
        table.replace_partitions(
            bloom.others(folder.rows(update_counts)).unionByName(output_df),
            update_counts,
        )
    return counts


def _build_merged_rows(
    target_df: DataFrame, source_df: DataFrame, key: str
) -> DataFrame:
    """Return the merged ``_row``, original ``_partition`` and change flags of each target or unmatched source row.

    Both inputs are read several times, so they should be materialized.
    """
    old, new = col("_old"), col("_new")
    joined_df = lookup_join(target_df, source_df, [key], "left")
    # Spark infers this filter on the source side of the join above. Repeating it lets both joins share one shuffle.
    unmatched_df = source_df.filter(col(key).isNotNull()).join(
        target_df.select(key).distinct(), key, "left_anti"
    )
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True).select(
        coalesce(new, old).alias("_row"),
        "_partition",
        (old != new).alias("_is_updated"),
        old.isNull().alias("_is_inserted"),
    )
