"""Jobs that write, compact and cluster tables and report the resulting metrics."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_distinct,
    inline,
    lit,
    zeroifnull,
)

from viewmart.functions.values import array_literal
from viewmart.operators import layout
from viewmart.operators.keyed_table import KeyedTable
from viewmart.operators.ordering import with_row_index
from viewmart.operators.sets import join_on_shared_columns, union_strict
from viewmart.plans.bronze import volume_aggregates
from viewmart.sources.folders import rebalance_for_write
from viewmart.sources.table import Table
from viewmart.workspace import materialize

BRONZE_FILTER_COLUMNS = ("log_date", "contract")


def store_table(
    rows: DataFrame, table: Table, mode: str = "append", partition_by: str | None = None
) -> None:
    """Write rows to a table using a Spark save mode, optionally partitioned by a column."""
    table.save(
        rebalance_for_write(rows, partition_by) if partition_by else rows,
        mode,
        partition_by,
    )


def audited_writes(table: Table, writes: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Try to write each bronze DataFrame with its save mode, and report the table's volume after each attempt."""
    reports = []
    for write_no, (df, mode) in enumerate(writes, start=1):
        try:
            table.save(df, mode)
            refused = False
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
            refused = True
        audit_cols = [
            lit(write_no).alias("write_no"),
            lit(mode).alias("save_mode"),
            lit(refused).alias("refused"),
        ]
        reports.append(materialize(table.read().agg(*audit_cols, *volume_aggregates())))
    return union_strict(*reports)


def compact_bronze(
    bronze: Table, target_bytes: int = layout.TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a date-partitioned bronze table, and report per-date row metrics and before/after file counts."""
    files_before_df = _count_files_per_date(bronze, "files_before")
    layout.compact(bronze, target_bytes)
    row_count, duration_sum = volume_aggregates()
    distinct_ids = count_distinct("log_id").alias("distinct_ids")
    metrics_df = materialize(
        bronze.read().groupBy("log_date").agg(row_count, distinct_ids, duration_sum)
    )
    return join_on_shared_columns(
        metrics_df, files_before_df, _count_files_per_date(bronze, "files_after")
    )


def fold_changes(table: KeyedTable) -> None:
    """Merge changes from streaming and refresh jobs into a keyed table's base directory."""
    table.fold()


def cluster_table(
    table: Table,
    columns: Sequence[str] = BRONZE_FILTER_COLUMNS,
    target_bytes: int = layout.TARGET_FILE_BYTES,
) -> DataFrame:
    """Z-order a table, and report each new file's row count and min/max values for the clustering columns."""
    layout.cluster(table, columns, target_bytes)
    return layout.file_ranges(table, columns)


def optimize_and_measure(
    table: Table,
    columns: Sequence[str] = BRONZE_FILTER_COLUMNS,
    target_bytes: int = layout.TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact and then Z-order a table, and estimate the scan cost of an equality filter for each layout.

    A file is scanned if the filter value falls within its min/max range. Costs are averaged over all distinct
    values of the filter column, so a file counts once for each value in its range.
    """

    def snapshot_file_stats(layout_name: str) -> DataFrame:
        return materialize(
            layout.file_ranges(table, columns).withColumn("layout", lit(layout_name))
        )

    baseline_df = snapshot_file_stats("as found")
    layout.compact(table, target_bytes)
    compacted_df = snapshot_file_stats("compacted")
    layout.cluster(table, columns, target_bytes)
    stats_df = union_strict(baseline_df, compacted_df, snapshot_file_stats("z-ordered"))
    return union_strict(
        *[_estimate_filter_cost(stats_df, table.read(), column) for column in columns]
    )


def _count_files_per_date(bronze: Table, count_col: str) -> DataFrame:
    files = bronze.folder().files()
    days = array_literal(list(files), "date")
    counts = array_literal(list(map(len, files.values())), "bigint")
    return (
        bronze.spark.range(1, numPartitions=1)
        .select(inline(arrays_zip(days, counts)))
        .toDF("log_date", count_col)
    )


def _estimate_filter_cost(
    stats_df: DataFrame, rows: DataFrame, column: str
) -> DataFrame:
    values_df = with_row_index(rows.select(column).dropna().distinct(), [column])
    for bound in ("min", "max"):
        stats_df = stats_df.join(
            values_df.toDF(f"{bound}_{column}", f"{bound}_position"),
            f"{bound}_{column}",
            "left",
        )
    values_in_range = zeroifnull(col("max_position") - col("min_position") + 1)
    scan_probability = values_in_range / max(values_df.count(), 1)
    costs_df = stats_df.groupBy("layout", lit(column).alias("filter_column")).agg(
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
        F.sum(scan_probability).alias("mean_files_read"),
        F.sum(scan_probability * col("file_size")).alias("mean_bytes_read"),
    )
    return costs_df.withColumn(
        "bytes_skipped_share", 1 - col("mean_bytes_read") / col("bytes")
    )
