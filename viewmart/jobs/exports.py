"""Jobs that export log records to plain Parquet directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewmart.functions.dates import DateWindow
from viewmart.plans.bronze import parse_flat_records, volume_aggregates
from viewmart.sources.exports import export
from viewmart.sources.log_files import read_dated_lines
from viewmart.workspace import materialize


def export_durations(
    spark: SparkSession, log_folder: str, folder: str, window: DateWindow
) -> DataFrame:
    """Export log dates and durations for a window, overwriting only partitions with incoming records.

    Return volume metrics for every date in the resulting export, with a ``replaced`` flag for overwritten dates.
    """
    records_df = parse_flat_records(read_dated_lines(spark, log_folder, window))
    durations_df = materialize(records_df.select("log_date", "total_duration"))
    write_durations(durations_df, folder)

    written_dates = [
        day for (day,) in durations_df.select("log_date").distinct().collect()
    ]
    export_df = spark.read.schema(durations_df.schema).parquet(folder)
    return (
        export_df.groupBy("log_date")
        .agg(*volume_aggregates())
        .withColumn("replaced", col("log_date").isin(written_dates))
    )


def write_durations(records_df: DataFrame, folder: str) -> None:
    """Export durations from bronze rows with a non-null date, overwriting the matching date partitions."""
    durations_df = records_df.select("log_date", "total_duration").dropna(
        subset="log_date"
    )
    export(durations_df, folder, partition_by=["log_date"], mode="overwrite")


def export_by_date(
    bronze: DataFrame, folder: str, compression: str = "zstd", mode: str = "error"
) -> DataFrame:
    """Export bronze as unpartitioned Parquet, sorted by date within each file, and return the exported rows.

    Each task sorts its own rows, which avoids a shuffle and lets a high-volume date span multiple files.
    """
    export(
        bronze.sortWithinPartitions("log_date"),
        folder,
        mode=mode,
        compression=compression,
    )
    return bronze.sparkSession.read.schema(bronze.schema).parquet(folder)
