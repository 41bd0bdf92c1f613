"""Streaming ingestion jobs: loading log files, deduplicating records and monitoring resends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, datediff, lit, window

from viewmart.functions.dates import file_date
from viewmart.jobs.ingest import QUARANTINE_SCHEMA
from viewmart.operators.key_filter import KeyBloomFilter
from viewmart.plans.bronze import (
    DATE_PARTITION_COLUMN,
    accepted_records,
    parse_flat_records,
    parse_lines,
    rejected_lines,
)
from viewmart.sources.extracts import BRONZE_SCHEMA
from viewmart.sources.folders import rebalance_for_write
from viewmart.sources.log_files import LogStream
from viewmart.sources.table import Batch, Table
from viewmart.streaming.runner import Run, Stream
from viewmart.workspace import materialize


def stream_records(spark: SparkSession, log_folder: str, run: Run) -> Stream:
    """Stream the records that ``ingest_log_files`` would append to bronze, for a job that uses the same ``run``."""
    return Stream(
        parse_flat_records(_stream_lines(spark, log_folder, run)).dropna(
            subset="log_date"
        )
    )


def ingest_log_files(
    log_folder: str, bronze: Table, quarantine: Table, run: Run
) -> None:
    """Append each new log file's valid records to bronze and its rejected lines to quarantine, exactly once."""
    bronze.create_if_absent(BRONZE_SCHEMA, DATE_PARTITION_COLUMN)
    quarantine.create_if_absent(QUARANTINE_SCHEMA)

    def append_batch(parsed_df: DataFrame, batch: Batch) -> None:
        parsed_df = materialize(parsed_df)
        quarantine.add(rejected_lines(parsed_df), batch)
        bronze.add(accepted_records(parsed_df), batch)

    run.each_batch(
        parse_lines(_stream_lines(bronze.spark, log_folder, run)), append_batch
    )


def keep_distinct_records(records: Stream, distinct: Table, run: Run) -> None:
    """Deduplicate bronze records into a table, however late a duplicate arrives.

    The target table serves as the deduplication state. Each micro-batch reads only its own date partitions, and
    shuffles only the stored records that pass its Bloom filter. ``dropDuplicates`` would hold the whole log in
    the state store, and send all copies of a record to one task.
    """
    distinct.create_if_absent(records.schema, DATE_PARTITION_COLUMN)

    def append_new_records(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = materialize(batch_df)
        existing = KeyBloomFilter(batch_df, batch_df.columns).candidates(
            distinct.read(distinct.partitions_of(batch_df))
        )
        combined = existing.withColumn("is_seen", lit(True)).unionByName(
            batch_df.withColumn("is_seen", lit(False))
        )
        deduplicated = combined.groupBy(*batch_df.columns).agg(
            bool_or("is_seen").alias("is_seen")
        )
        distinct.add(
            rebalance_for_write(
                deduplicated.filter(~col("is_seen")).drop("is_seen"),
                DATE_PARTITION_COLUMN,
            ),
            batch,
        )

    run.each_batch(records, append_new_records)


def monitor_resends(
    resends: Stream, hourly: Table, run: Run, allowed_days: int = 2
) -> None:
    """Maintain total, undated and late resend counts, and the maximum lag, per hour of arrival.

    Lag is the number of days from a resend's file date to its arrival. A lag above ``allowed_days`` counts as late.
    """
    with_lag = resends.withColumn(
        "lag", datediff(col("arrived_at").cast("date"), file_date("file_path"))
    )
    hourly_stats = with_lag.groupBy(
        window("arrived_at", "1 hour")["start"].alias("hour_start")
    ).agg(
        count("*").alias("row_count"),
        count_if(col("lag").isNull()).alias("undated_rows"),
        count_if(col("lag") > allowed_days).alias("late_rows"),
        F.max("lag").alias("max_lag_days"),
    )
    run.each_batch(
        hourly_stats, lambda batch_df, _: hourly.save(batch_df, "overwrite"), "complete"
    )


def _stream_lines(spark: SparkSession, log_folder: str, run: Run) -> DataFrame:
    stream = LogStream(spark, log_folder, f"{run.checkpoint}/renamed-logs")
    run.chores.append(stream.copy_missed_files)
    return stream.lines
