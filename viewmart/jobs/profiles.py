"""Jobs that build and publish the silver and gold tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from viewmart.functions.categories import DEFAULT_MAPPING, AppMapping
from viewmart.functions.dates import DateWindow
from viewmart.jobs.ingest import load_bronze
from viewmart.jobs.quarantine import quarantine_lines
from viewmart.operators import layout
from viewmart.operators.keyed_table import KeyedTable
from viewmart.operators.validation import validate
from viewmart.plans import gold as gold_plan
from viewmart.plans import rfm
from viewmart.plans.bronze import (
    DATE_PARTITION_COLUMN,
    accepted_records,
    parse_lines,
    rejected_lines,
    volume_aggregates,
)
from viewmart.plans.silver import pivot_category_durations
from viewmart.sources.catalog import publish
from viewmart.sources.log_files import read_lines
from viewmart.sources.table import Table
from viewmart.workspace import materialize, short_lived_work

LAKEHOUSE_STAGES = ("land", "optimize", "gold")


def build_silver(
    bronze: DataFrame, silver: KeyedTable, mapping: AppMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Overwrite the silver table and return it ordered by contract."""
    silver.overwrite(pivot_category_durations(bronze, mapping))
    return silver.read().orderBy("contract")


def build_gold(
    bronze: DataFrame,
    gold: Table,
    window: DateWindow,
    report_date: date,
    mapping: AppMapping = DEFAULT_MAPPING,
) -> DataFrame:
    """Overwrite the gold table with the profiles for a date window. Nothing is written if validation fails."""
    profiles = gold_plan.profiles(bronze, window, report_date, mapping)
    gold.save(validate(profiles, gold_plan.gold_model(mapping)), "overwrite")
    return gold.read()


def logs_to_gold(
    log_folder: str,
    gold: Table,
    quarantine: Table,
    window: DateWindow,
    report_date: date,
    mapping: AppMapping = DEFAULT_MAPPING,
    strict: bool = False,
) -> DataFrame:
    """Build the gold table directly from log files, without an intermediate bronze table.

    The quarantine table is overwritten with malformed lines and undated records. With ``strict``, any such
    line fails the job before gold is written. The files are parsed once for both tables.
    """
    lines = read_lines(gold.spark, log_folder)
    in_scope = parse_lines(lines).filter(col("log_date").isNull() | window.contains())
    parsed = materialize(
        in_scope.select(*lines.columns, "reason", *gold_plan.INPUT_COLUMNS)
    )
    quarantine_lines(rejected_lines(parsed), quarantine, strict)
    return build_gold(
        parsed.filter(col("reason").isNull()), gold, window, report_date, mapping
    )


def refresh_lakehouse(
    log_folder: str,
    bronze: Table,
    gold: Table,
    quarantine: Table,
    window: DateWindow,
    report_date: date,
    mapping: AppMapping = DEFAULT_MAPPING,
    stages: Sequence[str] = LAKEHOUSE_STAGES,
    target_bytes: int = layout.TARGET_FILE_BYTES,
) -> DataFrame | None:
    """Ingest all log files into bronze, compact and cluster it, then build gold for a date window.

    Stages share state only through persisted tables, so a failed run can be resumed by passing the remaining
    ``stages``. Returns the gold rows if that stage ran.
    """
    if unknown := set(stages) - set(LAKEHOUSE_STAGES):
        raise ValueError(
            f"Unknown stages {sorted(unknown)}; choose from {LAKEHOUSE_STAGES}"
        )
    if "land" in stages:
        load_bronze(log_folder, bronze, quarantine)
    if "optimize" in stages:
        # Clustering also compacts each date into as few files as the target size allows.
        layout.cluster(bronze, ["log_date", "contract"], target_bytes)
    return (
        build_gold(bronze.read(), gold, window, report_date, mapping)
        if "gold" in stages
        else None
    )


def publish_gold(
    log_folder: str,
    gold: Table,
    quarantine: Table,
    window: DateWindow,
    report_date: date,
    mapping: AppMapping = DEFAULT_MAPPING,
    database: str = "logcontent",
    name: str = "results",
    database_location: str | None = None,
) -> DataFrame:
    """Run ``logs_to_gold``, register gold in the catalog, and return a segment summary of the catalog table."""
    logs_to_gold(log_folder, gold, quarantine, window, report_date, mapping)
    published = gold.spark.table(publish(gold, database, name, database_location))
    sum_exprs = [
        F.sum(column).alias(column) for column in (*mapping.columns, "sum_duration")
    ]
    return published.groupBy("type_of_customers", "most_watch").agg(
        count("*").alias("contracts"), *sum_exprs
    )


def publish_layers(
    log_folder: str,
    bronze: Table,
    silver: KeyedTable,
    gold: Table,
    quarantine: Table,
    window: DateWindow,
    report_date: date,
    mapping: AppMapping = DEFAULT_MAPPING,
    database: str = "logcontent",
    database_location: str | None = None,
) -> DataFrame:
    """Build bronze, silver and gold from log files, and register them under those names in a database.

    Silver and gold cover ``window``. If profile validation fails, all three tables are left unchanged. Returns
    daily bronze volume by most-watched category and customer segment, queried from the catalog tables.
    """
    spark = bronze.spark
    with short_lived_work(spark):
        parsed = materialize(parse_lines(read_lines(spark, log_folder)))
        quarantine_lines(rejected_lines(parsed), quarantine)
        records = accepted_records(parsed)
        profiles = build_gold(records, gold, window, report_date, mapping)
        silver.overwrite(profiles.select("contract", *mapping.columns, "most_watch"))
        bronze.save(records, "overwrite", DATE_PARTITION_COLUMN)

    tables = {"bronze": bronze, "silver": silver.base, "gold": gold}
    published = {
        name: spark.table(publish(table, database, name, database_location))
        for name, table in tables.items()
    }
    # Pre-aggregate to one row per contract and day, so that hot keys cannot skew the joins.
    daily_volume = (
        published["bronze"].groupBy("contract", "log_date").agg(*volume_aggregates())
    )
    for layer, column in (("silver", "most_watch"), ("gold", "type_of_customers")):
        daily_volume = daily_volume.join(
            published[layer].select("contract", column), "contract", "left"
        )
    return daily_volume.groupBy("log_date", "most_watch", "type_of_customers").agg(
        F.sum("row_count").alias("row_count"),
        count("contract").alias("contracts"),
        F.sum("duration_sum").alias("duration_sum"),
    )


def backfill_segments(
    bronze: DataFrame, segments: Table, report_dates: Sequence[date], days: int = 30
) -> DataFrame:
    """Backfill one partition of RFM segments per report date, each computed from the preceding ``days`` days."""
    scored = rfm.with_scores_by(
        rfm.compute_trailing_measures(bronze, report_dates, days), "reported_date"
    )
    segment_rows = scored.select(
        "reported_date", "contract", "rfm", "type_of_customers"
    )
    segments.create_if_absent(segment_rows.schema, "reported_date")
    if segments.folder().partition_by != "reported_date":
        raise ValueError(f"{segments.path} is not partitioned by reported_date")
    segments.replace_partitions(segment_rows, report_dates)
    return segments.read()
