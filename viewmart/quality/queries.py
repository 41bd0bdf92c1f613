"""Named data quality checks, each reading the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.dates import DateWindow
from viewmart.jobs.ingest import quarantine_lines
from viewmart.operators.validation import build_rule_report, validate
from viewmart.plans.bronze import parse_lines, rejected_lines
from viewmart.plans.gold import profile_model
from viewmart.plans.subscribers import CONTRACT_DIMENSION
from viewmart.quality import deliveries, records, registers
from viewmart.sources.extracts import DEFAULT_MONTH, load
from viewmart.workspace import create_work_table


def log_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every log file with its date, size and counts of valid, blank and malformed lines."""
    return deliveries.file_inventory(load(spark, data_dir, "log_lines"))


def expected_day_files(
    spark: SparkSession, data_dir: str, month: DateWindow = DEFAULT_MONTH
) -> DataFrame:
    """Report whether each daily file for the month is present, at an unexpected path or missing.

    Reading daily files by name finds only those delivered as ``yyyyMMdd.json`` in the top-level directory.
    """
    return deliveries.delivery_status(load(spark, data_dir, "log_lines"), month)


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: the JSON keys in the raw logs, when they first appear and whether the schema has them.

    Loads ignore unknown keys, so a renamed field would otherwise only show up as a rising null count.
    """
    return deliveries.field_drift(load(spark, data_dir, "log_lines"))


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Write rejected log lines and their reasons to a quarantine table, and return the stored rows.

    A line is rejected as ``not_json_object``, ``wrong_type`` or ``no_date``. If ``strict``, fail on any rejection.
    """
    rejected = rejected_lines(parse_lines(load(spark, data_dir, "log_lines")))
    return quarantine_lines(rejected, create_work_table(spark, "quarantine"), strict)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every bronze column: null count, exact distinct count, minimum and maximum."""
    return records.profile_columns(load(spark, data_dir, "watch_log"))


def app_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every app name in the log with its category (or ``Unknown``) and its share of viewing.

    Unknown apps are excluded from silver, so one with a large share is a reason to extend the mapping.
    """
    return records.compute_mapping_coverage(load(spark, data_dir, "watch_log"))


def bronze_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze to silver per day, accounting for every row as kept or by its drop reason."""
    return records.reconcile_bronze_to_silver(load(spark, data_dir, "watch_log"))


def resend_impact_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how merging resends would change daily row counts and watch time, to identify reports to rerun."""
    return records.compute_resend_impact(
        load(spark, data_dir, "watch_log"), load(spark, data_dir, "log_resends")
    )


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily log volume with the preceding week's median to detect missing and duplicate deliveries.

    The alert is ``low`` below 0.5 times the median and ``high`` above 1.5 times the median.
    """
    return records.detect_volume_anomalies(load(spark, data_dir, "watch_log"))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find views with durations more than three interquartile ranges above their category's upper quartile."""
    return records.find_duration_outliers(load(spark, data_dir, "watch_log"))


def validate_profile_model(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the current stored profiles against the profile model and report violations per rule.

    If ``strict``, any violation raises an error listing all findings.
    """
    current_profiles = load(spark, data_dir, "profile_history").filter("is_current")
    model = profile_model()
    return build_rule_report(
        validate(current_profiles, model) if strict else current_profiles, model
    )


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts whose version history has incorrect flags, overlaps, gaps or reversed validity periods.

    Returns one row per contract and violation type. ``rebuild_dimension`` repairs all of them.
    """
    return registers.count_history_violations(
        load(spark, data_dir, "contract_dim"), CONTRACT_DIMENSION
    )


def contract_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contracts with views but no current subscriber record, and current subscribers with no views."""
    return registers.find_coverage_gaps(
        load(spark, data_dir, "watch_log"), load(spark, data_dir, "contract_dim")
    )


def unregistered_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that send logs but were never registered. MAC address matching ignores separators and case."""
    devices = load(spark, data_dir, "devices")
    changes = load(spark, data_dir, "device_changes")
    return registers.find_unregistered_devices(
        load(spark, data_dir, "watch_log"), devices, changes
    )


def firmware_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of negative and excessive durations per model and firmware, to trace bad data to a release."""
    devices = load(spark, data_dir, "devices")
    changes = load(spark, data_dir, "device_changes")
    return registers.count_firmware_faults(
        load(spark, data_dir, "watch_log"), devices, changes
    )
