"""Fixed schemas and readers for the source tables.

A *data directory* stores each table as ``<name>.parquet``, either a single file or a directory of files.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from viewmart.functions.dates import DateWindow

# Default reporting month for named queries. The report date is the day after it ends.
DEFAULT_MONTH = DateWindow(date(2022, 4, 1), date(2022, 4, 30))

# Cap micro-batches at 1 TiB to limit reprocessing after a failure. Never skip a file because of its age.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": str(2**40), "maxFileAge": "36500d"}

_LOG_FIELDS = (
    "_index string, _type string, _id string, _score bigint, "
    "_source struct<Contract: string, Mac: string, TotalDuration: bigint, AppName: string>"
)
LOG_SCHEMA = f"struct<{_LOG_FIELDS}>"
BRONZE_SCHEMA = (
    "log_id string, log_date date, log_index string, log_type string, score bigint, "
    "contract string, mac string, total_duration bigint, app_name string"
)
_SUBSCRIPTION_FIELDS = "contract string, plan_code string, area string, status string"
_VERSION_FIELDS = (
    "is_current boolean, effective_time timestamp_ntz, end_time timestamp_ntz"
)
_DEVICE_FIELDS = "mac string, contract string, model string, firmware string"

SCHEMAS = {
    "watch_log": BRONZE_SCHEMA,
    "log_lines": "line_id bigint, file_path string, raw_line string",
    "log_resends": f"resend_id bigint, file_path string, arrived_at timestamp_ntz, {_LOG_FIELDS}",
    "contract_dim": f"{_SUBSCRIPTION_FIELDS}, {_VERSION_FIELDS}",
    "contract_updates": f"{_SUBSCRIPTION_FIELDS}, effective_time timestamp_ntz",
    "profile_history": (
        "contract string, tv_duration bigint, movie_duration bigint, sport_duration bigint, "
        f"child_duration bigint, relax_duration bigint, rfm bigint, most_watch string, {_VERSION_FIELDS}"
    ),
    "devices": f"device_id bigint, {_DEVICE_FIELDS}",
    "device_changes": (
        "lsn bigint, op string, device_id bigint, changed_at timestamp_ntz, "
        f"old_row struct<{_DEVICE_FIELDS}>, new_row struct<{_DEVICE_FIELDS}>"
    ),
    "order_batches": "batch_id bigint, batch_date date, payload string",
    "app_catalog": "app_name string, app_group string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from ``data_dir`` as a file stream."""
    # Spark can stream a single file only if its path is a glob pattern.
    return stream_parquet(spark, f"{data_dir}/{{{name}}}.parquet", SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str | None = None, **options: str
) -> DataFrame:
    """Stream Parquet files as they arrive, inferring the schema from existing files if none is given."""
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    return reader.options(**FILE_STREAM_OPTIONS | options).parquet(path)
