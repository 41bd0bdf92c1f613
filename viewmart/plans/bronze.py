"""Bronze layer: flattened log records with the raw values sent by the set-top boxes."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    inline,
    isnotnull,
    lit,
    regexp_extract,
    schema_of_variant,
    struct,
    when,
)
from pyspark.sql.types import StructType

from viewmart.functions.dates import date_digits, file_date
from viewmart.functions.json_text import is_blank, is_json_object, parse_json_record
from viewmart.functions.values import sum_or_zero
from viewmart.operators.key_filter import KeyBloomFilter
from viewmart.operators.ordering import max_row_per_key
from viewmart.sources.extracts import LOG_SCHEMA
from viewmart.workspace import materialize

# Bronze tables are partitioned by this column.
DATE_PARTITION_COLUMN = "log_date"

BRONZE_COLUMNS = (
    "log_id",
    "log_date",
    "log_index",
    "log_type",
    "score",
    "contract",
    "mac",
    "total_duration",
    "app_name",
)

# Column names for the envelope fields. All other field names are converted to snake case.
_ENVELOPE_COLUMNS = {
    "_index": "log_index",
    "_type": "log_type",
    "_id": "log_id",
    "_score": "score",
}

# The log schema with its two numeric fields relaxed to variant, so they accept any JSON value.
_UNTYPED_SCHEMA = LOG_SCHEMA.replace("bigint", "variant")

# Deduplication keeps the row that sorts highest by these columns for each id.
_DEDUP_ORDER = (
    "log_date",
    "total_duration",
    "contract",
    "mac",
    "app_name",
    "score",
    "log_type",
    "log_index",
)


def parse_lines(
    lines: DataFrame, schema: str = LOG_SCHEMA, day: Column | None = None
) -> DataFrame:
    """Parse ``file_path`` and ``raw_line`` rows, adding the ``record_columns`` or a rejection ``reason``.

    Blank lines are dropped. The reasons, in order of precedence, are ``not_json_object``, ``wrong_type`` and
    ``no_date``. Only lines that do not match the schema are parsed more than once. Duplicate keys take the
    last value. ``log_date`` is set only for accepted lines, from ``day`` if given or else the file path.
    ``raw_line`` is retained only for rejected lines.
    """
    record = explode_outer(parse_json_record("raw_line", schema))
    matches_schema = col("record").isNotNull()
    parse_error = when(is_json_object("raw_line"), "wrong_type").otherwise(
        "not_json_object"
    )
    is_rejected = col("log_date").isNull()
    return (
        lines.filter(~is_blank("raw_line"))
        .withColumn("record", record)
        .withColumns(_flatten_fields(schema, col("record")))
        .withColumn(
            "log_date",
            when(matches_schema, file_date("file_path") if day is None else day),
        )
        .withColumn(
            "reason", when(~matches_schema, parse_error).when(is_rejected, "no_date")
        )
        .withColumn("raw_line", when(is_rejected, col("raw_line")))
        .drop("record")
    )


def record_columns(schema: str = LOG_SCHEMA) -> list[str]:
    """Return the bronze columns for a log schema: envelope and date first, then the rest in schema order."""
    names = ["log_date", *_flatten_fields(schema, col("record"))]
    return list(
        dict.fromkeys([*[name for name in BRONZE_COLUMNS[:5] if name in names], *names])
    )


def accepted_records(parsed: DataFrame, schema: str = LOG_SCHEMA) -> DataFrame:
    """Return the valid rows from ``parse_lines``, selecting only the bronze columns."""
    return parsed.filter(col("reason").isNull()).select(*record_columns(schema))


def rejected_lines(parsed: DataFrame, schema: str = LOG_SCHEMA) -> DataFrame:
    """Return the rejected rows from ``parse_lines`` with their input columns and ``reason``."""
    return parsed.filter(col("reason").isNotNull()).drop(*record_columns(schema))


def parse_flat_records(
    lines: DataFrame, schema: str = LOG_SCHEMA, day: Column | None = None
) -> DataFrame:
    """Parse lines that match ``schema`` into bronze rows, dated by ``day`` if given or else the file path."""
    fields = _flatten_fields(schema, col("record")) | {
        "log_date": file_date("file_path") if day is None else day
    }
    records = lines.withColumn("record", explode(parse_json_record("raw_line", schema)))
    return records.withColumns(fields).select(*record_columns(schema))


def repair_rejected_lines(lines: DataFrame) -> DataFrame:
    """Coerce invalid types in rejected lines, adding a ``recovered`` flag and, if recovered, the bronze columns.

    A non-integer score becomes null. A duration that is fractional, or a digit string with an optional ``s``
    suffix, is cast to an integer. Truncated lines and lines without a date remain rejected.
    """
    parsed = lines.withColumn(
        "record", explode_outer(parse_json_record("raw_line", _UNTYPED_SCHEMA))
    )
    parsed = parsed.withColumns(
        _flatten_fields(_UNTYPED_SCHEMA, col("record"))
        | {"log_date": file_date("file_path")}
    )

    raw_duration = col("total_duration")
    duration_type = coalesce(schema_of_variant("total_duration"), lit("VOID"))
    parsed_seconds = regexp_extract(
        raw_duration.try_cast("string"), r"\A([0-9]+)s?\z", 1
    ).try_cast("bigint")
    seconds = when(duration_type == "STRING", parsed_seconds).when(
        duration_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), raw_duration.try_cast("bigint")
    )
    repaired = parsed.withColumns(
        {
            "recovered": isnotnull("record")
            & isnotnull("log_date")
            & ((duration_type == "VOID") | seconds.isNotNull()),
            "score": when(
                schema_of_variant("score") == "BIGINT", col("score").try_cast("bigint")
            ),
            "total_duration": seconds,
        }
    )
    recovered_columns = [
        when(col("recovered"), col(name)).alias(name) for name in BRONZE_COLUMNS
    ]
    return repaired.select(*lines.columns, "recovered", *recovered_columns)


def parse_nested_records(lines: DataFrame, schema: str = LOG_SCHEMA) -> DataFrame:
    """Parse lines that match ``schema`` without renaming or flattening, adding ``date_digits`` from the path."""
    return lines.select(
        inline(parse_json_record("raw_line", schema)),
        date_digits("file_path").alias("date_digits"),
    )


def flatten_resends(resends: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten resent records into the bronze columns, followed by ``extra_columns``."""
    fields = _flatten_fields(LOG_SCHEMA, resends) | {"log_date": file_date("file_path")}
    return resends.withColumns(fields).select(*BRONZE_COLUMNS, *extra_columns)


def get_latest_resends(resends: DataFrame) -> DataFrame:
    """Return the latest resend for each record id as a bronze row, dropping resends with a null id."""
    keyed_resends = flatten_resends(resends, "resend_id").filter(
        col("log_id").isNotNull()
    )
    return max_row_per_key(keyed_resends, ["log_id"], ["resend_id"]).drop("resend_id")


def compute_resend_deltas(
    records: DataFrame, resends: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` of the rows that upserting resends would affect, with a signed ``copies`` delta.

    Replaced rows have negative ``copies``. A resend replaces every stored copy of its record, or inserts
    one row if unmatched. Any sum over bronze therefore changes by the ``copies``-weighted sum over these rows.
    """
    corrections = materialize(get_latest_resends(resends).select("log_id", *columns))
    matched = KeyBloomFilter(corrections, ["log_id"]).matching(records)
    replaced = materialize(
        matched.groupBy("log_id", *columns).agg(count("*").alias("copies"))
    )
    stored_copies = replaced.groupBy("log_id").agg(F.sum("copies").alias("copies"))
    added = corrections.join(stored_copies, "log_id", "left").fillna({"copies": 1})
    return added.unionByName(replaced.withColumn("copies", -col("copies"))).drop(
        "log_id"
    )


def deduplicate(records: DataFrame) -> DataFrame:
    """Deduplicate by record id, adding the number of ``copies`` and whether they differ (``has_conflict``).

    Rows with a null id cannot be identified as duplicates, so they are all kept and bypass the shuffle.
    """
    row = struct(*_DEDUP_ORDER)
    deduplicated = max_row_per_key(
        records.filter(col("log_id").isNotNull()),
        ["log_id"],
        _DEDUP_ORDER,
        count("*").alias("copies"),
        (F.min(row) != F.max(row)).alias("has_conflict"),
    )
    null_id_records = records.filter(col("log_id").isNull())
    return deduplicated.unionByName(
        null_id_records.withColumns({"copies": lit(1), "has_conflict": lit(False)})
    )


def volume_aggregates() -> list[Column]:
    """Return the ``row_count`` and ``duration_sum`` aggregates used to reconcile loads."""
    return [
        count("*").alias("row_count"),
        sum_or_zero("total_duration").alias("duration_sum"),
    ]


def _flatten_fields(schema: str, record: Column | DataFrame) -> dict[str, Column]:
    """Map column names to a record's fields, flattening nested structs by one level."""
    fields = {}
    for field in StructType.fromDDL(schema):
        if isinstance(field.dataType, StructType):
            fields |= {name: record[field.name][name] for name in field.dataType.names}
        else:
            fields[field.name] = record[field.name]
    return {_to_column_name(name): value for name, value in fields.items()}


def _to_column_name(field: str) -> str:
    return (
        _ENVELOPE_COLUMNS.get(field)
        or re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", field).lower()
    )
