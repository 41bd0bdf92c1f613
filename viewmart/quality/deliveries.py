"""Data quality checks on the raw log files, read as rows of ``file_path`` and ``raw_line``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_format,
    explode,
    from_json,
    lit,
    map_keys,
    octet_length,
    transform,
    when,
)
from pyspark.sql.types import StructType

from viewmart.functions.dates import DateWindow, file_date
from viewmart.functions.json_text import is_blank, parse_json_object, parse_json_record
from viewmart.functions.values import sum_or_zero
from viewmart.sources.extracts import LOG_SCHEMA
from viewmart.sources.log_files import Lines


def file_inventory(lines: Lines) -> DataFrame:
    """Return each file's date, size and counts of valid, blank and malformed lines."""
    line_stats = lines.select(
        "file_path",
        parse_json_record("raw_line", LOG_SCHEMA).isNotNull().alias("is_good"),
        is_blank("raw_line").alias("is_blank"),
        (octet_length("raw_line") + 1).alias("bytes"),
    )
    total_count = count("*")
    valid_count = count_if("is_good")
    blank_count = count_if("is_blank")
    return line_stats.groupBy("file_path").agg(
        file_date("file_path").alias("file_date"),
        total_count.alias("line_count"),
        valid_count.alias("good_lines"),
        blank_count.alias("blank_lines"),
        (total_count - valid_count - blank_count).alias("bad_lines"),
        F.sum("bytes").alias("byte_count"),
    )


def delivery_status(lines: Lines, window: DateWindow) -> DataFrame:
    """Classify each day's delivery as ``present`` at the expected path, found ``elsewhere``, or ``missing``."""
    files = lines.groupBy("file_path").agg(
        count("*").alias("lines"), file_date("file_path").alias("log_date")
    )
    calendar = window.calendar(lines.sparkSession).withColumn("is_due", lit(True))
    expected_path = concat(date_format("log_date", "yyyyMMdd"), lit(".json"))
    expected_path_lines = sum_or_zero(
        when(col("file_path") == expected_path, col("lines"))
    )
    other_path_lines = sum_or_zero(
        when(col("file_path") != expected_path, col("lines"))
    )
    grouped_by_date = files.unionByName(calendar, allowMissingColumns=True).groupBy(
        "log_date"
    )
    deliveries = grouped_by_date.agg(
        expected_path.alias("expected_path"),
        expected_path_lines.alias("lines_in_place"),
        other_path_lines.alias("lines_elsewhere"),
        when(expected_path_lines > 0, "present")
        .when(other_path_lines > 0, "elsewhere")
        .otherwise("missing")
        .alias("delivery"),
        bool_or("is_due").alias("is_due"),
    )
    # A filter on the date itself would be pushed down, parsing the path once per line instead of once per file.
    return deliveries.filter("is_due").drop("is_due")


def field_drift(lines: Lines) -> DataFrame:
    """Report each top-level and ``_source`` key's line count, first and last date, and presence in the schema."""
    objects = lines.select(
        "*", explode(parse_json_object("raw_line", "map<string, string>")).alias("top")
    )
    source = from_json("raw_line", "_source map<string, string>")["_source"]
    # Nearly all lines in a file have the same keys, so pre-aggregate by key set before exploding.
    key_set_counts = objects.groupBy(
        "file_path", map_keys("top").alias("outer"), map_keys(source).alias("inner")
    ).count()
    nested_keys = transform(
        coalesce("inner", array()), lambda key: concat(lit("_source."), key)
    )
    fields = key_set_counts.withColumn(
        "field_name", explode(array_union("outer", nested_keys))
    )

    schema = StructType.fromDDL(LOG_SCHEMA)
    schema_fields = schema.names + [
        f"_source.{name}" for name in schema["_source"].dataType.names
    ]
    return fields.groupBy("field_name").agg(
        F.sum("count").alias("line_count"),
        F.min(file_date("file_path")).alias("first_date"),
        F.max(file_date("file_path")).alias("last_date"),
        col("field_name").isin(schema_fields).alias("in_schema"),
    )
