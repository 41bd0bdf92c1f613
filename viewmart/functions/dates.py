"""Date windows and helpers for extracting dates from log file paths."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    date_add,
    expr,
    lit,
    regexp_extract,
    regexp_substr,
    shiftright,
    try_to_date,
    when,
)

DAY_FORMAT = "%Y%m%d"
DAY_FILE = "{d}.json"

_EPOCH = date(1970, 1, 1)
# Spark date pattern fields mapped to strftime directives. Longer fields must precede their prefixes.
_PATTERN_FIELDS = {
    "yyyy": "%Y",
    "yy": "%y",
    "MMMM": "%B",
    "MMM": "%b",
    "MM": "%m",
    "dd": "%d",
    "DDD": "%j",
}


def parse_day(text: str, day_format: str = DAY_FORMAT) -> date:
    """Parse a date, raising ``ValueError`` unless it matches ``day_format`` exactly."""
    day = datetime.strptime(text, day_format).date()
    if day.strftime(day_format) != text:
        raise ValueError(f"{text!r} is not written as {day_format}")
    return day


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self):
        if not (isinstance(self.start, date) and isinstance(self.end, date)):
            raise TypeError("A window takes two dates; use DateWindow.parse for text")
        if self.start > self.end:
            raise ValueError(
                f"The window starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str, day_format: str = DAY_FORMAT) -> "DateWindow":
        """Create a window from start and end date strings."""
        return cls(parse_day(start, day_format), parse_day(end, day_format))

    @classmethod
    def ending(cls, end: date, num_days: int) -> "DateWindow":
        """Create a window of ``num_days`` days ending on ``end``."""
        return cls(end - timedelta(num_days - 1), end)

    def __len__(self) -> int:
        return (self.end - self.start).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.start + timedelta(offset) for offset in range(len(self)))

    def __contains__(self, day: date | None) -> bool:
        return day is not None and self.start <= day <= self.end

    @property
    def day_after(self) -> date:
        return self.end + timedelta(1)

    def contains(self, column: str = "log_date") -> Column:
        """Return whether a date column falls within the window."""
        return col(column).between(self.start, self.end)

    def calendar(self, spark: SparkSession, column: str = "log_date") -> DataFrame:
        """Build a date spine with one row per day in the window."""
        offsets_df = spark.range(len(self), numPartitions=1)
        return offsets_df.select(
            date_add(lit(self.start), col("id").cast("int")).alias(column)
        )


def get_date_span(df: DataFrame, column: str = "log_date") -> DateWindow:
    """Return the window from a column's minimum to maximum date, or a one-day placeholder if it has no dates."""
    [(min_date, max_date)] = df.agg(F.min(column), F.max(column)).collect()
    return DateWindow(min_date, max_date) if min_date else DateWindow(_EPOCH, _EPOCH)


def day_file_name(day: date, name_format: str = DAY_FILE) -> str:
    """Format a daily log file name. ``{d}`` expands to yyyyMMdd; a custom pattern looks like ``{d:yyyy-MM-dd}``."""

    def format_placeholder(placeholder: re.Match) -> str:
        pattern = placeholder[1] or "yyyyMMdd"
        strftime_format = re.sub(
            "|".join(_PATTERN_FIELDS), lambda match: _PATTERN_FIELDS[match[0]], pattern
        )
        if re.search(r"(?<!%)[A-Za-z]", strftime_format):
            raise ValueError(
                f"A date pattern is made of {', '.join(_PATTERN_FIELDS)}, unlike {pattern!r}"
            )
        return day.strftime(strftime_format)

    file_name, placeholder_count = re.subn(
        r"\{d(?::([^}]+))?\}", format_placeholder, name_format
    )
    if not placeholder_count:
        raise ValueError(f"The name format {name_format!r} has no {{d}} for the day")
    return file_name


def parse_path_date(path: str) -> date | None:
    """Parse the date from a single path. This is the Python equivalent of ``file_date``."""
    match = re.search("[0-9]{8}", path)
    try:
        return date.fromisoformat(match[0]) if match else None
    except ValueError:
        return None


def date_digits(path: Column | str) -> Column:
    """Extract the first eight consecutive digits from a path, or null if there is no match."""
    return regexp_substr(path, lit("[0-9]{8}"))


def file_date(path: Column | str) -> Column:
    """Parse the ``date_digits`` match as yyyyMMdd. Return null if missing or invalid, including year 0000."""
    return try_to_date(regexp_extract(path, "0000[0-9]{4}|([0-9]{8})", 1), "yyyyMMdd")


def date_literal(day: date) -> Column:
    """Build a literal for a date from source data. ``F.lit`` fails on years before 1000, which unset clocks report."""
    return lit(day.isoformat()).cast("date")


def start_of_day(day: date | None) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``, or null for ``None``."""
    return lit(day).cast("timestamp_ntz")


def ceil_to_date(timestamp: Column) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly midnight keeps its date."""
    return date_add((timestamp - expr("INTERVAL 1 MICROSECOND")).cast("date"), 1)


def day_bitmask(offset: Column) -> Column:
    """Return a 64-bit mask with only bit ``offset`` modulo 64 set."""
    return call_function("shiftleft", lit(1).cast("bigint"), offset.bitwiseAND(63))


def count_distinct_days(offset: Column, num_days: int) -> Column:
    """Return an aggregate for the exact count of distinct day offsets from 0 to ``num_days - 1``.

    Bitmasks allow partial aggregation before the shuffle, like a sum. ``count_distinct`` would
    require an extra shuffle with one row per key and day.
    """
    bitmasks = [
        bit_or(
            when(shiftright(offset, 6) == mask_index, day_bitmask(offset)).otherwise(0)
        )
        for mask_index in range((num_days + 63) // 64)
    ]
    return reduce(add, map(bit_count, bitmasks)).cast("bigint")
