"""Column helpers for identifiers, sums and literals."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    greatest,
    length,
    lit,
    translate,
)

# Placeholders that a set-top box reports when its MAC address is unknown.
_UNSET_MACS = ("", "000000000000")

_DAY_SECONDS = 24 * 3600


def is_valid_contract() -> Column:
    """Check that ``contract`` is not a placeholder. Unassigned devices send at most one character, such as ``0``."""
    return length("contract") > 1


def normalize_mac(mac_col: str = "mac", keep_separators: bool = False) -> Column:
    """Uppercase the ASCII letters in a MAC address and, by default, remove ``:`` and ``-`` separators."""
    return translate(
        mac_col, ascii_lowercase + ("" if keep_separators else ":-"), ascii_uppercase
    )


def is_valid_mac(mac_col: str = "mac") -> Column:
    """Check that a MAC address returned by ``normalize_mac`` is not a placeholder."""
    return ~col(mac_col).isin(*_UNSET_MACS)


def non_negative_seconds() -> Column:
    """Return the watch time, replacing null and negative durations with 0."""
    return greatest("total_duration", lit(0))


def is_invalid_duration() -> Column:
    """Return whether the duration is negative or exceeds one day, which indicates a faulty device."""
    return ~col("total_duration").between(0, _DAY_SECONDS)


def sum_or_zero(column: Column | str) -> Column:
    """Return a sum aggregate that defaults to 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def row_sum(columns: Iterable[Column | str]) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    return reduce(add, [coalesce(column, lit(0)) for column in columns])


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array from a single JSON literal, since ``F.lit`` creates one expression per element."""
    json_text = json.dumps([None if value is None else str(value) for value in values])
    return from_json(lit(json_text), "array<string>").cast(f"array<{element_type}>")
