"""Strict parsing of JSON text, in the JVM."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    format_string,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

# The letter that ``with_marked_strings`` puts at the start of every string.
STRING_MARKER = "s"

_REST_OF_STRING = r'(?:[^"\\]++|\\.)*+"?'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def is_blank(text: str) -> Column:
    """Whether a column's text is empty or holds only spaces and tabs."""
    return ~col(text).rlike(r"[^ \t]")


def parse_json_object(text: Column | str, object_type: str) -> Column:
    """``text`` as an array of one struct or map, or null unless it is exactly one object of that type.

    Explode the array to get at the object. Catalyst does not push filters through a generator, so the
    text is then parsed once, however many conditions and columns use it.

    ``from_json`` alone stops at the first closing brace and ignores what follows. So the text is parsed
    inside an envelope that ends with the text's own hash: the parser arrives there without an error only
    if the text is well formed to its end.
    """
    seal = xxhash64(text)
    envelope = concat(
        lit('{"items":['), text, lit('],"seal":'), seal.cast("string"), lit("}")
    )
    parsed = from_json(
        envelope,
        f"items array<{object_type}>, seal bigint, error string",
        _STRICT_JSON_OPTIONS,
    )

    def only_item(result: Column) -> Column:
        items = result["items"]
        is_whole = result["error"].isNull() & (result["seal"] == seal)
        return when(is_whole & (size(items) == 1) & get(items, 0).isNotNull(), items)

    return _evaluate_once(parsed, only_item)


def parse_json_record(text: str, struct_type: str) -> Column:
    """Like ``parsed_object``, but of a repeated key only the last value has to be of the right type.

    ``from_json`` gives up at a wrong value even if a later one replaces it. So a text that does not fit, and only
    such a text, is written anew with the last value of each field and parsed again.
    """
    marked = _evaluate_once(
        mark_json_strings(text),
        lambda value: _deduplicate_json_keys(value, StructType.fromDDL(struct_type)),
    )
    rewritten = regexp_replace(marked, f'"{STRING_MARKER}({_REST_OF_STRING})', '"$1')
    second_try = _evaluate_once(
        rewritten, lambda value: parse_json_object(value, struct_type)
    )
    return coalesce(parse_json_object(text, struct_type), second_try)


def mark_json_strings(text: str) -> Column:
    """JSON text with a letter put at the start of every string, keys included.

    Parsed as text, ``"5"`` and ``5`` are then still told apart. A variant would do so too, but refuses any value
    that holds a repeated key.
    """
    return regexp_replace(text, f'"({_REST_OF_STRING})', f'"{STRING_MARKER}$1')


def is_json_object(text: str) -> Column:
    """Whether a column's text is exactly one JSON object, whatever it holds."""
    return parse_json_object(text, "map<string, string>").isNotNull()


def _deduplicate_json_keys(value: Column, kind: DataType) -> Column:
    """JSON for a value that was read as text from marked JSON. An object keeps each field of ``kind`` once."""

    def each_field(found: Column) -> Column:
        layout = ",".join(
            json.dumps(STRING_MARKER + name).replace("%", "%%") + ":%s"
            for name in kind.names
        )
        values = [
            _deduplicate_json_keys(found[STRING_MARKER + field.name], field.dataType)
            for field in kind
        ]
        return format_string(f"{{{layout}}}", *values)

    quoted = regexp_replace(to_json(array(value)), r"\A\[|\]\z", "")
    forms = [when(value.startswith(STRING_MARKER), quoted)]
    if isinstance(kind, StructType):
        as_texts = ", ".join(
            f"`{STRING_MARKER}{name.replace('`', '``')}`: string" for name in kind.names
        )
        forms.append(
            get(
                transform(parse_json_object(value, f"struct<{as_texts}>"), each_field),
                0,
            )
        )
    return coalesce(*forms, value, lit("null"))


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return get(transform(array(value), use), 0)
