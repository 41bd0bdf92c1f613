"""Totals for order extracts, whose ``payload`` is a JSON object mapping order numbers to amounts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_size,
    coalesce,
    explode_outer,
    forall,
    get,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    when,
)

from viewmart.functions.json_text import (
    STRING_MARKER,
    parse_json_object,
    mark_json_strings,
)

# First characters of non-numeric JSON values: marked strings, true, false, arrays and objects.
_NON_NUMERIC_PREFIXES = [STRING_MARKER, "t", "f", "[", "{"]


def compute_order_totals(batches: DataFrame) -> DataFrame:
    """Check that each batch's payload holds only numbers and nulls, and if so count and sum its amounts.

    Duplicate order numbers count once, using the last amount. Rows are processed without a shuffle.
    """
    marked = batches.withColumn("payload", mark_json_strings("payload"))
    parsed = marked.select(
        "batch_id",
        explode_outer(parse_json_object("payload", "map<string, string>")).alias(
            "orders"
        ),
    )
    entries = parsed.withColumn(
        "orders", sort_array(transform(map_entries("orders"), _parse_order_entry))
    )

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~entry["order"].eqNullSafe(get("orders", index + 1)["order"])

    orders = entries.withColumn("orders", F.filter("orders", is_last_occurrence))
    is_valid = coalesce(forall("orders", lambda entry: entry["is_amount"]), lit(False))
    amounts = when(is_valid, array_compact("orders.amount"))
    return orders.select(
        "batch_id",
        is_valid.alias("is_valid"),
        array_size(amounts).cast("bigint").alias("order_count"),
        aggregate(amounts, lit(0.0), lambda total, amount: total + amount).alias(
            "total_order_value"
        ),
    )


def _parse_order_entry(entry: Column, position: Column) -> Column:
    is_amount = ~entry["value"].substr(1, 1).isin(_NON_NUMERIC_PREFIXES)
    return struct(
        entry["key"].alias("order"),
        position.alias("position"),
        coalesce(is_amount, lit(True)).alias("is_amount"),
        entry["value"].try_cast("double").alias("amount"),
    )
