"""Order-dependent operators that avoid shuffling a whole table or a hot key into a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    get,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from viewmart.functions.values import array_literal
from viewmart.operators.skew import build_hot_key_predicate
from viewmart.workspace import materialize

# Rows per block when splitting a hot key.
BLOCK_ROWS = 10_000

# monotonically_increasing_id stores the row number in this many low bits and the partition ID above them.
_ROW_BITS = 33


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, breaking ties on the remaining columns. Nulls sort lowest.

    ``extra_aggs`` are additional aggregates computed per key. Using an aggregate instead of a window lets
    partial aggregation reduce each key to one row per task before the shuffle.
    """
    other_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    max_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_best"), *extra_aggs
    )
    output_columns = [
        name if name in keys else col("_best")[name].alias(name) for name in df.columns
    ]
    return max_df.select(*output_columns, *max_df.columns[len(keys) + 1 :])


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add a zero-based global row index sorted by ``order_by``, which should have no ties.

    The sorted data is materialized with each row's index within its partition, so range boundaries cannot
    shift on a task retry. Only the partition sizes are collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    local_index = col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        name, get(array_literal(offsets, "bigint"), partition_id) + local_index
    )


class KeyedWindow:
    """Skew-aware window for ``lag`` and ``lead`` with an offset of one. The order within a key must have no ties.

    Non-skewed keys use a regular window. Hot keys in ``source_df`` are split into overlapping blocks, each
    including one preceding and one following row.
    """

    def __init__(
        self,
        source_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[Column | str],
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._is_hot = build_hot_key_predicate(source_df, keys)

    def with_adjacent(self, df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
        """Add ``columns``, each an ``F.lag`` or ``F.lead``, to ``source_df`` or a DataFrame reduced from it."""

        def apply_window(window) -> dict[str, Column]:
            return {name: column.over(window) for name, column in columns.items()}

        per_key_columns = apply_window(
            Window.partitionBy(*self._keys).orderBy(*self._order)
        )
        if self._is_hot is None:
            return df.withColumns(per_key_columns)

        df = materialize(df)
        lag_block, own_block, lead_block = (
            expr(f"(_position + {offset}) div {BLOCK_ROWS}") for offset in (-1, 0, 1)
        )
        hot_df = (
            with_row_index(
                df.filter(self._is_hot), self._keys + self._order, "_position"
            )
            .withColumn(
                "_block",
                explode(array_distinct(array(lag_block, own_block, lead_block))),
            )
            .withColumns(
                apply_window(
                    Window.partitionBy("_block", *self._keys).orderBy("_position")
                )
            )
            .filter(col("_block") == own_block)
            .drop("_block", "_position")
        )
        return df.filter(~self._is_hot).withColumns(per_key_columns).unionByName(hot_df)
