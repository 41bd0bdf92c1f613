"""Operators for Type 2 slowly changing dimensions (SCD2), which store one row per version of a key."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    date_sub,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from viewmart.functions.dates import DateWindow, date_literal, ceil_to_date
from viewmart.operators.ordering import KeyedWindow, max_row_per_key
from viewmart.operators.skew import lookup_join, tiled_join
from viewmart.workspace import materialize


@dataclass(frozen=True)
class Dimension:
    """Column names of an SCD2 table. A version is valid from ``effective_time`` to ``end_time`` (exclusive)."""

    key: str
    attributes: Sequence[str]
    is_current: str = "is_current"
    effective_time: str = "effective_time"
    end_time: str = "end_time"

    @property
    def columns(self) -> list[str]:
        return [
            self.key,
            *self.attributes,
            self.is_current,
            self.effective_time,
            self.end_time,
        ]

    @property
    def update_columns(self) -> list[str]:
        return [self.key, *self.attributes, self.effective_time]

    @property
    def precedence(self) -> list[str]:
        """Sort columns for deduplication: prefer the latest effective time, then the greatest attribute values."""
        return [self.effective_time, *self.attributes]

    def check(self, history: DataFrame, updates: DataFrame) -> None:
        """Raise ``ValueError`` for missing or extra columns, ``TypeError`` for invalid time or mismatched types."""
        self._check_side("history", history, self.columns)
        self._check_side("updates", updates, self.update_columns)
        history_types = dict(history.dtypes)
        if mismatched := [
            name
            for name, data_type in updates.dtypes
            if data_type != history_types[name]
        ]:
            raise TypeError(f"History and updates differ in the types of {mismatched}")

    def _check_side(self, label: str, df: DataFrame, expected: Sequence[str]) -> None:
        if sorted(df.columns) != sorted(expected):
            raise ValueError(
                f"The {label} must have exactly the columns {expected}, not {df.columns}"
            )
        for name, data_type in df.dtypes:
            if name in (self.effective_time, self.end_time) and data_type not in (
                "timestamp",
                "timestamp_ntz",
            ):
                raise TypeError(
                    f"{name} of the {label} must be a timestamp, not {data_type}"
                )


def get_current_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one current row per key, even if several are flagged as current."""
    return max_row_per_key(
        history.filter(col(dimension.is_current)), [dimension.key], dimension.precedence
    )


def get_versions_as_of(
    history: DataFrame, dimension: Dimension, as_of: Column
) -> DataFrame:
    """Return each key's version in effect at ``as_of``, choosing the latest if versions overlap."""
    start = col(dimension.effective_time)
    end = col(dimension.end_time)
    effective_versions = history.filter(
        (start <= as_of) & (end.isNull() | (end > as_of))
    )
    return max_row_per_key(effective_versions, [dimension.key], dimension.precedence)


def is_valid_update(dimension: Dimension) -> Column:
    """Return whether an update has a non-null key and effective time."""
    return col(dimension.key).isNotNull() & col(dimension.effective_time).isNotNull()


def get_latest_updates(updates: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest valid update for each key."""
    return max_row_per_key(
        updates.filter(is_valid_update(dimension)),
        [dimension.key],
        dimension.precedence,
    )


def upsert(
    history: DataFrame,
    latest_updates: DataFrame,
    dimension: Dimension,
    reopen_unchanged: bool = False,
) -> DataFrame:
    """Merge the output of ``get_latest_updates`` into the history.

    Current rows whose attributes differ from the update's are closed at its effective time. The update opens
    a version unless a current row already has the same attributes, so the merge is idempotent. With
    ``reopen_unchanged``, a different effective time also counts as a change.

    If the updates can be broadcast, the history is not shuffled, apart from the keys that match unchanged.
    """
    dimension.check(history, latest_updates)
    key = dimension.key
    is_current = col(dimension.is_current)
    # Comparing structs makes the field comparisons null-safe.
    state = struct(
        *(dimension.precedence if reopen_unchanged else dimension.attributes)
    )

    incoming = latest_updates.select(
        key, state.alias("_offer"), col(dimension.effective_time).alias("_since")
    )
    joined = lookup_join(history, incoming, [key], "left")
    existing = _close_versions(
        joined, dimension, is_current & (state != col("_offer")), col("_since")
    )

    unchanged_keys = (
        joined.filter(is_current & (state == col("_offer"))).select(key).distinct()
    )
    inserts = latest_updates.join(unchanged_keys, key, "left_anti")
    return existing.unionByName(
        _open_versions(inserts, history, dimension).select(*dimension.columns)
    )


def close_missing_keys(
    history: DataFrame, extract: DataFrame, dimension: Dimension, closed_at: Column
) -> DataFrame:
    """Close the current rows of keys missing from ``extract``, using ``closed_at`` as the end time."""
    dimension.check(history, extract)
    extract_keys = extract.select(dimension.key, lit(True).alias("_listed")).distinct()
    joined = lookup_join(history, extract_keys, [dimension.key], "left")
    return _close_versions(
        joined,
        dimension,
        col(dimension.is_current) & col("_listed").isNull(),
        closed_at,
    )


def classify_changes(
    history: DataFrame, updates: DataFrame, dimension: Dimension
) -> DataFrame:
    """Classify each key as new, changed, unchanged or deleted in an extract, and list the changed attributes."""
    dimension.check(history, updates)
    key = dimension.key
    old = col("_old")
    new = col("_new")
    version = struct(*dimension.precedence)
    existing = history.filter(col(dimension.is_current)).select(
        key, version.alias("_old")
    )
    incoming = updates.filter(col(key).isNotNull()).select(key, version.alias("_new"))
    combined = existing.unionByName(incoming, allowMissingColumns=True)
    version_pairs = combined.groupBy(key).agg(
        F.max(old).alias("_old"), F.max(new).alias("_new")
    )

    changed_columns = concat_ws(
        ",",
        *[
            when(~old[name].eqNullSafe(new[name]), name)
            for name in dimension.attributes
        ],
    )
    kind = (
        when(old.isNull(), "new")
        .when(new.isNull(), "deleted")
        .when(changed_columns != "", "changed")
        .otherwise("unchanged")
    )
    return version_pairs.select(
        key,
        kind.alias("change_kind"),
        when(kind == "changed", changed_columns).alias("changed_columns"),
    )


def build_wide_change_set(
    history: DataFrame, updates: DataFrame, dimension: Dimension
) -> DataFrame:
    """Stage distinct ``new``, ``open`` and ``close`` rows for every update, using the wide matching rule.

    An update matches a row with the same key if the row is current or differs in an attribute that is non-null
    in both. Updates for unknown keys are ``new``, matching updates are ``open``, and matched rows are staged
    as ``close`` at the update's effective time.

    To avoid a many-to-many join of the raw rows, each side is compared only with the other's min and max:
    a value differs from some member of a set if and only if it differs from one of those. The remaining join
    yields a ``close`` row per version and distinct update time, which is the size of the output itself.
    """
    dimension.check(history, updates)
    key = dimension.key
    is_current = col("_is_current")
    min_max_aggs, diff_conditions = [], []
    for name in dimension.attributes:
        min_max_aggs += [
            F.min(name).alias(f"_least_{name}"),
            F.max(name).alias(f"_greatest_{name}"),
        ]
        diff_conditions += [
            col(name) != col(f"_least_{name}"),
            col(name) != col(f"_greatest_{name}"),
        ]
    is_match = reduce(or_, diff_conditions, is_current)
    any_current = bool_or(dimension.is_current).alias("_is_current")

    key_stats = materialize(
        history.groupBy(key)
        .agg(any_current, *min_max_aggs)
        .withColumn("_known", lit(True))
    )
    is_new = col("_known").isNull()
    to_open = lookup_join(updates, key_stats, [key], "left").filter(is_new | is_match)
    opened = _open_versions(to_open, history, dimension).withColumn(
        "change_kind", when(is_new, "new").otherwise("open")
    )

    versions = materialize(history.groupBy(*dimension.update_columns).agg(any_current))
    end_time = col(dimension.effective_time).alias(dimension.end_time)
    to_close = tiled_join(
        versions, materialize(updates.groupBy(key, end_time).agg(*min_max_aggs)), [key]
    ).filter(is_match)
    closed = to_close.withColumns(
        {"change_kind": lit("close"), dimension.is_current: lit(False)}
    )

    columns = ["change_kind", *dimension.columns]
    return closed.select(*columns).union(opened.select(*columns).distinct())


def rebuild_timeline(
    history: DataFrame, updates: DataFrame, dimension: Dimension
) -> DataFrame:
    """Rebuild the history from all existing rows and updates, without gaps or overlaps.

    Backdated updates are inserted in effective time order. On a tie, an update overrides an existing row.
    """
    dimension.check(history, updates)
    key = dimension.key
    time_column = dimension.effective_time
    existing = history.select(*dimension.update_columns, lit(False).alias("_is_update"))
    combined = existing.unionByName(updates.withColumn("_is_update", lit(True))).filter(
        is_valid_update(dimension)
    )
    observations = max_row_per_key(
        combined, [key, time_column], ["_is_update", *dimension.attributes]
    )
    versions = build_versions(
        observations, KeyedWindow(combined, [key], [time_column]), dimension
    )
    return versions.select(*dimension.columns)


def build_versions(
    observations: DataFrame, window: KeyedWindow, dimension: Dimension
) -> DataFrame:
    """Build a version from each observation that changes a key's attributes, ending when the next takes effect."""
    state = struct(*dimension.attributes)
    end_time = dimension.end_time
    with_previous = window.with_adjacent(observations, {"_before": lag(state)})
    changes = with_previous.filter(~state.eqNullSafe(col("_before"))).drop("_before")
    versions = window.with_adjacent(changes, {end_time: lead(dimension.effective_time)})
    return versions.withColumn(dimension.is_current, col(end_time).isNull())


def with_effective_days(
    history: DataFrame, dimension: Dimension, window: DateWindow
) -> DataFrame:
    """Keep rows in effect at 00:00 on any day in ``window``, and add that range as ``first_day`` and ``last_day``.

    After grouping by these two columns, the calendar bounds the row count per key regardless of how many
    versions it has, so the result is safe to join with dated facts.
    """
    first_day = greatest(
        ceil_to_date(col(dimension.effective_time)), date_literal(window.start)
    )
    last_day = least(
        date_sub(ceil_to_date(col(dimension.end_time)), 1), date_literal(window.end)
    )
    return history.withColumns({"first_day": first_day, "last_day": last_day}).filter(
        first_day <= last_day
    )


def _close_versions(
    df: DataFrame, dimension: Dimension, condition: Column, closed_at: Column
) -> DataFrame:
    end_time = closed_at.cast(df.schema[dimension.end_time].dataType)
    updated_columns = {
        dimension.is_current: when(condition, False).otherwise(
            col(dimension.is_current)
        ),
        dimension.end_time: when(condition, end_time).otherwise(
            col(dimension.end_time)
        ),
    }
    return df.withColumns(updated_columns).select(*dimension.columns)


def _open_versions(
    updates: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    null_end_time = lit(None).cast(history.schema[dimension.end_time].dataType)
    return updates.withColumns(
        {dimension.is_current: lit(True), dimension.end_time: null_end_time}
    )
