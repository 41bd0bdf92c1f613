"""Merge-on-read tables for workloads that update a few keys at a time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from viewmart.operators.key_filter import KeyBloomFilter
from viewmart.operators.skew import Lookup
from viewmart.sources.table import Batch, Table
from viewmart.workspace import materialize, new_work_folder


class KeyedTable:
    """A ``base`` table plus a change log at ``<path>.changes`` that holds the new rows of updated keys.

    A write appends only the changed rows, regardless of table size. ``read`` returns the latest rows for each
    key. ``fold`` compacts the change log into the base table, making the changes visible to other tools. The
    initial write to an empty table goes directly to the base table.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.base = Table(spark, path)
        self.changes = Table(spark, f"{self.base.path}.changes")

    def read(self, key_filter: KeyBloomFilter | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the keys in ``key_filter``."""
        apply_filter = key_filter.matching if key_filter else lambda df: df
        base = apply_filter(self.base.read())
        if not self._revisions():
            return base
        changes = apply_filter(self.changes.read())
        latest_revisions = changes.groupBy("change_key").agg(
            F.max("revision").alias("_last")
        )
        revision_lookup = Lookup(materialize(latest_revisions), ["change_key"])
        key = struct(*changes.schema["change_key"].dataType.names)
        unchanged = revision_lookup.join(
            base.withColumn("change_key", key), "left_anti"
        )
        changed = revision_lookup.join(changes.filter("is_row")).filter(
            col("revision") == col("_last")
        )
        return unchanged.select(*base.columns).union(changed.select(*base.columns))

    def replace_keys(
        self, keys: DataFrame, df: DataFrame, batch: Batch | None = None
    ) -> None:
        """Replace the rows for ``keys`` with ``df``, matching on ``keys.columns``. Keys not in ``df`` are deleted."""
        changes = df.withColumn("is_row", lit(True))
        changes = changes.unionByName(
            keys.distinct().withColumn("is_row", lit(False)), allowMissingColumns=True
        )
        self._append(changes, keys.columns, batch)

    def upsert(
        self, df: DataFrame, key_columns: Sequence[str], batch: Batch | None = None
    ) -> None:
        """Insert the rows of ``df``, replacing all existing rows with the same keys."""
        self._append(df.withColumn("is_row", lit(True)), key_columns, batch)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows."""
        self.fold()
        self.base.save(df, "overwrite")

    def fold(self) -> None:
        """Compact the change log into the base table. Safe to interrupt, as reapplying changes is idempotent."""
        if revisions := self._revisions():
            with self.changes.draft(self.changes.read([])) as empty_changes:
                self.base.save(self.read(), "overwrite")
                if self._revisions() == revisions:
                    self.changes.switch(empty_changes, None)

    def _append(
        self, df: DataFrame, key_columns: Sequence[str], batch: Batch | None
    ) -> None:
        if self.base.has_taken(batch):
            return
        if not self.changes.exists() and self.base.read().isEmpty():
            self.base.add(df.filter("is_row").drop("is_row"), batch)
            return
        revision = max(self._revisions(), default=0) + 1
        df = df.withColumns(
            {"change_key": struct(*key_columns), "revision": lit(revision)}
        )
        self.changes.create_if_absent(df.schema, "revision")
        self.changes.replace_partitions(df, [revision], batch)

    def _revisions(self) -> list[int]:
        return (
            sorted(map(int, self.changes.folder().files()))
            if self.changes.exists()
            else []
        )


def create_keyed_work_table(spark: SparkSession, label: str) -> KeyedTable:
    """Return a keyed table located in a directory from ``new_work_folder``."""
    return KeyedTable(spark, new_work_folder(spark, label))
