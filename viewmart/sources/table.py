"""Tables stored as plain Parquet directories, with staged commits and crash recovery.

Any tool can read a table by its path. However, Spark's overwrite cannot read the directory it replaces, and
deletes old files before the new ones are complete. Changes are therefore first *staged* under ``<table>.work``
and recorded there as pending. Spark then overwrites each replaced partition, or the whole table, with only its
smallest staged file, and the remaining staged files are moved into place.
Both steps are idempotent, so the next process to open the table completes an interrupted commit.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from threading import RLock
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from viewmart.sources.folders import ParquetFolder, empty_frame
from viewmart.sources.storage import Storage, literal

SAVE_MODES = ("append", "error", "ignore", "overwrite")

_STATE_FILE = "state.json"
_NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table while an overwrite was being staged. Retry the job."""


class Batch(NamedTuple):
    """A unit of input from a ``source``, such as a micro-batch. ``mark`` is any JSON value that identifies it.

    A table commits each source's latest mark together with the data, so replaying that batch is a no-op.
    """

    source: str
    mark: Any


class StagedWrite(NamedTuple):
    """Uncommitted data files, and the table's change ID from before they were staged."""

    folder: ParquetFolder
    after_change: str | None


class Table:
    """A Parquet table at ``path``, which need not exist yet. Threads may share it to write different partitions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._storage = Storage(spark, path)
        self.path = self._storage.folder
        self._work = Storage(spark, f"{self.path}.work")
        self._writer = uuid4().hex
        self._turn = RLock()
        self._holds_lock = False

    def exists(self) -> bool:
        return self._stored() is not None

    def folder(self) -> ParquetFolder:
        """Return the ``ParquetFolder`` describing the table's files, schema and partition column."""
        if (folder := self._stored()) is None:
            raise FileNotFoundError(f"No stored table at {self.path}")
        return folder

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the given partitions, or all by default. The DataFrame is valid until they are overwritten."""
        return self.folder().rows(partitions)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct values of this table's partition column in ``df``."""
        return [
            partition
            for (partition,) in df.select(self.folder().partition())
            .distinct()
            .collect()
        ]

    def last_mark(self, source: str) -> Any:
        """Return the mark of the last ``Batch`` committed from ``source``, or ``None``."""
        return self._state()["marks"].get(source)

    def has_taken(self, batch: Batch | None) -> bool:
        return batch is not None and self.last_mark(batch.source) == batch.mark

    def abandoned_drafts(self) -> list[str]:
        """List staging directories orphaned by killed runs. These must be removed manually."""
        self._state()
        return [
            self._work.path(name)
            for name in self._work.names()
            if name.startswith("viewmart-")
        ]

    def create_if_absent(
        self, schema: StructType | str, partition_by: str | None = None
    ) -> None:
        """Create an empty table if none exists."""
        if not self.exists():
            self.save(empty_frame(self.spark, schema), "ignore", partition_by)

    def save(
        self,
        df: DataFrame,
        mode: str = "append",
        partition_by: str | None = None,
        **options,
    ) -> None:
        """Write ``df`` with the given Spark save mode, passing ``options`` to the writer.

        ``partition_by`` applies on create or overwrite; if omitted, the existing partitioning is kept.
        """
        if mode not in SAVE_MODES:
            raise ValueError(
                f"Unknown save mode {mode!r}; use one of {', '.join(SAVE_MODES)}"
            )
        with self._exclusive():
            if (target := self._stored()) is None:
                self._create(df, partition_by, options)
            elif mode == "overwrite":
                template = replace(
                    target,
                    schema=df.schema,
                    partition_by=partition_by or target.partition_by,
                )
                with self._draft([df], template, options) as staged:
                    self.switch(staged, None)
            else:
                target.write(df, mode, **options)
                self._record(
                    self._state()
                    | ({"change": self._new_change()} if mode == "append" else {})
                )

    def add(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` in an all-or-nothing commit, unless ``batch`` has already been committed."""
        self.replace_partitions(df, [], batch)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable, batch: Batch | None = None
    ) -> None:
        """Truncate ``partitions`` and append ``df`` in one commit. ``df`` may include rows for other partitions."""
        if not self.has_taken(batch):
            with self.draft(df) as staged:
                self.switch(staged, partitions, batch)

    @contextmanager
    def draft(self, df: DataFrame) -> Iterator[StagedWrite]:
        """Stage ``df`` outside the table. Within the block it can be inspected and committed with ``switch``."""
        with self._draft([df], self.folder(), {}) as staged:
            yield staged

    def switch(
        self,
        staged: StagedWrite,
        partitions: Iterable | None,
        batch: Batch | None = None,
    ) -> None:
        """Commit a staged write, replacing the given partitions, or the whole table if ``partitions`` is ``None``."""
        overwrite_dirs = (
            {""}
            if partitions is None
            else set(map(staged.folder.subfolder, partitions))
        )
        with self._exclusive():
            state = self._state()
            if self.has_taken(batch):
                return
            if (
                overwrite_dirs
                and state["change"] != staged.after_change
                and not state["change"].startswith(self._writer)
            ):
                raise ConcurrentWriteError(self.path)
            marks = state["marks"] | ({batch.source: batch.mark} if batch else {})
            pending = {
                "draft": _basename(staged.folder.path),
                "emptied": sorted(filter(self._storage.exists, overwrite_dirs)),
            }
            self._record(
                _get_schema_metadata(staged.folder)
                | {"change": self._new_change(), "marks": marks, "pending": pending}
            )
            self._finish_pending()

    def rearrange(
        self,
        partitions: Iterable,
        plan_rewrite: Callable[[ParquetFolder], Sequence[DataFrame]],
    ) -> None:
        """Rewrite partitions from the DataFrames returned by ``plan_rewrite``, with one file per task.

        The rows must stay the same, so a partitioned table needs no staging: Spark overwrites each DataFrame's
        partitions once its write completes. In that case, no two DataFrames may have rows for the same partition.
        """
        with self._exclusive():
            target = self.folder()
            if target.partition_by:
                for df in plan_rewrite(target):
                    target.write(df, "overwrite", partitionOverwriteMode="dynamic")
            else:
                with self._draft(plan_rewrite(target), target, {}) as staged:
                    self.switch(staged, partitions)

    def _create(self, df: DataFrame, partition_by: str | None, options: dict) -> None:
        if unexpected_entries := set(self._storage.names()) - {"_temporary"}:
            raise FileExistsError(
                f"{self.path} holds {sorted(unexpected_entries)} and is no table"
            )
        folder = ParquetFolder(self.spark, self.path, df.schema, partition_by)
        folder.check(df)
        self._record(
            _get_schema_metadata(folder) | {"change": self._new_change(), "marks": {}}
        )
        # Overwrite to clear anything a killed earlier attempt left in Spark's _temporary directory.
        folder.write(df, "overwrite", **options)

    @contextmanager
    def _draft(
        self, dfs: Sequence[DataFrame], template: ParquetFolder, options: dict
    ) -> Iterator[StagedWrite]:
        def is_pending(path: str) -> bool:
            with self._turn:
                return self._recorded().get("pending", {}).get("draft") == _basename(
                    path
                )

        base_change_id = self._state()["change"]
        with self._work.temporary_folder(is_pending) as path:
            staging = replace(template, path=path)
            for df in dfs:
                staging.write(df, "append", **options)
            yield StagedWrite(staging, base_change_id)

    def _finish_pending(self) -> None:
        state = self._recorded()
        if (pending := state.pop("pending", None)) is None:
            return
        target = self._folder_in(state)
        staging = replace(target, path=self._work.path(pending["draft"]))
        staged_files = {
            staging.subfolder(partition): files
            for partition, files in staging.files().items()
        }
        sizes = {
            name: size
            for files in staged_files.values()
            for name, size in files.items()
        }
        overwrite_dirs = set(pending["emptied"])
        if "" in overwrite_dirs:
            if "copied" not in pending:
                pending["copied"] = sorted(sizes, key=sizes.get)[:1]
                smallest_file_df = _with_one_task_per_file(staging).scan(
                    pending["copied"]
                )
                target.write(
                    smallest_file_df,
                    "overwrite",
                    partitionOverwriteMode="static",
                    **_NO_SUCCESS_MARKER_OPTIONS,
                )
                self._record(state | {"pending": pending})
            for name in sizes.keys() - pending["copied"]:
                staging.storage.move(name, self._storage)
            self._storage.write("_SUCCESS", b"")
        else:
            if "copied" not in pending and (
                dirs_with_data := overwrite_dirs & staged_files.keys()
            ):
                pending["copied"] = sorted(
                    min(staged_files[subdir], key=sizes.get)
                    for subdir in dirs_with_data
                )
                target.write(
                    staging.scan(pending["copied"]),
                    "overwrite",
                    partitionOverwriteMode="dynamic",
                )
                # Checkpoint before moving files, because retrying the overwrite would delete any already moved.
                self._record(state | {"pending": pending})
            for subdir in overwrite_dirs - staged_files.keys():
                empty_df = staging.scan([]).drop(target.partition_by)
                ParquetFolder(
                    self.spark, self._storage.path(subdir), empty_df.schema
                ).write(empty_df, "overwrite")
            for name in sizes.keys() - pending.get("copied", []):
                staging.storage.move(name, self._storage)
        self._record(state)

    def _stored(self) -> ParquetFolder | None:
        """Return the table's ``ParquetFolder``, if any, inferring schema and partitioning if another tool wrote it."""
        state = self._state()
        if not (
            self._storage.exists("_SUCCESS")
            or any(name[0] not in "_." for name in self._storage.names())
        ):
            return None
        if "schema" in state:
            return self._folder_in(state)
        partition_by = next(
            (name.partition("=")[0] for name in self._storage.names() if "=" in name),
            None,
        )
        return ParquetFolder(
            self.spark,
            self.path,
            self.spark.read.parquet(literal(self.path)).schema,
            partition_by,
        )

    def _folder_in(self, state: dict) -> ParquetFolder:
        return ParquetFolder(
            self.spark,
            self.path,
            StructType.fromJson(state["schema"]),
            state["partition_by"],
        )

    def _state(self) -> dict:
        """Return the table's persisted state after completing any pending commit."""
        with self._turn:
            while "pending" in (state := self._recorded()):
                with self._exclusive():
                    self._finish_pending()
            return state

    def _recorded(self) -> dict:
        return {"change": None, "marks": {}} | json.loads(
            self._work.read_text(_STATE_FILE) or "{}"
        )

    def _record(self, state: dict) -> None:
        self._work.write(_STATE_FILE, json.dumps(state).encode())

    def _new_change(self) -> str:
        return f"{self._writer}-{uuid4().hex}"

    @contextmanager
    def _exclusive(self) -> Iterator[None]:
        """Hold a reentrant lock that blocks writes from other threads and processes."""
        with self._turn:
            if self._holds_lock:
                yield
                return
            with self._work.lock("lock"):
                self._holds_lock = True
                try:
                    yield
                finally:
                    self._holds_lock = False


def _get_schema_metadata(folder: ParquetFolder) -> dict:
    """Return metadata that paths lack: the partition column's position and type, and an empty table's schema."""
    return {"schema": folder.schema.jsonValue(), "partition_by": folder.partition_by}


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _with_one_task_per_file(folder: ParquetFolder) -> ParquetFolder:
    """Return ``folder`` in a session that reads one file per task, so copying preserves file boundaries."""
    return folder.with_settings(
        {
            f"spark.sql.files.{key}": "64g"
            for key in ("maxPartitionBytes", "openCostInBytes")
        }
    )
