"""Store intermediate results on shared storage so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from io import BytesIO
from pathlib import Path
from threading import RLock
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from viewmart.sources.storage import Storage
from viewmart.sources.table import Table

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[tuple[str, str], str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)
_shipped_app_ids: set[str] = set()
_init_lock = RLock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewmart-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under this run's folder on shared storage, which is deleted when the run ends."""
    return f"{_block_folder.get() or _get_run_folder(spark)}/{label}-{uuid4().hex}"


def create_work_table(spark: SparkSession, label: str) -> Table:
    """Return a temporary table at a path from ``new_work_folder``."""
    return Table(spark, new_work_folder(spark, label))


@contextmanager
def short_lived_work(spark: SparkSession) -> Iterator[None]:
    """Delete work folders created in this context on exit, so that they do not accumulate in long-running jobs."""
    with Storage(spark, _get_run_folder(spark)).temporary_folder() as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new work folder and read it back, so that it is computed only once.

    This truncates the lineage. Parquet is used instead of ``checkpoint()`` so that later steps can prune
    columns, count rows from metadata, and plan joins with accurate size statistics.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize a shuffle-heavy DataFrame, and have Spark delete its shuffle files as soon as it is written.

    They would otherwise fill the executors' disks until garbage collection triggers their cleanup.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    if previous_value == "true":
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python tasks can import it where it is not installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _init_lock:
        # If the package is not a directory, it was loaded from an archive that spark-submit already distributed.
        if sc.applicationId not in _shipped_app_ids and package_dir.is_dir():
            storage = Storage(spark, _get_run_folder(spark))
            storage.write("viewmart.zip", _zip_package(package_dir))
            sc.addPyFile(storage.path("viewmart.zip"))
            _shipped_app_ids.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def _get_run_folder(spark: SparkSession) -> str:
    with _init_lock:
        shared_folder = get_shared_folder(spark)
        run_key = (spark.sparkContext.applicationId, shared_folder)
        if run_key not in _run_folders:
            _run_folders[run_key] = Storage(spark, shared_folder).folder_until_exit()
        return _run_folders[run_key]
