"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop configuration, so local, ``hdfs://`` and ``s3a://`` paths all work
and endpoints and credentials stay in the deployment configuration.
"""

import re
import time
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from threading import Event, Thread
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# A lock not renewed within this period is stale, and its holder is presumed dead.
LEASE_SECONDS = 60


class Storage:
    """A directory on any Hadoop-compatible file system. File names are relative to this directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(folder)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(root)
        self.folder: str = self._root.toString().rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def uri_prefix(self) -> str:
        """Return the directory's percent-encoded authority and path, as they appear in its file URIs."""
        uri = self._root.toUri()
        return f"{uri.getRawAuthority() or ''}{uri.getRawPath().rstrip('/')}/"

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._hadoop_path(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names of the directory or a subdirectory, or an empty list if it does not exist."""
        statuses = (
            self._fs.listStatus(self._hadoop_path(subdir))
            if self.exists(subdir)
            else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def files(
        self, pattern: str = "", skip: re.Pattern | None = None
    ) -> dict[str, int]:
        """Recursively list file names and sizes for the paths matching a glob pattern.

        Files and directories whose base name matches ``skip`` are excluded.
        """
        file_sizes = {}
        stack = list(
            self._fs.globStatus(self._new_path(f"{literal(self.folder)}/{pattern}"))
            or []
        )
        while stack:
            status = stack.pop()
            path = status.getPath()
            name = path.toString()[len(self.folder) + 1 :]
            if skip and skip.fullmatch(name.rpartition("/")[2]):
                continue
            if status.isDirectory():
                stack += self._fs.listStatus(path)
            else:
                file_sizes[name] = status.getLen()
        return dict(sorted(file_sizes.items()))

    def read_text(self, name: str) -> str | None:
        """Read a small UTF-8 file, or return ``None`` if it does not exist."""
        if not self.exists(name):
            return None
        with closing(self._unchecked.open(self._hadoop_path(name))) as stream:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")

    def write(self, name: str, content: bytes) -> None:
        """Atomically create or overwrite a small file."""
        with self._output(name) as stream:
            stream.write(content)

    def copy(self, name: str, target: "Storage", new_name: str) -> None:
        """Atomically copy a file to ``target``, streaming its content."""
        with closing(
            self._unchecked.open(self._hadoop_path(name))
        ) as source, target._output(new_name) as stream:
            self._jvm.org.apache.commons.io.IOUtils.copyLarge(source, stream)

    def move(self, name: str, target: "Storage") -> None:
        """Move a file to the same relative path under ``target``, which must be on the same file system."""
        path = target._hadoop_path(name)
        if not self._fs.exists(path.getParent()):
            self._fs.mkdirs(path.getParent())
        if not self._fs.rename(self._hadoop_path(name), path):
            raise OSError(f"Cannot move {self.path(name)} to {target.folder}")

    def folder_until_exit(self) -> str:
        """Create a temporary subdirectory that is deleted recursively when the application exits."""
        temp_dir = self._new_subfolder()
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    @contextmanager
    def temporary_folder(
        self, should_keep: Callable[[str], bool] = lambda _: False
    ) -> Iterator[str]:
        """Yield a temporary subdirectory, then delete it recursively unless ``should_keep`` returns true for it."""
        temp_dir = self._new_subfolder()
        try:
            yield temp_dir.toString()
        finally:
            if not should_keep(temp_dir.toString()):
                self._fs.delete(temp_dir, True)

    @contextmanager
    def lock(self, name: str) -> Iterator[None]:
        """Hold the lock file ``name`` for the block, first waiting until it is free or its lease has expired."""
        path, released = self._hadoop_path(name), Event()
        while not self._try_lock(path):
            time.sleep(LEASE_SECONDS / 100)

        def renew_lease() -> None:
            while not released.wait(LEASE_SECONDS / 4):
                self._unchecked.create(path, True).close()

        heartbeat_thread = Thread(target=renew_lease, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            released.set()
            heartbeat_thread.join()
            self._fs.delete(path, False)

    def _try_lock(self, path) -> bool:
        lock_statuses = self._fs.globStatus(self._new_path(literal(path.toString())))
        if (
            lock_statuses
            and time.time() - lock_statuses[0].getModificationTime() / 1000
            < LEASE_SECONDS
        ):
            return False
        try:
            self._unchecked.create(path, bool(lock_statuses)).close()
        except Py4JJavaError as error:
            if "Already" not in error.java_exception.toString():
                raise
            return False
        return True

    @contextmanager
    def _output(self, name: str) -> Iterator:
        target = self._hadoop_path(name)
        temp_path = self._hadoop_path(f".{uuid4().hex}")
        with closing(self._unchecked.create(temp_path, False)) as stream:
            yield stream
        if not self._fs.exists(target.getParent()):
            self._fs.mkdirs(target.getParent())
        # A local rename overwrites its target. Other file systems need the explicit OVERWRITE option.
        if not self._unchecked.rename(temp_path, target):
            hadoop = self._jvm.org.apache.hadoop.fs
            options = self._gateway.new_array(hadoop.Options.Rename, 1)
            options[0] = hadoop.Options.Rename.OVERWRITE
            hadoop.FileContext.getFileContext(
                target.toUri(), self._fs.getConf()
            ).rename(temp_path, target, options)

    @property
    def _unchecked(self):
        """The file system, bypassing local checksum files because they fail on names containing a colon."""
        return self._fs.getRaw() if self.folder.startswith("file:") else self._fs

    def _new_subfolder(self):
        subdir = self._hadoop_path(f"viewmart-{uuid4().hex}")
        self._fs.mkdirs(subdir)
        return subdir

    def _hadoop_path(self, name: str):
        return self._new_path(self.path(name))


def literal(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
