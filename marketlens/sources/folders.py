"""Path utilities for the cluster's shared file system: HDFS, an object store or a mount."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

LOG_ENTRY_PATTERN = re.compile(r"(\d+)\.json")


class Folder:
    """A folder accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._to_path(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        return self._fs.makeQualified(self._at("")).toString()

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._fs.makeQualified(self._at("")).depth()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._at(name)) if self.has(name) else []
        return sorted(entry.getPath().getName() for entry in entries)

    def bytes_in(self, name: str) -> int:
        return self._fs.getContentSummary(self._at(name)).getLength()

    def last_note(self, log_dir: str) -> tuple[int, str | None]:
        """Return the version and contents of the latest log entry in `log_dir`, or (0, None) if there is none."""
        version = max(
            (
                int(match[1])
                for match in map(LOG_ENTRY_PATTERN.fullmatch, self.names_in(log_dir))
                if match
            ),
            default=0,
        )
        return version, (
            self.read_text(_log_entry_path(log_dir, version)) if version else None
        )

    def has_note(self, log_dir: str, version: int) -> bool:
        return self.has(_log_entry_path(log_dir, version))

    def add_note(self, log_dir: str, version: int, text: str) -> None:
        """Write a log entry. If two writers commit the same version, the second fails."""
        self.add_text(_log_entry_path(log_dir, version), text)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a text file. It must not already exist."""
        staging_name = _new_staging_name()
        stream = self._fs.create(self._at(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_name, name)

    def add_folder_once(self, name: str, write: Callable[[str], None]) -> None:
        """Atomically create a subfolder populated by `write`, unless it already exists."""
        if not self.has(name):
            staging_name = _new_staging_name()
            write(f"{self.path}/{staging_name}")
            self.move(staging_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising FileExistsError if the target exists or the rename fails."""
        target = self._at(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._at(name), target):
            raise FileExistsError(f"{self.path}/{new_name} was written by someone else")


def _log_entry_path(log_dir: str, version: int) -> str:
    return f"{log_dir}/{version:08d}.json"


def _new_staging_name() -> str:
    """Return a unique staging name, prefixed with an underscore so that Spark's readers skip it."""
    return f"_draft-{uuid.uuid4().hex}"


def new_shared_path(spark: SparkSession, label: str) -> str:
    """A path nobody has used, inside the shared folder that `spark.checkpoint.dir` names."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        shared_dir = _local_temp_folder()
    return f"{shared_dir.rstrip('/')}/marketlens/{label}-{uuid.uuid4().hex}"


@cache
def _local_temp_folder() -> str:
    return f"file://{tempfile.mkdtemp(prefix='marketlens-')}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder for intermediate data that is deleted when the application exits."""
    folder = Folder(spark, new_shared_path(spark, label))
    folder._fs.mkdirs(folder._at(""))
    folder._fs.deleteOnExit(folder._at(""))
    return folder.path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new folder for intermediate data and delete it when the context exits."""
    folder = Folder(spark, scratch_folder(spark, label))
    try:
        yield folder.path
    finally:
        folder._fs.delete(folder._at(""), True)
        folder._fs.cancelDeleteOnExit(folder._at(""))
