"""Small-file I/O and directory listing through the Hadoop FileSystem API that Spark uses."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import SparkSession

from fundgauge.session import new_scratch_path

STAGING_DIR = "_drafts"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed, so the write is safe to retry."""


class Folder:
    """A directory that may not exist yet. All ``name`` arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[Self]:
        """Yield a temporary directory shared by all executors, and delete it on exit."""
        folder = cls(spark, new_scratch_path(spark, "temporary"))
        folder._system.mkdirs(folder._locate(""))
        try:
            yield folder
        finally:
            folder._system.delete(folder._locate(""), True)

    def path_of(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.path}/{name}".rstrip("/")

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._locate(name))

    def names_in(self, name: str = "") -> list[str]:
        """Return a subdirectory's sorted non-hidden entries, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._locate(name))
        )
        return sorted(entry for entry in names if not entry.startswith((".", "_")))

    def size(self, name: str = "") -> int:
        """Return the total size of ``name`` in bytes, or 0 if it does not exist."""
        if not self.exists(name):
            return 0
        return self._system.getContentSummary(self._locate(name)).getLength()

    def modified(self, name: str = "") -> int:
        """Return the modification time of ``name`` in epoch milliseconds."""
        return self._system.getFileStatus(self._locate(name)).getModificationTime()

    def read_json(self, name: str) -> dict:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish_json(self, name: str, content: dict) -> None:
        """Atomically create a small JSON file."""
        with self.publishing(name) as staging_path:
            stream = self._system.create(self._hadoop_path(staging_path), False)
            try:
                stream.write(bytearray(json.dumps(content).encode()))
            finally:
                stream.close()

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path, then rename it to ``name``, which must not already exist."""
        staging_name = f"{STAGING_DIR}/{uuid.uuid4().hex}"
        self._system.mkdirs(self._locate(STAGING_DIR))
        yield self.path_of(staging_name)
        target = self._locate(name)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(
            self._locate(staging_name), target
        ):
            raise ConcurrentWriteError(
                f"{self.path_of(name)} was written by someone else"
            )

    def _locate(self, name: str):
        return self._hadoop_path(self.path_of(name))


class VersionLog:
    """A commit log of numbered JSON manifests. The latest defines the directory's current data."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._known: tuple[int, dict | None] = (0, None)

    def last_number(self) -> int:
        """Return the latest version number, or 0. Exponential search avoids listing a long log."""
        version, step = self._known[0], 1
        while step:
            if self._folder.exists(self._name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if not version and self._folder.names_in("versions"):
            if not self._folder.exists(self._name(1)):
                raise FileNotFoundError(
                    f"{self._folder.path_of(self._name(1))} has been lost"
                )
            return self.last_number()
        return version

    def latest(self) -> dict | None:
        """Return the latest manifest, or None if the log is empty."""
        version = self.last_number()
        if version != self._known[0]:
            self._known = (version, self._folder.read_json(self._name(version)))
        return self._known[1]

    def publish(self, version: int, manifest: dict) -> None:
        """Commit ``manifest`` as ``version``, raising ``ConcurrentWriteError`` if it exists."""
        self._folder.publish_json(self._name(version), manifest)
        self._known = (version, manifest)

    @staticmethod
    def _name(version: int) -> str:
        return f"versions/{version:010d}.json"
