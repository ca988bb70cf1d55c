"""Paths and atomic writes on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from freshet.session import ensure_shared_dir

logger = logging.getLogger(__name__)

_NUMBER_WIDTH = 10
_NAME_FILE = "_name.json"


@dataclass(frozen=True)
class StoragePath:
    """A file or directory path. Use ``location / "name"`` to build a child path."""

    spark: SparkSession
    path: str

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str) -> StoragePath:
        """Return a new, unique path under the session's shared directory."""
        directory = (
            cls(spark, ensure_shared_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"
        )
        logger.info("Writing to %s", directory.path)
        return directory

    @classmethod
    def for_job(cls, spark: SparkSession, path: str | None, prefix: str) -> StoragePath:
        """Return a job's working directory: ``path`` to resume earlier runs, or a new one if no path is given."""
        return cls(spark, path) if path else cls.fresh(spark, prefix)

    def __truediv__(self, name: object) -> StoragePath:
        return StoragePath(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def children(self, pattern: str = "[^_.]*") -> list[str]:
        """Return the sorted child names matching a glob pattern. The default matches all non-hidden children."""
        file_system, path = (self / pattern)._resolve()
        return [
            status.getPath().getName() for status in file_system.globStatus(path) or []
        ]

    def read_json(self) -> Any:
        """Read a small JSON document."""
        file_system, path = self._resolve()
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Write a small JSON document on one line. Fails if the file exists."""
        file_system, path = self._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()

    def write_once(self, write_fn: Callable[[StoragePath], object]) -> None:
        """Atomically create this file or directory using ``write_fn``, unless it already exists.

        ``write_fn`` writes to a hidden sibling staging path, which is renamed on completion. Readers therefore never
        see partial output, and retrying after a failure does not duplicate or delete data.
        """
        if self.exists():
            return
        file_system, path = self._resolve()
        staging_path = (
            StoragePath(self.spark, path.getParent().toString())
            / f"_pending-{uuid.uuid4().hex}"
        )
        write_fn(staging_path)
        if not file_system.rename(staging_path._resolve()[1], path):
            raise OSError(f"could not rename {staging_path.path} to {self.path}")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class DirectoryVersion(NamedTuple):
    """A single version in a :class:`VersionedDirectory`."""

    number: int
    name: str
    location: StoragePath


@dataclass(frozen=True)
class VersionedDirectory:
    """A directory of immutable versions, stored as subdirectories numbered from 1. Supports one writer at a time.

    Used for snapshots, table loads and model versions. A version's name is its idempotency key: adding the same name
    again is a no-op. Versions are looked up by path without listing the directory, so the cost of adding one barely
    grows with the number of versions.
    """

    location: StoragePath

    def folder(self, number: int) -> StoragePath:
        return self.location / f"{number:0{_NUMBER_WIDTH}d}"

    def entry(self, number: int) -> DirectoryVersion:
        return DirectoryVersion(
            number, (self.folder(number) / _NAME_FILE).read_json(), self.folder(number)
        )

    def entries(self, index_slice: slice = slice(None)) -> list[DirectoryVersion]:
        """Return the versions in order, optionally sliced. Version ``n`` is at index ``n - 1``."""
        return [
            self.entry(number) for number in range(1, self.count() + 1)[index_slice]
        ]

    def find(self, name: str) -> DirectoryVersion | None:
        return self._find(name, self.latest())

    def latest(self) -> DirectoryVersion | None:
        return next(iter(self.entries(slice(-1, None))), None)

    def count(self) -> int:
        upper_bound = 1
        while self.folder(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda number: not self.folder(number).exists(),
        )

    def add(
        self, write_fn: Callable[[DirectoryVersion], object], name: str | None = None
    ) -> DirectoryVersion:
        """Add a version using ``write_fn``, or return the existing one with this name. Unnamed versions are always new."""
        name, latest = name or uuid.uuid4().hex, self.latest()
        if existing := self._find(name, latest):
            return existing
        # Index a version only when its successor is added, so the index never points to a failed write.
        if latest:
            self._index(latest.name).write_once(
                lambda staging_path: staging_path.write_json(latest.number)
            )
        number = latest.number + 1 if latest else 1

        def write_version(staging_path: StoragePath) -> None:
            write_fn(DirectoryVersion(number, name, staging_path))
            (staging_path / _NAME_FILE).write_json(name)

        self.folder(number).write_once(write_version)
        return DirectoryVersion(number, name, self.folder(number))

    def _find(
        self, name: str, latest: DirectoryVersion | None
    ) -> DirectoryVersion | None:
        if self._index(name).exists():
            return self.entry(self._index(name).read_json())
        return latest if latest and latest.name == name else None

    def _index(self, name: str) -> StoragePath:
        return self.location / "_names" / validate_path_name(name)


def validate_path_name(name: str) -> str:
    """Return ``name`` if it is a safe directory name on all file systems, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
        raise ValueError(
            f"{name!r} may hold only letters and digits, and after them points, hyphens and underscores"
        )
    return name
