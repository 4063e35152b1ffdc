"""Folder operations on any Hadoop file system, and the library's two commit protocols.

Output is either written to a hidden staging folder and renamed on completion, which requires atomic rename,
or written in place and then committed by a metadata file that references it, which also works on object
stores. Readers never see partial output. A run only ever deletes folders that it created.
"""

from __future__ import annotations

import json
import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from itertools import count
from typing import Any

from pyspark.sql import SparkSession

from tillroll.session import unique_name

# URI schemes of object stores, where renaming a folder is a non-atomic, file-by-file copy.
_OBJECT_STORES = (
    "s3",
    "s3a",
    "s3n",
    "gs",
    "wasb",
    "wasbs",
    "oss",
    "obs",
    "cos",
    "cosn",
    "swift",
)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed the same path first. No output from the failed attempt is visible."""


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder that may not exist yet. ``folder / name`` returns a subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def qualified_path(self) -> str:
        """The absolute path including its scheme, as returned by file listings and catalogs."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> Folder:
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def numbered(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of children named ``<prefix><number>``, in ascending order."""
        matches = (
            re.fullmatch(re.escape(prefix) + r"(-?\d+)", name) for name in self.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def hidden_folders(self) -> list[Folder]:
        """Recursively find the subfolders that Spark's file listing treats as hidden."""
        hidden = []
        for depth in count():
            level_glob = escape_glob(self.path) + "/*" * depth
            if not self._matching(f"{level_glob}/*/*"):
                return [
                    folder
                    for folder in hidden
                    if folder.name.startswith(".") or "=" not in folder.name
                ]
            statuses = (
                status
                for status in self._matching(f"{level_glob}/[_.]*")
                if status.isDirectory()
            )
            hidden += [
                Folder(self.spark, status.getPath().toString()) for status in statuses
            ]

    def has_note(self, name: str) -> bool:
        return self._note(name).exists()

    def write_note(self, name: str, content: Any) -> None:
        """Write a small JSON metadata file, prefixed with an underscore so that data readers ignore it."""
        stream = self._file_system.create(self._note(name)._hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_note(self, name: str) -> Any:
        stream = self._file_system.open(self._note(name)._hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def commit_note(self, name: str, content: Any) -> None:
        """Like :meth:`write_note`, but atomic. If two writers race, the second fails."""
        temp_name = unique_name("draft")
        target = self._note(name)
        self.write_note(temp_name, content)
        if target.exists() or not self._file_system.rename(
            self._note(temp_name)._hadoop_path, target._hadoop_path
        ):
            raise ConcurrentWriteError(
                f"{target.path} was published by another writer."
            )

    def begin_run(self, description: Any) -> int:
        """Record the start of a job run on this folder and return its 1-based run ID."""
        runs_folder = (self / "_runs").create()
        run_id = max(runs_folder.numbered("run"), default=0) + 1
        with (runs_folder / f"run{run_id}").publishing() as staging:
            staging.write_note("run", description)
        return run_id

    def draft(self) -> UniqueFolder:
        """Return a uniquely named hidden sibling for staging this folder's contents."""
        return UniqueFolder(
            Folder(self.spark, posixpath.dirname(self.path) or "."), "_draft"
        )

    def adopt(self, staging: Folder) -> None:
        """Commit the hidden ``staging`` folder by atomically renaming it to this path."""
        if self.qualified_path.partition(":")[0] in _OBJECT_STORES:
            raise OSError(
                f"{self.path} is on an object store, which has no atomic rename. Use a Warehouse there."
            )
        renamed = not self.exists() and self._file_system.rename(
            staging._hadoop_path, self._hadoop_path
        )
        # If the target was created concurrently, the rename nests the staging folder in it, where it stays hidden.
        if renamed and not (self / staging.name).exists():
            return
        if self.exists():
            raise ConcurrentWriteError(f"{self.path} was published by another writer.")
        raise OSError(f"Could not rename {staging.path} to {self.path}.")

    @contextmanager
    def publishing(self) -> Iterator[Folder]:
        """Yield a staging folder and commit it to this path only if the block succeeds."""
        staging = self.draft().create()
        yield staging
        self.adopt(staging)

    @contextmanager
    def scratch(self) -> Iterator[Folder]:
        """Create and yield a uniquely named hidden sibling folder, and delete it on exit."""
        temp_folder = self.draft()
        try:
            yield temp_folder.create()
        finally:
            temp_folder.remove()

    def _note(self, name: str) -> Folder:
        return self / f"_{name}.json"

    def _matching(self, pattern: str):
        return (
            self._file_system.globStatus(Folder(self.spark, pattern)._hadoop_path) or []
        )

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class UniqueFolder(Folder):
    """A uniquely named subfolder of ``parent``, which therefore contains only data written by this run."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{unique_name(prefix)}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
