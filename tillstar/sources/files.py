"""Utilities for folders and small metadata files on any file system that Spark can access."""

import json
import re
from bisect import bisect_left
from collections.abc import Callable
from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession

from tillstar.jvm import get_file_system, hadoop_path


class StorePath:
    """A path accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._text = str(path).rstrip("/")
        self._store = get_file_system(spark, self._text)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StorePath":
        return self._on_same_store(f"{self}/{name}")

    @property
    def parent(self) -> "StorePath":
        return self._on_same_store(self._text.rpartition("/")[0])

    def resolve(self) -> "StorePath":
        """Return the fully qualified path, including its scheme."""
        return self._on_same_store(self._store.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def make_folder(self) -> "StorePath":
        self._store.mkdirs(self._path)
        return self

    def make_temporary_folder(self, prefix: str) -> "StorePath":
        """Create a unique subfolder. Only that subfolder is deleted when the application exits."""
        folder = (self / f"{prefix}-{uuid4().hex}").make_folder()
        self._store.deleteOnExit(folder._path)
        return folder

    def names(self) -> list[str]:
        """List this folder's entries, excluding those that Spark ignores, such as `_SUCCESS`."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._store.listStatus(self._path)
        )
        return sorted(name for name in names if not re.match(r"\.|_[^=]*$", name))

    def size(self) -> int:
        """Return the total size in bytes of the files under this path."""
        return self._store.getContentSummary(self._path).getLength()

    def move_to(self, target: "StorePath") -> None:
        """Rename this path, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._store.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_path = self.parent / f".draft-{uuid4().hex}"
        stream = self._store.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    @property
    def _path(self):
        return hadoop_path(self.spark, self._text)

    def _on_same_store(self, path: str) -> "StorePath":
        new_path = copy(self)
        new_path._text = path
        return new_path


class Journal:
    """An append-only log of JSON files, numbered sequentially from 1."""

    def __init__(self, folder: StorePath):
        self.folder = folder

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the journal is empty."""
        return find_last_consecutive_number(self._entry)

    def read(self, number: int) -> dict:
        return json.loads(self._entry(number).read_text())

    def write(self, number: int, entry: dict) -> None:
        """Write an entry, failing if another writer has already committed that number."""
        self._entry(number).write_new(json.dumps(entry))

    def _entry(self, number: int) -> StorePath:
        return self.folder / f"{number:010d}.json"


def find_last_consecutive_number(
    get_entry_path: Callable[[int], StorePath], after: int = 0
) -> int:
    """Return the last consecutive entry number following `after`.

    Uses exponential search to avoid listing a large folder.
    """
    step = 1
    while get_entry_path(after + step).exists():
        step *= 2
    candidates = range(after + 1, after + step)
    return after + bisect_left(
        candidates, True, step // 2, key=lambda n: not get_entry_path(n).exists()
    )


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark treats every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)
