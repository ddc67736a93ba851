"""File and directory operations on any Spark-supported file system: local, HDFS or object store."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool
    size: int


def escape_glob_path(path: str) -> str:
    """Escape a path so Spark readers do not interpret `[1]` or `*` as a glob pattern."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def unique_child_path(parent: str, prefix: str) -> str:
    """Return a path under `parent` that is unique across runs."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


class Storage:
    """Wrapper around the Hadoop file system for `root`, using the session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def full_name(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def entries(self, folder: str) -> list[Entry]:
        """List a directory's direct children, sorted by name. Empty if it does not exist."""
        if not self.is_folder(folder):
            return []
        children = []
        for status in self._fs.listStatus(self._path(folder)):
            name = status.getPath().getName()
            path = f"{folder.rstrip('/')}/{name}"
            children.append(Entry(name, path, status.isDirectory(), status.getLen()))
        return sorted(children)

    def data_files(self, path: str) -> list[Entry]:
        """List a single file or a directory's part files, excluding empty and metadata files."""
        if self.is_folder(path):
            files = [
                e
                for e in self.entries(path)
                if not e.is_folder and e.name[0] not in "._"
            ]
        elif self.exists(path):
            files = [Entry(path.rsplit("/", 1)[-1], path, False, self.size(path))]
        else:
            raise FileNotFoundError(path)
        return [file for file in files if file.size]

    def lines(self, path: str) -> Iterator[str]:
        """Lazily yield the lines of a file. Intended for headers and markers, not bulk data."""
        stream = self._fs.open(self._path(path))
        scanner = self._jvm.java.util.Scanner(stream, "UTF-8").useDelimiter("(?<=\n)")
        try:
            while scanner.hasNext():
                yield scanner.next()
            if error := scanner.ioException():
                raise OSError(f"could not read {path}: {error}")
        finally:
            scanner.close()

    def size(self, path: str) -> int:
        """Return the file size in bytes, or 0 if there is no such file."""
        file = self._path(path)
        return self._fs.getFileStatus(file).getLen() if self._fs.isFile(file) else 0

    def total_size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def create(self, path: str, content: str | bytes) -> None:
        """Atomically create a small file, so readers never see a partial write."""
        temp_path = f"{path}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory under `parent` and delete it on exit.

        This is the only place where the library deletes anything.
        """
        temp_dir = unique_child_path(parent, prefix)
        self._fs.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)
