"""Folder operations on any filesystem supported by the session's Hadoop configuration."""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession


def find_last_file_number(exists: Callable[[int], bool], last_known: int = 0) -> int:
    """Find the last file number in a gapless sequence starting at 1, using exponential search."""
    step = 1
    while exists(last_known + step):
        step *= 2
    candidates = range(last_known + step // 2 + 1, last_known + step)
    return (
        candidates.start
        - 1
        + bisect_left(candidates, True, key=lambda number: not exists(number))
    )


def read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    """Read an entire file. Safe to call on executors."""
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.read()


class Folder:
    """A folder identified by path or URI. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Resolve the path as Spark does and return a fully qualified, PyArrow-compatible URI."""
        uri = self._fs.makeQualified(self._to_path(self.path)).toUri()
        scheme = uri.getScheme().replace("s3a", "s3")
        return f"{scheme}://{uri.getAuthority() or ''}{quote(uri.getPath())}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self / name))

    def list(self, name: str) -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        entries = self._fs.listStatus(self._to_path(self / name))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._fs.getContentSummary(self._to_path(self / name)).getLength()

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._to_path(self / name))

    def read_text(self, name: str) -> str:
        with closing(self._fs.open(self._to_path(self / name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        tmp_name = f"{name}.{uuid.uuid4().hex}.draft"
        with closing(self._fs.create(self._to_path(self / tmp_name), False)) as stream:
            stream.write(text.encode())
        self.rename(tmp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the destination exists."""
        if self.exists(new_name):
            raise FileExistsError(self / new_name)
        if not self._fs.rename(
            self._to_path(self / name), self._to_path(self / new_name)
        ):
            raise OSError(f"cannot rename {self / name} to {self / new_name}")


class TemporaryFolder(Folder):
    """Context manager for a uniquely named folder under ``parent`` that is deleted on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/staged-{uuid.uuid4().hex}")

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self._fs.delete(self._to_path(self.path), True)
