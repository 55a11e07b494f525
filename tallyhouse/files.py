"""Basic file and directory operations for any file system that Spark can read."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A Hadoop file system path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> Folder:
        return Folder(self.spark, self.path.rpartition("/")[0])

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as it appears in Spark's file paths."""
        fs, path = self._resolve(self.path)
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve(self.path)
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve(self.path)
        return fs.isFile(path)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        fs, path = self._resolve(self.path)
        return fs.getContentSummary(path).getLength()

    def create(self) -> None:
        fs, path = self._resolve(self.path)
        if not fs.mkdirs(path):
            raise OSError(f"could not create {self.path}")

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, failing if it already exists."""
        fs, path = self._resolve(self.path)
        with closing(fs.create(path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        fs, path = self._resolve(self.path)
        with closing(fs.open(path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: Folder) -> None:
        fs, path = self._resolve(self.path)
        if not fs.rename(path, self._resolve(target.path)[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on folders that the caller created in the current run."""
        fs, path = self._resolve(self.path)
        fs.delete(path, True)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Yield a unique temporary subfolder that is deleted when the context exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            temp_dir.remove()

    def find(self, pattern: str) -> list[tuple[str, ...]]:
        """Return the entries matching a glob ``pattern`` as tuples of path components relative to this folder."""
        fs, path = self._resolve(f"{escape_glob(self.path)}/{pattern}")
        matches = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.globStatus(path)
        )
        if not matches:
            return []
        # Fetch all paths as a single string, "{first,second}", to avoid three JVM calls per entry.
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(matches)
        root = matches[0].toString().rsplit("/", pattern.count("/") + 1)[0]
        return [
            tuple(match.split("/"))
            for match in f",{listing[1:-1]}".split(f",{root}/")[1:]
        ]

    def _resolve(self, location: str):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
