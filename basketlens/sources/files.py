"""Small-file I/O and listings on any Hadoop-compatible file system: HDFS, object store or local."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        parent = self._child(subfolder)
        if not self._fs.exists(parent):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(parent)
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the last file name in sort order matching a glob, without fetching the others."""
        matches = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob_path(self.path)}/{pattern}")
        )
        return matches[-1].getPath().getName() if matches else None

    def matching(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this folder."""
        matches = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob_path(self.path)}/{pattern}")
        )
        split_paths = (
            status.getPath().toString().split("/") for status in matches or ()
        )
        return [
            "/".join(segments[-len(pattern.split("/")) :]) for segments in split_paths
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a newly written file to its final name. An existing file is never overwritten."""
        target = self._child(new_name)
        if self._fs.exists(target) or not self._fs.rename(self._child(name), target):
            raise FileExistsError(f"{self.path}/{new_name} was written by another job")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = self._create_subfolder(prefix)
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        name = self._create_subfolder(prefix)
        try:
            yield f"{self.path}/{name}"
        finally:
            self.remove_temporary(name)

    def remove_temporary(self, name: str) -> None:
        """Recursively delete a temporary subfolder created by this application."""
        self._fs.delete(self._child(name), True)

    def _create_subfolder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        return name

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of every file under `paths`, without opening any."""
    listing = spark.read.load(
        [escape_glob_path(path) for path in paths],
        format="binaryFile",
        recursiveFileLookup=True,
    )
    file_count, digest = listing.selectExpr(
        "count(*)", "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()
    return f"{file_count}-{digest}"
