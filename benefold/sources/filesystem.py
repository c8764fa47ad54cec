"""Hadoop file system operations that Spark's readers and writers do not provide."""

import posixpath
import re
import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def unique_timestamp() -> str:
    """Return a sortable UTC timestamp with a random suffix, for use in unique file names."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class FileSystem:
    """Hadoop FileSystem wrapper that selects local, HDFS or object storage by path scheme."""

    def __init__(self, spark: SparkSession):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        hadoop_path = self._to_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def glob(self, folder: str, pattern: str) -> list[str]:
        """List paths under `folder` that match `pattern`; empty if the folder does not exist."""
        fs, hadoop_path = self._resolve(posixpath.join(escape_glob(folder), pattern))
        return [
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        ]

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raise an error if the target already exists."""
        fs, target_path = self._resolve(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._to_path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file. Raise an error if the file already exists."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
