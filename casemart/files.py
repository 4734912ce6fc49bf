"""File utilities for any file system accessible from the cluster.

PySpark has no file API, so these use the Hadoop FileSystem API with the cluster's configuration.
"""

import posixpath
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """The sorted names of a folder's entries, or none if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_file_sizes(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Return sizes by path for files that match a glob or are directly in a matching directory."""
    fs, hadoop_path = _resolve(spark, pattern)
    return {
        status.getPath().toString(): status.getLen()
        for match in fs.globStatus(hadoop_path) or []
        for status in fs.listStatus(match.getPath())
        if status.isFile()
    }


def copy(spark: SparkSession, source: str, target: str) -> None:
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *_resolve(spark, source), *_resolve(spark, target), False, hadoop_conf
    )


def matches_any(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    fs, hadoop_path = _resolve(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a file that does not exist yet."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file atomically by renaming a temporary file. Return False if the path exists."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    )
    write_bytes(spark, temp_path.toString(), text.encode())
    return not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path)


class TemporaryFolder:
    """A temporary directory under ``parent``, deleted on application exit if not removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
