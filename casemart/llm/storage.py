"""Direct binary file I/O from Spark tasks, on storage shared by all executors.

Spark has no writer for raw bytes and no reader for byte ranges, so this module uses Arrow file
systems to access a shared mount, HDFS, S3 or GCS.
"""

import uuid
from contextlib import AbstractContextManager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from casemart import files
from casemart.errors import OutputError

SHARD_BYTES = 256 << 20
_BUFFER_BYTES = 1 << 20


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Check that an output folder is new or empty, and return its fully qualified path."""
    if files.list_names(spark, folder):
        raise OutputError(f"{folder} is not empty.")
    return files.qualify_path(spark, folder)


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, rest = path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else path)


def open_seekable(path: str) -> pa.NativeFile:
    file_system, fs_path = locate(path)
    return file_system.open_input_file(fs_path)


def open_sequential(path: str) -> pa.NativeFile:
    file_system, fs_path = locate(path)
    return file_system.open_input_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    )


def create(path: str) -> pa.NativeFile:
    file_system, fs_path = locate(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    return file_system.open_output_stream(
        fs_path, compression=None, buffer_size=_BUFFER_BYTES
    )


class ShardWriter(AbstractContextManager):
    """Writes a task's records to shards of about ``shard_bytes``, named to sort in write order.

    Each task attempt uses unique file names and returns the locations of its records. Spark keeps
    the output of only one attempt, so orphaned files from a lost executor are never read.
    """

    def __init__(self, folder: str, suffix: str, shard_bytes: int):
        self._folder = folder
        self._shard_bytes = shard_bytes
        self._prefix = f"part-{TaskContext.get().partitionId():07d}"
        self._suffix = f"{uuid.uuid4().hex[:12]}{suffix}"
        self._shards = self._size = 0
        self._name = self._stream = None

    def append(self, record: bytes) -> tuple[str, int, int]:
        """Write a record and return its file name, offset and length."""
        if self._stream is None or self._size >= self._shard_bytes:
            self.__exit__()
            self._name = f"{self._prefix}-{self._shards:06d}-{self._suffix}"
            self._stream = create(f"{self._folder}/{self._name}")
            self._shards, self._size = self._shards + 1, 0
        self._stream.write(record)
        self._size += len(record)
        return self._name, self._size - len(record), len(record)

    def __exit__(self, *_) -> None:
        if self._stream is not None:
            self._stream.close()
