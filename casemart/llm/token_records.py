"""Read and write token sequences as length-delimited binary records for a training data loader.

A folder contains record files, an ``index`` of record locations for shuffled reads, and a file
``manifest``, which is written last. All numbers are little-endian. The record layout is::

    uint64 length | uint32 checksum of length | payload | uint32 checksum of payload

The payload layout is::

    int64 doc_id | uint8 doc_id presence flag | uint8 bytes per id, 2 or 4 | token ids

Each checksum is a CRC-32 masked by a rotation and an addition, because a plain CRC is weak on data
that itself contains CRCs.
"""

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casemart import files
from casemart.errors import SourceError
from casemart.llm import ragged, storage, tasks
from casemart.llm.documents import document_key, valid_text

ENCODE_BATCH_BYTES = 8 << 20
READ_BATCH_TOKENS = 1 << 20
MAX_OPEN_FILES = 64
# Standard CRC masking constant, as used by the Snappy framing format.
MASK_DELTA = 0xA282EAD8

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_PAYLOAD_HEAD = struct.Struct("<q?B")
_INDEX_SCHEMA = (
    "doc_id bigint, file string, offset bigint, length bigint, n_tokens bigint"
)
_MANIFEST_SCHEMA = "file string, n_records bigint, n_tokens bigint, start bigint"

Record = tuple[int | None, np.ndarray]


class CorruptRecordError(SourceError):
    """Raised when a record file is truncated or fails checksum validation."""


def write_records(
    docs: DataFrame,
    folder: str,
    tokenize: Callable[[pa.Array], pa.ListArray],
    end_id: int = 0,
    shard_bytes: int = storage.SHARD_BYTES,
) -> DataFrame:
    """Write each row's token ids plus ``end_id`` as a record, in corpus order. Return the manifest.

    ``folder`` must be new or empty. Document id ranges are sorted, encoded and written in parallel.

    Null or empty text produces a record with only the end id. Null ids sort last, ties are broken
    by a hash of the text, and duplicate rows are written separately. Empty input produces a folder
    without records. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    folder = storage.require_empty_folder(spark, folder)
    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        valid_text().alias("text"),
        document_key()["id"].alias("id"),
        document_key()["hash"].alias("hash"),
        # Salt the sort key so a heavily duplicated row can span several range partitions.
        F.spark_partition_id().alias("origin"),
    )
    sorted_docs = keyed_docs.orderBy("id", "hash", "origin").select("doc_id", "text")
    write_partition = partial(_write_range, folder, tokenize, end_id, shard_bytes)
    tasks.map_partitions(write_partition, sorted_docs, _INDEX_SCHEMA).write.parquet(
        f"{folder}/index"
    )

    # There is only one row per file, so this unpartitioned window is small.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("file"))
    manifest = (
        read_index(spark, folder)
        .groupBy("file")
        .agg(F.count("*").alias("n_records"), F.sum("n_tokens").alias("n_tokens"))
        .withColumn("start", cumulative_tokens - F.col("n_tokens"))
    )
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``doc_id``, ``file``, byte ``offset`` and ``length``, and ``n_tokens``."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``n_records``, ``n_tokens`` and the global token offset ``start`` of each ``file``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_records(spark: SparkSession, folder: str, packed: bool = False) -> DataFrame:
    """Scan and verify the files, returning each record's ``doc_id``, ``token_ids`` and ``start``.

    ``start`` is the total token count of all earlier records. With ``packed``, the ids are one
    binary value of little-endian unsigned 32-bit integers rather than an array.
    """
    manifest = read_manifest(spark, folder)
    return tasks.map_batches(
        partial(_scan_files, files.qualify_path(spark, folder), packed),
        manifest.repartition(max(manifest.count(), 1)),
        f"doc_id bigint, token_ids {'binary' if packed else 'array<int>'}, start bigint",
    )


def read_shuffled(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Read each record's ``doc_id`` and ``token_ids`` in a random order determined by ``seed``.

    Only the index is shuffled. Each record is then fetched by offset and verified.
    """
    shuffle_key = F.xxhash64("doc_id", F.lit(seed))
    shuffled_index = read_index(spark, folder).orderBy(shuffle_key, "file", "offset")
    return tasks.map_batches(
        partial(_fetch_records, files.qualify_path(spark, folder)),
        shuffled_index.select("file", "offset", "length"),
        "doc_id bigint, token_ids array<int>",
    )


def masked_checksum(content: bytes) -> int:
    crc = zlib.crc32(content)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def serialize_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Encode a document id and its token ids as one binary record."""
    bytes_per_id = 2 if ids.max(initial=0) < 1 << 16 else 4
    payload = _PAYLOAD_HEAD.pack(doc_id or 0, doc_id is not None, bytes_per_id)
    payload += ids.astype(f"<u{bytes_per_id}").tobytes()
    parts = (_LENGTH.pack(len(payload)), payload)
    return b"".join(part + _CHECKSUM.pack(masked_checksum(part)) for part in parts)


def read_record(stream: BinaryIO, file_name: str) -> Record:
    """Read and verify the next record in a stream. ``file_name`` is only used in error messages."""

    def read_verified(size: int) -> bytes:
        content = stream.read(size)
        checksum = stream.read(_CHECKSUM.size)
        if checksum != _CHECKSUM.pack(masked_checksum(content)):
            raise CorruptRecordError(
                f"A record of {file_name} is damaged or cut short."
            )
        return content

    payload = read_verified(*_LENGTH.unpack(read_verified(_LENGTH.size)))
    doc_id, has_id, bytes_per_id = _PAYLOAD_HEAD.unpack_from(payload)
    ids = np.frombuffer(payload, f"<u{bytes_per_id}", offset=_PAYLOAD_HEAD.size)
    return doc_id if has_id else None, ids


def _write_range(
    folder: str,
    tokenize: Callable[[pa.Array], pa.ListArray],
    end_id: int,
    shard_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    end_token = np.array([end_id], np.int32)
    with storage.ShardWriter(folder, ".records", shard_bytes) as writer:
        for batch in batches:
            for row_slice in tasks.text_slices(batch["text"], ENCODE_BATCH_BYTES):
                doc_ids = batch["doc_id"][row_slice]
                ids, offsets = ragged.flat_values(tokenize(batch["text"][row_slice]))
                locations = [
                    writer.append(
                        serialize_record(doc_id, np.concatenate([sequence, end_token]))
                    )
                    for doc_id, sequence in zip(
                        doc_ids.to_pylist(), ragged.iter_rows(ids, offsets)
                    )
                ]
                columns = dict(zip(("file", "offset", "length"), zip(*locations)))
                yield columns | {"doc_id": doc_ids, "n_tokens": np.diff(offsets) + 1}


def _scan_files(
    folder: str, packed: bool, manifest: pa.RecordBatch
) -> Iterator[tasks.Columns]:
    for entry in manifest.to_pylist():
        start = entry["start"]
        with storage.open_sequential(f"{folder}/{entry['file']}") as stream:
            records = (
                read_record(stream, entry["file"]) for _ in range(entry["n_records"])
            )
            for doc_ids, ids, offsets in _batch_records(records):
                if packed:
                    token_ids = ragged.to_binary_array(ids, ids.itemsize * offsets)
                else:
                    token_ids = ragged.to_list_array(ids, offsets)
                yield {
                    "doc_id": doc_ids,
                    "token_ids": token_ids,
                    "start": start + offsets[:-1],
                }
                start += offsets[-1]


def _fetch_records(folder: str, places: pa.RecordBatch) -> Iterator[tasks.Columns]:
    # File handles close automatically when evicted from this cache.
    open_cached = lru_cache(MAX_OPEN_FILES)(storage.open_seekable)

    def fetch(file: str, offset: int, length: int) -> Record:
        content = open_cached(f"{folder}/{file}").read_at(length, offset)
        return read_record(pa.BufferReader(content), file)

    for doc_ids, ids, offsets in _batch_records(
        fetch(**location) for location in places.to_pylist()
    ):
        yield {"doc_id": doc_ids, "token_ids": ragged.to_list_array(ids, offsets)}


def _batch_records(
    records: Iterator[Record],
) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Yield document ids, token ids and offsets in batches of about READ_BATCH_TOKENS tokens."""
    while True:
        doc_ids, sequences, offsets = [], [], [0]
        for doc_id, ids in records:
            doc_ids.append(doc_id)
            sequences.append(ids)
            offsets.append(offsets[-1] + len(ids))
            if offsets[-1] >= READ_BATCH_TOKENS:
                break
        if not doc_ids:
            return
        yield doc_ids, np.concatenate(sequences, dtype="<i4"), np.array(offsets)
