"""Write and index web archive files (WARC 1.1) with one gzip member per record.

A *catalogue* is a table with the ``file``, byte ``offset`` and ``length`` of every record. File
names are relative, so the same catalogue works for all replicas of an archive.
"""

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemart import files
from casemart.errors import SourceError
from casemart.llm import storage, tasks

SUFFIX = ".warc.gz"
COMPRESSION_LEVEL = 4
LOCATION_SCHEMA = "file string, offset bigint, length bigint"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    shard_bytes: int = storage.SHARD_BYTES,
) -> DataFrame:
    """Write each row's ``html`` as a WARC resource record and return the catalogue.

    ``folder`` must be new or empty. The catalogue is saved there and also includes each record's
    ``page_id`` and ``url``. No shuffle is required.

    Null ``html`` is stored as empty, and a null ``url`` as ``about:blank``. Ids may be null, and
    duplicate rows are written separately. Empty input produces no archive files. Other columns are
    ignored.
    """
    spark = pages.sparkSession
    folder = storage.require_empty_folder(spark, folder)
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    normalized_pages = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"),
        F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("html"),
    )
    schema = f"page_id bigint, url string, {LOCATION_SCHEMA}"
    catalogue = tasks.map_partitions(
        partial(_write_pages, folder, date, shard_bytes), normalized_pages, schema
    )
    catalogue.write.parquet(f"{folder}/catalogue")
    return spark.read.schema(schema).parquet(f"{folder}/catalogue")


def catalogue_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Build a catalogue of a folder's ``.warc.gz`` files, including those written by other tools.

    Run this while the files are intact: a corrupt file raises an error.
    """
    file_names = [
        name for name in files.list_names(spark, folder) if name.endswith(SUFFIX)
    ]
    listing = spark.createDataFrame(
        pa.table({"file": pa.array(file_names, pa.string())})
    )
    index_batch = partial(_index_files, files.qualify_path(spark, folder))
    return tasks.map_batches(
        index_batch, listing.repartition(max(len(file_names), 1)), LOCATION_SCHEMA
    )


def build_record(url: str, content: bytes, date: str) -> bytes:
    """Build one gzip-compressed WARC resource record."""
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=punctuation),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(content).hexdigest()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(content),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(header.encode() + _BLANK_LINE + content + _BLANK_LINE)
        + compressor.flush()
    )


def is_valid_member(member: bytes) -> bool:
    """Return whether the bytes are exactly one gzip member with a valid CRC and a WARC record."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    try:
        record = decompressor.decompress(member)
    except zlib.error:
        return False
    is_single_member = decompressor.eof and not decompressor.unused_data
    return (
        is_single_member
        and record.startswith(b"WARC/")
        and record.endswith(_BLANK_LINE)
    )


def _write_pages(
    folder: str, date: str, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    with storage.ShardWriter(folder, SUFFIX, shard_bytes) as writer:
        for batch in batches:
            locations = [
                writer.append(build_record(url.as_py(), html.as_py(), date))
                for url, html in zip(batch["url"], batch["html"])
            ]
            columns = dict(zip(("file", "offset", "length"), zip(*locations)))
            yield columns | {"page_id": batch["page_id"], "url": batch["url"]}


def _index_files(folder: str, listing: pa.RecordBatch) -> Iterator[tasks.Columns]:
    for name in listing["file"].to_pylist():
        with storage.open_sequential(f"{folder}/{name}") as stream:
            try:
                bounds = [0, *_member_ends(stream)]
            except zlib.error as error:
                raise SourceError(f"Cannot catalogue {name}: {error}") from error
        lengths = [end - start for start, end in zip(bounds, bounds[1:])]
        yield {"file": [name] * len(lengths), "offset": bounds[:-1], "length": lengths}


def _member_ends(stream: BinaryIO) -> Iterator[int]:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    position = 0
    end = 0
    while chunk := stream.read(_READ_BYTES):
        position += len(chunk)
        while chunk:
            decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                end = position - len(chunk)
                yield end
    if end != position:
        raise zlib.error("the last record is cut short")
