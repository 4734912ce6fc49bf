"""Audit the integrity of web archive replicas using Merkle trees.

From the root down, the levels of a replica's tree are file hash buckets (``shelf``), files,
segments by offset, and a binary tree over each segment's ordered records. Hashing is parallelised
by segment, so large files do not cause skew. The audit compares the roots, then descends only into
nodes whose digests differ between replicas.
"""

import hashlib
import struct
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart import files
from casemart.llm import storage, tasks, warc
from casemart.llm.workspace import workspace
from casemart.scratch import materialize

SEGMENT_BYTES = 8 << 20
NUM_FILE_BUCKETS = 1024
TREE_PATH_COLUMNS = ["shelf", "file", "segment"]
_FAULTS_SCHEMA = f"replica string, {warc.LOCATION_SCHEMA}, fault string"
_DIGEST_BYTES = hashlib.sha256().digest_size
# Domain separation: distinct hash prefixes keep leaves and internal nodes from being confused.
_LEAF, _NODE = struct.Struct("<xqq"), b"\x01"


def audit_replicas(
    catalogue: DataFrame,
    replicas: Mapping[str, str],
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return each faulty record's ``replica``, ``file``, ``offset``, ``length`` and ``fault``.

    ``replicas`` maps replica names to directories. The fault types are:

    - ``missing``: the file does not exist or ends before the record;
    - ``truncated``: the file ends within the record;
    - ``corrupt``: the bytes are not a valid record;
    - ``diverged``: the record is valid but lacks a strict majority among the valid copies;
    - ``surplus``: there are trailing bytes after the file's last record (reported with length 0).

    Identical corruption in all replicas is not detected; store the output of
    :func:`compute_replica_roots` to check for that. Catalogue rows with a null file, offset or
    length are dropped, duplicates count once, and other columns are ignored. An empty catalogue
    produces no faults.
    """
    with workspace(catalogue.sparkSession) as persist:
        trees = materialize(build_segment_trees(catalogue, replicas, segment_bytes))
        return persist(locate_faults(trees, replicas))


def build_segment_trees(
    catalogue: DataFrame,
    replicas: Mapping[str, str],
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Return the record ``ranges``, tree ``levels`` and root ``digest`` per replica and segment.

    The result can be stored, or built at each replica's site and unioned for the audit.
    """
    records = catalogue.select("file", "offset", "length").dropna()
    # Add a zero-length sentinel range after each file's last record to detect trailing bytes.
    eof_markers = records.groupBy("file").agg(
        F.max(F.col("offset") + F.col("length")).alias("offset"),
        F.lit(0).alias("length"),
    )
    # Rows are small but expensive to process, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(
        catalogue.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    segments = (
        records.unionByName(eof_markers)
        .withColumn("segment", F.floor(F.col("offset") / segment_bytes))
        .repartition(num_partitions, "file", "segment")
        .groupBy("file", "segment")
        .agg(F.sort_array(F.collect_set(F.array("offset", "length"))).alias("ranges"))
    )
    trees = tasks.map_batches(
        partial(_hash_segments, _located(catalogue, replicas)),
        segments,
        "replica string, file string, segment bigint, ranges array<array<bigint>>, "
        "levels array<binary>, digest string",
    )
    return trees.withColumn(
        "shelf", F.pmod(F.xxhash64("file"), F.lit(NUM_FILE_BUCKETS))
    )


def compute_replica_roots(trees: DataFrame) -> DataFrame:
    """Return each ``replica`` with the Merkle root ``digest`` covering all of its bytes."""
    return _digests_at_depth(trees, depth=0)


def locate_faults(trees: DataFrame, replicas: Mapping[str, str]) -> DataFrame:
    """Traverse :func:`build_segment_trees` output to find faults (see :func:`audit_replicas`)."""
    frontier = _find_mismatched_nodes(trees, depth=0)
    if frontier.isEmpty():
        return trees.sparkSession.createDataFrame(
            tasks.arrow_schema(_FAULTS_SCHEMA).empty_table()
        )
    subtrees = trees
    for depth in range(1, len(TREE_PATH_COLUMNS) + 1):
        frontier = materialize(_find_mismatched_nodes(subtrees, depth))
        subtrees = trees.join(frontier, TREE_PATH_COLUMNS[:depth], "left_semi")
    audit_segment = partial(_audit_segment, _located(trees, replicas))
    return tasks.map_groups(audit_segment, subtrees, TREE_PATH_COLUMNS, _FAULTS_SCHEMA)


def build_merkle_levels(leaves: list[bytes]) -> list[bytes]:
    """Return the levels of a binary Merkle tree, root first, each as concatenated digests."""
    levels = [b"".join(leaves)]
    while len(level := levels[0]) > _DIGEST_BYTES:
        pair_offsets = range(0, len(level), 2 * _DIGEST_BYTES)
        parents = (
            hashlib.sha256(_NODE + level[i : i + 2 * _DIGEST_BYTES])
            for i in pair_offsets
        )
        levels.insert(0, b"".join(parent.digest() for parent in parents))
    return levels


def find_mismatched_leaves(trees: list[list[bytes]]) -> list[int]:
    """Return the leaf indices at which same-shaped trees differ, skipping matching subtrees."""

    def is_mismatched(levels: tuple[bytes, ...], node: int) -> bool:
        digest_slice = slice(node * _DIGEST_BYTES, (node + 1) * _DIGEST_BYTES)
        return len({level[digest_slice] for level in levels}) > 1

    nodes = [0]
    for levels in zip(*trees):
        children = (2 * node + side for node in nodes for side in (0, 1))
        nodes = [child for child in children if is_mismatched(levels, child)]
    return nodes


def _digests_at_depth(trees: DataFrame, depth: int) -> DataFrame:
    """Roll up each replica's segment digests to the given depth of :data:`TREE_PATH_COLUMNS`."""
    nodes = trees.select("replica", *TREE_PATH_COLUMNS, "digest")
    for level in reversed(range(depth, len(TREE_PATH_COLUMNS))):
        children = F.sort_array(
            F.collect_list(F.struct(TREE_PATH_COLUMNS[level], "digest"))
        )
        nodes = nodes.groupBy("replica", *TREE_PATH_COLUMNS[:level]).agg(
            F.sha2(F.to_json(children), 256).alias("digest")
        )
    return nodes


def _find_mismatched_nodes(trees: DataFrame, depth: int) -> DataFrame:
    by_node = _digests_at_depth(trees, depth).groupBy(*TREE_PATH_COLUMNS[:depth])
    return by_node.agg((F.min("digest") != F.max("digest")).alias("differs")).where(
        "differs"
    )


def _located(df: DataFrame, replicas: Mapping[str, str]) -> dict[str, str]:
    return {
        name: files.qualify_path(df.sparkSession, base_dir)
        for name, base_dir in replicas.items()
    }


def _read_ranges(path: str, ranges: list[list[int]]) -> list[memoryview]:
    """Fetch the available bytes of nearby ranges in one read. An empty range requests one byte."""
    bounds = [(offset, offset + max(length, 1)) for offset, length in ranges]
    read_start = bounds[0][0]
    read_end = max(end for _, end in bounds)
    try:
        with storage.open_seekable(path) as file:
            content = memoryview(
                file.read_at(read_end - read_start, read_start)
                if read_start < file.size()
                else b""
            )
    except FileNotFoundError:
        content = memoryview(b"")
    return [content[start - read_start : end - read_start] for start, end in bounds]


def _hash_segments(
    replicas: dict[str, str], batch: pa.RecordBatch
) -> Iterator[tasks.Columns]:
    for row_index in range(len(batch)):
        (segment,) = batch.slice(row_index, 1).to_pylist()
        for replica, base_dir in replicas.items():
            contents = _read_ranges(f"{base_dir}/{segment['file']}", segment["ranges"])
            levels = build_merkle_levels(
                [
                    hashlib.sha256(_LEAF.pack(*byte_range) + content).digest()
                    for byte_range, content in zip(segment["ranges"], contents)
                ]
            )
            tree = segment | {
                "replica": replica,
                "levels": levels,
                "digest": levels[0].hex(),
            }
            yield {name: [value] for name, value in tree.items()}


def _audit_segment(replicas: dict[str, str], versions: pa.RecordBatch) -> tasks.Columns:
    file = versions["file"][0].as_py()
    ranges = versions["ranges"][0].as_py()
    mismatched_ranges = [
        ranges[leaf] for leaf in find_mismatched_leaves(versions["levels"].to_pylist())
    ]
    replica_names = versions["replica"].to_pylist()
    contents = [
        _read_ranges(f"{replicas[name]}/{file}", mismatched_ranges)
        for name in replica_names
    ]
    faults = [
        (name, file, offset, length, fault)
        for (offset, length), *copies in zip(mismatched_ranges, *contents)
        for name, fault in zip(
            replica_names, _classify_faults([bytes(copy) for copy in copies], length)
        )
        if fault
    ]
    columns = ("replica", "file", "offset", "length", "fault")
    return {
        name: [fault[index] for fault in faults] for index, name in enumerate(columns)
    }


def _classify_faults(copies: list[bytes], length: int) -> Iterator[str | None]:
    """Yield the fault type for each replica's copy of a record, or None if it has no fault."""
    valid_counts = Counter(
        copy for copy in copies if len(copy) == length and warc.is_valid_member(copy)
    )
    for copy in copies:
        if not length:
            yield "surplus" if copy else None
        elif len(copy) < length:
            yield "truncated" if copy else "missing"
        elif copy not in valid_counts:
            yield "corrupt"
        else:
            yield None if 2 * valid_counts[copy] > valid_counts.total() else "diverged"
