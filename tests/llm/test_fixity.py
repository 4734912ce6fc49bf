"""Tests for WARC archives and fixity audits. All corruption is simulated."""

import gzip
import hashlib
import shutil
from datetime import datetime, timezone
from pathlib import Path

import pytest

from casemart.errors import SourceError
from casemart.llm import fixity, warc
from tests.comparison import assert_same_rows, rows_of
from tests.llm import corpus

NEW_YEAR = datetime(2024, 1, 1, tzinfo=timezone.utc)
PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD_LOCATION_COLUMNS = ("file", "offset", "length")


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    rows = [(n, f"http://example.com/{n}", corpus.prose(n)) for n in range(90)]
    rows += [
        (None, None, None),
        (90, "http://example.com/é \r\nX: y", ""),
        *[(91, "u", "x")] * 2,
    ]
    rows.append((92, "http://example.com/long", corpus.prose(92, 200_000)))
    pages = corpus.with_conflicting_columns(
        spark.createDataFrame(rows, PAGES_SCHEMA).coalesce(2), *RECORD_LOCATION_COLUMNS
    )
    archive_dir = tmp_path_factory.mktemp("an archive")
    return archive_dir, warc.write_archive(
        pages, str(archive_dir), NEW_YEAR, shard_bytes=12_000
    )


@pytest.fixture
def replicas(original, tmp_path):
    return {name: str(shutil.copytree(original[0], tmp_path / name)) for name in "abc"}


def overwrite(archive_dir, location, content):
    file, offset, _ = location
    with open(Path(archive_dir, file), "r+b") as stream:
        stream.seek(offset)
        stream.write(content)


def test_records_are_gzip_members_at_catalogued_offsets(spark, original):
    archive_dir, catalogue = original
    assert catalogue.count() == 95
    assert_same_rows(
        warc.catalogue_archive(spark, str(archive_dir)),
        rows_of(catalogue, *RECORD_LOCATION_COLUMNS),
    )

    def read_record(condition):
        file, offset, length = (
            catalogue.where(condition).select(*RECORD_LOCATION_COLUMNS).first()
        )
        return gzip.decompress(
            (archive_dir / file).read_bytes()[offset : offset + length]
        ).decode()

    body = corpus.prose(7)
    assert read_record("page_id = 7").endswith(
        f"Length: {len(body.encode())}\r\n\r\n{body}\r\n\r\n"
    )
    assert "URI: http://example.com/%C3%A9%20%0D%0AX:%20y\r\n" in read_record(
        "page_id = 90"
    )
    assert "URI: about:blank\r\n" in read_record("page_id IS NULL")


def test_identical_replicas_have_same_merkle_root_and_no_faults(original, replicas):
    trees = fixity.build_segment_trees(original[1], replicas)
    assert fixity.compute_replica_roots(trees).select("digest").distinct().count() == 1
    assert fixity.audit_replicas(original[1], replicas).isEmpty()


@pytest.mark.parametrize("segment_bytes", [3000, fixity.SEGMENT_BYTES])
def test_audit_locates_every_fault_type(spark, original, replicas, segment_bytes):
    catalogue = original[1]
    locations = sorted(rows_of(catalogue, *RECORD_LOCATION_COLUMNS))
    file_names = sorted({file for file, _, _ in locations})
    corrupted, truncated, _, extended = (
        [loc for loc in locations if loc[0] == name] for name in file_names[:4]
    )

    overwrite(replicas["a"], corrupted[3], b"rot")
    overwrite(replicas["b"], corrupted[3], b"rot")
    # Changing the timestamp in a gzip header leaves the record valid.
    overwrite(replicas["c"], corrupted[9], b"\x1f\x8b\x08\x00time")
    truncated_path = Path(replicas["b"], file_names[1])
    truncated_path.write_bytes(truncated_path.read_bytes()[: truncated[-2][1] + 5])
    eof_location = (file_names[3], sum(extended[-1][1:]), 0)
    overwrite(replicas["a"], eof_location, b"more")
    Path(replicas["c"], file_names[2]).unlink()

    expected = [("a", *corrupted[3], "corrupt"), ("b", *corrupted[3], "corrupt")]
    expected += [("c", *corrupted[9], "diverged"), ("a", *eof_location, "surplus")]
    expected += [("b", *truncated[-2], "truncated"), ("b", *truncated[-1], "missing")]
    expected += [
        ("c", *location, "missing")
        for location in locations
        if location[0] == file_names[2]
    ]

    null_row_df = spark.createDataFrame([(None,) * 5], catalogue.schema)
    edge_case_catalogue = corpus.with_conflicting_columns(
        catalogue.union(catalogue).union(null_row_df), "replica", "digest"
    )
    assert_same_rows(
        fixity.audit_replicas(edge_case_catalogue, replicas, segment_bytes), expected
    )
    with pytest.raises(Exception, match=SourceError.__name__):
        warc.catalogue_archive(spark, replicas["b"]).collect()


def test_merkle_comparison_skips_matching_subtrees():
    leaves = [hashlib.sha256(bytes([n])).digest() for n in range(13)]
    intact_tree = fixity.build_merkle_levels(leaves)
    corrupt_tree = fixity.build_merkle_levels([*leaves[:12], bytes(32)])
    assert fixity.find_mismatched_leaves([intact_tree, corrupt_tree]) == [12]
    corrupt_tree[-1] = bytes(32) + corrupt_tree[-1][32:]
    assert fixity.find_mismatched_leaves([intact_tree, corrupt_tree]) == [12]


def test_empty_table(spark, folder):
    catalogue = warc.write_archive(
        spark.createDataFrame([], PAGES_SCHEMA), folder, NEW_YEAR
    )
    assert fixity.audit_replicas(
        catalogue, {"a": folder, "b": f"{folder}-copy"}
    ).isEmpty()
