"""Exact substring deduplication across a corpus, using a partitioned suffix array.

Sorting all suffixes would shuffle a hundred bytes per byte of text. Suffixes are instead
partitioned by the anchor of their first window (see :mod:`casemart.llm.anchors`):

1. Count anchors. A window whose anchor occurs only once cannot be a duplicate.
2. Shuffle the remaining windows as fragments, which cost a few bytes per window.
3. Re-split the fragments of skewed anchors using longer anchors.
4. Sort each partition's suffixes and keep only the earliest occurrence of each window.

Hashes only determine partitioning. Duplicates are confirmed by byte comparison before removal.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casemart.llm import ragged, tasks
from casemart.llm.anchors import Fragments, split_into_fragments
from casemart.llm.documents import (
    DOCUMENT_KEY_TYPE,
    join_document_results,
    find_singleton_items,
    document_key,
    text_bytes,
    remove_spans,
)
from casemart.llm.spans import find_connected_runs, merge_spans
from casemart.llm.suffix_sort import rank_suffixes
from casemart.llm.workspace import workspace
from casemart.operators.joins import lookup_join
from casemart.scratch import materialize

# Target fragments per sort partition. Each fragment has up to about 0.75 * ``min_bytes`` windows.
FRAGMENTS_PER_SORT = 6_000
# A segment of a document. Null content marks a confirmed duplicate.
_FRAGMENT_SCHEMA = (
    f"document {DOCUMENT_KEY_TYPE}, start int, end int, anchor bigint, content binary"
)
_SPAN_TYPE = "struct<start: int, end: int>"


def remove_repeated_strings(
    docs: DataFrame, min_bytes: int = 100, fragments_per_sort: int = FRAGMENTS_PER_SORT
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur earlier in the corpus.

    Occurrences are ordered by document, then by start offset. They may overlap but never cross
    documents, and are matched against the original input. Adds ``removed``, the maximal duplicate
    spans as ``start`` and ``end`` offsets, and ``kept_bytes``, the remaining content. The latter is
    binary because a span may end inside a multi-byte character.

    Null and empty texts have no kept or removed bytes. Null ids sort last, and ties on id are
    broken by text hash. Duplicate rows count as one document and are not deduplicated against each
    other. Empty input gives an empty result. Existing columns with the same names are overwritten.
    """
    if min_bytes < 1 or fragments_per_sort < 2:
        raise ValueError(
            "min_bytes must be at least 1, and fragments_per_sort at least 2."
        )
    texts = docs.select(
        document_key().alias("document"),
        F.lit(0).alias("start"),
        text_bytes().alias("content"),
    )
    splitter = _Cutter(min_bytes, level=0)
    with workspace(docs.sparkSession) as persist_result:
        segments = materialize(_find_candidate_fragments(texts, splitter))
        segments = _split_skewed_anchors(segments, splitter, fragments_per_sort)
        fragments = segments.where(F.isnotnull("anchor"))
        partition = F.pmod(
            F.xxhash64("anchor"), 1 + fragments.count() // fragments_per_sort
        )
        duplicates = tasks.map_groups(
            splitter.sort,
            fragments.withColumn("partition", partition),
            ["partition"],
            _FRAGMENT_SCHEMA,
        )
        spans = persist_result(
            duplicates.unionByName(segments.where(F.isnull("anchor")))
            .groupBy("document")
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
            .select(
                "document", merge_spans(F.col("spans"), _SPAN_TYPE).alias("removed")
            )
        )
    docs_with_spans = join_document_results(docs, spans, "removed", default=F.array())
    return docs_with_spans.withColumn(
        "kept_bytes", remove_spans(text_bytes(), F.col("removed"))
    )


def _find_candidate_fragments(texts: DataFrame, splitter: "_Cutter") -> DataFrame:
    """Return the fragments whose anchor occurs more than once in the corpus."""
    texts = texts.withColumn("holder", F.col("document.hash"))
    anchors = tasks.map_batches(
        splitter.list_anchors,
        texts.select("holder", "content"),
        "holder bigint, anchor bigint",
    )
    # A document's anchors are spread across all tasks, so repartition before aggregating them.
    unique_anchors = (
        find_singleton_items(anchors, "anchor", "holder")
        .repartition("holder")
        .groupBy("holder")
        .agg(F.collect_list("anchor").alias("unique_anchors"))
    )
    return tasks.map_batches(
        splitter.cut, texts.join(unique_anchors, "holder", "left"), _FRAGMENT_SCHEMA
    )


def _split_skewed_anchors(
    segments: DataFrame, splitter: "_Cutter", max_fragments: int
) -> DataFrame:
    """Re-split fragments until no anchor has more than ``max_fragments``.

    Skewed anchors are salted. Within each salt bucket, identical fragments are deduplicated to
    their earliest occurrence, and a longer anchor separates the rest.
    """
    completed = []
    while True:
        counts = segments.where(F.isnotnull("anchor")).groupBy("anchor").count()
        skewed_anchors = materialize(counts.where(F.col("count") > max_fragments))
        if skewed_anchors.isEmpty():
            return reduce(DataFrame.unionByName, completed, segments)
        completed.append(lookup_join(segments, skewed_anchors, ["anchor"], "left_anti"))
        salt = F.pmod(
            F.xxhash64("document", "start"), F.ceil(F.col("count") / max_fragments)
        )
        salted = (
            lookup_join(segments, skewed_anchors, ["anchor"], key_counts=skewed_anchors)
            .repartition("anchor", salt)
            .sortWithinPartitions("anchor", "content")
        )
        splitter = _Cutter(splitter.window_bytes, splitter.level + 1)
        segments = materialize(
            tasks.map_batches(splitter.cut, salted, _FRAGMENT_SCHEMA)
        )


@dataclass(frozen=True)
class _Cutter:
    """Executor-side fragment splitting and duplicate detection.

    Each ``level`` lengthens the anchor, dividing the gap between anchor and window length by four.
    """

    window_bytes: int
    level: int

    def list_anchors(self, batch: pa.RecordBatch) -> Iterator[tasks.Columns]:
        data, offsets = ragged.flat_bytes(batch["content"])
        for fragments in self._fragments(data, offsets):
            rows = np.searchsorted(offsets, fragments.starts, side="right") - 1
            yield {"holder": batch["holder"].take(rows), "anchor": fragments.anchors}

    def cut(self, batch: pa.RecordBatch) -> Iterator[tasks.Columns]:
        """Split segments into fragments, resolving duplicates within each block immediately."""
        texts = _Texts(batch)
        for fragments in self._fragments(texts.data, texts.offsets):
            if "unique_anchors" in batch.schema.names and len(fragments.starts):
                first_row, last_row = texts.rows_at(fragments.starts[[0, -1]])
                unique_anchors = batch["unique_anchors"][
                    first_row : last_row + 1
                ].flatten()
                is_unique = pc.is_in(fragments.anchors, unique_anchors).to_numpy(
                    zero_copy_only=False
                )
                fragments = fragments.where(~is_unique)
            is_duplicate = self._later_fragments(texts, fragments)
            duplicates = fragments.where(is_duplicate)
            candidates = fragments.where(~is_duplicate)
            yield texts.repeated(duplicates.starts, self._lengths(duplicates))
            yield texts.unsettled(
                candidates.starts, self._lengths(candidates), candidates.anchors
            )

    def sort(self, batch: pa.RecordBatch) -> tasks.Columns:
        """Return the duplicate spans in a batch, which must hold all fragments for its anchors."""
        texts = _Texts(batch)
        window_counts = np.diff(texts.offsets) - self.window_bytes + 1
        fragments = Fragments(
            texts.offsets[:-1], window_counts, batch["anchor"].to_numpy()
        )
        # Deduplicate whole fragments first to avoid ranking every window of identical fragments.
        is_duplicate = self._later_fragments(texts, fragments)
        duplicates = fragments.where(is_duplicate)
        candidates = fragments.where(~is_duplicate)
        candidates = candidates.where(ragged.occurrence_counts(candidates.anchors) > 1)

        starts = ragged.ranges(candidates.starts, candidates.windows)
        lengths = np.full(len(starts), self.window_bytes)
        is_duplicate = texts.starts_earlier(starts, lengths)
        return texts.repeated(
            np.concatenate([duplicates.starts, starts[is_duplicate]]),
            np.concatenate([self._lengths(duplicates), lengths[is_duplicate]]),
        )

    def _fragments(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Fragments]:
        anchor_bytes = self.window_bytes - 3 * self.window_bytes // 4 ** (
            self.level + 1
        )
        return split_into_fragments(
            data, offsets, self.window_bytes, anchor_bytes, seed=self.level
        )

    def _lengths(self, fragments: Fragments) -> np.ndarray:
        return fragments.windows + self.window_bytes - 1

    def _later_fragments(self, texts: "_Texts", fragments: Fragments) -> np.ndarray:
        has_shared_anchor = ragged.occurrence_counts(fragments.anchors) > 1
        candidates = fragments.where(has_shared_anchor)
        is_duplicate = np.zeros_like(has_shared_anchor)
        is_duplicate[has_shared_anchor] = texts.starts_earlier(
            candidates.starts, self._lengths(candidates)
        )
        return is_duplicate


class _Texts:
    """A batch of segments as one flat byte array. A *position* is an index into that array."""

    def __init__(self, batch: pa.RecordBatch):
        self.data, self.offsets = ragged.flat_bytes(batch["content"])
        self._documents = batch["document"]
        self._shifts = batch["start"].to_numpy() - self.offsets[:-1]
        ids, hashes = (field.to_numpy() for field in self._documents.flatten())
        order = np.lexsort([hashes, ids])
        is_new_document = (np.diff(ids[order]) != 0) | (np.diff(hashes[order]) != 0)
        self._document_ranks = np.empty_like(order)
        self._document_ranks[order] = ragged.lengths_to_offsets(is_new_document)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def starts_earlier(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Flag each given substring that duplicates another of them earlier in the corpus."""
        sort_keys = self._places(positions)
        ranks = rank_suffixes(self.data, positions, lengths)
        earliest = np.full(len(ranks), np.iinfo(np.int64).max)
        np.minimum.at(earliest, ranks, sort_keys)
        return sort_keys > earliest[ranks]

    def repeated(self, positions: np.ndarray, lengths: np.ndarray) -> tasks.Columns:
        """Merge duplicate substrings into segments with null anchor and content."""
        order = np.argsort(positions, kind="stable")
        positions, ends = positions[order], (positions + lengths)[order]
        first_idx, ends = find_connected_runs(self.rows_at(positions), positions, ends)
        nulls = pa.nulls(len(first_idx))
        return self._located(positions[first_idx], ends) | {
            "anchor": nulls,
            "content": nulls,
        }

    def unsettled(
        self, positions: np.ndarray, lengths: np.ndarray, anchors: np.ndarray
    ) -> tasks.Columns:
        """Return candidate segments with content, deduplicated by document, start and length."""
        order = np.lexsort([lengths, self._places(positions)])
        deltas = np.diff([self._places(positions[order]), lengths[order]], prepend=-1)
        distinct_idx = order[deltas.any(axis=0)]
        positions, lengths = positions[distinct_idx], lengths[distinct_idx]
        substrings = (
            self.data[pos : pos + n]
            for pos, n in zip(positions.tolist(), lengths.tolist())
        )
        content = ragged.to_binary_array(
            b"".join(substrings), ragged.lengths_to_offsets(lengths)
        )
        span_columns = self._located(positions, positions + lengths)
        return span_columns | {"anchor": anchors[distinct_idx], "content": content}

    def _places(self, positions: np.ndarray) -> np.ndarray:
        """Return integer sort keys that put the positions in corpus order."""
        rows = self.rows_at(positions)
        return self._document_ranks[rows] << 32 | positions + self._shifts[rows]

    def _located(self, positions: np.ndarray, ends: np.ndarray) -> dict:
        rows = self.rows_at(positions)
        return {
            "document": self._documents.take(rows),
            "start": positions + self._shifts[rows],
            "end": ends + self._shifts[rows],
        }
