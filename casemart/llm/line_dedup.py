"""Deduplicate lines, paragraphs and passages across a corpus, e.g. to remove boilerplate."""

import re
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm import ragged, tasks
from casemart.llm.documents import (
    DOCUMENT_KEY_TYPE,
    join_document_results,
    document_key,
    text_bytes,
    remove_spans,
)
from casemart.llm.spans import merge_spans
from casemart.llm.text_units import (
    Units,
    passage_units,
    separated_units,
    window_margins,
)
from casemart.llm.workspace import workspace
from casemart.operators.joins import lookup_join, prefilter_by_keys
from casemart.scratch import materialize

# Delimiter for each unit type. Removing a unit also removes its trailing delimiter.
SEPARATORS = {"line": re.compile(rb"\n"), "paragraph": re.compile(rb"\n\s*\n")}
_OCCURRENCE_TYPE = (
    f"struct<rank: double, document: {DOCUMENT_KEY_TYPE}, doc_id: bigint>"
)
_REMOVED_SPAN_TYPE = (
    "struct<start: int, end: int, kept_doc_id: bigint, kept_start: int>"
)
_MARGINS_SCHEMA = (
    "before array<bigint>, after array<bigint>, starts array<int>, ends array<int>"
)


def remove_repeated_units(
    docs: DataFrame,
    unit: str = "line",
    rank: Column | None = None,
    min_chars: int = 1,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove from ``text`` every ``unit`` (line or paragraph) that occurs earlier in the corpus.

    Units are compared by a 128-bit digest of their normalised form. The first occurrence is kept,
    ordered by numeric ``rank`` (ascending, nulls last), then corpus order, then offset. Blank
    units and units shorter than ``min_chars`` after normalisation are always kept.

    Line matching misses duplicate passages embedded in otherwise different lines. Set
    ``passage_words`` to also treat word windows as units (see :func:`passage_units`). This detects
    every duplicate passage of at least that length, and each removed span is extended over
    adjacent words that match the kept occurrence. A passage is therefore removed in full, unless
    the kept occurrence covers only part of it, in which case fewer than ``passage_words / 3``
    words may remain at either end. Duplicates of up to two thirds of ``passage_words`` are kept.

    The added ``removed`` column lists the removed spans, with overlapping units merged. ``start``
    and ``end`` are UTF-8 byte offsets into the original text; ``kept_doc_id`` and ``kept_start``
    locate the earliest occurrence of the span's first unit.

    Every row is returned, even if all of its text is removed. Null and empty texts are unchanged.
    Null ids sort last. Duplicate rows count as one document with their lowest rank, and are not
    deduplicated against each other. Empty input produces an empty result. An existing ``removed``
    column is overwritten.
    """
    if unit not in SEPARATORS:
        raise ValueError(
            f"The unit must be one of {', '.join(SEPARATORS)}, not {unit!r}."
        )
    if passage_words is not None and passage_words < 1:
        raise ValueError("A passage must have at least one word.")
    split_units = partial(
        separated_units, separator=SEPARATORS[unit], min_chars=max(min_chars, 1)
    )
    sort_key = F.struct(
        F.coalesce(F.lit(rank).cast("double"), F.lit(float("nan"))).alias("rank"),
        document_key().alias("document"),
        F.col("doc_id").cast("bigint").alias("doc_id"),
    )
    texts = docs.select(sort_key.alias("place"), text_bytes().alias("content"))
    with workspace(docs.sparkSession) as persist:
        units = tasks.map_batches(
            partial(_list_units, split_units, passage_words),
            texts,
            f"place {_OCCURRENCE_TYPE}, start int, end int, digest binary, is_window boolean",
        )
        duplicate_spans = _find_duplicate_spans(units)
        if passage_words is not None:
            duplicate_spans = _extend_duplicate_spans(
                duplicate_spans, texts, passage_words
            )
        duplicate_spans = persist(duplicate_spans.select("document", "removed"))

    docs_with_spans = join_document_results(
        docs, duplicate_spans, "removed", default=F.array()
    )
    deduplicated_text = remove_spans(text_bytes(), F.col("removed")).cast("string")
    return docs_with_spans.withColumn(
        "text",
        F.when(F.size("removed") > 0, deduplicated_text).otherwise(F.col("text")),
    )


def _find_duplicate_spans(units: DataFrame) -> DataFrame:
    """Return the ``removed`` spans and ``edges`` of each ``document`` that has units to remove.

    ``edges`` holds the first and last window of each run of overlapping duplicate windows.
    """
    is_first = (F.col("place.document") == F.col("first.document")) & (
        F.col("start") == F.col("first.start")
    )
    duplicate_units = F.sort_array(
        F.collect_set(F.struct("start", "end", "first", "is_window"))
    )
    spans = F.transform(
        "lost",
        lambda unit: _removed_span(
            unit.start, unit.end, unit.first.doc_id, unit.first.start
        ),
    )
    with workspace(units.sparkSession) as persist:
        units = materialize(units)
        duplicate_digests = materialize(
            units.groupBy("digest")
            .agg(
                F.min(F.struct("place.*", "start")).alias("first"),
                F.count("*").alias("count"),
            )
            .where(F.col("count") > 1)
        )
        return persist(
            lookup_join(
                units, duplicate_digests, ["digest"], key_counts=duplicate_digests
            )
            .where(~is_first)
            .groupBy(F.col("place.document").alias("document"))
            .agg(duplicate_units.alias("lost"))
            .withColumn("windows", F.filter("lost", lambda unit: unit.is_window))
            .select(
                "document",
                merge_spans(spans, _REMOVED_SPAN_TYPE, min_overlap=1).alias("removed"),
                _boundary_windows(F.col("windows")).alias("edges"),
            )
        )


def _boundary_windows(windows: Column) -> Column:
    def is_boundary(window: Column, index: Column) -> Column:
        prev_window = F.get(windows, index - 1)
        next_window = F.get(windows, index + 1)
        is_interior = (prev_window.end > window.start) & (
            next_window.start < window.end
        )
        return ~is_interior.eqNullSafe(True)

    return F.filter(windows, is_boundary)


def _extend_duplicate_spans(
    spans: DataFrame, texts: DataFrame, passage_words: int
) -> DataFrame:
    """Extend spans over adjacent words that match the context of the first occurrence."""
    boundaries = spans.select("document", F.inline("edges")).select(
        F.struct("document", "start").alias("window"),
        F.struct("first.document", "first.start").alias("kept_window"),
        F.col("first.doc_id").alias("kept_doc_id"),
    )
    windows = boundaries.select(F.inline(F.array("window", "kept_window")))
    margins = materialize(_compute_margins(windows, texts, passage_words))
    margin_pairs = lookup_join(
        boundaries, margins.toDF("kept_window", "kept"), ["kept_window"]
    ).join(margins.toDF("window", "own"), "window")

    duplicate, original = F.col("own"), F.col("kept")
    n_before = _common_prefix_length(duplicate.before, original.before)
    n_after = _common_prefix_length(duplicate.after, original.after)
    span = _removed_span(
        duplicate.starts[n_before],
        duplicate.ends[n_after],
        F.col("kept_doc_id"),
        original.starts[n_before],
    )
    extended_spans = margin_pairs.groupBy("window.document").agg(
        F.collect_list(span).alias("wider")
    )
    all_spans = F.sort_array(F.concat("removed", F.coalesce("wider", F.array())))
    return spans.join(extended_spans, "document", "left").withColumn(
        "removed", merge_spans(all_spans, _REMOVED_SPAN_TYPE, min_overlap=1)
    )


def _compute_margins(
    windows: DataFrame, texts: DataFrame, passage_words: int
) -> DataFrame:
    """Return each distinct ``window`` with its ``margins`` (the surrounding words).

    Only texts that contain one of these windows are split into words again.
    """
    window_starts = materialize(
        windows.groupBy("document").agg(F.collect_set("start").alias("starts"))
    )
    contents = prefilter_by_keys(
        texts.select("place.document", "content"), window_starts.select("document")
    )
    margins = tasks.map_batches(
        partial(_list_margins, passage_words),
        contents.join(window_starts, "document"),
        f"document {DOCUMENT_KEY_TYPE}, start int, {_MARGINS_SCHEMA}",
    )
    return margins.distinct().select(
        F.struct("document", "start").alias("window"),
        F.struct("before", "after", "starts", "ends").alias("margins"),
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def _removed_span(
    start: Column, end: Column, kept_doc_id: Column, kept_start: Column
) -> Column:
    return F.struct(start, end, kept_doc_id, kept_start).cast(_REMOVED_SPAN_TYPE)


def _list_units(
    separated: Callable[[pa.Array], Units],
    passage_words: int | None,
    batch: pa.RecordBatch,
) -> Iterator[tasks.Columns]:
    for row_slice in tasks.text_slices(batch["content"]):
        contents = batch["content"][row_slice]
        unit_groups = [(separated(contents), False)]
        if passage_words is not None:
            unit_groups.append((passage_units(contents, passage_words), True))
        for units, is_window in unit_groups:
            yield {
                "place": batch["place"][row_slice].take(units.rows),
                "start": units.starts,
                "end": units.ends,
                "digest": units.digests,
                "is_window": np.full(len(units.rows), is_window),
            }


def _list_margins(passage_words: int, batch: pa.RecordBatch) -> Iterator[tasks.Columns]:
    for row_slice in tasks.text_slices(batch["content"]):
        starts, offsets = ragged.flat_values(batch["starts"][row_slice])
        row_indices = ragged.row_numbers(offsets)
        margins = window_margins(
            batch["content"][row_slice], row_indices, starts, passage_words
        )
        yield {
            "document": batch["document"][row_slice].take(row_indices),
            "start": starts,
            **margins._asdict(),
        }
