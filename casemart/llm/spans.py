"""Interval merging for text spans marked for removal, given as ``start`` and ``end`` offsets."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from casemart.llm import ragged, tasks


def merge_spans(spans: Column, span_type: str, min_overlap: int = 0) -> Column:
    """Merge the spans in a sorted list that overlap by at least ``min_overlap`` bytes.

    With 0, adjacent spans are merged too. A merged span takes its other fields from its first span.
    """
    return tasks.map_values(
        partial(_merge_span_lists, min_overlap), spans, f"array<{span_type}>"
    )


def find_connected_runs(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first span index and the end offset of each run of overlapping or adjacent spans.

    Spans must be sorted by row and start offset.
    """
    running_max_end = np.maximum.accumulate(rows << 32 | ends)
    first_idx = np.flatnonzero(
        (rows << 32 | starts) > np.append(-1, running_max_end)[:-1]
    )
    return first_idx, np.maximum.reduceat(ends, first_idx)


def _merge_span_lists(min_overlap: int, span_lists: pa.ListArray) -> pa.ListArray:
    spans = span_lists.flatten()
    rows = span_lists.value_parent_indices().to_numpy()
    starts = spans.field("start").to_numpy()
    ends = spans.field("end").to_numpy()
    first_idx, run_ends = find_connected_runs(rows, starts + min_overlap, ends)
    fields = dict(zip(spans.type.names, spans.take(first_idx).flatten()), end=run_ends)
    merged = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return ragged.to_list_array(
        merged, np.searchsorted(rows[first_idx], np.arange(len(span_lists) + 1))
    )
