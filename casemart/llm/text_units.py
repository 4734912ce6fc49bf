"""Split texts into hashed units for comparison across a corpus."""

import re
import string
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from casemart.llm import ragged
from casemart.llm.anchors import find_anchor_starts

_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))


class Units(NamedTuple):
    """Each unit's source row index, byte offsets within that text, and 128-bit digest."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    digests: list[bytes]


class Margins(NamedTuple):
    """Hashes of the context words ``before`` and ``after`` each window, nearest first.

    ``starts[n]`` and ``ends[n]`` are the window's byte offsets when extended by ``n`` words.
    """

    before: pa.ListArray
    after: pa.ListArray
    starts: pa.ListArray
    ends: pa.ListArray


def normalize_unit(unit: str) -> str:
    """Apply Unicode NFKC normalisation and case folding, and collapse whitespace."""
    return " ".join(_normalize_and_casefold(unit).split())


def separated_units(contents: pa.Array, separator: re.Pattern, min_chars: int) -> Units:
    """Split after each ``separator``, keeping units of at least ``min_chars`` once normalised."""
    spans, digests = [], []
    for row, content in enumerate(contents.to_pylist()):
        bounds = [
            0,
            *(match.end() for match in separator.finditer(content)),
            len(content),
        ]
        for start, end in zip(bounds, bounds[1:]):
            normalized = normalize_unit(
                content[start:end].decode(errors="surrogateescape")
            )
            if len(normalized) >= min_chars:
                spans.append((row, start, end))
                digests.append(
                    xxhash.xxh3_128_digest(normalized.encode(errors="surrogateescape"))
                )
    return Units(*np.array(spans, np.int64).reshape(-1, 3).T, digests)


def passage_units(contents: pa.Array, passage_words: int) -> Units:
    """Select content-defined word windows, ignoring line boundaries.

    Every run of ``passage_words`` words yields an anchor (see :mod:`casemart.llm.anchors`) covering
    just over two thirds of it. Identical runs yield identical windows, and adjacent runs usually
    share one, so there are only about six windows per ``passage_words`` words.
    """
    data, offsets = ragged.flat_bytes(contents)
    starts, ends, hashes = _split_and_hash_words(data, offsets)
    width = window_words(passage_words)
    anchor_starts = find_anchor_starts(
        hashes, np.searchsorted(starts, offsets), passage_words, width
    )
    digests = [
        xxhash.xxh3_128_digest(hashes[i : i + width]) for i in anchor_starts.tolist()
    ]

    starts = starts[anchor_starts]
    ends = ends[anchor_starts + width - 1]
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return Units(rows, starts - offsets[rows], ends - offsets[rows], digests)


def window_margins(
    contents: pa.Array, rows: np.ndarray, window_starts: np.ndarray, passage_words: int
) -> Margins:
    """Return context words around the given :func:`passage_units`, as far as a passage can extend."""
    data, offsets = ragged.flat_bytes(contents)
    starts, ends, hashes = _split_and_hash_words(data, offsets)
    word_offsets = np.searchsorted(starts, offsets)
    width = window_words(passage_words)
    first_indices = np.searchsorted(starts, offsets[rows] + window_starts)
    last_indices = first_indices + width - 1
    n_before = np.minimum(first_indices - word_offsets[rows], passage_words - width)
    n_after = np.minimum(
        word_offsets[rows + 1] - 1 - last_indices, passage_words - width
    )

    def gather(
        values: np.ndarray, start_indices: np.ndarray, step: int, counts: np.ndarray
    ) -> pa.Array:
        indices = step * ragged.ranges(step * start_indices, counts)
        return ragged.to_list_array(values[indices], ragged.lengths_to_offsets(counts))

    text_starts = offsets[ragged.row_numbers(word_offsets)]
    return Margins(
        before=gather(hashes.view(np.int64), first_indices - 1, -1, n_before),
        after=gather(hashes.view(np.int64), last_indices + 1, 1, n_after),
        starts=gather(starts - text_starts, first_indices, -1, n_before + 1),
        ends=gather(ends - text_starts, last_indices, 1, n_after + 1),
    )


def window_words(passage_words: int) -> int:
    """Return the window size, in words, used to detect passages of the given length."""
    return passage_words - max(passage_words // 3 - 1, 0)


def _normalize_and_casefold(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


def _split_and_hash_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start and end offsets and a hash of its normalised, case-folded form.

    A word's span includes one trailing space, but not a trailing line break.
    """
    in_word = ~_IS_SPACE[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    words = ragged.to_binary_array(
        data[in_word], ragged.lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    # Normalisation never adds or moves a line break, so one call handles the whole vocabulary.
    joined_vocabulary = b"\n".join(
        words.dictionary.to_numpy(zero_copy_only=False).tolist()
    )
    normalized = _normalize_and_casefold(
        joined_vocabulary.decode(errors="surrogateescape")
    ).encode(errors="surrogateescape")
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, normalized.split(b"\n")), np.uint64
    )

    is_space = np.append(data == ord(" "), False)
    is_space[offsets] = False
    return starts, ends + is_space[ends], hashes[words.indices.to_numpy()]
