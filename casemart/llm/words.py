"""Vectorised word and character operations on batches of texts."""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from casemart.llm import ragged

_SURROGATES = slice(0xD800, 0xE000)


@dataclass(frozen=True)
class Words:
    """Words split on ASCII whitespace and dictionary-encoded as indices into a vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[ids]
        offsets = ragged.lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, ids[is_word].astype(np.int64), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each word's source text."""
        return ragged.row_numbers(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.offsets[1:][self.rows] - np.arange(len(self.ids))

    def occurrences(self) -> np.ndarray:
        """Return each word's occurrence count within its text."""
        return ragged.occurrence_counts(self.rows * len(self.vocabulary) + self.ids)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        terms = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64)[self.ids]

    def totals(self, term_values: np.ndarray) -> np.ndarray:
        """Sum ``term_values``, indexed by vocabulary id, over the words of each text."""
        return ragged.row_sums(term_values[self.ids], self.offsets)

    @cached_property
    def characters(self) -> tuple[np.ndarray, np.ndarray]:
        """The code points and offsets of the vocabulary terms."""
        return code_points(self.vocabulary)

    def count_characters(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters in each vocabulary term whose code point is set in ``mask``."""
        points, offsets = self.characters
        return ragged.row_sums(mask[points], offsets)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of ``texts``, which must be non-null, valid UTF-8."""
    data, _ = ragged.flat_bytes(texts)
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return points, ragged.lengths_to_offsets(pc.utf8_length(texts).to_numpy())


@cache
def characters_where(test: Callable[[pa.Array], pa.Array]) -> np.ndarray:
    """Build a boolean code point mask from an Arrow string predicate such as ``utf8_is_alpha``."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    points[_SURROGATES] = 0
    data = np.frombuffer(str(points, "utf-32-le").encode(), np.uint8)
    offsets = np.append(np.flatnonzero(starts_character(data)), len(data))
    characters = ragged.to_binary_array(data, offsets).cast(pa.large_string())
    return test(characters).to_numpy(zero_copy_only=False)


@cache
def characters_among(characters: str) -> np.ndarray:
    """Build a boolean code point mask that is true for the given characters."""
    mask = np.zeros(sys.maxunicode + 1, bool)
    mask[[ord(character) for character in characters]] = True
    return mask


def starts_character(utf8: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the bytes that are not UTF-8 continuation bytes."""
    return (utf8 & 0xC0) != 0x80
