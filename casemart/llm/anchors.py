"""Split texts into fragments keyed by minimizer, so that identical windows share a key.

A window's *anchor* is its minimizer: the substring with the smallest hash, taking the leftmost on
ties (Schleimer, Wilkerson and Aiken, 2003). It depends only on the window's bytes, so identical
windows have identical anchors. Adjacent windows usually share an anchor; such a run is a *fragment*.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Number of windows processed per block, regardless of text length.
BLOCK_WINDOWS = 1 << 19
# An arbitrary odd base for polynomial hashes modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(2**32 - 1)


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's start offset, window count and anchor hash."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def where(self, mask: np.ndarray) -> "Fragments":
        return Fragments(*(column[mask] for column in self))


def split_into_fragments(
    data: np.ndarray,
    offsets: np.ndarray,
    window_bytes: int,
    anchor_bytes: int,
    seed: int = 0,
) -> Iterator[Fragments]:
    """Yield fragments block by block, covering each window of the texts exactly once."""
    for block_start, hashes, minimizers in _iter_block_minimizers(
        data, window_bytes, anchor_bytes, seed
    ):
        # A fragment also ends at the last window that fits within its text.
        block_end = block_start + len(minimizers) + window_bytes
        text_bounds = (
            offsets[slice(*np.searchsorted(offsets, [block_start, block_end]))]
            - block_start
        )
        is_boundary = np.concatenate(
            [[True], minimizers[1:] != minimizers[:-1], [True]]
        )
        is_boundary[
            np.clip([text_bounds, text_bounds - window_bytes + 1], 0, len(minimizers))
        ] = True
        boundaries = np.flatnonzero(is_boundary)

        starts = block_start + boundaries[:-1]
        text_ends = offsets[np.searchsorted(offsets, starts, side="right")]
        anchors = hashes[minimizers[boundaries[:-1]] & _POSITION_MASK].view(np.int64)
        yield Fragments(starts, np.diff(boundaries), anchors).where(
            starts + window_bytes <= text_ends
        )


def find_anchor_starts(
    symbols: np.ndarray, offsets: np.ndarray, window_length: int, anchor_length: int
) -> np.ndarray:
    """Return the anchor start offsets for all text windows. A symbol is a byte or a 64-bit hash."""
    text_ends = np.repeat(offsets[1:], np.diff(offsets))
    in_bounds = np.arange(len(symbols)) + window_length <= text_ends
    is_start = np.zeros(len(symbols), bool)
    for block_start, _, minimizers in _iter_block_minimizers(
        symbols, window_length, anchor_length, seed=0
    ):
        is_start[block_start:][
            minimizers[in_bounds[block_start : block_start + len(minimizers)]]
            & _POSITION_MASK
        ] = True
    return np.flatnonzero(is_start)


def _iter_block_minimizers(
    symbols: np.ndarray, window_length: int, anchor_length: int, seed: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each block's start offset, candidate anchor hashes and per-window minimizers.

    The low 32 bits of a minimizer hold the anchor's position in the block.
    """
    powers = _powers(BLOCK_WINDOWS + window_length, seed)
    for block_start in range(0, len(symbols) - window_length + 1, BLOCK_WINDOWS):
        block = symbols[block_start : block_start + BLOCK_WINDOWS + window_length - 1]
        hashes = _rolling_hashes(block, anchor_length, powers)
        candidates = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        yield block_start, hashes, _sliding_minimum(
            candidates, window_length - anchor_length + 1
        )


def _rolling_hashes(block: np.ndarray, width: int, powers: np.ndarray) -> np.ndarray:
    base_powers, inverse_powers = powers
    prefix_sums = np.zeros(len(block) + 1, np.uint64)
    np.cumsum(block * base_powers[: len(block)], out=prefix_sums[1:])
    hashes = prefix_sums[width:] - prefix_sums[:-width]
    hashes *= inverse_powers[: len(hashes)]
    return hashes


@lru_cache(maxsize=1)
def _powers(size: int, seed: int) -> np.ndarray:
    """Return powers of the base (from exponent 1) and of its modular inverse (from exponent 0)."""
    base = pow(_HASH_BASE, 2 * seed + 1, 2**64)
    factors = np.repeat(
        np.array([[base], [pow(base, -1, 2**64)]], np.uint64), size, axis=1
    )
    factors[1, 0] = 1
    return np.cumprod(factors, axis=1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
