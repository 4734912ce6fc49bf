"""Cache token ids to avoid tokenising the same piece of text repeatedly."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from casemart.llm import ragged

CAPACITY_BYTES = 64 << 20


class PieceCache:
    """Cache of token ids by piece, backed by two Arrow arrays and cleared when over capacity.

    ``tokenize`` maps an array of distinct pieces to a list of int32 ids for each.
    """

    def __init__(
        self,
        tokenize: Callable[[pa.Array], pa.ListArray],
        capacity_bytes: int = CAPACITY_BYTES,
    ):
        self._tokenize = tokenize
        self._capacity_bytes = capacity_bytes
        self._forget()

    def encode(self, texts: pa.Array, is_piece_start: np.ndarray) -> pa.ListArray:
        """Return each text's token ids. ``is_piece_start`` marks the first byte of each piece."""
        data, text_offsets = ragged.flat_bytes(texts)
        piece_offsets = np.append(np.flatnonzero(is_piece_start), len(data))
        pieces = ragged.to_binary_array(data, piece_offsets).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        first_piece_idx = np.searchsorted(piece_offsets, text_offsets)
        return pa.ListArray.from_arrays(ids.offsets.take(first_piece_idx), ids.values)

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > self._capacity_bytes:
            self._forget()
        # Searching in this direction builds the hash table over the smaller of the two arrays.
        input_idx = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(pieces), -1)
        cache_idx[input_idx[hits]] = hits

        misses = np.flatnonzero(cache_idx < 0)
        if len(misses):
            cache_idx[misses] = len(self._pieces) + np.arange(len(misses))
            new_pieces = pieces.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._tokenize(new_pieces)])
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return self._ids.take(cache_idx)

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
