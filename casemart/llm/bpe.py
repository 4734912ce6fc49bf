"""Byte-level byte-pair encoding and decoding, with a vocabulary of merge ranks."""

import base64
import heapq
from collections.abc import Sequence
from functools import cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casemart.llm import ragged, tasks
from casemart.llm.documents import unique_column_name, valid_text
from casemart.llm.piece_cache import PieceCache
from casemart.llm.pretokenizer import piece_starts

SLICE_BYTES = 4 << 20
# Vectorized merging handles one pair per piece per pass, so a long piece would stall the batch.
LONG_PIECE_BYTES = 48
_NO_RANK = 2**31 - 1

# Available encoder outputs: token ids, each token's UTF-8 byte offset, and whether the ids decode
# back to the original text.
OUTPUTS = {
    "token_ids": "array<int>",
    "token_offsets": "array<int>",
    "is_lossless": "boolean",
}
USUAL_OUTPUTS = ("token_ids", "token_offsets")


def encode_documents(
    docs: DataFrame, ranks_file: str, outputs: Sequence[str] = USUAL_OUTPUTS
) -> DataFrame:
    """Tokenize each document, adding ``n_tokens`` and the requested :data:`OUTPUTS` columns.

    ``ranks_file`` contains a base64 token and its rank on each line, and must be readable on every
    executor. No special tokens are added or recognised. No shuffle is required.

    Null and empty texts have no tokens, and invalid UTF-8 bytes are replaced with U+FFFD. On rank
    ties, the leftmost pair merges first. Document ids are ignored, and duplicate rows are each
    encoded. Empty input produces an empty result. Existing columns of the same name are overwritten.
    """
    temp_col = unique_column_name(docs, "encoded")
    return (
        docs.withColumn(temp_col, encode(valid_text(), ranks_file, outputs))
        .withColumns({name: F.col(temp_col)[name] for name in ("n_tokens", *outputs)})
        .drop(temp_col)
    )


def encode(
    text: Column, ranks_file: str, outputs: Sequence[str] = USUAL_OUTPUTS
) -> Column:
    """Encode valid, non-null text as a struct of ``n_tokens`` and the requested :data:`OUTPUTS`."""
    schema = ", ".join(
        ["n_tokens bigint", *(f"{name} {OUTPUTS[name]}" for name in outputs)]
    )
    return tasks.map_texts(
        partial(_encode, ranks_file, outputs), text, schema, SLICE_BYTES
    )


def decode(ids: Column, ranks_file: str) -> Column:
    """Decode an array of token ids to bytes. A null array is treated as empty.

    The result is binary, because a slice of a text's tokens may begin or end inside a character.
    """
    return tasks.map_values(
        lambda id_lists: vocabulary(ranks_file).decode(id_lists), ids, "binary"
    )


@cache
def vocabulary(ranks_file: str) -> "Vocabulary":
    """Load a vocabulary file once per worker, reusing the instance and its cache across tasks."""
    entries = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    return Vocabulary(
        {base64.b64decode(token): int(rank) for token, rank in filter(None, entries)}
    )


class Vocabulary:
    """A BPE vocabulary. A token's rank is its id, and lower ranks merge first."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(by_rank.get, range(max(by_rank) + 1)), pa.large_binary()
        )
        self._lengths = (
            pc.binary_length(self._tokens).fill_null(0).to_numpy().astype(np.int32)
        )
        merges = (
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*sorted(merges), (2**63 - 1, _NO_RANK)]
        ).T.copy()
        self._cache = PieceCache(self._merge)

    def __len__(self) -> int:
        return len(self._tokens)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts, piece_starts(texts))

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        return concat_lookups(self._tokens, id_lists).cast(pa.binary())

    def offsets(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Return each token's starting byte offset within its text."""
        ids, offsets = ragged.flat_values(id_lists)
        starts = ragged.lengths_to_offsets(self._lengths[ids])
        relative_starts = starts[:-1] - np.repeat(
            starts[offsets[:-1]], np.diff(offsets)
        )
        return ragged.to_list_array(relative_starts.astype(np.int32), offsets)

    def _merge(self, pieces: pa.Array) -> pa.ListArray:
        is_token = pc.is_in(pieces, self._tokens).to_numpy(zero_copy_only=False)
        skip_batch = is_token | (pc.binary_length(pieces).to_numpy() > LONG_PIECE_BYTES)
        batched_ids = self._merge_together(pieces.filter(~skip_batch))
        unbatched_ids = pa.array(
            map(self._merge_one, pieces.filter(skip_batch).to_pylist()),
            batched_ids.type,
        )
        order = np.argsort(skip_batch, kind="stable")
        return pa.concat_arrays([batched_ids, unbatched_ids]).take(
            np.argsort(order, kind="stable")
        )

    def _merge_together(self, pieces: pa.Array) -> pa.ListArray:
        """Apply vectorized BPE, merging each piece's lowest-ranked pair per pass until none remain.

        Tokens form a linked list indexed by start byte. For each token, ``priorities`` packs the
        rank of merging with the next token (high bits) and its position as a tie-breaker (low bits).
        """
        data, offsets = ragged.flat_bytes(pieces)
        tokens = np.append(self._byte_ids[data], 0)
        piece_ids = np.append(ragged.row_numbers(offsets), -1)
        positions = np.arange(len(tokens))
        prev_pos, next_pos = positions - 1, positions + 1
        is_active = np.ones(len(data), bool)
        priorities = np.full(len(tokens), _NO_RANK << 32)

        def update_priorities(left: np.ndarray) -> None:
            right = next_pos[left]
            pairs = tokens[left] << 32 | tokens[right]
            indices = np.searchsorted(self._pairs, pairs)
            can_merge = (self._pairs[indices] == pairs) & (
                piece_ids[left] == piece_ids[right]
            )
            priorities[left] = (
                np.where(can_merge, self._pair_ranks[indices], _NO_RANK) << 32 | left
            )

        changed = positions[:-1]
        while len(changed):
            update_priorities(changed)
            best = np.minimum.reduceat(priorities, offsets[:-1])
            ranks, left = np.divmod(best[best < _NO_RANK << 32], 1 << 32)
            right = next_pos[left]
            tokens[left], is_active[right], priorities[right] = (
                ranks,
                False,
                _NO_RANK << 32,
            )
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            changed = np.concatenate([left, prev_pos[left[left > 0]]])
        merged = tokens[:-1][is_active].astype(np.int32)
        return ragged.to_list_array(
            merged, ragged.lengths_to_offsets(is_active)[offsets]
        )

    def _merge_one(self, piece: bytes) -> list[int]:
        """Encode a piece of any length using a heap. A piece in the vocabulary is never split."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        size = len(piece)
        # Indexed by token start offset: the token's end offset (0 once merged into its left
        # neighbour), and the previous token's start offset.
        ends = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = []

        def push_candidate(left: int) -> None:
            if left >= 0 and ends[left] < size:
                end = ends[ends[left]]
                if (rank := self._ranks.get(piece[left:end])) is not None:
                    heapq.heappush(heap, (rank, left, end))

        for left in range(size):
            push_candidate(left)
        while heap:
            _, left, end = heapq.heappop(heap)
            right = ends[left]
            if right and ends[right] == end:
                ends[left], ends[right], prev_pos[end] = end, 0, left
                push_candidate(left)
                push_candidate(prev_pos[left])
        return [
            self._ranks[piece[start:end]]
            for start, end in enumerate(ends[:size])
            if end
        ]


def concat_lookups(table: pa.Array, id_lists: pa.ListArray) -> pa.LargeBinaryArray:
    """Look up each list's ids in a string table and concatenate the matching entries."""
    ids, offsets = ragged.flat_values(id_lists)
    entries = table.take(ids)
    if entries.null_count:
        raise ValueError("A token id is not in the vocabulary.")
    data, entry_offsets = ragged.flat_bytes(entries)
    return ragged.to_binary_array(data, entry_offsets[offsets])


def _encode(ranks_file: str, outputs: Sequence[str], texts: pa.Array) -> pa.StructArray:
    vocab = vocabulary(ranks_file)
    ids = vocab.encode(texts)
    output_builders = {
        "token_ids": lambda: ids,
        "token_offsets": lambda: vocab.offsets(ids),
        "is_lossless": lambda: pc.equal(vocab.decode(ids), texts.cast(pa.binary())),
    }
    fields = [
        ids.value_lengths().cast(pa.int64()),
        *(output_builders[name]() for name in outputs),
    ]
    return pa.StructArray.from_arrays(fields, ["n_tokens", *outputs])
